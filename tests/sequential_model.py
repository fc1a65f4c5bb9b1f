"""A plain-Python flow builder that applies the flow rules one packet at a time.

It serves as the brute-force answer the Spark plans are checked against.
"""

from __future__ import annotations


def _endpoint(ip, port):
    return (ip, -1 if port is None else port)


def flow_key(p):
    a = _endpoint(p["src_ip"], p["src_port"])
    b = _endpoint(p["dst_ip"], p["dst_port"])
    proto = p["protocol"] if p["protocol"] else "Other"
    proto = proto.strip().upper() or "Other"
    if a <= b:
        return (p["sensor_id"], p["src_ip"], p["dst_ip"], p["src_port"], p["dst_port"], proto), False
    return (p["sensor_id"], p["dst_ip"], p["src_ip"], p["dst_port"], p["src_port"], proto), True


def build_flows(packets, idle_us=60_000_000, max_us=300_000_000):
    """packets: dicts with sensor_id, seq, ts_us, src_ip, dst_ip, src_port, dst_port,
    protocol, length. Returns a dict keyed by (key, start_us) of flow summaries."""
    seen = set()
    by_key = {}
    for p in packets:
        if (p["sensor_id"], p["seq"]) in seen:
            continue
        seen.add((p["sensor_id"], p["seq"]))
        if p["src_ip"] is None or p["dst_ip"] is None or p["ts_us"] is None or p["length"] is None:
            continue
        key, swapped = flow_key(p)
        by_key.setdefault(key, []).append((p["ts_us"], p["seq"], swapped, max(0, p["length"])))
    sensor_last = {}
    for key, rows in by_key.items():
        sensor_last[key[0]] = max(sensor_last.get(key[0], rows[0][0]), max(r[0] for r in rows))
    flows = {}
    for key, rows in by_key.items():
        rows.sort()
        cur = None
        keyflows = []
        for ts, seq, swapped, nbytes in rows:
            if cur is None or ts - cur["last"] >= idle_us or ts - cur["start"] >= max_us:
                cur = {"start": ts, "last": ts, "first_swapped": swapped, "packets": 0,
                       "bytes": 0, "fwd_packets": 0, "fwd_bytes": 0, "seqs": []}
                keyflows.append(cur)
            cur["last"] = ts
            cur["packets"] += 1
            cur["bytes"] += nbytes
            cur["seqs"].append(seq)
            if swapped == cur["first_swapped"]:
                cur["fwd_packets"] += 1
                cur["fwd_bytes"] += nbytes
        for i, f in enumerate(keyflows):
            nxt = keyflows[i + 1]["start"] if i + 1 < len(keyflows) else None
            if nxt is not None:
                reason = "idle" if nxt - f["last"] >= idle_us else "max_duration"
            else:
                reason = "idle" if sensor_last[key[0]] - f["last"] >= idle_us else "flush"
            f["close_reason"] = reason
            flows[(key, f["start"])] = f
    return flows

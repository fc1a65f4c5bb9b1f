"""Reports that put packet totals and flow counts side by side, against plain Python sums."""

import os
from collections import Counter

from packetflow import catalog


def test_totals_and_service_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    packets = {(p.sensor_id, p.seq): p for p in catalog.decode_packets(spark, folder).collect()}.values()
    flows = catalog.flow_counters(spark, folder).collect()

    n, size = Counter(), Counter()
    for p in packets:
        n[p.sensor_id, p.protocol] += 1
        size[p.sensor_id, p.protocol] += p.length
    opened = Counter((f.sensor_id, f.protocol) for f in flows)
    found = {(r.sensor_id, r.protocol): (r.packets, r.bytes, r.flows) for r in catalog.protocol_mix(spark, folder).collect()}
    assert found == {k: (n[k], size[k], opened[k[0], k[1].upper()]) for k in n}

    n, size = Counter(), Counter()
    for p in packets:
        if p.src_ip is not None and p.dst_ip is not None:
            key = (p.sensor_id, *sorted([p.src_ip, p.dst_ip]))
            n[key] += 1
            size[key] += max(p.length, 0)
    opened = Counter((f.sensor_id, *sorted([f.src_ip, f.dst_ip])) for f in flows)
    found = {(r.sensor_id, r.ip_a, r.ip_b): (r.packets, r.bytes, r.flows) for r in catalog.conversation_pairs(spark, folder).collect()}
    assert found == {k: (n[k], size[k], opened[k]) for k in n}

    ports = {(r.protocol.strip().upper(), r.port): r.service for r in spark.read.parquet(os.path.join(folder, "service_ports.parquet")).collect()}
    labels = catalog.service_labels(spark, folder).collect()
    assert len(labels) == len(flows) and any(r.service for r in labels)
    for r in labels:
        known = sorted(p for p in (r.src_port, r.dst_port) if p is not None and (r.protocol, p) in ports)
        assert r.service == (ports[r.protocol, known[0]] if known else None)

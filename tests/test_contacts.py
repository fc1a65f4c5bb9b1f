"""Contact, request, evidence and evaluation reports against brute-force answers."""

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from packetflow import catalog
from packetflow.operators.contacts import contact_regularity, flow_context_features
from packetflow.operators.requests import http_request_log
from packetflow.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
FLOW = "sensor_id string, src_ip string, dst_ip string, src_port int, dst_port int, protocol string, start_time timestamp"
CONTACT = FLOW + ", initiator_ip string, responder_ip string, responder_port int"


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def stored(spark, sf):
    return catalog._contacts(spark, sf)


def _context(rows):
    out = set()
    for r in rows:
        near = [x for x in rows if x.sensor_id == r.sensor_id and r.start_time - dt.timedelta(seconds=60) <= x.start_time <= r.start_time]
        opened = [x for x in near if x.initiator_ip == r.initiator_ip]
        received = [x for x in near if x.responder_ip == r.responder_ip]
        out.add((*r, len(opened), len({x.responder_ip for x in opened}), len({x.responder_port for x in opened} - {None}),
                 len(received), len({x.initiator_ip for x in received})))
    return out


def test_context_of_stored_flows(stored):
    rows = stored.collect()
    got = flow_context_features(stored).collect()
    assert len(got) == len(rows) > 500 and {tuple(r) for r in got} == _context(rows)


def test_context_at_the_edges_of_the_minute(spark):
    times = [0, 0, 30, 59.999999, 60, 60.000001, 120, 121, 3599, 3600, 3601, 3660]
    rows = [("s", "a", f"b{i % 3}", i, None if i % 4 == 0 else 80 + i % 2, "TCP", T0 + dt.timedelta(seconds=t), "a", f"b{i % 3}", None if i % 4 == 0 else 80 + i % 2)
            for i, t in enumerate(times)]
    flows = spark.createDataFrame(rows, CONTACT)
    assert {tuple(r) for r in flow_context_features(flows).collect()} == _context(flows.collect())
    assert flow_context_features(flows.limit(0)).count() == 0


def test_host_that_opens_100000_flows_in_a_minute(spark):
    """A made-up scan: one host, 1,000 targets with 100 ports each, evenly over 50 seconds."""
    n = 100_000
    i = F.col("id")
    flows = spark.range(n).select(
        F.lit("s").alias("sensor_id"), F.lit("a").alias("src_ip"), F.concat(F.lit("b"), i % 1000).alias("dst_ip"), (i % 60_000).cast("int").alias("src_port"),
        (i / 1000).cast("int").alias("dst_port"), F.lit("TCP").alias("protocol"), F.timestamp_micros(i * 500).alias("start_time"),
        F.lit("a").alias("initiator_ip"), F.concat(F.lit("b"), i % 1000).alias("responder_ip"), (i / 1000).cast("int").alias("responder_port"))
    got = flow_context_features(flows)
    wrong = got.where((F.col("initiator_flows") != F.unix_micros("start_time") / 500 + 1) | (F.col("initiator_peers") != F.least(F.col("initiator_flows"), F.lit(1000)))
                      | (F.col("initiator_ports") != F.ceil(F.col("initiator_flows") / 1000)) | (F.col("responder_sources") != 1)
                      | (F.col("responder_flows") != F.ceil(F.col("initiator_flows") / 1000)))
    assert got.count() == n and wrong.count() == 0


def test_regularity(spark, stored):
    extra = [("s", "a", "b", 1, None, "ICMP", T0 + dt.timedelta(seconds=t), "a", "b", None) for t in (0, 0, 10, 7200)]
    flows = stored.select(*[c.split()[0] for c in CONTACT.split(", ")]).union(spark.createDataFrame(extra, CONTACT))
    groups = defaultdict(list)
    for r in flows.collect():
        groups[r.sensor_id, r.initiator_ip, r.responder_ip, r.responder_port, r.protocol].append(r.start_time)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in contact_regularity(flows).collect()}
    assert got.keys() == groups.keys()
    for key, times in groups.items():
        times.sort()
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:], strict=False)]
        if not gaps:
            assert got[key] == (1, None, None, None)
            continue
        mean, std = statistics.fmean(gaps), statistics.pstdev(gaps)
        assert got[key][:3] == (len(times), pytest.approx(mean, rel=1e-9), pytest.approx(std, rel=1e-6, abs=1e-9))
        assert got[key][3] == (pytest.approx(std / mean, rel=1e-6, abs=1e-9) if mean else None)


def _frame(payload, flags=0x18, header=20, fragment=0, ports=(5000, 8081), protocol=6):
    """An IPv4 packet with a made-up payload."""
    options = b"\1" * (header - 20)
    tcp = ports[0].to_bytes(2) + ports[1].to_bytes(2) + bytes(8) + bytes([header // 4 << 4, flags]) + bytes(6) + options
    return bytes.fromhex("4500") + (20 + len(tcp) + len(payload)).to_bytes(2) + bytes(2) + fragment.to_bytes(2) + bytes([64, protocol]) + bytes(2) + bytes([10, 0, 0, 1, 10, 0, 0, 2]) + tcp + payload


REQUESTS = [
    (b"GET /a?q=%27%20OR HTTP/1.1\r\nAccept: x\r\nhOsT: \t web.example \t\r\nHost: second\r\n\r\n", {}, ("GET", "/a?q=%27%20OR", "web.example")),
    (b"POST / HTTP/1.0\r\n\r\nHost: body\r\n", {}, ("POST", "/", None)),
    (b"GET / HTTP/1.1\r\nHost: cut", {}, ("GET", "/", None)),
    (b"GET / HTTP/1.1\r\nHost: cut\r", {}, ("GET", "/", None)),
    (b"GET / HTTP/1.1\r\nHost:whole\r\nX: cu", {"header": 32}, ("GET", "/", "whole")),
    (b"GET / HTTP/1.1\r\nX: \xff\xfe\x00\r\nHost:\r\n", {}, ("GET", "/", "")),
    (b"GET / HTTP/1.1\r\n", {"ports": (80, 22)}, ("GET", "/", None)),
    (b"GET / HTTP/1.1\r", {}, None), (b"get / HTTP/1.1\r\n", {}, None), (b"GET  / HTTP/1.1\r\n", {}, None), (b"GET / HTTP/2.0\r\n", {}, None),
    (b" GET / HTTP/1.1\r\n", {}, None), (b"GET /\xe9 HTTP/1.1\r\n", {}, None), (b"", {}, None),
    (b"GET / HTTP/1.1\r\n", {"fragment": 5}, None), (b"GET / HTTP/1.1\r\n", {"protocol": 17}, None), (b"GET / HTTP/1.1\r\n", {"header": 16}, None),
]


def test_requests(spark):
    rows = [("s", i, T0, 101, _frame(p, **how)) for i, (p, how, _) in enumerate(REQUESTS)]
    got = http_request_log(spark.createDataFrame([*rows, rows[0], ("s", 99, T0, 1, None)], "sensor_id string, seq long, timestamp timestamp, link_type int, frame binary"))
    assert {r.seq: (r.method, r.target, r.host) for r in got.collect()} == {i: want for i, (_, _, want) in enumerate(REQUESTS) if want}
    assert got.count() == sum(want is not None for _, _, want in REQUESTS)
    assert "Python" not in got._jdf.queryExecution().toString() and "MapInArrow" not in got._jdf.queryExecution().toString()


def _belongs(f, a):
    sides = {(f.src_ip, f.dst_ip), (f.dst_ip, f.src_ip)}
    return f.sensor_id == a.sensor_id and any(v == a.victim_ip and a.attacker_ip in (None, o) for v, o in sides) \
        and f.end_time >= a.started_at and (a.ended_at is None or f.start_time <= a.ended_at)


def _reports(flows, attacks):
    for a in attacks:
        own = [f for f in flows if _belongs(f, a)]
        ports = {p for f in own for ip, p in ((f.src_ip, f.src_port), (f.dst_ip, f.dst_port)) if ip == a.victim_ip} - {None}
        yield (*a, len(own), sum(f.packet_count for f in own), sum(f.byte_count for f in own),
               len({f.dst_ip if f.src_ip == a.victim_ip else f.src_ip for f in own}), len(ports),
               min((f.start_time for f in own), default=None), max((f.end_time for f in own), default=None))


def test_incident_reports(spark, sf):
    flows, attacks = catalog.flow_counters(spark, sf).collect(), read_table(spark, sf, "attack_windows").collect()
    assert {tuple(r) for r in catalog.incident_reports(spark, sf).collect()} == set(_reports(flows, attacks))


def test_evaluation(spark, sf):
    rows = catalog.attack_model_evaluation(spark, sf).collect()
    flows = sum(r.actual for r in rows)
    assert flows == catalog.flow_counters(spark, sf).count() == sum(r.predicted for r in rows)
    assert all(r.correct <= min(r.actual, r.predicted) for r in rows)
    assert sum(r.correct for r in rows) / flows >= next(r.actual for r in rows if r.label == "benign") / flows - 0.02

"""Random packet traces against the sequential model, plus cross-checks between
jobs that must agree."""

import datetime as dt
import os
import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from packetflow.operators.decode import decode_packets
from packetflow.operators.flows import build_flows, flow_counters
from packetflow.schemas import PACKET_SCHEMA
from packetflow.sources.tables import read_frames
from tests.sequential_model import build_flows as model_flows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
HOSTS = ["10.0.0.1", "10.0.0.10", "10.0.0.2", "2001:db8::1"]


def _packet(seq, t_ms, src, dst, sport, dport, proto, length):
    return ("s1" if seq % 3 else "s2", seq, T0 + dt.timedelta(milliseconds=t_ms), src, dst, proto,
            sport, dport, length, None, 64, None)


trace = st.lists(st.tuples(
    st.integers(0, 900_000), st.sampled_from(HOSTS), st.sampled_from(HOSTS),
    st.sampled_from([None, 80, 443]), st.sampled_from([None, 80, 443]),
    st.sampled_from(["TCP", "UDP", "Other"]), st.integers(-5, 1500)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(trace, st.sampled_from([(1, 5), (10, 30), (60, 300), (7, 2)]))
def test_random_traces_match_model(spark, rows, timeouts):
    idle, maxd = timeouts
    packets = [_packet(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(packets, PACKET_SCHEMA)
    got = {}
    for r in build_flows(df, idle, maxd).collect():
        start = r.start_time.replace(tzinfo=dt.timezone.utc)
        us = (start - T0) // dt.timedelta(microseconds=1) + int(T0.timestamp()) * 1_000_000
        key = (r.sensor_id, r.src_ip, r.dst_ip, r.src_port, r.dst_port, r.protocol)
        got[(key, us)] = (r.packet_count, r.byte_count, r.forward_packet_count, r.close_reason,
                          [p.seq for p in r.packets])
    model_rows = [dict(sensor_id=p[0], seq=p[1], ts_us=int(p[2].timestamp() * 1_000_000),
                       src_ip=p[3], dst_ip=p[4], protocol=p[5], src_port=p[6], dst_port=p[7],
                       length=p[8]) for p in packets]
    expected = {k: (f["packets"], f["bytes"], f["fwd_packets"], f["close_reason"], f["seqs"])
                for k, f in model_flows(model_rows, idle * 1_000_000, maxd * 1_000_000).items()}
    assert got == expected


def test_flows_do_not_depend_on_partitioning(spark, data_root):
    packets = decode_packets(read_frames(spark, os.path.join(data_root, "sf0.01")))
    a = flow_counters(packets)
    b = flow_counters(packets.repartition(3, "seq").orderBy(F.rand(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    totals = a.agg(F.sum("packet_count"), F.sum("forward_packet_count") + F.sum("reverse_packet_count"),
                   F.max("duration")).first()
    assert totals[0] == totals[1] and totals[2] < 300

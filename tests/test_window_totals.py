"""Windowed stream totals against plain sums over the same packets."""

import datetime as dt
import os
import tempfile
from collections import Counter

from packetflow import catalog
from packetflow.schemas import PACKET_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _packets(spark, rows):
    return spark.createDataFrame([(s, i, T0 + dt.timedelta(seconds=t), "a", "b", "TCP", 1, 2, 10, None, None, None) for i, (s, t) in enumerate(rows)], PACKET_SCHEMA)


def test_streams_equal_the_batch_totals(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    packets = catalog.decode_packets(spark, folder).collect()
    want = Counter()
    for p in packets:
        want[p.sensor_id, p.timestamp.replace(second=0, microsecond=0)] += p.length
    assert {(r.sensor_id, r.window_start): r.bytes for r in catalog.streaming_traffic_timeline(spark, folder).collect()} == dict(want)
    sums = Counter()
    for p in packets:
        if p.src_ip is not None:
            for back in range(5):
                sums[p.sensor_id, p.timestamp.replace(second=0, microsecond=0) - dt.timedelta(minutes=back), p.src_ip] += p.length
    best: dict = {}
    for (sensor, start, ip), n in sums.items():
        best.setdefault((sensor, start), []).append((-n, ip))
    want = {(*key, rank, ip, -n) for key, rows in best.items() for rank, (n, ip) in enumerate(sorted(rows)[:10], 1)}
    assert {tuple(r) for r in catalog.streaming_top_talkers(spark, folder).collect()} == want

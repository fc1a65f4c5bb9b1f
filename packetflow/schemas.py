"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

FRAME_COLUMNS = ["sensor_id", "seq", "timestamp", "link_type", "frame"]

PACKET_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("length", T.LongType()),
    T.StructField("tcp_flags", T.StringType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("tcp_window", T.IntegerType()),
])
PACKET_COLUMNS = [f.name for f in PACKET_SCHEMA.fields]

DISPLAY_COLUMNS = ["sensor_id", "seq", "timestamp", "protocol", "src_ip", "dst_ip",
                   "src_port", "dst_port", "length", "tcp_flags"]

# The direction-free flow key; a flow is identified by the key plus start_time.
FLOW_KEY = ["sensor_id", "src_ip", "dst_ip", "src_port", "dst_port", "protocol"]

FLOW_COUNTER_COLUMNS = FLOW_KEY + [
    "start_time", "end_time", "duration", "packet_count", "byte_count",
    "forward_packet_count", "reverse_packet_count",
    "forward_byte_count", "reverse_byte_count",
]
FLOW_COLUMNS = FLOW_COUNTER_COLUMNS + ["packets", "close_reason"]

FRAMES_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("link_type", T.IntegerType()),
    T.StructField("frame", T.BinaryType()),
])

"""Bidirectional flow assembly.

A flow is a run of packets between the same two endpoints (in either
direction) over the same protocol, seen by one sensor. Within a key, packets
are ordered by (timestamp, seq); a packet opens a new flow when the gap to the
previous packet is at least the inactivity timeout, or when it comes at least
``max_duration`` after the first packet of the current flow.

Plan shape, the same for every input size:

1. ``flow_keys`` is a narrow projection: the endpoint pair is ordered by
   (address text, port with null as -1) and ``swapped`` remembers whether the
   packet travels from the larger to the smaller endpoint.
2. Packets are exchanged by key and hour, so a busy connection spreads over
   tasks. A narrow pass over the packet times first tells every hour which flow
   it begins in (``flow_starts``).
3. Packets are aggregated per flow. ``close_reason`` needs the key's next packet
   time and the sensor's last one, which comes from the narrow pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packetflow.functions.text import flow_protocol_label
from packetflow.operators.flow_starts import HOUR_US, NO_LIMIT, hour_entries, hour_outcomes, packet_flows
from packetflow.schemas import FLOW_COUNTER_COLUMNS, FLOW_KEY, PACKET_COLUMNS

KEY_COLUMNS = ["sensor_id", "key_src_ip", "key_dst_ip", "key_src_port", "key_dst_port",
               "key_protocol"]
_KEY_RENAME = {
    "key_src_ip": "src_ip", "key_dst_ip": "dst_ip", "key_src_port": "src_port",
    "key_dst_port": "dst_port", "key_protocol": "protocol",
}
_MISSING_PORT = -1

DEFAULT_INACTIVITY_TIMEOUT = 60.0
DEFAULT_MAX_DURATION = 300.0


@dataclass(frozen=True)
class FlowSettings:
    """Timeouts in seconds. Both must be positive (at least one microsecond)."""

    inactivity_timeout: float = DEFAULT_INACTIVITY_TIMEOUT
    max_duration: float = DEFAULT_MAX_DURATION

    def __post_init__(self) -> None:
        for name in ("inactivity_timeout", "max_duration"):
            value = getattr(self, name)
            if value is None or not np.isfinite(value) or value <= 0:
                raise ValueError(f"{name} must be positive, got {value!r}")
            if round(value * 1_000_000) < 1:
                raise ValueError(f"{name} must be at least one microsecond, got {value!r}")

    @property
    def idle_us(self) -> int:
        return int(round(self.inactivity_timeout * 1_000_000))

    @property
    def max_us(self) -> int:
        return int(round(self.max_duration * 1_000_000))


def eligible_packets(packets: DataFrame) -> DataFrame:
    """Packets that can join a flow: both addresses, a time and a length."""
    return packets.filter(
        F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()
        & F.col("timestamp").isNotNull() & F.col("length").isNotNull()
    )


def with_flow_key(packets: DataFrame) -> DataFrame:
    """Add the direction-free key columns and ``swapped``.

    Endpoint A is the smaller of (src_ip, src_port) and (dst_ip, dst_port),
    comparing address text in binary order and then the port with null as -1;
    a tie keeps the source first. ``swapped`` is true when A is the destination.
    """
    src = F.struct(F.col("src_ip"), F.coalesce(F.col("src_port"), F.lit(_MISSING_PORT)))
    dst = F.struct(F.col("dst_ip"), F.coalesce(F.col("dst_port"), F.lit(_MISSING_PORT)))
    swapped = src > dst
    return packets.withColumns({
        "swapped": swapped,
        "key_src_ip": F.when(swapped, F.col("dst_ip")).otherwise(F.col("src_ip")),
        "key_dst_ip": F.when(swapped, F.col("src_ip")).otherwise(F.col("dst_ip")),
        "key_src_port": F.when(swapped, F.col("dst_port")).otherwise(F.col("src_port")),
        "key_dst_port": F.when(swapped, F.col("src_port")).otherwise(F.col("dst_port")),
        "key_protocol": flow_protocol_label(F.col("protocol")),
    })


def flow_keys(packets: DataFrame) -> DataFrame:
    """One row per eligible packet with its flow key and ``swapped``."""
    keyed = with_flow_key(eligible_packets(packets))
    return keyed.select("sensor_id", "seq", *KEY_COLUMNS[1:], "swapped")


def _prepared(packets: DataFrame) -> DataFrame:
    keyed = with_flow_key(eligible_packets(packets))
    return keyed.withColumns({
        "ts_us": F.unix_micros(F.col("timestamp")),
        "bytes": F.greatest(F.col("length"), F.lit(0)).cast("long"),
    })


def _hourly(packets: DataFrame) -> DataFrame:
    return _prepared(packets).withColumn("hour", F.floor(F.col("ts_us") / F.lit(HOUR_US)))


def _hour_outcomes(packets: DataFrame, settings: FlowSettings) -> DataFrame:
    """How each hour of a key can end (see ``flow_starts.hour_outcomes``)."""
    narrow = _hourly(packets).select(*KEY_COLUMNS, "hour", "ts_us", "seq", "swapped")
    schema = T.StructType([narrow.schema[c] for c in [*KEY_COLUMNS, "hour"]]
                          + [T.StructField(c, T.LongType()) for c in ("first", "last", "until", "flow_start")]
                          + [T.StructField("first_swapped", T.BooleanType())])
    return (narrow.repartition(*KEY_COLUMNS, "hour")
            .sortWithinPartitions(*KEY_COLUMNS, "hour", "ts_us", "seq")
            .mapInArrow(hour_outcomes(KEY_COLUMNS, settings.idle_us, settings.max_us), schema))


def assign_flows(packets: DataFrame, settings: FlowSettings | None = None,
                 drop_repeats: bool = True, carry: list[str] | None = None,
                 outcomes: DataFrame | None = None) -> DataFrame:
    """Every eligible packet with the flow it belongs to.

    Returns the key columns, seq, ts_us, swapped, bytes and the packet columns in
    ``carry`` (all when None), with ``flow_start`` (epoch microseconds),
    ``first_swapped`` (the direction of the flow's first packet), ``_flow_first``,
    and the times of the key's packets before and after, ``_prev_ts`` and
    ``_next_ts``. With ``drop_repeats`` repeated deliveries of one (sensor_id, seq)
    count once; they sort next to each other, so this costs no extra shuffle.
    """
    settings = settings or FlowSettings()
    outcomes = _hour_outcomes(packets, settings) if outcomes is None else outcomes
    by_hour = [*KEY_COLUMNS, "hour"]
    around = [T.StructField(c, T.LongType()) for c in ("_prev_ts", "_next_ts", "flow_start")]
    around.append(T.StructField("first_swapped", T.BooleanType()))
    entries = (outcomes.repartition(*KEY_COLUMNS).sortWithinPartitions(*by_hour, "until")
               .mapInArrow(hour_entries(KEY_COLUMNS, settings.idle_us, settings.max_us),
                           T.StructType([outcomes.schema[c] for c in by_hour] + around)))
    columns = list(dict.fromkeys(
        [*KEY_COLUMNS, "seq", "ts_us", "swapped", "bytes", *(PACKET_COLUMNS if carry is None else carry)]))
    rows = _hourly(packets).select(*columns, "hour")
    schema = T.StructType([rows.schema[c] for c in columns] + around
                          + [T.StructField("_flow_first", T.BooleanType())])
    return (rows.unionByName(entries, allowMissingColumns=True)
            .repartition(*by_hour).sortWithinPartitions(*by_hour, F.asc_nulls_first("ts_us"), "seq")
            .mapInArrow(packet_flows(columns, settings.idle_us, settings.max_us, drop_repeats), schema))


def assigned_packets(packets: DataFrame, settings: FlowSettings | None = None,
                     drop_repeats: bool = True) -> DataFrame:
    """Every eligible packet with its flow's key, ``flow_start`` and ``is_forward``."""
    assigned = assign_flows(packets, settings, drop_repeats, carry=[])
    return assigned.withColumn("is_forward", F.col("swapped") == F.col("first_swapped"))


def packet_flow_assignment(packets: DataFrame, settings: FlowSettings | None = None) -> DataFrame:
    """For each eligible packet: its flow key, the flow's start_time and is_forward."""
    df = assigned_packets(packets, settings)
    return df.select(
        "sensor_id", "seq",
        *[F.col(k).alias(v) for k, v in _KEY_RENAME.items()],
        F.timestamp_micros("flow_start").alias("start_time"),
        "is_forward",
    )


def _packet_struct() -> Column:
    return F.struct(*[F.col(c) for c in PACKET_COLUMNS])


def _counter_aggs(keep_packets: bool) -> list[Column]:
    fwd = F.col("swapped") == F.col("first_swapped")
    aggs = [
        F.max("ts_us").alias("end_us"),
        F.count(F.lit(1)).alias("packet_count"),
        F.sum("bytes").alias("byte_count"),
        F.count_if(fwd).alias("forward_packet_count"),
        F.sum(F.when(fwd, F.col("bytes")).otherwise(F.lit(0))).alias("forward_byte_count"),
        F.max_by(F.col("_next_ts"), F.struct("ts_us", "seq")).alias("next_us"),
        F.min_by(F.col("seq"), F.struct("ts_us", "seq")).alias("first_seq"),
        F.min_by(F.col("swapped"), F.struct("ts_us", "seq")).alias("initiator_swapped"),
    ]
    if keep_packets:
        aggs.append(
            F.sort_array(F.collect_list(F.struct("ts_us", "seq", _packet_struct().alias("p"))))
            .alias("_plist")
        )
    return aggs


def aggregate_flows(assigned: DataFrame, aggs: list[Column]) -> DataFrame:
    """Aggregate assigned packets per flow."""
    return assigned.groupBy(*KEY_COLUMNS, "flow_start").agg(*aggs)


def _flows_raw(packets: DataFrame, settings: FlowSettings, keep_packets: bool,
               drop_repeats: bool) -> tuple[DataFrame, DataFrame]:
    """(flows before finishing, each sensor's last eligible packet time)."""
    outcomes = _hour_outcomes(packets, settings)
    assigned = assign_flows(packets, settings, drop_repeats, PACKET_COLUMNS if keep_packets else [], outcomes)
    last_seen = outcomes.groupBy("sensor_id").agg(F.max("last").alias("_sensor_last"))
    return aggregate_flows(assigned, _counter_aggs(keep_packets)), last_seen


def _finish(raw: DataFrame, settings: FlowSettings, keep_packets: bool,
            with_reason: bool, extra: tuple[str, ...] = (),
            last_seen: DataFrame | None = None) -> DataFrame:
    df = raw
    if with_reason:
        df = df.join(last_seen, "sensor_id", "left")
        idle = F.lit(settings.idle_us)
        df = df.withColumn(
            "close_reason",
            F.when(F.col("next_us").isNotNull(),
                   F.when(F.col("next_us") - F.col("end_us") >= idle, F.lit("idle"))
                   .otherwise(F.lit("max_duration")))
            .when(F.col("_sensor_last") - F.col("end_us") >= idle, F.lit("idle"))
            .otherwise(F.lit("flush")),
        )
    df = df.withColumns({
        "start_time": F.timestamp_micros("flow_start"),
        "end_time": F.timestamp_micros("end_us"),
        "duration": (F.col("end_us") - F.col("flow_start")).cast("double") / F.lit(1_000_000.0),
        "reverse_packet_count": F.col("packet_count") - F.col("forward_packet_count"),
        "reverse_byte_count": F.col("byte_count") - F.col("forward_byte_count"),
    })
    for k, v in _KEY_RENAME.items():
        df = df.withColumnRenamed(k, v)
    cols = list(FLOW_COUNTER_COLUMNS)
    if keep_packets:
        df = df.withColumn("packets", F.transform("_plist", lambda x: x["p"]))
        cols.append("packets")
    if with_reason:
        cols.append("close_reason")
    if "next_start" in extra:
        df = df.withColumn("next_start", F.timestamp_micros("next_us"))
    cols.extend(extra)
    return df.select(*cols)


def build_flows(packets: DataFrame, inactivity_timeout: float = DEFAULT_INACTIVITY_TIMEOUT,
                max_duration: float = DEFAULT_MAX_DURATION, keep_packets: bool = True,
                drop_repeats: bool = True) -> DataFrame:
    """Turn a finite packet set into all its flows, closing those still open.

    ``close_reason`` is 'idle' when the key's next flow (else the sensor's
    last eligible packet) comes at least the inactivity timeout after the
    flow's end, 'max_duration' when a next flow exists, else 'flush'.
    Non-positive settings raise ``ValueError`` before any plan is built.
    """
    settings = FlowSettings(inactivity_timeout, max_duration)
    raw, last_seen = _flows_raw(packets, settings, keep_packets, drop_repeats)
    return _finish(raw, settings, keep_packets, with_reason=True, last_seen=last_seen)


def flow_table(packets: DataFrame, inactivity_timeout: float = DEFAULT_INACTIVITY_TIMEOUT,
               max_duration: float = DEFAULT_MAX_DURATION, keep_packets: bool = False,
               extra: tuple[str, ...] = ("next_start", "first_seq"),
               drop_repeats: bool = True) -> DataFrame:
    """Flows with ``close_reason`` plus bookkeeping columns for lifecycle reports.

    ``next_start`` is the start of the key's next flow (null for its last
    flow) and ``first_seq`` the seq of the flow's first packet.
    """
    settings = FlowSettings(inactivity_timeout, max_duration)
    raw, last_seen = _flows_raw(packets, settings, keep_packets, drop_repeats)
    return _finish(raw, settings, keep_packets, with_reason=True, extra=extra,
                   last_seen=last_seen)


def flow_counters(packets: DataFrame, inactivity_timeout: float = DEFAULT_INACTIVITY_TIMEOUT,
                  max_duration: float = DEFAULT_MAX_DURATION,
                  drop_repeats: bool = True) -> DataFrame:
    """Flow totals without the packet lists and close reason."""
    settings = FlowSettings(inactivity_timeout, max_duration)
    raw, _ = _flows_raw(packets, settings, keep_packets=False, drop_repeats=drop_repeats)
    return _finish(raw, settings, keep_packets=False, with_reason=False)


def idle_sessions(packets: DataFrame, inactivity_timeout: float = DEFAULT_INACTIVITY_TIMEOUT,
                  drop_repeats: bool = True) -> DataFrame:
    """Sessions split only at idle gaps, with no duration cap."""
    sessions = assign_flows(packets, FlowSettings(inactivity_timeout, NO_LIMIT), drop_repeats, carry=[])
    out = sessions.withColumnRenamed("flow_start", "session_start").groupBy(*KEY_COLUMNS, "session_start").agg(
        F.max("ts_us").alias("_end"),
        F.count(F.lit(1)).alias("packet_count"),
        F.sum("bytes").alias("byte_count"),
    )
    for k, v in _KEY_RENAME.items():
        out = out.withColumnRenamed(k, v)
    return out.select(
        *FLOW_KEY,
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "packet_count", "byte_count",
    )


def flow_packets(flows: DataFrame) -> DataFrame:
    """One row per packet of each flow with its 0-based position."""
    exploded = flows.select(*FLOW_KEY, "start_time",
                            F.posexplode("packets").alias("position", "p"))
    return exploded.select(
        *FLOW_KEY, "start_time", F.col("position").cast("int").alias("position"),
        F.col("p.seq").alias("seq"), F.col("p.timestamp").alias("timestamp"),
        F.col("p.src_ip").alias("packet_src_ip"), F.col("p.dst_ip").alias("packet_dst_ip"),
        F.col("p.protocol").alias("packet_protocol"),
        F.col("p.src_port").alias("packet_src_port"), F.col("p.dst_port").alias("packet_dst_port"),
        F.col("p.length").alias("length"), F.col("p.tcp_flags").alias("tcp_flags"),
        F.col("p.ttl").alias("ttl"), F.col("p.tcp_window").alias("tcp_window"),
    )

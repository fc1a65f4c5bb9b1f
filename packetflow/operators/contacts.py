"""Who contacts whom, how often and how regularly.

A contact is a flow seen from the host that opened it: the initiator sent the flow's first
packet, the responder is where that packet went. The reports here compare each flow with
other flows of the same hosts. A scanned or flooded host can hold a large part of all
flows, so nothing is joined flow by flow and no host's history is one window: counts over a
trailing period are running sums of arrivals and departures, taken in time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetflow.operators.flows import flow_table
from packetflow.operators.prefix import bucketed_next, bucketed_sums
from packetflow.schemas import FLOW_KEY

FLOW_ID = FLOW_KEY + ["start_time"]
MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000


def contacts(packets: DataFrame, inactivity_timeout: float = 60.0, max_duration: float = 300.0) -> DataFrame:
    """Every flow's key and start with ``initiator_ip``, ``responder_ip`` and ``responder_port``."""
    flows = flow_table(packets, inactivity_timeout, max_duration, extra=("initiator_swapped",))
    swapped = F.col("initiator_swapped")
    return flows.select(
        *FLOW_ID, F.when(swapped, F.col("dst_ip")).otherwise(F.col("src_ip")).alias("initiator_ip"),
        F.when(swapped, F.col("src_ip")).otherwise(F.col("dst_ip")).alias("responder_ip"),
        F.when(swapped, F.col("src_port")).otherwise(F.col("dst_port")).alias("responder_port"))


def _present(rows: DataFrame, host: str, value: str | None, name: str, window_us: int) -> DataFrame:
    """(sensor_id, host, t, change) events whose running sum is what a trailing period holds.

    Without ``value`` that is the number of rows, else the number of different values: a value
    leaves when the period ends or when it comes again, whatever is first.
    """
    if value is None:
        timed = rows.select("sensor_id", host, "t", F.lit(None).cast("long").alias("next"))
    else:
        times = rows.where(F.col(value).isNotNull()).select("sensor_id", host, value, "t").distinct()
        timed = bucketed_next(times, ["sensor_id", host, value], "t", HOUR_US)
    end = F.least(F.col("t") + window_us + 1, F.col("next"))
    return timed.select("sensor_id", F.col(host).alias("host"), F.explode(F.array(
        F.struct("t", F.lit(1).alias("change")), F.struct(end.alias("t"), F.lit(-1).alias("change")))).alias("e")
    ).select("sensor_id", "host", "e.t", F.lit(name).alias("name"), "e.change")


def _trailing_counts(rows: DataFrame, host: str, counts: dict[str, str | None], window_us: int) -> DataFrame:
    """Per host and time of one of its rows, the counts over the period that ends there."""
    events = None
    for name, value in counts.items():
        own = _present(rows, host, value, name, window_us)
        events = own if events is None else events.unionByName(own)
    changes = events.groupBy("sensor_id", "host", "t").agg(*[
        F.sum(F.when(F.col("name") == name, F.col("change")).otherwise(0)).alias(name) for name in counts])
    return bucketed_sums(changes, ["sensor_id", "host"], "t", list(counts), MINUTE_US).withColumnsRenamed({"host": host})


def flow_context_features(flows: DataFrame, window_seconds: float = 60.0) -> DataFrame:
    """For each flow, what its two hosts did in the period up to its start, ends included.

    ``flows`` come from ``contacts``. Counts the initiator's flows, the different hosts and
    ports that it contacted, the responder's flows and the different hosts that contacted it,
    all at the same sensor. The flow itself and others that start with it count.
    """
    window_us = round(window_seconds * 1_000_000)
    rows = flows.withColumn("t", F.unix_micros("start_time"))
    narrow = rows.select("sensor_id", "t", "initiator_ip", "responder_ip", "responder_port")
    opened = _trailing_counts(narrow, "initiator_ip", {
        "initiator_flows": None, "initiator_peers": "responder_ip", "initiator_ports": "responder_port"}, window_us)
    received = _trailing_counts(narrow, "responder_ip", {
        "responder_flows": None, "responder_sources": "initiator_ip"}, window_us)
    return rows.join(opened, ["sensor_id", "initiator_ip", "t"]).join(received, ["sensor_id", "responder_ip", "t"]).select(
        *FLOW_ID, "initiator_ip", "responder_ip", "responder_port", "initiator_flows", "initiator_peers",
        "initiator_ports", "responder_flows", "responder_sources")


def contact_regularity(flows: DataFrame) -> DataFrame:
    """Per initiator and service, the number of contacts and how evenly they are spaced.

    ``variation`` is the intervals' standard deviation relative to their mean; infected hosts
    that call their controller on a timer have a low one. ``flows`` come from ``contacts``.
    """
    service = ["sensor_id", "initiator_ip", "responder_ip", "_port", "protocol"]
    rows = flows.select("sensor_id", "initiator_ip", "responder_ip", F.coalesce("responder_port", F.lit(-1)).alias("_port"),
                        "protocol", F.unix_micros("start_time").alias("t"))
    gap = (F.col("next") - F.col("t")) / 1_000_000
    stats = bucketed_next(rows, service, "t", HOUR_US).groupBy(*service).agg(
        F.count(F.lit(1)).alias("contacts"), F.avg(gap).alias("interval_mean"), F.stddev_pop(gap).alias("interval_std"))
    return stats.select(
        "sensor_id", "initiator_ip", "responder_ip", F.when(F.col("_port") >= 0, F.col("_port")).alias("responder_port"), "protocol",
        "contacts", "interval_mean", "interval_std",
        F.when(F.col("interval_mean") != 0, F.col("interval_std") / F.col("interval_mean")).alias("variation"))

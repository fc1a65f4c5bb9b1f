"""Named jobs over a folder of stored tables.

Each function takes a Spark session and a folder holding the tables as
``<name>.parquet`` (``frames``, ``packet_records``, ``capture_files``,
``sensors``, ``service_ports``, ``attack_windows``) and returns the job's
result as a DataFrame. The operators they compose live in
``packetflow.operators``; this module only fixes inputs and parameters.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetflow.operators import capture_quality, clean, display, enrich, features, lifecycle
from packetflow.operators import contacts, detection, evidence, requests, traffic
from packetflow.operators.decode import (
    decode_packets as _decode,
    distinct_packets,
    reject_malformed as _reject,
)
from packetflow.operators.flows import (
    build_flows as _build_flows,
    flow_counters as _flow_counters,
    flow_keys as _flow_keys,
    flow_packets as _flow_packets,
    flow_table,
    idle_sessions as _idle_sessions,
    packet_flow_assignment as _assignment,
)
from packetflow.plans import batch, upsert
from packetflow.schemas import FLOW_COLUMNS, FLOW_COUNTER_COLUMNS, PACKET_COLUMNS
from packetflow.session import checkpoint_root, ensure_utc, new_run_folder
from packetflow.sources import pcap
from packetflow.streaming import captures
from packetflow.streaming import flows as streaming_flows
from packetflow.streaming import packets as streaming_packets
from packetflow.streaming import state as streaming_state
from packetflow.sources.tables import (
    read_by_sensor,
    read_frames,
    read_packet_records,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

# Report parameters: the time at which expiry and evictions are judged, the
# time given to packets without one, the size of the bounded flow table, the
# end of the detector's training period and the confidence that raises alerts.
AS_OF = "2026-03-02T03:00:00+00:00"
DEFAULT_TIME = "2026-03-02T06:00:00+00:00"
MAX_ACTIVE_FLOWS = 1000
TRAIN_BEFORE = "2026-03-02T04:00:00+00:00"
ALERT_CONFIDENCE = 0.6


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_frames(spark, data_dir)


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded packets with repeated deliveries still in (flow jobs drop them in their window)."""
    return _decode(_frames(spark, data_dir))


def _distinct_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_packets(_packets(spark, data_dir))


# Decode

def decode_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_packets(spark, data_dir)


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reject(_frames(spark, data_dir)).dropDuplicates(["sensor_id", "seq"])


def display_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.display_packets(_distinct_packets(spark, data_dir))


def packet_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.packet_log_lines(_distinct_packets(spark, data_dir))


def capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_quality.capture_summary(_frames(spark, data_dir))


# Clean

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_packet_records(spark, data_dir)


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.clean_timestamps(_records(spark, data_dir), DEFAULT_TIME)
    return df.select("sensor_id", "seq", "ts_epoch", "timestamp")


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.clean_addresses(_records(spark, data_dir))
    return df.select("sensor_id", "seq", "src_ip_raw", "dst_ip_raw", "src_ip", "dst_ip")


def clean_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.clean_numeric_fields(_records(spark, data_dir))
    return df.select("sensor_id", "seq", "src_port", "dst_port", "ttl", "tcp_window", "length")


def clean_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.clean_protocol(_records(spark, data_dir))
    return df.select("sensor_id", "seq", "protocol_raw", "protocol")


# Flows

def build_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_flows(_packets(spark, data_dir))


def flow_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flow_counters(_packets(spark, data_dir))


def flow_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flow_keys(_distinct_packets(spark, data_dir))


def idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _idle_sessions(_packets(spark, data_dir))


def packet_flow_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assignment(_packets(spark, data_dir))


def flow_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flow_packets(_build_flows(_packets(spark, data_dir)))


def expired_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = flow_table(_packets(spark, data_dir), extra=())
    return lifecycle.expired_flows(flows, AS_OF)


def flows_expired_by_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows that have idled out at the time of the run."""
    return lifecycle.expired_flows(flow_table(_packets(spark, data_dir), extra=()))


def active_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.active_flow_counts(flow_table(_packets(spark, data_dir)))


def capacity_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = _frames(spark, data_dir)
    upto = frames.filter(F.col("timestamp") <= F.lit(AS_OF).cast("timestamp"))
    flows = flow_table(_decode(upto))
    return lifecycle.capacity_evictions(flows, AS_OF, MAX_ACTIVE_FLOWS)


# Flow features

def flow_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flow_rate_features(_packets(spark, data_dir))


def flow_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flow_flag_counts(_packets(spark, data_dir))


def flow_iat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flow_iat_stats(_packets(spark, data_dir))


def flow_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flow_length_stats(_packets(spark, data_dir))


def flow_active_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flow_active_idle_time(_packets(spark, data_dir))


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows with the host that opened them, stored since the reports read them several times."""
    checkpoint_root(spark)
    return contacts.contacts(_packets(spark, data_dir)).checkpoint()


def flow_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each flow's two hosts did in the minute up to its start: signs of scans and floods."""
    return contacts.flow_context_features(_contacts(spark, data_dir))


def contact_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly each host's contacts with each service are spaced: a sign of infected hosts."""
    return contacts.contact_regularity(_contacts(spark, data_dir))


def half_open_tcp_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.half_open_tcp_flows(_packets(spark, data_dir))


def one_way_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.one_way_flows(_flow_counters(_packets(spark, data_dir)))


def service_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    # The flows are stored once: joining on their decoded columns directly would make the
    # planner copy the whole decode into the join keys.
    checkpoint_root(spark)
    flows = _flow_counters(_packets(spark, data_dir)).select(*enrich.FLOW_ID).checkpoint()
    return enrich.service_labels(flows, read_table(spark, data_dir, "service_ports"))


def flow_inout_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = flow_table(_packets(spark, data_dir), extra=("initiator_swapped",))
    return enrich.flow_inout_direction(flows, read_table(spark, data_dir, "sensors"))


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-flow feature in one table: the detector's input."""
    fx = features.flow_features(_packets(spark, data_dir))
    return fx.select(*FLOW_COUNTER_COLUMNS, *[c for c in detection.FEATURE_COLUMNS
                                              if c in fx.columns and c not in FLOW_COUNTER_COLUMNS],
                     "active_periods", "active_time", "idle_periods", "idle_time")


def packet_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fields cleaning set to null (or to 'Other') per column of the exports."""
    return clean.cleaning_report(_records(spark, data_dir), DEFAULT_TIME)


def attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = _flow_counters(_packets(spark, data_dir))
    labelled = enrich.attack_labels(flows, read_table(spark, data_dir, "attack_windows"))
    return enrich.attack_timeline(labelled)


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON report per known attack with the traffic behind it; return the reports."""
    checkpoint_root(spark)
    flows = _flow_counters(_packets(spark, data_dir)).checkpoint()
    reports = evidence.incident_reports(flows, read_table(spark, data_dir, "attack_windows"))
    out = os.path.join(new_run_folder(spark, "incident-reports"), "reports")
    batch.write_reports(reports, out)
    return batch.read_reports(spark, out, reports.schema)


# Traffic reports

def http_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web requests in captured traffic, where injection attacks show."""
    return requests.http_request_log(_frames(spark, data_dir))


def traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.traffic_timeline(_distinct_packets(spark, data_dir), "second")


def sliding_traffic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.sliding_traffic_rates(_distinct_packets(spark, data_dir))


def tcp_flag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.tcp_flag_timeline(_distinct_packets(spark, data_dir))


def port_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.port_fanout(_distinct_packets(spark, data_dir))


def top_source_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_addresses(_distinct_packets(spark, data_dir), "src_ip")


def top_destination_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_addresses(_distinct_packets(spark, data_dir), "dst_ip")


def protocol_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    packets = _packets(spark, data_dir)
    return traffic.protocol_mix(distinct_packets(packets), _flow_counters(packets))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.traffic_rollup(_distinct_packets(spark, data_dir))


def host_peer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.host_peer_counts(_distinct_packets(spark, data_dir))


def approx_host_peer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.approx_host_peer_counts(_distinct_packets(spark, data_dir))


def conversation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    packets = _packets(spark, data_dir)
    return traffic.conversation_pairs(distinct_packets(packets), _flow_counters(packets))


def new_flows_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.new_flows_per_minute(_flow_counters(_packets(spark, data_dir)))


def flow_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.flow_duration_quantiles(_flow_counters(_packets(spark, data_dir)))


def heavy_hitter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.heavy_hitter_flows(_flow_counters(_packets(spark, data_dir)))


# Capture health

def duplicate_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_quality.duplicate_frame_report(_frames(spark, data_dir).select("sensor_id", "seq"))


def late_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_quality.late_frame_report(
        _frames(spark, data_dir).select("sensor_id", "seq", "timestamp"))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_quality.capture_gaps(_frames(spark, data_dir).select("sensor_id", "timestamp"))


# Capture files

def _capture_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "capture_files")


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of all capture files; files that are skipped are listed in a table and logged."""
    files = _capture_listing(spark, data_dir)
    skipped = os.path.join(new_run_folder(spark, "capture-scan"), "skipped")
    pcap.skipped_files(files).write.parquet(skipped)
    if count := spark.read.parquet(skipped).count():
        log.warning("%d capture files skipped, see %s", count, skipped)
    return pcap.scan_captures(files)


def capture_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return pcap.capture_file_inventory(_capture_listing(spark, data_dir))


# Batch jobs that write tables; each run writes to a fresh folder under the
# session's checkpoint root and returns what it wrote.

def packet_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_folder(spark, "packet-table")
    paths = batch.packet_table_load(spark, table_path(data_dir, "frames"), out)
    return batch.read_partitioned(spark, paths["packets"], PACKET_COLUMNS)


def flows_from_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_folder(spark, "flows-from-frames")
    paths = batch.flows_from_frames(spark, table_path(data_dir, "frames"), out)
    return batch.read_partitioned(spark, paths["flows"], FLOW_COLUMNS)


def flows_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_folder(spark, "flows-from-captures")
    paths = batch.flows_from_captures(spark, table_path(data_dir, "capture_files"), out)
    return batch.read_partitioned(spark, paths["flows"], FLOW_COLUMNS)


def packet_log_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_folder(spark, "packet-log")
    paths = batch.packet_log_from_captures(spark, table_path(data_dir, "capture_files"), out)
    return read_by_sensor(spark, paths["lines"]).select("sensor_id", "day", "line_no", "line")


def clean_packet_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_folder(spark, "clean-packets")
    paths = batch.clean_packet_table_load(spark, table_path(data_dir, "packet_records"), out,
                                          DEFAULT_TIME)
    return batch.read_partitioned(spark, paths["packets"], PACKET_COLUMNS)


def flows_from_packet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_folder(spark, "flows-from-records")
    paths = batch.flows_from_packet_records(spark, table_path(data_dir, "packet_records"), out,
                                            DEFAULT_TIME)
    return batch.read_partitioned(spark, paths["flows"], FLOW_COLUMNS)


def flow_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from frames before AS_OF, then merge the frames from AS_OF on."""
    frames = _frames(spark, data_dir)
    edge = F.lit(AS_OF).cast("timestamp")
    root = new_run_folder(spark, "flow-table")
    table = os.path.join(root, "flows")
    upsert.create_flow_table(frames.filter(F.col("timestamp") < edge), table)
    upsert.upsert_flow_table(spark, table, frames, AS_OF, root)
    return read_by_sensor(spark, table).select(*FLOW_COUNTER_COLUMNS)


# Streams. Each run reads the stored frames as a stream (the table's file is
# the landing glob), keeps its checkpoint and outputs in a fresh folder under
# the checkpoint root and returns the final result once the input is used up.

LATENESS = 60.0


def _frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    landing = os.path.join(data_dir, "frame[s].parquet")
    return streaming_flows.frame_stream(spark, landing)


def _run_flow_stream(spark: SparkSession, data_dir: str, lateness: float = LATENESS
                     ) -> "streaming_flows.FlowStream":
    root = new_run_folder(spark, "flow-stream")
    job = streaming_flows.FlowStream(os.path.join(root, "checkpoint"),
                                     os.path.join(root, "flows"), lateness=lateness)
    job.start(_frame_stream(spark, data_dir)).awaitTermination()
    return job


def stream_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_folder(spark, "packet-stream")
    out = os.path.join(root, "packets")
    q = streaming_packets.write_stream(
        streaming_packets.packet_stream(_frame_stream(spark, data_dir)), out,
        os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out).select(*PACKET_COLUMNS)


def stream_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _run_flow_stream(spark, data_dir)
    job.drain(spark)
    return job.emitted(spark).select(*FLOW_COLUMNS)


def stream_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _run_flow_stream(spark, data_dir)
    job.drain(spark)
    idle = job.emitted(spark).filter(F.col("close_reason") == "idle")
    return idle.select("sensor_id", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
                       "start_time", "end_time")


def stream_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _run_flow_stream(spark, data_dir)
    job.flush(spark)
    return job.emitted(spark).filter(F.col("close_reason") == "flush").select(*FLOW_COLUMNS)


def live_flows_from_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _run_flow_stream(spark, data_dir)
    job.flush(spark)
    return job.emitted(spark).select(*FLOW_COLUMNS)


def live_flows_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a flows table current from capture files read as a stream; return the flows."""
    ensure_utc(spark)
    job = captures.CaptureFlowTable(new_run_folder(spark, "capture-flows"))
    job.start(captures.capture_stream(spark, os.path.join(data_dir, "capture_file[s].parquet"))).awaitTermination()
    return job.flows(spark)


def stream_late_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: eligible packets dropped as later than the allowed lateness,
    and flows emitted, for a stream run with a 10 s lateness bound."""
    job = _run_flow_stream(spark, data_dir, lateness=10.0)
    job.flush(spark)
    emitted = job.emitted(spark).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("packet_count").cast("long").alias("packets"))
    return job.late_counts(spark).join(emitted, "sensor_id", "full").select(
        "sensor_id", F.coalesce("dropped_late", F.lit(0)).cast("long").alias("dropped_late"),
        F.coalesce("packets", F.lit(0)).cast("long").alias("packets_in_flows"),
        F.coalesce("flows", F.lit(0)).cast("long").alias("flows"))


def _live_log(spark: SparkSession, data_dir: str) -> dict[str, str]:
    root = new_run_folder(spark, "live-log")
    paths = streaming_packets.run_folder_paths(root, "lines", "text", "counters", "report",
                                               "checkpoint")
    consumers = {
        "packet_log": streaming_packets.log_line_consumer(paths["lines"], paths["text"]),
        "capture_counters": streaming_packets.capture_counter_consumer(paths["counters"]),
    }
    stream = streaming_packets.decoded_stream(_frame_stream(spark, data_dir))
    streaming_packets.fan_out(stream, consumers, paths["checkpoint"],
                              paths["report"]).awaitTermination()
    return paths


def live_packet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _live_log(spark, data_dir)
    return spark.read.parquet(paths["lines"]).select("sensor_id", "seq", "line")


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery report of a decoded frame stream handed to the log and counter consumers."""
    paths = _live_log(spark, data_dir)
    return spark.read.parquet(paths["report"]).select(
        "batch_id", "consumer", "delivered", "error", "rows")


def _window_totals(spark: SparkSession, data_dir: str, width: str, slide: str | None,
                   by: tuple[str, ...]) -> DataFrame:
    packets = streaming_packets.packet_stream(_frame_stream(spark, data_dir))
    if by:
        packets = packets.filter(F.col("src_ip").isNotNull())
    job = streaming_packets.WindowTotals(new_run_folder(spark, "traffic-stream"), width, slide, by, LATENESS)
    job.start(packets).awaitTermination()
    return job.totals(spark)


def streaming_traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = _window_totals(spark, data_dir, "1 minute", None, ())
    return totals.select("sensor_id", "window_start", "packets", "bytes")


def streaming_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = _window_totals(spark, data_dir, "5 minutes", "1 minute", ("src_ip",))
    return streaming_packets.top_talkers(totals, 10)


def streaming_active_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open flows at the end of every minute, from the flows the stream emitted."""
    job = _run_flow_stream(spark, data_dir)
    job.flush(spark)
    flows = job.emitted(spark).drop("packets")
    with_next = lifecycle.with_next_start(flows)
    # A sensor's minutes run from its first to its last packet, whether or not in a flow.
    span = _packets(spark, data_dir).where("timestamp is not null").groupBy("sensor_id").agg(
        F.min(F.unix_micros("timestamp")).alias("first_us"),
        F.max(F.unix_micros("timestamp")).alias("last_us"))
    return lifecycle.open_flows_per_minute(with_next, span)


# Detection

def _labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features.flow_features(_packets(spark, data_dir))
    return enrich.attack_labels(feats, read_table(spark, data_dir, "attack_windows"))


def _trained(spark: SparkSession, data_dir: str):
    predictions, model = detection.attack_classifier(_labelled_features(spark, data_dir),
                                                     TRAIN_BEFORE)
    return predictions, model


def attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions, _ = _trained(spark, data_dir)
    return predictions.select(*FLOW_COLUMNS[:7], "label", "predicted_type", "confidence")


def attack_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the detector recognises each attack type on flows it was not trained on."""
    return detection.recognition(detection.cross_predictions(_labelled_features(spark, data_dir)))


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions, model = _trained(spark, data_dir)
    predictions = predictions.persist()
    baseline = detection.benign_medians(predictions)
    return detection.feature_attribution(model, predictions, baseline)


def incident_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the flows of incidents to a history table; return them with their incident's totals."""
    predictions, _ = _trained(spark, data_dir)
    history = os.path.join(new_run_folder(spark, "incidents"), "history")
    detection.append_incidents(spark, detection.incident_flows(predictions), history)
    flows = read_by_sensor(spark, history)
    totals = detection.incidents(flows).withColumn("date", F.to_date("bucket_start"))
    return totals.join(flows.select("incident_id", *detection.EVIDENCE), "incident_id")


def live_attack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flows with the trained detector as the frame stream closes them."""
    _, model = _trained(spark, data_dir)
    root = new_run_folder(spark, "alerts")
    alerts_path = os.path.join(root, "alerts")

    def score(flows: DataFrame, step: int) -> None:
        feats = detection.with_model_inputs(features.features_of_flows(flows))
        scored = detection.predict(model, feats)
        hits = scored.filter((F.col("predicted_type") != "benign")
                             & (F.col("confidence") >= ALERT_CONFIDENCE))
        (hits.select(*FLOW_COLUMNS[:9], "packet_count", "byte_count", "predicted_type",
                     "confidence")
             .withColumn("step", F.lit(step).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("step").parquet(alerts_path))

    job = streaming_flows.FlowStream(os.path.join(root, "checkpoint"), os.path.join(root, "flows"),
                                     on_emit={"detector": score})
    job.start(_frame_stream(spark, data_dir)).awaitTermination()
    job.flush(spark)
    if not streaming_state.exists(spark, alerts_path):
        return spark.createDataFrame([], "sensor_id string, src_ip string, dst_ip string, "
                                         "src_port int, dst_port int, protocol string, "
                                         "start_time timestamp, end_time timestamp, "
                                         "duration double, packet_count bigint, "
                                         "byte_count bigint, predicted_type string, "
                                         "confidence double, step bigint")
    return spark.read.parquet(alerts_path)

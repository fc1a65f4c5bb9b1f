"""Decode captured frames into validated packet records.

The decode is a chain of column projections over the ``frame`` bytes, so it
runs inside whole-stage code generation, needs no shuffle, and works the
same on batch and streaming DataFrames.

Decode rules:

* Link types: 1 Ethernet (up to two 802.1Q/802.1ad tags), 101 raw IP,
  113 Linux cooked capture, 0 BSD loopback (address family in either byte
  order). Any other link type, and any non-IP payload, is kept as a packet of
  protocol ``Other`` carrying only its sensor, seq, time and length.
* Only the outermost IPv4 or IPv6 header is decoded. The IPv4 header length
  is honoured; all IPv6 extension headers are walked to find the transport
  protocol number.
* Ports, flags and window come only from a complete TCP (20 byte) or UDP
  (8 byte) header of a first or unfragmented packet.
* Null frames, empty frames and IP headers cut short are rejected with a
  reason; bad bytes never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetflow.schemas import PACKET_COLUMNS

# TCP flag letters from the lowest bit to the highest.
TCP_FLAG_LETTERS = "FSRPAUEC"

ETHERTYPE_IPV4 = 0x0800
ETHERTYPE_IPV6 = 0x86DD
VLAN_TAG_TYPES = (0x8100, 0x88A8, 0x9100)
# BSD loopback address families for IPv6 (NetBSD/OpenBSD, FreeBSD, Darwin).
LOOPBACK_IPV6_FAMILIES = (24, 28, 30)

# IPv6 extension headers that share the (next header, length) layout.
_IPV6_GENERIC_EXTENSIONS = (0, 43, 60, 135, 139, 140)
_IPV6_FRAGMENT = 44
_IPV6_AUTH = 51
_IPV6_EXTENSIONS = (*_IPV6_GENERIC_EXTENSIONS, _IPV6_FRAGMENT, _IPV6_AUTH)

REJECT_NULL = "null frame"
REJECT_EMPTY = "empty frame"
REJECT_IPV4_CUT = "IPv4 header cut short"
REJECT_IPV6_CUT = "IPv6 header cut short"


# The decode is written as SQL expression text: the whole chain of stages is
# sent to the JVM as one statement, parsed and analysed once, instead of being
# assembled from thousands of separate column-building calls.

def _u(off: str, width: int) -> str:
    """Unsigned big-endian integer of ``width`` bytes at byte offset ``off``, or null."""
    return (f"CASE WHEN octet_length(frame) >= ({off}) + {width} THEN "
            f"CAST(conv(hex(substr(frame, ({off}) + 1, {width})), 16, 10) AS BIGINT) END")


def _in(values) -> str:
    return ", ".join(str(v) for v in values)


def tcp_flag_sql(flags: str) -> str:
    """Flag letters, lowest bit first; null when no flag is set."""
    parts = [f"CASE WHEN ({flags}) & {1 << i} != 0 THEN '{letter}' END"
             for i, letter in enumerate(TCP_FLAG_LETTERS)]
    return f"nullif(concat_ws('', {', '.join(parts)}), '')"


def protocol_label_sql(number: str) -> str:
    """Label for an IP protocol number: TCP, UDP, ICMP (1 and 58) or Other."""
    return (f"CASE WHEN {number} = 6 THEN 'TCP' WHEN {number} = 17 THEN 'UDP' "
            f"WHEN {number} IN (1, 58) THEN 'ICMP' ELSE 'Other' END")


def _ipv4_text(off: str) -> str:
    return "concat_ws('.', " + ", ".join(
        f"CAST({_u(f'{off} + {i}', 1)} AS STRING)" for i in range(4)) + ")"


def _ipv6_groups(off: str) -> str:
    return "array(" + ", ".join(
        f"lower(conv(hex(substr(frame, {off} + {1 + 2 * i}, 2)), 16, 16))"
        for i in range(8)) + ")"


def _ipv6_text(groups: str) -> str:
    """RFC 5952 text from an array of eight short lower-case hex groups."""
    mapped = " AND ".join(f"{groups}[{i}] = '0'" for i in range(5)) + f" AND {groups}[5] = 'ffff'"
    dotted = ("concat_ws('.', " + ", ".join([
        f"CAST(shiftright(CAST(conv({groups}[6], 16, 10) AS INT), 8) AS STRING)",
        f"CAST(CAST(conv({groups}[6], 16, 10) AS INT) & 255 AS STRING)",
        f"CAST(shiftright(CAST(conv({groups}[7], 16, 10) AS INT), 8) AS STRING)",
        f"CAST(CAST(conv({groups}[7], 16, 10) AS INT) & 255 AS STRING)"]) + ")")
    wrapped = f"concat(':', array_join({groups}, ':'), ':')"
    cases = []
    for n in range(8, 1, -1):
        pattern = ":" + "0:" * n
        pos = f"instr({wrapped}, '{pattern}')"
        cases.append(f"WHEN {pos} > 0 THEN overlay({wrapped} PLACING '::' FROM {pos} "
                     f"FOR {len(pattern)})")
    compressed = f"CASE {' '.join(cases)} ELSE {wrapped} END"
    trimmed = (f"regexp_replace(regexp_replace({compressed}, '^:(?!:)', ''), "
               f"'(?<!:):$', '')")
    return f"CASE WHEN {mapped} THEN concat('::ffff:', {dotted}) ELSE {trimmed} END"


def _ipv6_extension_walk() -> str:
    """Follow extension headers from ``_th``: the last protocol number and where it starts.

    ``at`` becomes null when a header is cut short, which ends the walk.
    """
    size = (f"CASE WHEN s.proto IN ({_in(_IPV6_GENERIC_EXTENSIONS)}) THEN ({_u('s.at + 1', 1)} + 1) * 8 "
            f"WHEN s.proto = {_IPV6_AUTH} THEN ({_u('s.at + 1', 1)} + 2) * 4 "
            f"WHEN s.proto = {_IPV6_FRAGMENT} THEN 8 END")
    whole = f"coalesce(s.at + {size} <= _len, false)"
    later = f"s.proto = {_IPV6_FRAGMENT} AND shiftright({_u('s.at + 2', 2)}, 3) != 0"
    return (
        "aggregate(sequence(0L, (_len - _th) DIV 8), "
        "named_struct('proto', _proto, 'at', _th, 'later_frag', false), (s, i) -> "
        f"CASE WHEN s.at IS NULL OR s.proto NOT IN ({_in(_IPV6_EXTENSIONS)}) THEN s "
        f"WHEN {whole} THEN named_struct('proto', {_u('s.at', 1)}, 'at', s.at + {size}, "
        f"'later_frag', s.later_frag OR coalesce({later}, false)) "
        "ELSE named_struct('proto', s.proto, 'at', CAST(NULL AS BIGINT), 'later_frag', s.later_frag) END)")


def _decode_stages() -> list[dict[str, str]]:
    """The decode as successive projections: each dict adds (or replaces) columns."""
    stages: list[dict[str, str]] = []
    vlan = _in(VLAN_TAG_TYPES)
    stages.append({
        "_len": "CAST(octet_length(frame) AS BIGINT)",
        "_eth0": _u("12", 2), "_eth1": _u("16", 2), "_eth2": _u("20", 2),
        "_sll": _u("14", 2), "_fam": _u("0", 4), "_b0": _u("0", 1),
    })
    stages.append({
        "_vlan1": f"_eth0 IN ({vlan})",
        "_vlan2": f"_eth0 IN ({vlan}) AND _eth1 IN ({vlan})",
        "_fam_le": ("(_fam & 255) * 16777216 + (shiftright(_fam, 8) & 255) * 65536 "
                    "+ (shiftright(_fam, 16) & 255) * 256 + shiftright(_fam, 24)"),
    })

    def from_type(t: str) -> str:
        return f"CASE WHEN {t} = {ETHERTYPE_IPV4} THEN 4 WHEN {t} = {ETHERTYPE_IPV6} THEN 6 ELSE 0 END"

    eth_type = "CASE WHEN _vlan2 THEN _eth2 WHEN _vlan1 THEN _eth1 ELSE _eth0 END"
    fam6 = _in(LOOPBACK_IPV6_FAMILIES)
    stages.append({
        "_said": (f"CASE WHEN link_type = 1 THEN {from_type(eth_type)} "
                  f"WHEN link_type = 113 THEN {from_type('_sll')} "
                  f"WHEN link_type = 0 THEN CASE WHEN _fam = 2 OR _fam_le = 2 THEN 4 "
                  f"WHEN _fam IN ({fam6}) OR _fam_le IN ({fam6}) THEN 6 ELSE 0 END "
                  f"WHEN link_type = 101 THEN CASE WHEN shiftright(_b0, 4) IN (4, 6) "
                  f"THEN shiftright(_b0, 4) ELSE 0 END ELSE 0 END"),
        "_net": ("CASE WHEN link_type = 1 THEN CASE WHEN _vlan2 THEN 22 WHEN _vlan1 THEN 18 "
                 "ELSE 14 END WHEN link_type = 113 THEN 16 WHEN link_type = 0 THEN 4 ELSE 0 END"),
    })
    stages.append({"_vb": _u("_net", 1)})
    # The link layer says IP; the IP version field must agree, else it is not IP.
    stages.append({"_ipv": ("CASE WHEN _said = 4 AND shiftright(_vb, 4) = 4 THEN 4 "
                            "WHEN _said = 6 AND shiftright(_vb, 4) = 6 THEN 6 "
                            "WHEN _said > 0 AND _vb IS NULL THEN -_said ELSE 0 END")})
    stages.append({"reject_reason": (
        f"CASE WHEN frame IS NULL THEN '{REJECT_NULL}' WHEN _len = 0 THEN '{REJECT_EMPTY}' "
        f"WHEN (_ipv = 4 AND _len < _net + 20) OR _ipv = -4 THEN '{REJECT_IPV4_CUT}' "
        f"WHEN (_ipv = 6 AND _len < _net + 40) OR _ipv = -6 THEN '{REJECT_IPV6_CUT}' END")})
    stages.append({"_v": ("CASE WHEN reject_reason IS NULL AND _ipv = 4 THEN 4 "
                          "WHEN reject_reason IS NULL AND _ipv = 6 THEN 6 ELSE 0 END"),
                   "_ihl": "(_vb & 15) * 4"})
    stages.append({
        "_src4": f"CASE WHEN _v = 4 THEN {_ipv4_text('_net + 12')} END",
        "_dst4": f"CASE WHEN _v = 4 THEN {_ipv4_text('_net + 16')} END",
        "_src6": f"CASE WHEN _v = 6 THEN {_ipv6_groups('_net + 8')} END",
        "_dst6": f"CASE WHEN _v = 6 THEN {_ipv6_groups('_net + 24')} END",
        "ttl": (f"CAST(CASE WHEN _v = 4 THEN {_u('_net + 8', 1)} "
                f"WHEN _v = 6 THEN {_u('_net + 7', 1)} END AS INT)"),
        "_proto": (f"CASE WHEN _v = 4 THEN {_u('_net + 9', 1)} "
                   f"WHEN _v = 6 THEN {_u('_net + 6', 1)} END"),
        # Transport offset; null when the IPv4 options are cut short or invalid.
        "_th": ("CASE WHEN _v = 4 AND _ihl >= 20 AND _net + _ihl <= _len THEN _net + _ihl "
                "WHEN _v = 6 THEN _net + 40 END"),
        "_later_frag": f"CASE WHEN _v = 4 THEN ({_u('_net + 6', 2)} & 8191) != 0 ELSE false END",
    })
    stages.append({
        "src_ip": f"coalesce(_src4, {_ipv6_text('_src6')})",
        "dst_ip": f"coalesce(_dst4, {_ipv6_text('_dst6')})",
    })
    # The walk runs only for packets that have extension headers, each at least 8 bytes long.
    stages.append({"_walk": (f"CASE WHEN _v = 6 AND _proto IN ({_in(_IPV6_EXTENSIONS)}) "
                             f"THEN {_ipv6_extension_walk()} END")})
    stages.append({
        "_proto": "coalesce(_walk.proto, _proto)",
        "_th": "CASE WHEN _walk IS NULL THEN _th ELSE _walk.at END",
        "_later_frag": "_later_frag OR coalesce(_walk.later_frag, false)",
    })
    stages.append({
        "_tcp": "coalesce(NOT _later_frag AND _proto = 6 AND _th + 20 <= _len, false)",
        "_udp": "coalesce(NOT _later_frag AND _proto = 17 AND _th + 8 <= _len, false)",
    })
    stages.append({"_flags": f"CASE WHEN _tcp THEN {_u('_th + 13', 1)} END"})
    stages.append({
        "protocol": f"CASE WHEN _v > 0 THEN {protocol_label_sql('_proto')} ELSE 'Other' END",
        "src_port": f"CAST(CASE WHEN _tcp OR _udp THEN {_u('_th', 2)} END AS INT)",
        "dst_port": f"CAST(CASE WHEN _tcp OR _udp THEN {_u('_th + 2', 2)} END AS INT)",
        "tcp_flags": f"CASE WHEN _tcp THEN {tcp_flag_sql('_flags')} END",
        "tcp_window": f"CAST(CASE WHEN _tcp THEN {_u('_th + 14', 2)} END AS INT)",
        "length": "_len",
    })
    return stages


# The bytes behind the TCP header, whose length the header gives; null in other packets.
_TCP_HEADER = f"shiftright({_u('_th + 12', 1)}, 4) * 4"
TCP_PAYLOAD = (f"CASE WHEN _tcp AND {_TCP_HEADER} >= 20 AND _th + {_TCP_HEADER} <= _len "
               f"THEN substr(frame, CAST(_th + {_TCP_HEADER} + 1 AS INT)) END")


def _decode_statement(**extra: str) -> str:
    """One SQL statement: nested projections, one per stage, over the frames parameter.

    ``extra`` are further columns of the result, as expressions over those of the stages.

    Each intermediate value is its own column, so the optimizer evaluates it
    once instead of copying its expression into every user; all stages still
    fuse into one generated-code stage.
    """
    names = ["sensor_id", "seq", "timestamp", "link_type", "frame"]
    query = "SELECT sensor_id, seq, timestamp, link_type, frame FROM {frames}"
    for i, stage in enumerate(_decode_stages(), start=1):
        kept = [n for n in names if n not in stage]
        cols = kept + [f"{expr} AS {name}" for name, expr in stage.items()]
        query = f"SELECT {', '.join(cols)} FROM ({query}) s{i}"
        names = kept + list(stage)
    # Predicate pushdown never crosses a projection that holds a nondeterministic
    # expression, so reject_reason is routed through one (a partition id is never
    # negative, so the value is unchanged). A filter on a decoded column pushed
    # below these projections would otherwise carry a copy of the whole decode.
    out = list(PACKET_COLUMNS) + [f"{expr} AS {name}" for name, expr in extra.items()] + [
        "CASE WHEN spark_partition_id() < 0 THEN '' ELSE reject_reason END AS reject_reason"]
    return f"SELECT {', '.join(out)} FROM ({query}) decoded"


_DECODE_SQL = _decode_statement()
_PAYLOAD_SQL = _decode_statement(payload=TCP_PAYLOAD)


def decode_frames(frames: DataFrame) -> DataFrame:
    """All frames with their decoded columns and a ``reject_reason`` (null when kept).

    Filters on the raw frame columns (time, sensor) should be applied to the
    frames before decoding so that they reach the scan.
    """
    return frames.sparkSession.sql(_DECODE_SQL, frames=frames.select(
        "sensor_id", "seq", "timestamp", "link_type", "frame"))


def decode_tcp_payloads(frames: DataFrame) -> DataFrame:
    """Packets of first or unfragmented TCP segments, with the ``payload`` bytes they carry."""
    decoded = frames.sparkSession.sql(_PAYLOAD_SQL, frames=frames.select(
        "sensor_id", "seq", "timestamp", "link_type", "frame"))
    return decoded.filter(F.col("reject_reason").isNull() & F.col("payload").isNotNull()).select(
        *PACKET_COLUMNS, "payload")


def decode_packets(frames: DataFrame) -> DataFrame:
    """Frames to packet records; rejected frames are left out.

    Repeated deliveries are not removed here (see ``distinct_frames``), so the
    projection stays narrow and can be fused with whatever follows.
    """
    return decode_frames(frames).filter(F.col("reject_reason").isNull()).select(*PACKET_COLUMNS)


def reject_malformed(frames: DataFrame) -> DataFrame:
    """Frames that decoding drops, with the reason."""
    return (decode_frames(frames)
            .filter(F.col("reject_reason").isNotNull())
            .select("sensor_id", "seq", "reject_reason"))


def split_decoded(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode once and return (packets, rejected)."""
    decoded = decode_frames(frames)
    kept = decoded.filter(F.col("reject_reason").isNull()).select(*PACKET_COLUMNS)
    rejected = decoded.filter(F.col("reject_reason").isNotNull()).select(
        "sensor_id", "seq", "reject_reason", "timestamp")
    return kept, rejected


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per (sensor_id, seq); repeated deliveries are identical copies."""
    return frames.dropDuplicates(["sensor_id", "seq"])


def distinct_packets(packets: DataFrame) -> DataFrame:
    """One packet per (sensor_id, seq).

    Deduplicating the narrow decoded rows instead of the raw frames keeps the
    frame bytes out of the shuffle.
    """
    return packets.dropDuplicates(["sensor_id", "seq"])

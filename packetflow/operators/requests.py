"""Web requests in captured traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetflow.operators.decode import decode_tcp_payloads

# A method, a target of visible ASCII characters and the protocol version.
REQUEST_LINE = r"\A([A-Z]+) ([\x21-\x7E]+) HTTP/1\.[01]\r\n"
LINE_END = "\r\n"


def http_request_log(frames: DataFrame) -> DataFrame:
    """One row per packet that begins with a complete request line, on any port.

    ``host`` is the first Host header if its line is complete in the same packet. Method and
    target are as sent. Requests are not joined across packets; repeated deliveries of a
    frame count once, a request that was sent again gives another row.
    """
    # Every byte is one character of this encoding, so no payload fails to decode.
    texts = decode_tcp_payloads(frames).withColumn("text", F.decode("payload", "ISO-8859-1"))
    requests = texts.where(F.col("text").rlike(REQUEST_LINE)).select(
        "sensor_id", "seq", "timestamp", "src_ip", "dst_ip", "src_port", "dst_port", "text",
        F.regexp_extract("text", REQUEST_LINE, 1).alias("method"),
        F.regexp_extract("text", REQUEST_LINE, 2).alias("target")).dropDuplicates(["sensor_id", "seq"])
    head = F.substring_index("text", LINE_END * 2, 1)
    lines = F.split(head, LINE_END)
    # Without the blank line that ends the headers, what follows the last line end is incomplete.
    whole = F.when(F.length(head) < F.length("text"), lines).otherwise(F.slice(lines, 1, F.size(lines) - 1))
    hosts = F.filter(whole, lambda line: F.lower(F.substring(line, 1, 5)) == "host:")
    host = F.regexp_replace(F.substr(F.get(hosts, F.lit(0)), F.lit(6)), r"^[ \t]+|[ \t]+$", "")
    return requests.withColumn("host", host).drop("text")

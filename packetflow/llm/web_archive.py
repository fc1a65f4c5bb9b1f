"""Metadata and plain-text records derived from archived web responses.

For each WARC response record the builder makes two records that refer to it by its
identifier: a ``metadata`` record with the response's status, HTTP headers, title, links
and language, and a ``conversion`` record with the page as plain text. Both keep the target
address, the capture date and the payload digest of their source and carry digests of their
own; the two name each other as concurrent.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|$)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
_TAGS = re.compile(r"</?[a-z][^>]*>|<![a-z][^>]*>", re.I)
_LINKS = re.compile(r"<a\b[^>]*?\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LANG = re.compile(r"<html\b[^>]*?\slang\s*=\s*[\"']?([\w-]+)", re.I)
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
_GAPS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")


def page_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block."""
    text = _TAGS.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page)))
    return _LINES.sub("\n", _GAPS.sub(" ", html.unescape(text))).strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _fields(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and the named fields of a header; folded lines join the field before."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def _split(data: bytes) -> tuple[bytes, bytes]:
    """A header and what follows the empty line after it."""
    end = re.search(rb"\r?\n\r?\n", data)
    return (data[:end.start()], data[end.end():]) if end else (data, b"")


def _decoded(body: bytes, kind: str) -> str:
    found = _CHARSET.search(kind.encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(found[1].decode() if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, ids: tuple[str, str], source: dict[str, str], content: str, block: bytes) -> dict:
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source.get("warc-record-id")} {kind}')}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source.get("warc-record-id"), "WARC-Concurrent-To": None,
        "WARC-Target-URI": source.get("warc-target-uri"), "WARC-Date": source.get("warc-date"), "WARC-Block-Digest": digest(block),
        "WARC-Refers-To-Payload-Digest": source.get("warc-payload-digest"), "Content-Type": content, "Content-Length": str(len(block)),
    }
    other = next(k for k in ids if k != kind)
    fields["WARC-Concurrent-To"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source.get("warc-record-id")} {other}')}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return {
        "record_type": kind, "record_id": own, "refers_to": fields["WARC-Refers-To"], "concurrent_to": fields["WARC-Concurrent-To"],
        "target_uri": fields["WARC-Target-URI"], "warc_date": fields["WARC-Date"], "source_digest": fields["WARC-Refers-To-Payload-Digest"],
        "block_digest": fields["WARC-Block-Digest"], "content_length": len(block), "record": head.encode() + b"\r\n" + block + b"\r\n\r\n"}


def derive(record: bytes) -> list[dict]:
    """The two records made from a response record; none from a record of another type."""
    head, rest = _split(record)
    version, fields = _fields(head)
    source = {name.lower(): value for name, value in fields}
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    length = source.get("content-length", "")
    http, body = _split(rest[:int(length)] if length.isdigit() else rest)
    status, headers = _fields(http)
    source.setdefault("warc-payload-digest", digest(body))
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    page = _decoded(body, kind)
    markup = "html" in kind.lower() or not kind
    title = _TITLE.search(page) if markup else None
    language = _LANG.search(page) if markup else None
    about = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in headers)]
    about += [("title", page_text(title[1]).replace("\n", " "))] if title else []
    about += [("language", language[1])] if language else []
    about += [("outlink", html.unescape("".join(link)).strip()) for link in _LINKS.findall(page)] if markup else []
    block = "".join(f"{k}: {_GAPS.sub(' ', v).replace(chr(10), ' ')}\r\n" for k, v in about).encode()
    text = page_text(page) if markup else page if kind.lower().startswith("text/") else ""
    pair = ("metadata", "conversion")
    return [_record("metadata", pair, source, "application/warc-fields", block), _record("conversion", pair, source, "text/plain; charset=utf-8", text.encode())]


DERIVED_SCHEMA = ("record_type string, record_id string, refers_to string, concurrent_to string, target_uri string, warc_date string, "
                  "source_digest string, block_digest string, content_length long, record binary")
_ARROW_DERIVED = pa.schema([*((name, pa.string()) for name in (
    "record_type", "record_id", "refers_to", "concurrent_to", "target_uri", "warc_date", "source_digest", "block_digest")),
    ("content_length", pa.int64()), ("record", pa.binary())])


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of the response records in column ``record`` (binary).

    Null and empty records, records of other types and records without an identifier give
    no rows; a repeated record gives its rows again, with the same identifiers. Texts other
    than HTML are kept as they are, and the text of any other content is empty.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows = [row for r in batch.column("record").slice(first, 200) for row in derive(r.as_py() or b"")]
                yield pa.RecordBatch.from_pylist(rows, _ARROW_DERIVED)

    return responses.select("record").mapInArrow(build, DERIVED_SCHEMA)

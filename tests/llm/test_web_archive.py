import hashlib

from packetflow.llm.web_archive import derive, derive_records, digest, page_text

PAGE = """<!DOCTYPE html><html lang="fr"><head><title>A &amp; B</title><style>p{}</style><script>var t="<p>no</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>Head</h1><p>One <b>bo</b>ld&nbsp;word<br>3 < 4</p><a href="/x?a=1&amp;b=2">link</a><script>open"""


def response(body, kind="text/html; charset=utf-8", warc="response", extra=b""):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-Long: a\r\n b\r\n\r\n".encode() + body
    return (f"WARC/1.1\r\nWARC-Type: {warc}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://example.com/\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
            f"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n").encode() + http + extra


def test_linked_records():
    meta, text = derive(response(PAGE.encode(), extra=b"\r\n\r\n"))
    assert (meta["record_type"], text["record_type"]) == ("metadata", "conversion")
    assert meta["refers_to"] == text["refers_to"] == "<urn:uuid:1>"
    assert meta["concurrent_to"] == text["record_id"] and text["concurrent_to"] == meta["record_id"]
    assert text["source_digest"] == "sha1:ABC" and text["target_uri"] == "http://example.com/"
    head, block = text["record"].split(b"\r\n\r\n", 1)
    assert block[:-4].decode() == "A & B\nHead\nOne bold word\n3 < 4\nlink"
    assert text["block_digest"] == digest(block[:-4]) and f"Content-Length: {len(block) - 4}".encode() in head
    about = meta["record"].decode()
    for line in ("http-status: HTTP/1.1 200 OK", "http-header-x-long: a b", "title: A & B", "language: fr", "outlink: /x?a=1&b=2"):
        assert f"{line}\r\n" in about


def test_odd_responses(spark):
    latin = response("é".encode("latin-1"), "text/plain; charset=latin-1")
    assert derive(latin)[1]["record"].endswith("\r\n\r\né\r\n\r\n".encode())
    assert derive(response(b"\x00\xff", "image/png"))[1]["content_length"] == 0
    rows = [(None, 1), (b"", 1), (b"noise", 1), (response(b"x", warc="request"), 1), (latin, 1), (latin, 1), (response(b"<p>" + b"long text " * 100_000), 1)]
    frame = spark.createDataFrame(rows, "record binary, record_id int")
    found = derive_records(frame).collect()
    assert len(found) == 6 and len({r.record_id for r in found}) == 2
    assert derive_records(frame.limit(0)).count() == 0


def test_text_of_pages():
    assert page_text("") == "" and page_text("a<br/>b\n\n c") == "a\nb\nc"
    assert digest(b"x").startswith("sha1:") and len(digest(b"x")) == 5 + len(hashlib.sha1(b"").digest()) * 8 // 5

"""Derived records link to their source and can be read again."""

from __future__ import annotations

import gzip

from cellspark.llm.warc import build_record, derived_records, digest, split_headers, value_of

SOURCE = [
    ("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a.example/x"),
    ("WARC-Date", "2020-02-03T04:05:06Z"), ("WARC-Payload-Digest", "sha1:KEPT"),
]


def _http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def test_derivatives(spark):
    page = "<html><body><p>Café &amp; more<p>two</body></html>"
    chunked = b"5\r\nhello\r\n6\r\n world\r\n0\r\n\r\n"
    records = [
        build_record(SOURCE, _http(page.encode("latin-1"), "Content-Type: text/html; charset=latin-1", "X-A: b")),
        build_record([*SOURCE[:1], ("WARC-Record-ID", "<urn:uuid:2>")], _http(gzip.compress(page.encode()), "Content-Encoding: gzip", "Content-Type: text/html")),
        build_record([*SOURCE[:1], ("WARC-Record-ID", "<urn:uuid:3>")], _http(chunked, "Transfer-Encoding: chunked", "Content-Type: text/plain")),
        build_record([*SOURCE[:1], ("WARC-Record-ID", "<urn:uuid:4>")], _http(b"\x89PNG", "Content-Type: image/png")),
        build_record([*SOURCE[:1], ("WARC-Record-ID", "<urn:uuid:5>")], b"no http"),
        build_record([("WARC-Type", "request")], b"GET / HTTP/1.1\r\n\r\n"),
        b"junk",
        None,
    ]
    rows = derived_records(spark.createDataFrame([(r,) for r in records], "record binary")).collect()
    text = {r.refers_to: r for r in rows if r.warc_type == "conversion"}
    meta = {r.refers_to: r for r in rows if r.warc_type == "metadata"}
    assert {k: r.content for k, r in text.items()} == {"<urn:uuid:1>": "Café & more\ntwo", "<urn:uuid:2>": "Café & more\ntwo", "<urn:uuid:3>": "hello world"}
    assert set(meta) == {f"<urn:uuid:{i}>" for i in range(1, 6)} and meta["<urn:uuid:5>"].error
    assert "http-header-X-A: b\r\n" in meta["<urn:uuid:1>"].content and "source-payload-digest: sha1:KEPT\r\n" in meta["<urn:uuid:1>"].content
    assert [r.error for r in rows if r.warc_type is None] == ["no blank line after the headers"]
    for r in [*text.values(), *meta.values()]:
        _, headers, rest = split_headers(bytes(r.record))
        block = rest[: int(value_of(headers, "Content-Length"))]
        assert block.decode() == r.content and value_of(headers, "WARC-Block-Digest") == digest(block) == r.block_digest
        assert value_of(headers, "WARC-Refers-To") == r.refers_to
    assert value_of(split_headers(bytes(text["<urn:uuid:1>"].record))[1], "WARC-Refers-To-Date") == "2020-02-03T04:05:06Z"
    assert derived_records(spark.createDataFrame([], "record binary")).count() == 0

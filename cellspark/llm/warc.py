"""Derived web-archive records: linked metadata and plain-text conversions of archived responses.

Every response record gives a metadata record, which repeats the source's HTTP status, headers and
digests, and, if its payload is text or HTML, a conversion record with the payload as plain text.
Both name the response they derive from in WARC-Refers-To, with its address and date.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cellspark.llm.html import parse

SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "source_payload_digest string, source_block_digest string, block_digest string, http_status int, error string, content string, record binary"
)
FIELDS = [f.split()[0] for f in SCHEMA.split(", ")]
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
HTML_CHARSET = re.compile(rb"<meta[^>]{0,200}?charset\s*=\s*[\"']?([\w.:-]+)", re.I)

Headers = list[tuple[str, str]]


def split_headers(data: bytes) -> tuple[str, Headers, bytes]:
    """First line, header fields in order and what follows the blank line. Folded lines are joined."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    if not blank:
        raise ValueError("no blank line after the headers")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = [line.partition(":") for line in lines[1:] if ":" in line]
    return lines[0], [(k.strip(), v.strip()) for k, _, v in fields], rest


def value_of(headers: Headers, name: str) -> str | None:
    """The first value of a header, whatever its case."""
    return next((v for k, v in headers if k.lower() == name.lower()), None)


def digest(data: bytes) -> str:
    """The customary labelled digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def payload(headers: Headers, body: bytes) -> bytes:
    """A message body without its transfer and content encodings."""
    if (value_of(headers, "Transfer-Encoding") or "").lower() == "chunked":
        out, at = [], 0
        while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].split(b";")[0], 16)):
            out.append(body[end + 2 : end + 2 + size])
            at = end + size + 4
        body = b"".join(out)
    coding = (value_of(headers, "Content-Encoding") or "identity").lower()
    if coding in ("gzip", "x-gzip"):
        return gzip.decompress(body)
    if coding == "deflate":
        return zlib.decompress(body)
    if coding != "identity":
        raise ValueError(f"unknown content encoding {coding}")
    return body


def plain_text(headers: Headers, body: bytes) -> str | None:
    """A payload as text, a block to a line; None if it is neither text nor HTML."""
    kind = (value_of(headers, "Content-Type") or "text/html").lower()
    if not re.match(r"text/|application/xhtml", kind):
        return None
    found = CHARSET.search(kind) or HTML_CHARSET.search(body[:2048])
    name = found[1] if found else "utf-8"
    try:
        text = body.decode(name if isinstance(name, str) else name.decode("ascii", "replace"), "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return "\n".join(t for _, t, _ in parse(text).blocks) if "html" in kind else text


def build_record(headers: Headers, block: bytes) -> bytes:
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in headers), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derive(record: bytes) -> Iterator[dict]:
    """The records that derive from one response record; nothing for records of other types."""
    version, source, rest = split_headers(record)
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    if (value_of(source, "WARC-Type") or "").lower() != "response":
        return
    size = int(value_of(source, "Content-Length") or len(rest))
    block, error, status, http, text, raw = rest[:size], None, None, [], None, b""
    name = value_of(source, "WARC-Record-ID") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, hashlib.sha1(record).hexdigest())}>"
    try:
        first, http, raw = split_headers(block)
        status = int(first.split()[1])
        text = plain_text(http, payload(http, raw))
        if len(block) < size:
            error = "block is cut off"
    except (ValueError, IndexError, OSError, EOFError, zlib.error) as e:
        error = str(e) or type(e).__name__
    payload_digest = value_of(source, "WARC-Payload-Digest") or digest(raw)
    block_digest = value_of(source, "WARC-Block-Digest") or digest(block)
    fields = [("http-status", str(status or "")), ("source-payload-digest", payload_digest), ("source-block-digest", block_digest)]
    fields += [(f"http-header-{k}", v) for k, v in http] + ([("error", error)] if error else [])
    made = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    if text is not None:
        made.append(("conversion", "text/plain; charset=utf-8", text))
    for kind, content_type, content in made:
        data = content.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + name)}>"
        links = [("WARC-Target-URI", value_of(source, "WARC-Target-URI")), ("WARC-Date", value_of(source, "WARC-Date")), ("WARC-Refers-To", name)]
        links += [("WARC-Refers-To-Target-URI", links[0][1]), ("WARC-Refers-To-Date", links[1][1])]
        headers = [("WARC-Type", kind), ("WARC-Record-ID", own), *((k, v) for k, v in links if v), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type)]
        yield {
            "record_id": own, "warc_type": kind, "refers_to": name, "target_uri": links[0][1], "warc_date": links[1][1], "content_type": content_type,
            "source_payload_digest": payload_digest, "source_block_digest": block_digest, "block_digest": digest(data), "http_status": status, "error": error,
            "content": data.decode(), "record": build_record(headers, data),
        }


def derived_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses in `records` (record, the bytes of one WARC record each).

    Identifiers follow from the source's, so a second run names its records alike. A response whose
    HTTP message cannot be read gives a metadata record that tells the error. A null record gives
    nothing, a record that is no WARC record at all a row with only an error. Repeated records give
    repeated rows. Dates and digests of the source are kept as they are; digests it lacks are computed.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for record in batch.column("record").slice(at, 500).to_pylist():
                    try:
                        rows += derive(record) if record is not None else []
                    except ValueError as e:
                        rows.append(dict.fromkeys(FIELDS) | {"error": str(e)})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    kinds = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, SCHEMA.split(", "))])
    return records.select("record").mapInArrow(convert, SCHEMA)

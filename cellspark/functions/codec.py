"""Bytes <-> text and fixed-width integers, all as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utf8(value="value") -> Column:
    """True when the bytes are well-formed UTF-8 (the empty value is)."""
    return F.is_valid_utf8(_c(value).cast("string"))


def utf8_text(value="value") -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(_c(value).cast("string"))


def utf8_or_null(value="value") -> Column:
    """Decode bytes as UTF-8, null when they are not valid UTF-8."""
    v = _c(value)
    return F.when(is_utf8(v), v.cast("string"))


def utf8_bytes(text) -> Column:
    """Encode text as UTF-8 bytes."""
    return F.encode(_c(text), "UTF-8")


def be_int64(value="value") -> Column:
    """An 8-byte big-endian signed integer as bigint; null when the value is not exactly 8 bytes."""
    v = _c(value)
    return F.when(F.octet_length(v) == 8, F.conv(F.hex(v), 16, -10).cast("bigint"))


def int64_be(number) -> Column:
    """A bigint as its 8-byte big-endian two's complement bytes."""
    n = _c(number).cast("bigint")
    return F.unhex(F.lpad(F.hex(n), 16, "0"))


def one_json_object(text) -> Column:
    """The text if it is one JSON object and nothing else, by the standard's own rules; else null."""
    t = _c(text)
    # as the only element of a list, an object cannot be followed by other text
    alone = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & t.rlike(r"\}\s*\z")
    return F.when(alone & F.from_json(t, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull(), t)

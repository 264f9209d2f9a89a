"""Removal of byte strings that an earlier document also holds, by suffix sorting.

A byte goes if a string of `length` bytes that covers it also starts in a document with a smaller
id. Strings never cross documents and are judged on the input.

1. Every string has a minimum among the hashes of its 16-byte grams. Neighbouring strings with the
   same minimum form a run; equal strings have equal minima, so equal strings lie in runs of one key.
   Runs whose key occurs once in the corpus hold nothing repeated and stay out of the rest.
2. The text of the other runs is sorted by bucket-pointer refinement: positions are put in buckets by
   their first 8 bytes, a bucket is refined by the bucket pointers of a later offset, and the
   refined pointers serve the next round, which so looks twice as far. After `length` bytes,
   positions of one bucket start equal strings, and the bucket's smallest document keeps its copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellspark.llm.rounds import LAST, blob, by_part, in_buckets, joined, messages, mix, part_of, parts_of, ragged, slices, two_rounds, unpack

GRAM = 16
#: Text that is sorted at once; sorting takes some 40 times as much memory.
SORT_BYTES = 1 << 20
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0xD6E8FEB86659FD93)

ASKED = {"once": np.uint32, "more": np.uint32}
SHARED = {"keys": np.uint32}
RUNS = {"key": np.uint32, "hash": np.uint64, "first": np.int64, "last": np.int64, "size": np.int32, "text": np.uint8}
COVER = {"key": np.uint32, "hash": np.uint64, "start": np.int32, "end": np.int32, "doc": np.int64}


def eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes that start at every position as one number (big-endian order), zeros after the end."""
    x = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for bits in (8, 16, 32):
        k = bits // 8
        x = (x[:-k] << np.uint64(bits)) | x[k:]
    return x


def window_minima(data: np.ndarray, length: int) -> np.ndarray:
    """For every string of `length` bytes, the smallest hash of its 16-byte grams."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    e = eights(data)
    h = e[: len(data) - GRAM + 1] * np.uint64(0xBF58476D1CE4E5B9)
    h += e[8 : len(data) - GRAM + 9] * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    width, have = length - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        h = np.minimum(h[:-step], h[step:])
        have += step
    return h[:n]


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one minimum: mixed key, document's place, first start, number of starts."""
    m = window_minima(data, length)
    if not len(m):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    tail = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    crossing = ragged(tail, offsets[1:] - tail)  # strings that start here pass the end of their document
    m[crossing[crossing < len(m)]] = NONE
    at = np.flatnonzero(np.concatenate([[True], m[1:] != m[:-1]]))
    size = np.diff(np.concatenate([at, [len(m)]]))
    live = m[at] != NONE
    at, size = at[live], size[live]
    return mix(m[at]), np.searchsorted(offsets, at, "right") - 1, at, size


def run_hashes(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text of the given ranges, one after the other, and a 64-bit hash of each."""
    if not len(at):
        return np.zeros(0, np.uint8), np.zeros(0, np.uint64)
    text = data[ragged(at, size)]
    powers = np.full(int(size.max()), BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    h = np.add.reduceat(BYTE_VALUES[text] * powers[ragged(np.zeros(len(size), np.int64), size)], np.cumsum(size) - size)
    return text, mix(h + size.astype(np.uint64))


def string_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket pointer of every position: equal for positions that start with the same `length` bytes.

    A pointer is the place of its bucket's first position in suffix order. Positions whose string
    passes the end of `data` compare as if zeros followed.
    """
    n = len(data)
    codes = eights(data)
    order = np.argsort(codes)
    new = np.concatenate([[True], codes[order][1:] != codes[order][:-1]])
    pointer = np.empty(n, np.int64)
    pointer[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    alone = new & np.concatenate([new[1:], [True]])
    active, depth = order[~alone], 8
    while depth < length and len(active):
        step = min(depth, length - depth)
        later = np.where(active + step < n, pointer[np.minimum(active + step, n - 1)] + 1, 0)
        key = (pointer[active].astype(np.uint64) << np.uint64(32)) | later.astype(np.uint64)
        order = np.argsort(key)
        active, key = active[order], key[order]
        old = pointer[active]
        place = np.arange(len(active))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        bucket = np.concatenate([[True], old[1:] != old[:-1]])
        pointer[active] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(bucket, place, 0))
        active = active[~(new & np.concatenate([new[1:], [True]]))]
        depth += step
    return pointer


def _text_slices(table: pa.Table, length: int):
    """Per slice of a bucket: its bytes, offsets, documents and runs."""
    data, offsets = blob(table.column("text"))
    docs = table.column("doc").to_numpy()
    for i, j in slices(offsets):
        part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        yield part, own, docs[i:j], runs(part, own, length)


def _whole_key(key: np.ndarray, parts: int) -> np.ndarray:
    """Part and lower half of a mixed key: what messages carry of it."""
    return (part_of(key, parts).astype(np.uint64) << np.uint64(32)) | (key & np.uint64(0xFFFFFFFF))


def _sent_keys(rows, name: str) -> np.ndarray:
    return np.unique(np.concatenate([(np.uint64(p) << np.uint64(32)) | a[name].astype(np.uint64) for _, p, a in rows])) if rows else np.zeros(0, np.uint64)


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def covered(rows: list[tuple[int, int, dict]], length: int) -> list[tuple[int, int, dict]]:
    """For each bucket's runs, ranges of strings that a smaller document than the bucket's last one has."""
    if not rows:
        return []
    h, first, size, text = (joined(rows, k, RUNS[k]) for k in ("hash", "first", "size", "text"))
    size = size.astype(np.int64)
    order = np.lexsort((first, h))
    one = order[np.concatenate([[True], h[order][1:] != h[order][:-1]])]
    known, owner, span = h[one], first[one], size[one]
    count = span - length + 1
    data = text[ragged((np.cumsum(size) - size)[one], span)]
    pointer = string_buckets(data, length)[ragged(np.cumsum(span) - span, count)]
    least = np.full(len(data), LAST)
    np.minimum.at(least, pointer, np.repeat(owner, count))
    least = least[pointer]
    # ranges of neighbouring strings of one run with the same smallest document
    run_at = np.cumsum(count) - count
    begin = np.zeros(len(least), bool)
    begin[run_at] = True
    begin[1:] |= least[1:] != least[:-1]
    at = np.flatnonzero(begin)
    of = np.searchsorted(run_at, at, "right") - 1
    start, end, doc = at - run_at[of], np.concatenate([at[1:], [len(least)]]) - run_at[of], least[at]
    place = np.searchsorted(of, np.arange(len(known) + 1))
    out = []
    for b, p, a in rows:
        i = np.searchsorted(known, a["hash"])
        n = place[i + 1] - place[i]
        r = ragged(place[i], n)
        use = doc[r] < np.repeat(a["last"], n)
        r = r[use]
        if len(r):
            out.append((b, p, {"key": np.repeat(a["key"], n)[use], "hash": np.repeat(a["hash"], n)[use], "start": start[r].astype(np.int32), "end": end[r].astype(np.int32), "doc": doc[r]}))
    return out


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the byte strings that a document with a smaller id holds too.

    `docs` has doc_id, text and any other columns. Result: row (struct of all columns but text),
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes).

    A null text counts as empty. Texts shorter than `length` stay whole. Rows with the same doc_id do
    not remove each other's text; a null doc_id counts as larger than any other. An empty table gives
    an empty result.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    parts = parts_of(docs.sparkSession)

    def ask(table: pa.Table) -> pa.Table:
        keys = [r[0] for *_, r in _text_slices(table, length)]
        whole, count = np.unique(_whole_key(np.concatenate(keys), parts), return_counts=True)
        found = by_part((whole >> np.uint64(32)).astype(np.int64), parts, {"key": whole.astype(np.uint32), "many": count > 1})
        bucket = table.column("bucket")[0].as_py()
        return messages([(bucket, p, {"once": a["key"][~a["many"]], "more": a["key"][a["many"]]}) for p, a in found], list(ASKED))

    def answer(table: pa.Table) -> pa.Table:
        rows = unpack(table, ASKED)
        more = joined(rows, "more", np.uint32)
        every = np.sort(np.concatenate([joined(rows, "once", np.uint32), more, more]))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        told = [(b, p, {"keys": np.concatenate([a["once"][_among(a["once"], shared)], a["more"]])}) for b, p, a in rows]
        return messages([r for r in told if len(r[2]["keys"])], list(SHARED))

    def ask_again(table: pa.Table, told: pa.Table) -> pa.Table:
        known = _sent_keys(unpack(told, SHARED), "keys")
        got: dict[str, list[np.ndarray]] = {k: [] for k in ("whole", "hash", "doc", "size", "text")}
        for data, _, ids, (key, doc, at, size) in _text_slices(table, length) if len(known) else ():
            whole = _whole_key(key, parts)
            use = _among(whole, known)
            span = size[use] + length - 1
            text, h = run_hashes(data, at[use], span)
            for k, v in zip(got, (whole[use], h, ids[doc[use]], span, text), strict=True):
                got[k].append(v)
        if not got["whole"]:
            return messages([], list(RUNS))
        whole, h, doc, size, text = (np.concatenate(v) for v in got.values())
        order = np.lexsort((doc, h))
        new = np.flatnonzero(np.concatenate([[True], h[order][1:] != h[order][:-1]])) if len(h) else np.zeros(0, np.int64)
        one, end = order[new], order[np.concatenate([new[1:], [len(order)]]) - 1] if len(h) else order
        start = (np.cumsum(size) - size)[one]
        out = []
        fields = {"whole": whole[one], "hash": h[one], "first": doc[one], "last": doc[end], "size": size[one], "start": start}
        for p, a in by_part((fields["whole"] >> np.uint64(32)).astype(np.int64), parts, fields):
            packed = np.frombuffer(pa.compress(text[ragged(a["start"], a["size"])], "zstd", asbytes=True), np.uint8)
            out.append((table.column("bucket")[0].as_py(), p, {"key": a["whole"].astype(np.uint32), "hash": a["hash"], "first": a["first"], "last": a["last"], "size": a["size"].astype(np.int32), "text": packed}))
        return messages(out, list(RUNS))

    def answer_again(table: pa.Table) -> pa.Table:
        rows = unpack(table, RUNS)
        # equal strings have one key: runs can be sorted in batches by key
        batches = 1 + sum(int(a["size"].sum()) for *_, a in rows) // SORT_BYTES
        split: list[list[tuple[int, int, dict]]] = [[] for _ in range(batches)]
        for b, p, a in rows:
            text = np.frombuffer(pa.decompress(a["text"], int(a["size"].sum()), "zstd", asbytes=True), np.uint8)
            start = np.cumsum(a["size"], dtype=np.int64) - a["size"]
            for k, one in by_part((a["key"] % np.uint32(batches)).astype(np.int64), batches, {n: a[n] for n in ("key", "hash", "first", "last", "size")} | {"start": start}):
                split[k].append((b, p, one | {"text": text[ragged(one.pop("start"), one["size"])]}))
        out = []
        for k in range(batches):
            out += covered(split[k], length)
            split[k] = []
        return messages(out, list(COVER))

    def finish(table: pa.Table, told: pa.Table) -> pa.Table:
        rows = unpack(told, COVER)
        known = _sent_keys(rows, "key")
        h, start, end, owner = (joined(rows, k, COVER[k]) for k in ("hash", "start", "end", "doc"))
        order = np.argsort(h, kind="stable")
        h, start, end, owner = h[order], start[order].astype(np.int64), end[order].astype(np.int64), owner[order]
        removed, spans, kept = [], [], []
        for data, offsets, ids, (key, doc, at, size) in _text_slices(table, length):
            use = _among(_whole_key(key, parts), known)
            gone = np.zeros(len(data) + 1, np.int32)
            if use.any():
                _, own = run_hashes(data, at[use], size[use] + length - 1)
                lo, hi = np.searchsorted(h, own), np.searchsorted(h, own, "right")
                r, n = ragged(lo, hi - lo), hi - lo
                hit = owner[r] < np.repeat(ids[doc[use]], n)
                place = np.repeat(at[use], n)[hit]
                np.add.at(gone, place + start[r][hit], 1)
                np.add.at(gone, place + end[r][hit] + length - 1, -1)
            mask = np.cumsum(gone[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(mask)])
            rises = mask & ~np.concatenate([[False], mask[:-1]])
            rises[offsets[:-1][np.diff(offsets) > 0]] = mask[offsets[:-1][np.diff(offsets) > 0]]
            count = np.concatenate([[0], np.cumsum(rises)])
            removed.append(np.diff(total[offsets]))
            spans.append(np.diff(count[offsets]))
            kept.append(data[~mask])
        n_bytes = np.diff(blob(table.column("text"))[1])
        removed = np.concatenate(removed).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(n_bytes - removed)]).astype(np.int32)
        left = pa.Array.from_buffers(pa.binary(), len(n_bytes), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(kept))])
        return pa.table({"row": table.column("row"), "n_bytes": n_bytes, "n_removed": removed, "n_spans": np.concatenate(spans).astype(np.int64), "kept": left})

    texts = in_buckets(docs, parts)
    result = T.StructType([texts.schema["row"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def finish_all(table: pa.Table, told: pa.Table) -> pa.Table:
        if table.num_rows:
            return finish(table, told)
        return pa.table({"row": table.column("row"), **{c: pa.array([], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")}, "kept": pa.array([], pa.binary())})

    names = tuple(list(x) for x in (ASKED, SHARED, RUNS, COVER))
    return two_rounds(texts, ask, answer, ask_again, answer_again, finish_all, names, result)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """`docs` with every text cut down to what `remove_repeats` keeps; other columns, n_chars apart, as they were.

    A character that a cut splits becomes U+FFFD. n_chars, where present, is counted anew for changed texts.
    """
    out = remove_repeats(docs, length)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("kept").cast("string"))
    columns = []
    for c, kind in docs.dtypes:
        if c == "text":
            columns.append(text.alias(c))
        elif c == "n_chars":
            columns.append(F.when(changed, F.length(text).cast(kind)).otherwise(F.col("row")[c]).alias(c))
        else:
            columns.append(F.col("row")[c].alias(c))
    return out.select(*columns)

"""Removal of word passages that an earlier document also holds, by fixed-block anchors.

A word goes if a window of `length` consecutive words that covers it also starts in a document with
a smaller id. Windows never cross documents and are judged on the input.

1. Every document is cut into blocks of `length // 2` words, which are indexed. Any window holds a
   whole block, wherever it starts.
2. Every rolling window of a block's length, from every document, probes the index. Blocks and
   probes that meet are anchors.
3. Anchors are extended: around each, every window of full length is looked up, and windows that a
   smaller document has too are removed. Overlapping ones make up the maximal repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cellspark.llm.rounds import blob, by_part, in_buckets, joined, messages, part_of, parts_of, ragged, slices, two_rounds, unpack
from cellspark.llm.words import inside_one, sequences, words

PROBES = {"once": np.uint32, "more": np.uint32, "blocks": np.uint32}
ANCHORS = {"keys": np.uint32}
WINDOWS = {"hash": np.uint64, "many": np.bool_, "doc": np.int64, "count": np.int32}
FOUND = {"all": np.uint64, "later": np.uint64}


def _whole_key(key: np.ndarray, parts: int) -> np.ndarray:
    return (part_of(key, parts).astype(np.uint64) << np.uint64(32)) | (key & np.uint64(0xFFFFFFFF))


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _slices(table: pa.Table):
    data, offsets = blob(table.column("text"))
    docs = table.column("doc").to_numpy()
    for i, j in slices(offsets):
        part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        yield part, words(part, own), docs[i:j]


def remove_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the word windows that a document with a smaller id holds too.

    `docs` has doc_id, text and any other columns. Result: row (struct of all columns but text),
    n_words, n_removed and kept (the remaining words, unchanged, joined by one space).

    A null text has no words. Texts of fewer than `length` words keep them all. Rows with the same
    doc_id do not remove each other's words; a null doc_id counts as larger than any other. An empty
    table gives an empty result.
    """
    block = length // 2
    parts = parts_of(docs.sparkSession)

    def ask(table: pa.Table) -> pa.Table:
        probes, blocks = [], []
        for _, w, _ in _slices(table):
            key = _whole_key(sequences(w.hashes, block), parts)
            ok = inside_one(w.first, block)
            place = np.arange(len(key)) - np.repeat(w.first[:-1], np.diff(w.first))[: len(key)]
            probes.append(key[ok])
            blocks.append(key[ok & (place % block == 0)])
        whole, count = np.unique(np.concatenate(probes), return_counts=True)
        is_block = _among(whole, np.unique(np.concatenate(blocks)))
        found = by_part((whole >> np.uint64(32)).astype(np.int64), parts, {"key": whole.astype(np.uint32), "many": count > 1, "block": is_block})
        bucket = table.column("bucket")[0].as_py()
        return messages([(bucket, p, {"once": a["key"][~a["many"]], "more": a["key"][a["many"]], "blocks": a["key"][a["block"]]}) for p, a in found], list(PROBES))

    def answer(table: pa.Table) -> pa.Table:
        rows = unpack(table, PROBES)
        index = np.unique(joined(rows, "blocks", np.uint32))
        if not len(index):
            return messages([], list(ANCHORS))
        times = np.zeros(len(index), np.int64)
        for _, _, a in rows:
            for name, n in (("once", 1), ("more", 2)):
                times[np.searchsorted(index, a[name][_among(a[name], index)])] += n
        shared = index[times > 1]
        told = [(b, p, {"keys": np.concatenate([a[n][_among(a[n], shared)] for n in ("once", "more")])}) for b, p, a in rows]
        return messages([r for r in told if len(r[2]["keys"])], list(ANCHORS))

    def ask_again(table: pa.Table, told: pa.Table) -> pa.Table:
        rows = unpack(told, ANCHORS)
        if not rows or not table.num_rows:
            return messages([], list(WINDOWS))
        known = np.unique(np.concatenate([(np.uint64(p) << np.uint64(32)) | a["keys"].astype(np.uint64) for _, p, a in rows]))
        got, owners = [], []
        for _, w, ids in _slices(table):
            full = sequences(w.hashes, length)
            if not len(full):
                continue
            anchor = _among(_whole_key(sequences(w.hashes, block), parts), known)
            before = np.concatenate([[0], np.cumsum(anchor)])
            use = inside_one(w.first, length) & (before[block : block + len(full)] > before[: len(full)])
            got.append(full[use])
            owners.append(np.repeat(ids, np.diff(w.first))[: len(full)][use])
        if not got:
            return messages([], list(WINDOWS))
        h, doc = np.concatenate(got), np.concatenate(owners)
        order = np.lexsort((doc, h))
        h, doc = h[order], doc[order]
        new = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, np.int64)
        end = np.concatenate([new[1:], [len(h)]]) - 1 if len(h) else new
        h, many, doc = h[new], doc[end] > doc[new], doc[new]
        order = np.argsort(doc, kind="stable")
        h, many, doc = h[order], many[order], doc[order]
        out = []
        for p, a in by_part(part_of(h, parts), parts, {"hash": h, "many": many, "doc": doc}):
            own, count = np.unique(a["doc"], return_counts=True)
            out.append((table.column("bucket")[0].as_py(), p, {"hash": a["hash"], "many": a["many"], "doc": own, "count": count.astype(np.int32)}))
        return messages(out, list(WINDOWS))

    def answer_again(table: pa.Table) -> pa.Table:
        rows = unpack(table, WINDOWS)
        owners = [np.repeat(a["doc"], a["count"]) for *_, a in rows]
        h, doc = joined(rows, "hash", np.uint64), np.concatenate(owners)
        order = np.lexsort((doc, h))
        h, doc = h[order], doc[order]
        new = np.concatenate([[True], h[1:] != h[:-1]])
        h, doc = h[new], doc[new]
        out = []
        for (b, p, a), own in zip(rows, owners, strict=True):
            earlier = doc[np.searchsorted(h, a["hash"])] < own
            found = {"all": a["hash"][earlier], "later": a["hash"][a["many"] & ~earlier]}
            if len(found["all"]) + len(found["later"]):
                out.append((b, p, found))
        return messages(out, list(FOUND))

    def finish(table: pa.Table, told: pa.Table) -> pa.Table:
        rows = unpack(told, FOUND)
        everywhere, later = (np.sort(joined(rows, k, np.uint64)) for k in FOUND)
        least = np.full(len(later), np.iinfo(np.int64).max)
        if len(later):  # windows whose smallest document is in this bucket, next to others
            for _, w, ids in _slices(table):
                full = sequences(w.hashes, length)
                use = np.flatnonzero(_among(full, later) & inside_one(w.first, length))
                np.minimum.at(least, np.searchsorted(later, full[use]), np.repeat(ids, np.diff(w.first))[use])
        n_words, removed, sizes, kept = [], [], [], []
        for data, w, ids in _slices(table):
            gone = np.zeros(len(w.hashes) + 1, np.int32)
            full = sequences(w.hashes, length)
            if len(full) and len(everywhere) + len(later):
                hit = _among(full, everywhere)
                if len(later):
                    place = np.minimum(np.searchsorted(later, full), len(later) - 1)
                    hit |= (later[place] == full) & (least[place] < np.repeat(ids, np.diff(w.first))[: len(full)])
                at = np.flatnonzero(hit & inside_one(w.first, length))
                gone[at] += 1
                gone[at + length] -= 1
            mask = np.cumsum(gone[:-1]) > 0
            left = np.concatenate([[0], np.cumsum(~mask)])
            count = np.diff(left[w.first])
            n_words.append(np.diff(w.first))
            removed.append(np.diff(w.first) - count)
            start, size = w.start[~mask], (w.end - w.start)[~mask] + 1
            text = np.append(data, np.uint8(32))[ragged(start, size)] if len(start) else np.zeros(0, np.uint8)
            ends = np.cumsum(size)
            text[ends - 1] = 32
            total = np.concatenate([[0], ends])[left[w.first]]
            final = total[1:][count > 0] - 1  # no space after a document's last word
            kept.append(np.delete(text, final))
            sizes.append(np.diff(total) - (count > 0))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(kept))])
        return pa.table({"row": table.column("row"), "n_words": np.concatenate(n_words).astype(np.int64), "n_removed": np.concatenate(removed).astype(np.int64), "kept": text})

    def finish_all(table: pa.Table, told: pa.Table) -> pa.Table:
        if table.num_rows:
            return finish(table, told)
        return pa.table({"row": table.column("row"), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.string())})

    texts = in_buckets(docs, parts)
    result = T.StructType([texts.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    names = tuple(list(x) for x in (PROBES, ANCHORS, WINDOWS, FOUND))
    return two_rounds(texts, ask, answer, ask_again, answer_again, finish_all, names, result)

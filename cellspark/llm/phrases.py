"""Word sequences that occur together more often than their parts would alone.

Only the longest windows are counted: every word of a piece of text opens one window of it and the words that follow,
padded where the piece ends. A ROLLUP over the windows' columns then sums the counts of all their beginnings, which are
the counts of all shorter phrases, so no phrase length needs a pass of its own.

Tasks count their own windows first and send them packed, dealt by all words but the last. Where a window's counts
meet, endings and beginnings that are too rare for any phrase are replaced by padding, which keeps every sum and leaves
the ROLLUP few rows. The few beginnings that hold a large share of a sample's windows are spread over several tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.llm.rounds import mix, part_of, parts_of, ragged, slices
from cellspark.llm.words import BASE, BYTES, words

PIECE_ENDS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER_VALUES = BYTES[LOWER]
LETTER_VALUES[PIECE_ENDS] = 0
ENDS_PIECE = np.isin(np.arange(256), PIECE_ENDS)
#: Bytes of text whose windows are counted at once.
COUNTED_BYTES = 12 << 20
#: Groups of windows per shuffle partition, which keeps a group small enough for a task's memory.
GROUPS = 8
#: Sampled documents, share of their windows from which a beginning is spread, and groups it is spread over.
SAMPLE, HOT_SHARE, SPREAD = 2000, 1 / 256, 64
UNKNOWN = "und"
WINDOW = pa.schema([("head", pa.string()), ("last", pa.string()), ("n", pa.int64()), ("spread", pa.bool_())])


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data[ragged(start, size)])])


class Windows(NamedTuple):
    """Distinct windows of some texts: a hash of all words but the last, one of the last, occurrences, and the windows' text."""

    head: np.ndarray
    last: np.ndarray
    n: np.ndarray
    text: Callable[[np.ndarray], list[pa.Array]]


class _Counter:
    """Words of many texts, until their windows are counted."""

    def __init__(self, longest: int):
        self.longest = longest
        self.clear()

    def clear(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.langs: dict[str, int] = {}
        self.size = 0

    def add(self, data: np.ndarray, offsets: np.ndarray, langs: list[str]) -> None:
        found = words(data, offsets, LETTER_VALUES)
        if not len(found.start):
            return
        count = np.diff(found.first)
        lang = np.fromiter((self.langs.setdefault(x, len(self.langs)) for x in langs), np.int32, len(langs))
        names = np.fromiter((zlib.crc32(x.encode()) for x in langs), np.uint64, len(langs))
        piece = np.cumsum(ENDS_PIECE[data])[found.start] + np.repeat(np.arange(len(langs)), count)
        goes_on = np.append(piece[1:] == piece[:-1], False)
        hashes = mix(found.hashes + np.repeat(names, count))
        self.parts.append((hashes, goes_on, np.repeat(lang, count), (found.start + self.size).astype(np.int32), (found.end - found.start).astype(np.int32), LOWER[data]))
        self.size += len(data)

    def windows(self) -> Windows | None:
        """The distinct windows of all texts added since the last call."""
        if not self.parts:
            return None
        hashes, goes_on, lang, start, size, data = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        langs = pa.array([f"{x}\n" for x in self.langs])
        self.clear()
        known, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        names = pa.concat_arrays([_strings(data, start[first], size[first]), pa.array([""])])
        known = np.append(known, np.uint64(0))
        columns, going, head = [word.astype(np.int32)], goes_on, hashes
        for k in range(1, self.longest):
            follower = np.full(len(word), len(known) - 1, np.int32)
            follower[:-k] = np.where(going[:-k], word[k:], len(known) - 1)
            going = going & np.append(goes_on[k:], np.zeros(min(k, len(word)), bool))
            columns.append(follower)
            if k < self.longest - 1:
                head = mix(head * np.uint64(BASE) + known[follower])
        _, first, n = np.unique(mix(head * np.uint64(BASE) + known[columns[-1]]), return_index=True, return_counts=True)
        columns, lang = [c[first] for c in columns], lang[first]

        def text(i: np.ndarray) -> list[pa.Array]:
            *words_, last = (names.take(pa.array(c[i])) for c in columns)
            return [pc.binary_join_element_wise(langs.take(pa.array(lang[i])), pc.binary_join_element_wise(*words_, " "), ""), last]

        return Windows(head[first], known[columns[-1]], n, text)


def _all_windows(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Windows]:
    counter = _Counter(longest)
    for batch in batches:
        text, langs = batch.column("text"), batch.column("lang").to_pylist()
        offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        for i, j in slices(offsets):
            counter.add(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], langs[i:j])
            if counter.size >= COUNTED_BYTES and (found := counter.windows()):
                yield found
    if found := counter.windows():
        yield found


def _packed(longest: int, groups: int, hot: list[int]):
    spread = np.array(hot, np.int64).view(np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in _all_windows(batches, longest):
            is_hot = np.isin(w.head, spread)
            key = w.head + np.where(is_hot, w.last % np.uint64(SPREAD), np.uint64(0))
            group = part_of(mix(key), groups)
            order = np.lexsort((w.head, group))
            at = np.searchsorted(group[order], np.arange(groups + 1))
            for g in np.flatnonzero(np.diff(at)):
                i = order[at[g] : at[g + 1]]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, WINDOW, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(pa.record_batch([*w.text(i), pa.array(w.n[i]), pa.array(is_hot[i])], schema=WINDOW))
                yield pa.RecordBatch.from_arrays([pa.array([g], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["part", "windows"])

    return pack


def _folded(least: int):
    """Add up the windows of a group, with padding in place of what is too rare for a phrase."""

    def fold(table: pa.Table) -> pa.Table:
        whole = pa.concat_tables(pa.ipc.open_stream(w.as_buffer()).read_all() for w in table.column("windows").combine_chunks())
        whole = whole.group_by(["head", "last"]).aggregate([("n", "sum"), ("spread", "any")])
        heads = whole.column("head").combine_chunks().dictionary_encode()
        place, n = heads.indices.to_numpy(), whole.column("n_sum").to_numpy()
        rare = np.bincount(place, n) < least
        rare[place[whole.column("spread_any").to_numpy()]] = False  # the rest of its windows are elsewhere
        last = pc.if_else(pa.array((n < least) | rare[place]), "", whole.column("last"))
        # a beginning without its last word, which padding replaces
        short = pc.replace_substring_regex(heads.dictionary, r"[^ \n]*$", "")
        head = pc.if_else(pa.array(rare), short, heads.dictionary).take(heads.indices)
        return pa.table({"head": head, "last": last, "n": n}).group_by(["head", "last"]).aggregate([("n", "sum")]).rename_columns(["head", "last", "n"])

    return fold


def _hottest(longest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in _all_windows(batches, longest):
            heads, place = np.unique(w.head, return_inverse=True)
            n = np.bincount(place, w.n)
            yield pa.RecordBatch.from_arrays([pa.array(heads[n >= HOT_SHARE * n.sum()].view(np.int64))], names=["head"])

    return find


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Occurrences `a` of every phrase of up to `longest` words with at least `least` of them, per lang.

    The row with a null phrase holds the number of all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    sample = texts.sample(min(1.0, SAMPLE / max(docs.count(), 1)), 5).coalesce(1)
    hot = [r["head"] for r in sample.mapInArrow(_hottest(longest), "head long").distinct().collect()]
    groups = GROUPS * parts_of(docs.sparkSession)
    packed = texts.mapInArrow(_packed(longest, groups, hot), "part int, windows binary")
    whole = packed.groupBy("part").applyInArrow(_folded(least), "head string, last string, n long")
    named = F.split(F.substring_index("head", "\n", -1), " ")
    names = [f"w{k}" for k in range(longest)]
    lang = F.expr("substring(head, 1, length(head) - length(substring_index(head, '\n', -1)) - 1)")
    rolled = whole.select(lang.alias("lang"), *(named[k].alias(w) for k, w in enumerate(names[:-1])), F.col("last").alias(names[-1]), "n")
    rolled = rolled.rollup("lang", *names).agg(F.sum("n").alias("a"), F.grouping_id().alias("level"))
    complete = F.element_at(F.filter(F.array(*names), F.isnotnull), -1) != ""
    of_lang = F.col("level") == (1 << longest) - 1
    rolled = rolled.where(of_lang | ((F.col("level") < (1 << longest) - 1) & complete & (F.col("a") >= least)))
    return rolled.select("lang", F.when(~of_lang, F.concat_ws(" ", *names)).alias("phrase"), "a")


def _part(first: str, size: str):
    return F.expr(f"array_join(slice(words, {first}, {size}), ' ')")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, inside: int = 50) -> DataFrame:
    """The `most` best phrases of every language: lang, rank, phrase, a, l, r, n, score.

    `docs` has lang (null: 'und') and text (null: empty). Texts are cut into pieces at marks and line ends and those into
    words at spaces and tabs, A-Z in lower case. A phrase has 2 to `longest` words in one piece and a >= `least` occurrences.
    Cut in two parts with l and r occurrences it scores floor(1,000,000 a a / (l r)); its lowest-scoring cut counts, of equal ones
    the first. A phrase inside a longer one with at least `inside` hundredths of its occurrences is left out.
    n is the number of words of the language. Ties go to more occurrences, then to the phrase first in byte order.
    Repeated rows count each time; a language without phrases has no rows. `longest` is at least 2.
    """
    every = phrase_counts(docs, longest, least).checkpoint()
    known = every.where("phrase is not null")
    found = known.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("1", "k").alias("left"), _part("k + 1", "size(words)").alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    # l, r >= a, so a score fits a long; products may need more than 64 bits
    score = F.expr("cast(a as decimal(19,0)) * cast(a as decimal(13,0)) * 1000000BD div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    parts = found.where("size(words) > 2").select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
    parts = parts.select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at"))
    longer = parts.groupBy("lang", _part("at", "size").alias("phrase")).agg(F.max("a").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    left = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    total = every.where("phrase is null").select("lang", F.col("a").alias("n"))
    return left.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

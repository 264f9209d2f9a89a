"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct shingles, runs of a given number of words (A-Z in lower case). Documents are linked
if their sets overlap by at least the threshold (intersection over union).

1. Documents with equal sets form a class, which its smallest id stands for from here on.
2. Every tree of the forest orders the classes by a run of MinHash values of its own. Classes with a
   common prefix make up a region. A small region's members are candidates of each other; a large
   one links its members to its smallest and to one drawn by hash, and is split by the next values of the order, so depth
   follows how crowded a region is and the number of candidates stays in proportion to the classes.
3. Candidates whose whole signatures already rule the threshold out are dropped; all others are
   counted exactly, on full sets, and the links found make up components.
4. Regions that were too large to compare all pairs make up families, such as pages of one template.
   If a family is not one component by then, its full sets are compared block by block, every one with
   every other of a size that the threshold allows. Only which components touch leaves a block, so the
   rows stay few however many links a family has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.rounds import blob, mix, ragged, slices
from cellspark.llm.words import LOWER_BYTES, sequences, words
from cellspark.operators.components import connected_components
from cellspark.operators.joins import rows_of_keys
from cellspark.work import written

TREES, DEPTH = 16, 8
#: Prefix lengths at which regions are looked at, and the members up to which all pairs are candidates.
LEVELS, SMALL_REGION = (3, 5, 8), 12
#: Standard errors by which a signature may fall short of the threshold.
SLACK = 4.0
KEY_BYTES = 5
#: Documents and shingles of a family's part, about; two parts are compared at a time, in steps of so many shingles.
PART_DOCS, PART_SHINGLES, STEP = 512, 1 << 19, 4096
#: Of 64 bits, those that tell the documents of a slice apart, and those left for shingles.
DOC_BITS, SHINGLE_BITS = np.uint64(16), np.uint64(48)
_draw = np.random.default_rng(23)
FACTORS = _draw.integers(1, 2**31, TREES * DEPTH).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _draw.integers(0, 2**32, TREES * DEPTH).astype(np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of `length` words of all documents, one after the other in ascending order, and their numbers."""
    w = words(data, offsets, LOWER_BYTES)
    count = np.diff(w.first)
    shingles = np.where(count > 0, np.maximum(count - length + 1, 1), 0)
    doc = np.repeat(np.arange(len(count)), shingles)
    h = np.zeros(len(doc), np.uint64)
    ends = np.cumsum(shingles)
    long = count >= length
    h[np.repeat(long, shingles)] = sequences(w.hashes, length)[ragged(w.first[:-1][long], shingles[long])]
    for n in range(1, length):  # too short for a shingle: the whole text is one
        own = np.flatnonzero(count == n)
        h[ends[own] - 1] = mix(sequences(w.hashes, n)[w.first[:-1][own]] + np.uint64(n))
    key = np.unique((doc.astype(np.uint64) << SHINGLE_BITS) | (h >> DOC_BITS))
    return mix(key << DOC_BITS), np.bincount((key >> SHINGLE_BITS).astype(np.int64), minlength=len(count))


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of 16-bit MinHash values per document; zeros for an empty set."""
    out = np.zeros((len(sizes), len(FACTORS)), np.uint16)
    full = np.flatnonzero(sizes)
    if len(full):
        at = (np.cumsum(sizes) - sizes)[full]
        low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        for k, (factor, shift) in enumerate(zip(FACTORS, SHIFTS, strict=True)):
            x = (low ^ shift) * factor
            x ^= x >> np.uint32(15)
            x *= high
            least = np.minimum.reduceat(x, at)
            out[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _document_slices(batches: Iterator[pa.RecordBatch], length: int):
    for batch in batches:
        text = pc.fill_null(batch.column("text"), b"")
        offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        buffer = text.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        for i, j in slices(offsets):
            yield batch.column("doc_id").slice(i, j - i), *shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], length)


def _signed(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, sizes in _document_slices(batches, length):
            total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (shingles, mix(shingles ^ np.uint64(0x5555)))]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            one, two = (pa.array((t[ends[1:]] - t[ends[:-1]]).view(np.int64)) for t in total)
            rows = signatures(shingles, sizes)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), one, two, _binary(rows, np.full(len(sizes), rows.shape[1] * 2))], names=["doc_id", "n_shingles", "set1", "set2", "signature"])

    return sign


def _sets(length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, sizes in _document_slices(batches, length):
            keys = shingles.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            yield pa.RecordBatch.from_arrays([ids, _binary(keys, sizes * KEY_BYTES)], names=["id", "shingles"])

    return pack


def candidate_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (a, b), a < b, of classes (id, signature) that share a region of some tree; and (id, least) of
    members of regions past the first level that are too large for all pairs."""
    trees = F.explode(F.array(*(F.struct(F.lit(t).alias("tree"), F.substring("signature", 2 * DEPTH * t + 1, 2 * DEPTH).alias("label")) for t in range(TREES))))
    rest = classes.select("id", trees.alias("t")).select("id", "t.*")
    levels = []
    for depth in LEVELS:
        rest = rest.withColumn("region", F.xxhash64("tree", F.substring("label", 1, 2 * depth)))
        regions = rest.groupBy("region").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.min_by("id", F.xxhash64("id", "region")).alias("other")).where("n > 1")
        levels.append(written(rest.join(regions, "region"), "regions"))
        rest = levels[-1].where(F.col("n") > SMALL_REGION).select("id", "tree", "label")
    members = levels[0]
    for level in levels[1:]:
        members = members.union(level)
    small = members.where(F.col("n") <= SMALL_REGION).groupBy("region").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    small = small.select("ids", F.posexplode("ids").alias("place", "a")).select("a", F.explode(F.slice("ids", F.col("place") + 2, F.lit(SMALL_REGION))).alias("b"))
    large = members.where(F.col("n") > SMALL_REGION).select("id", F.explode(F.array("least", "other")).alias("anchor"))
    pairs = small.union(large.select(F.least("id", "anchor"), F.greatest("id", "anchor"))).where("a < b").distinct()
    return pairs, levels[1].where(F.col("n") > SMALL_REGION).select("id", "least").distinct()  # deeper regions lie within these


def _touching(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sides = []
        own = table.column("own").to_numpy()
        for side in (own <= 0, own >= 0):
            part = table.filter(pa.array(side))
            data, ends = blob(part.column("shingles"))
            wide = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
            wide[:, :KEY_BYTES] = data.reshape(-1, KEY_BYTES)
            size = np.diff(ends) // KEY_BYTES
            sides.append((wide.view(np.uint64).ravel(), np.repeat(np.arange(len(size)), size), size, part.column("component").to_numpy()))
        (a_keys, a_doc, a_size, a), (b_keys, b_doc, b_size, b) = sides
        shared = np.intersect1d(a_keys, b_keys)
        both = np.zeros((len(a), len(b)), np.float32)
        places = []
        for keys, doc in ((a_keys, a_doc), (b_keys, b_doc)):
            place = np.searchsorted(shared, keys)
            known = np.flatnonzero(shared[np.minimum(place, len(shared) - 1)] == keys) if len(shared) else place[:0]
            known = known[np.argsort(place[known], kind="stable")]
            places.append((place[known], doc[known]))
        for at in range(0, len(shared), STEP):
            held = []
            for (place, doc), n in zip(places, both.shape, strict=True):
                i, j = np.searchsorted(place, (at, at + STEP))
                has = np.zeros((n, STEP), np.float32)
                has[doc[i:j], place[i:j] - at] = 1
                held.append(has)
            both += held[0] @ held[1].T
        i, j = np.nonzero(100.0 * both >= percent * (a_size[:, None] + b_size[None] - both.astype(float)))
        links = np.stack([np.minimum(a[i], b[j]), np.maximum(a[i], b[j])])
        links = np.unique(links[:, links[0] < links[1]], axis=1)
        return pa.table({"a": links[0], "b": links[1]})

    return compare


def touching_components(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of components with linked documents among `members` (id, family, component, shingles).

    Sizes are cut into bands so wide that linked documents lie in the same or in neighbouring ones.
    """
    width = 1e-6 - 1.0001 * math.log(percent / 100)
    size = F.length("shingles") / KEY_BYTES
    members = members.withColumns({"size": size, "band": F.floor(F.log(size) / width)})
    members = written(members, "members")
    parts = F.ceil(F.greatest(F.count("*") / PART_DOCS, F.sum("size") / PART_SHINGLES))
    bands = members.groupBy("family", "band").agg(parts.alias("parts"))
    near = bands.select("family", F.col("band").alias("other_band"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other_part"))
    here = bands.select("family", "band", "parts", F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1)))).alias("other_band")).join(near, ["family", "other_band"])
    rows = members.join(here, ["family", "band"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    one, two = F.struct("band", "part"), F.struct(F.col("other_band").alias("band"), F.col("other_part").alias("part"))
    rows = rows.select("family", F.least(one, two).alias("low"), F.greatest(one, two).alias("high"), F.when(one < two, -1).when(one > two, 1).otherwise(0).alias("own"), "component", "shingles")
    return rows.groupBy("family", "low", "high").applyInArrow(_touching(percent), "a long, b long")


def _with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs (a, b) with `value` of both ends as left and right; `table` is keyed by id."""
    left = pairs.join(table.select(F.col("id").alias("a"), F.col(value).alias("left")), "a")
    return left.join(table.select(F.col("id").alias("b"), F.col(value).alias("right")), "b").select("a", "b", "left", "right")


def _likely(threshold: float):
    least = threshold - SLACK * (threshold * (1 - threshold) / len(FACTORS)) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("left", "right"))
                yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))

    return keep


def _linked(percent: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                n = batch.num_rows
                keys, sizes = [], []
                for c in ("left", "right"):
                    size = pc.binary_length(batch.column(c)).to_numpy().astype(np.int64) // KEY_BYTES
                    wide = np.zeros((int(size.sum()), 8), np.uint8)
                    wide[:, :KEY_BYTES] = np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
                    keys.append(wide.view(np.uint64).ravel() | (np.repeat(np.arange(n), size).astype(np.uint64) << np.uint64(8 * KEY_BYTES)))
                    sizes.append(size)
                every = np.sort(np.concatenate(keys))
                both = np.bincount((every[1:][every[1:] == every[:-1]] >> np.uint64(8 * KEY_BYTES)).astype(np.int64), minlength=n)
                yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * (sizes[0] + sizes[1] - both)))

    return count


def near_duplicates(docs: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept (it is that id).

    `docs` has doc_id and text. Two documents are linked if their sets' intersection is at least
    `percent` hundredths of their union; a shingle has `length` words. A shorter text has itself as its
    only shingle; a null text, or one without words, has none and is linked with nothing. Rows with the same doc_id
    count as one document if their sets are equal and otherwise may link it to several groups, which then
    are one. A document without an id is linked with nothing and kept. An empty table gives an empty
    result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    signed = written(texts.mapInArrow(_signed(length), "doc_id long, n_shingles long, set1 long, set2 long, signature binary"), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    classes = written(full.groupBy("set1", "set2").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")
    pairs, crowded = candidate_pairs(classes.select("id", "signature"))
    likely = _with_both(pairs, classes.select("id", "signature"), "signature").mapInArrow(_likely(percent / 100), "a long, b long")
    likely = written(likely, "candidates")

    def sets(ids: DataFrame) -> DataFrame:
        return rows_of_keys(texts, ids, "doc_id").mapInArrow(_sets(length), "id long, shingles binary")

    ends = likely.select("a").union(likely.select("b")).distinct()
    links = _with_both(likely, sets(ends), "shingles").mapInArrow(_linked(percent), "a long, b long")
    members = full.select("doc_id", "set1", "set2").join(classes.select("set1", "set2", "id"), ["set1", "set2"])
    copies = members.where("doc_id > id").select("id", "doc_id")
    linked, near = F.lit("linked").alias("graph"), F.lit("near").alias("graph")
    groups = connected_components(links.union(copies).select(linked, "a", "b").union(crowded.select(near, "id", "least")))
    found = groups.where("graph = 'linked'").drop("graph")
    families = groups.where("graph = 'near'").select("id", F.col("component").alias("family"))
    if not families.isEmpty():
        families = families.union(families.select("family", "family").distinct())
        families = families.join(found, "id", "left").select("id", "family", F.coalesce("component", "id").alias("component"))
        split = families.groupBy("family").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        families = written(families.join(split, "family", "left_semi"), "families")
        members = sets(families.select("id")).where("length(shingles) > 0").join(families, "id")
        joined = connected_components(touching_components(members, percent))
        found = found.join(joined.toDF("component", "whole"), "component", "left").select("id", F.coalesce("whole", "component").alias("component")).union(joined)
    out = signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))

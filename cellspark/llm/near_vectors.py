"""Near-duplicate vectors by product quantisation, without losing a link.

Vectors of length one lie in coarse lists around trained centres. Inside a list each is coded by the
nearest codeword of its residual in every subspace, and the code's own error is kept. A vector probes
every list that a partner is likely to lie in: partners differ from it in a direction of their own,
and a list is left out only if that direction would have to lean towards it by more than SPREAD
standard deviations of a random one. So a partner right at the threshold is missed about once in a
thousand times, closer ones less often, and in ten dimensions or fewer none is. In a list, distances
come from tables of the vector's distances to all codewords; a row stays if its table distance is
within the limit plus its code's error, which loses no partner. What stays is compared by exact cosine.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellspark.llm.components import connected_components
from cellspark.llm.vectors import matrix, whole_vectors

SAMPLE, LISTS, SUBSPACES, CODEWORDS = 10_000, 1024, 8, 64
SPREAD = 3.0
BLOCK = 4096
EDGE = 1e-7
ROUNDING = 1e-4


def centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of the rows of x."""
    c = x[np.random.default_rng(3).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        near = np.argmin((c**2).sum(1) - 2 * x @ c.T, axis=1)
        count = np.bincount(near, minlength=len(c))
        total = np.zeros_like(c)
        np.add.at(total, near, x)
        c[count > 0] = total[count > 0] / count[count > 0, None]
    return c


class Quantiser(NamedTuple):
    lists: np.ndarray
    subspaces: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def train(cls, x: np.ndarray, lists: int) -> Quantiser:
        coarse = centres(x, min(lists, len(x)))
        rest = x - coarse[np.argmin((coarse**2).sum(1) - 2 * x @ coarse.T, axis=1)]
        parts = np.array_split(np.arange(x.shape[1]), min(SUBSPACES, x.shape[1]))
        return cls(coarse, parts, [centres(rest[:, p], min(CODEWORDS, len(x))) for p in parts])

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """List of every row."""
        return np.argmin((self.lists**2).sum(1) - 2 * x @ self.lists.T, axis=1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of every row."""
        near = self.nearest(x)
        rest = x - self.lists[near]
        codes = np.stack([np.argmin((w**2).sum(1) - 2 * rest[:, p] @ w.T, axis=1) for p, w in zip(self.subspaces, self.words, strict=True)], axis=1)
        error = sum(((rest[:, p] - w[c]) ** 2).sum(1) for p, w, c in zip(self.subspaces, self.words, codes.T, strict=True))
        return near, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, x: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list) such that a vector with a cosine of `threshold` or more to the row may be in the list.

        Such a vector is the row turned by some angle. It falls into a list if turning brings it nearer to that
        list's centre than to the row's own; the turn that does most for it is looked at.
        """
        square, dot = (self.lists**2).sum(1), x @ self.lists.T
        near = np.argmin(square - 2 * dot, axis=1)
        behind = (square - square[near][:, None]) / 2
        ahead = dot - np.take_along_axis(dot, near[:, None], 1)
        apart = np.sqrt(np.maximum(0, square + square[:, None] - 2 * self.lists @ self.lists.T))[near]
        aside = apart * min(1.0, SPREAD / max(1, x.shape[1] - 1) ** 0.5)
        turn = np.clip(np.arctan2(aside, ahead), 0, np.arccos(threshold))
        return np.nonzero(ahead * np.cos(turn) + aside * np.sin(turn) >= behind - EDGE)

    def distances(self, x: np.ndarray, of_list: int, codes: np.ndarray) -> np.ndarray:
        """Squared distance of every coded vector of a list to every row of x, from tables per subspace.

        Vectors have length one, so single precision is exact to within ROUNDING. A codeword's distances to all
        rows lie side by side, and one lookup copies them all.
        """
        rest = x - self.lists[of_list]
        total = np.zeros((len(codes), len(x)), np.float32)
        for p, w, c in zip(self.subspaces, self.words, codes.T, strict=True):
            table = (w**2).sum(1)[:, None] + (rest[:, p] ** 2).sum(1) - 2 * w @ rest[:, p].T
            total += table.astype(np.float32)[c]
        return total


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node that each of n nodes reaches over the edges (a, b)."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vectors(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per row: vec_id, n_links (other rows with a cosine of at least `threshold`), component_id, kept.

    `rows` has vec_id and embedding; component_id is the smallest vec_id reachable over links, itself
    included, and kept tells whether it is the row's own. Vectors that are null, empty, zero or hold
    null or non-finite components are linked with nothing, as are rows without a vec_id. Shorter vectors count as followed by zeros.
    Repeated rows count one by one. An empty table gives an empty result.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v)
    valid = whole_vectors(rows.select(F.col("vec_id").cast("long"), "embedding")).where("vec_id is not null").where((length > 0) & (length < float("inf")))
    single = "array<float>" in rows.schema["embedding"].dataType.simpleString()
    kind = "array<float>" if single else "array<double>"  # single precision is sent as such
    same = F.transform(F.col("embedding").cast("array<double>"), lambda v: v + F.lit(0.0)).cast(kind)
    classes = valid.groupBy(same.alias("embedding")).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = classes.select(F.xxhash64("embedding").alias("id"), "embedding", "first", "copies").checkpoint()
    n, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    out = rows.select(F.col("vec_id").cast("long"), "embedding")
    if not n:
        return out.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    radius = (2 - 2 * threshold) ** 0.5

    def units(column) -> np.ndarray:
        x = matrix(column, width)
        return x / np.linalg.norm(x, axis=1)[:, None]

    sample = classes.orderBy("id").limit(SAMPLE).select("embedding").toArrow()
    coder = Quantiser.train(units(sample.column("embedding")), max(1, min(LISTS, int(n**0.5))))
    n_lists = len(coder.lists)

    def index(batches):
        for b in batches:
            near, codes, error = coder.encode(units(b.column("embedding")))
            data = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(near), b.column("first"), b.column("copies"), b.column("embedding"), data, pa.array(error)], names=["list", "first", "copies", "embedding", "codes", "error"])

    def probe(batches):
        for b in batches:
            for at in range(0, b.num_rows, 1024):
                part = b.slice(at, 1024)
                x = units(part.column("embedding"))
                row, of = coder.probes(x, threshold)
                t = part.select(["first", "copies", "embedding"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(of), *t.columns, pa.array(coder.nearest(x)[row])], names=["list", "first", "copies", "embedding", "home"])

    kept = f"list long, first long, copies long, embedding {kind}"
    indexed = classes.mapInArrow(index, kept + ", codes binary, error double")
    probing = classes.mapInArrow(probe, kept + ", home long")

    def crowd(table: DataFrame) -> list[int]:
        found = {r["list"]: r["count"] for r in table.groupBy("list").count().collect()}  # at most LISTS rows
        return [max(1, -(-found.get(i, 0) // BLOCK)) for i in range(n_lists)]

    own, asked = crowd(indexed), crowd(probing)

    def blocks(table: DataFrame, name: str, mine: list[int], other: str, others: list[int]) -> DataFrame:
        def count(x: list[int]) -> Column:
            return F.element_at(F.array(*map(F.lit, x)), (F.col("list") + 1).cast("int"))

        table = table.withColumn(name, F.pmod(F.xxhash64("first"), count(mine)))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), (count(others) - 1).cast("long")))).groupBy("list", "own_block", "asked_block")

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            y, x = units(left.column("embedding")), units(right.column("embedding"))
            codes = np.frombuffer(b"".join(left.column("codes").to_pylist()), np.uint8).reshape(len(y), -1)
            limit = ((left.column("error").to_numpy() + radius + EDGE) ** 2 + ROUNDING).astype(np.float32)[:, None]
            mine, theirs = left.column("first").to_numpy(), right.column("first").to_numpy()
            for at in range(0, len(x), 128):
                j, i = np.nonzero(coder.distances(x[at : at + 128], key[0].as_py(), codes) <= limit)
                for k in range(0, len(i), 1 << 16):
                    a, b = i[k : k + (1 << 16)] + at, j[k : k + (1 << 16)]
                    link = (np.einsum("ij,ij->i", x[a], y[b]) >= threshold) & (theirs[a] != mine[b])
                    found.append((a[link], b[link]))
        if not found:
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "root", "links")})
        a, b = (np.concatenate(c) for c in zip(*found, strict=True))
        ids, place = np.unique(np.concatenate([theirs[a], mine[b]]), return_inverse=True)
        asking, asked_for = place[: len(a)], place[len(a) :]
        some, b_place = np.unique(b, return_inverse=True)
        both = np.zeros((len(some), n_lists), bool)
        both[coder.probes(y[some], threshold)] = True
        unseen = ~both[b_place, right.column("home").to_numpy()[a]]  # the other one does not find this link itself
        links = np.bincount(asking, weights=left.column("copies").to_numpy()[b], minlength=len(ids))
        links += np.bincount(asked_for[unseen], weights=right.column("copies").to_numpy()[a[unseen]], minlength=len(ids))
        return pa.table({"id": ids, "root": ids[local_roots(asking, asked_for, len(ids))], "links": links.astype(np.int64)})

    found = blocks(indexed, "own_block", own, "asked_block", asked).cogroup(blocks(probing, "asked_block", asked, "own_block", own)).applyInArrow(compare, "id long, root long, links long").checkpoint()
    count = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    by_class = classes.join(count, "first", "left").select("embedding", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = valid.select("vec_id", same.alias("embedding")).join(by_class, "embedding").select("vec_id", "first", "n_links", F.xxhash64("embedding").alias("vector")).checkpoint()
    edges = found.where("id != root").select("id", "root").union(members.where("vec_id != first").select("first", "vec_id"))
    groups = connected_components(edges).withColumnRenamed("id", "vec_id")
    linked = members.select("vec_id", "vector", "n_links").distinct()
    out = out.select("vec_id", F.xxhash64(same).alias("vector")).join(linked, ["vec_id", "vector"], "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))

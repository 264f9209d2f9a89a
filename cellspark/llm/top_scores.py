"""Exact top-k by inner product over a bit-sliced index.

Components are whole numbers. A block of rows keeps one bitmap per attribute and binary digit, with
a bit per row. A query adds the bitmaps of its attributes, shifted by the digits of its own
components, with bitwise operations that work on 64 rows at once. The sums' bitmaps are then read
from the most significant digit down: rows leave as soon as k better ones are certain. Ties that
the last digit leaves go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellspark.llm.vectors import matrix

#: Rows of an index, and queries that it answers: at most, and at least if that keeps more tasks busy.
BLOCK_ROWS, MOST_QUERIES, LEAST_QUERIES = 65536, 8192, 256


class BitSlices:
    """Bitmaps of a block of whole-number vectors."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.words = -(-len(rows) // 64)
        self.low = rows.min(axis=0)
        self.digits = [int(x).bit_length() for x in rows.max(axis=0) - self.low]
        self.slices = [[self._bitmap((rows[:, i] - self.low[i]) >> d & 1) for d in range(n)] for i, n in enumerate(self.digits)]
        self.all = self._bitmap(np.ones(len(rows), np.int64))

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        out = np.zeros(self.words * 8, np.uint8)
        packed = np.packbits(bits.astype(bool), bitorder="little")
        out[: len(packed)] = packed
        return out.view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps, lowest digit first, of every row's inner product up to a constant of the query."""
        columns: list[list[np.ndarray]] = [[]]
        for i, weight in enumerate(query.tolist()):
            for d, own in enumerate(self.slices[i]):
                bits, n = (own if weight > 0 else ~own), abs(weight)  # a negative weight adds the complement
                while n:
                    place = d + (n & -n).bit_length() - 1
                    while len(columns) <= place:
                        columns.append([])
                    columns[place].append(bits)
                    n &= n - 1
        out, place = [], 0
        while place < len(columns):
            column = columns[place]
            if len(column) > 1 and place + 1 == len(columns):
                columns.append([])
            while len(column) > 1:
                a, b, c = column.pop(), column.pop(), column.pop() if column else None
                half = a ^ b
                if c is None:
                    column.append(half)
                    columns[place + 1].append(a & b)
                else:
                    column.append(half ^ c)
                    columns[place + 1].append((a & b) | (half & c))
            out.append(column[0] if column else np.zeros(self.words, np.uint64))
            place += 1
        return out

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> np.ndarray:
        """Places of the k rows with the highest inner products, ties to the smaller place; all, if fewer."""
        open_, sure = self.all.copy(), np.zeros(self.words, np.uint64)
        for i in without:
            open_[i >> 6] &= ~(np.uint64(1) << np.uint64(i & 63))
        for bits in reversed(self.sums(query)):
            better = sure | (open_ & bits)
            n = int(np.bitwise_count(better).sum())
            if n >= k:
                open_ &= bits
            else:
                sure, open_ = better, open_ & ~bits
        certain = self._places(sure)
        return np.concatenate([certain, self._places(open_)[: k - len(certain)]])

    @staticmethod
    def _places(bitmap: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[at].view(np.uint8).reshape(len(at), 8), axis=1, bitorder="little")
        word, bit = np.nonzero(bits)
        return at[word] * 64 + bit


def top_scores(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product for every query.

    Both tables have vec_id and numbers, an array of whole numbers (long); missing components count as 0. A query
    is not compared with rows of its own vec_id. Ties go to the smaller vec_id; a null vec_id takes
    no part. Identical rows count once. Every row meets every query, in blocks of rows and queries of
    bounded size; only k rows per query leave a block. A block's index answers thousands of queries, so few
    copies of the rows are shuffled; only tables of few blocks are cut finer. Inner products must fit a long.
    """
    rows, queries = (t.select("vec_id", "numbers").where("vec_id is not null").distinct() for t in (rows, queries))
    queries = queries.withColumn("query", F.xxhash64("vec_id", "numbers"))
    n_rows, width = rows.agg(F.count("*"), F.max(F.size("numbers"))).first()
    n_queries, wide = queries.agg(F.count("*"), F.max(F.size("numbers"))).first()
    width = max(width or 0, wide or 0)
    row_blocks, query_blocks = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // MOST_QUERIES))
    idle = rows.sparkSession.sparkContext.defaultParallelism // row_blocks
    query_blocks = max(query_blocks, min(idle, -(-n_queries // LEAST_QUERIES)))

    def search(key: tuple[pa.Scalar, ...], own: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if own.num_rows and asked.num_rows:
            own = own.sort_by("vec_id")
            ids = own.column("vec_id").to_numpy()
            index = BitSlices(matrix(own.column("numbers"), width).astype(np.int64))
            of, name = asked.column("vec_id").to_numpy(), asked.column("query").to_numpy()
            for i, query in enumerate(matrix(asked.column("numbers"), width).astype(np.int64)):
                at = index.top(query, k, np.arange(*np.searchsorted(ids, [of[i], of[i] + 1])))
                out.append((np.full(len(at), name[i]), np.full(len(at), of[i]), ids[at], index.rows[at] @ query))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("query", "query_id", "vec_id", "score"), columns, strict=True)))

    def blocks(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))).groupBy("row_block", "query_block")

    left = blocks(rows, "row_block", row_blocks, "query_block", query_blocks)
    right = blocks(queries, "query_block", query_blocks, "row_block", row_blocks)
    found = left.cogroup(right).applyInArrow(search, "query long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

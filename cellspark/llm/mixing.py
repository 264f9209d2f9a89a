"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of all text over its present share. A
document's number of copies is a Poisson draw with that mean, found by inverting the distribution at
a number that is hashed from the document's id and a seed, so the same document is drawn alike in
every run. Copies are then dealt over the cluster and ordered by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to this many bytes the rates are sent to every task; beyond, documents are joined in salted groups.
BROADCAST_BYTES = 8 << 20
SALTS = 64


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """(source, rate): mean number of copies that brings each source to its share of the characters.

    `weights` are target weights by source; sources that it lacks get none. Without it a source's
    weight is its present share to the power `exponent`, which lifts small sources. The total length
    stays as it is.
    """
    have = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        have = have.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        given = F.lit(0.0)
        for source, weight in weights.items():
            given = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(given)
        have = have.withColumn("weight", given)
    total = have.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    rate = F.col("weight") / F.col("all_weights") * F.col("all_sizes") / F.col("size")
    return have.join(F.broadcast(total)).select("source", F.when(F.col("all_weights") > 0, rate).otherwise(0.0).alias("rate"))


def inverse_poisson(rates: DataFrame) -> DataFrame:
    """(source, steps): the cumulative Poisson probabilities of each rate, as far as doubles tell them from 1."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    by_count = Window.partitionBy("source").orderBy("n")
    log_p = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.log("rate") - F.log("n"))
    terms = rates.where("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("n"))
    terms = terms.withColumn("p", F.exp(F.sum(log_p).over(by_count) - F.col("rate")))
    terms = terms.withColumn("upto", F.sum("p").over(by_count))
    return terms.groupBy("source").agg(F.sort_array(F.collect_list("upto")).alias("steps"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7, seed: int = 17) -> DataFrame:
    """Every document as often as its source's rate asks for, in an order that mixes all sources.

    `docs` has doc_id, text, source and any other columns. The result has the same columns and, last,
    copy_number (from 1; a column of that name in `docs` is replaced).

    A null source is a source of its own. Null and empty texts count one character, as every text
    does for its end. Rows with the same doc_id and source get the same number of copies. An empty
    table gives an empty result.
    """
    columns = [c for c in docs.columns if c != "copy_number"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col("source").alias("of_source"))
    steps = inverse_poisson(repetition_rates(docs, weights, exponent)).checkpoint()
    steps = steps.withColumnRenamed("source", "for_source")
    size = steps.agg(F.sum(F.coalesce(F.octet_length("for_source"), F.lit(0)) + 8 * F.size("steps") + 64)).first()[0] or 0
    same = F.col("of_source").eqNullSafe(F.col("for_source"))
    if size <= BROADCAST_BYTES:
        drawn = rows.join(F.broadcast(steps), same)
    else:
        salted = steps.withColumn("for_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = rows.withColumn("salt", F.pmod(F.xxhash64("row.doc_id"), F.lit(SALTS)))
        drawn = rows.join(salted, same & (F.col("salt") == F.col("for_salt")))
    draw = uniform(F.lit(seed), F.col("row.doc_id"))
    copies = F.size(F.filter("steps", lambda upto: upto <= draw))
    drawn = drawn.select("row", copies.alias("copies")).where("copies > 0")
    drawn = drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_number"))
    place = F.xxhash64(F.lit(seed + 1), F.col("row.doc_id"), F.col("copy_number"))
    shuffled = drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select(*(F.col("row")[c].alias(c) for c in columns), "copy_number")

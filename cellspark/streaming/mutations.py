"""Applying later puts as a stream onto a cell snapshot, reaching the same state as one batch merge.

Each coordinate keeps its winning candidate in streaming state: greatest ts, then a mutation over
a stored cell, then the greater mutation_id. Replays and restarts change nothing because the
winner of a set of puts does not depend on how they were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellspark.operators.versions import candidates, resolve
from cellspark.streaming.sinks import read_winners, upsert_batch
from cellspark.tables import COORDINATE

MUTATION_SCHEMA = T.StructType(
    [
        T.StructField("mutation_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def mutation_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Mutation files arriving in `folder`, as a stream."""
    r = spark.readStream.schema(MUTATION_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def apply_stream(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Newest put per coordinate kept in state; each batch writes the coordinates it changed."""
    win = stream.groupBy(*COORDINATE).agg(
        F.max(F.struct("ts", "mutation_id", "value")).alias("_w")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, out, batch_id, COORDINATE)

    return (
        win.writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_state(spark: SparkSession, snapshot: DataFrame, out: str) -> DataFrame:
    """Snapshot cells merged with the streamed puts: one row per coordinate with ts and value."""
    puts = read_winners(spark, out, COORDINATE).select(*COORDINATE, "_w.ts", "_w.value", "_w.mutation_id")
    merged = resolve(candidates(snapshot, puts))
    return merged.select(*COORDINATE, "ts", "value")

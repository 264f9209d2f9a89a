"""The language-model jobs over the tables of a folder, each as job(spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellspark.llm import (
    block_dedup,
    decontamination,
    language,
    main_text,
    mixing,
    near_dups,
    near_vectors,
    packing,
    phrases,
    suffix_dedup,
    token_alignment,
    top_scores,
)
from cellspark.llm.vectors import whole_vectors

TOKENIZER_FILE = "word_bpe_49k.json"
#: Vocabularies whose tokens are matched.
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names, which all tasks can read."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without strings of 50 bytes that an earlier one holds: sizes and a digest."""
    out = suffix_dedup.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"), 50)
    return out.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without windows of 50 words that an earlier one holds: sizes and a digest."""
    out = block_dedup.remove_passages(_table(spark, root, "documents").select("doc_id", "text"), 50)
    return out.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated or left out so that small sources gain weight, in mixed order."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, root, "pages")
    texts = main_text.extract(pages.select("page_id", "url", "html"), main_text.train_on(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of token sequences of 2048."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_path(), 2048)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dups.near_duplicates(_table(spark, root, "documents"), 85, 3)


def best_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th vector, the five others with the highest inner product of components in steps of 1/256."""
    rows = whole_vectors(_table(spark, root, "embeddings").select(F.col("vec_id").cast("long"), "embedding"))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * 256)).alias("numbers"))
    return top_scores.top_scores(rows, rows.where(F.col("vec_id") % 50 == 0), 5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that a quarter of the documents is kept from."""
    docs = _table(spark, root, "documents")
    model = language.train(docs.where(~language.is_held_out()))
    out = language.identify(docs.select("doc_id", "text"), model, reject=False)
    return out.select("doc_id", language.is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return near_vectors.near_vectors(_table(spark, root, "embeddings"), 0.9)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that occur together most strongly."""
    return phrases.collocations(_table(spark, root, "documents").select("lang", "text"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of every document under two vocabularies match."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES)
    return token_alignment.align_tokens(_table(spark, root, "documents"), *files)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in ten consecutive words of a benchmark item, and a digest of those items."""
    found = decontamination.find_benchmarks(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["n_words"])
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    found = found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"))
    return found.withColumn("contaminated", F.col("n_hit") > 0)

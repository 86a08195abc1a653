"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes what the one before has kept.  All but the last return the
columns of ``documents``.  An empty table passes every stage as an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, decontaminate, minhash_dedup, quality_rules, suffix_dedup
from vitrine.llm.text_blocks import row_key
from vitrine.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null and empty texts are too short, so they go.  Rows that repeat share one verdict.
    """
    return _only(docs, quality_rules.judge_quality(_by_row(docs), "row").filter("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates (four fifths of all runs of five words in common), keep the one with the least id.

    Texts with an id go before those without, and the row key decides between
    equal ids.  Rows that repeat both id and text are one document.
    """
    row = row_key("doc_id", "text").alias("row")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    groups = minhash_dedup.near_duplicates(docs.select(rank.alias("rank"), "text"), "rank")
    # Repeats are merged before rows move, so a document that was loaded very often fills no task.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    once = docs.groupBy(row).agg(F.min(F.struct(*others, "doc_id", "text")).alias("doc"))
    return once.join(groups.filter("kept").select("rank.row"), "row", "left_semi").select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur again, and what a cut leaves of characters it goes through.

    All rows stay, shorter texts as they are.  A null text becomes an empty
    one.  Rows that repeat are copies of each other and lose what they share.
    """
    cut = suffix_dedup.remove_repeats(docs, others=[c for c in docs.columns if c not in ("doc_id", "text")])
    text = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages.

    Null and empty texts hold none, so they stay.  Rows that repeat share one verdict.
    """
    hits = decontaminate.benchmark_hits(_by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row")
    return _only(docs, hits.filter(~decontaminate.is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit numbers.

    Null and empty texts have none.  Rows that repeat get equal ids.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks)


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with their row keys, as ids may be null or repeat."""
    return docs.select(row_key("doc_id", "text").alias("row"), "text")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("row"), row_key("doc_id", "text") == F.col("row"), "left_semi")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

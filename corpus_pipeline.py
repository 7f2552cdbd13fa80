"""From raw documents to packed training sequences, in five stages.

Each stage is stored before the next one reads it, so a lost executor or a failed
stage costs at most that stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import benchmark_hits
from encore.llm.near_duplicates import near_duplicates
from encore.llm.packing import cut_pieces, pack
from encore.llm.quality_classifier import KEEP_FROM, quality_scores
from encore.llm.quality_rules import quality_verdicts
from encore.llm.tokens import stored_tokens
from encore.session import materialize


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents within the fixed rules and the limits of their language and source."""
    return quality_verdicts(docs).where("quality.kept").select(*docs.columns)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the co-trained classifiers find good enough."""
    scores = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scores.where(F.col("quality_score") >= KEEP_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of a document
    that was loaded several times. Rows without ``doc_id`` all stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).unionAll(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    content = F.xxhash64("text").alias("_content")
    hits = benchmark_hits(docs.select("doc_id", "text", content), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = hits.where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), "_content").alias("leak")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("leak._content"))
    return docs.join(leaks, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    tokens = stored_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(cut_pieces(tokens))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

"""Corpus jobs over the ``documents`` and ``pages`` tables of a data folder.

Each job applies one operator to its whole table and returns digests of what the
operator produced: ids, counts, checksums and verdicts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.byte_tokens import byte_token_ids, decoded_bytes
from encore.llm.conversation_repair import conversation_digests, repair_plans, repaired_turns
from encore.llm.decontamination import benchmark_hits, words_in_spans
from encore.llm.html_text import extracted_text
from encore.llm.license_scan import license_notices
from encore.llm.near_duplicates import near_duplicates
from encore.llm.packing import cut_pieces, pack
from encore.llm.periodic_runs import repeated_words
from encore.llm.quality_classifier import KEEP_FROM, quality_scores
from encore.llm.quality_rules import quality_verdicts
from encore.llm.sharding import shuffle_into_shards
from encore.llm.token_files import read_token_files, write_token_files
from encore.llm.tokens import stored_tokens
from encore.llm.toxicity import toxicity_scores
from encore.session import materialize, run_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents, tokenised, into training sequences of 2048 ids; one row
    for each piece with its place and the checksum of its ids."""
    tokens = stored_tokens(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    pieces = cut_pieces(tokens).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(pieces)


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents as token files and describe what they hold
    when read back."""
    path = run_folder(spark, "token_files")
    write_token_files(stored_tokens(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json")), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def uniform_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts differ by one at most."""
    shards = shuffle_into_shards(_table(spark, sf_dir, "documents"), 16)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose sets of 4-word shingles are at least 80 % alike and
    keep the first of each group."""
    return near_duplicates(_table(spark, sf_dir, "documents"), shingle_size=4)


def adaptive_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by fixed rules and by limits that follow their language
    and source."""
    judged = quality_verdicts(_table(spark, sf_dir, "documents"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[f"quality.{c}" for c in columns])


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the passages of all benchmark items in all documents."""
    hits = benchmark_hits(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        words_in_spans(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find licence notices in all documents: the licences of each and the number of
    places."""
    found = license_notices(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    licenses = F.array_sort(F.array_distinct("notices.license"))
    return found.select("doc_id", licenses.alias("licenses"), F.size("notices").cast("long").alias("n_notices"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the toxicity of all documents. Documents whose id falls into one of four
    hash classes are held out: their labels are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, sf_dir, "labels").where(~held_out)
    scores = toxicity_scores(_table(spark, sf_dir, "documents").select("doc_id", "text"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def classified_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of all documents and say which are good enough to keep."""
    scores = quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return scores.select("doc_id", "quality_score", (F.col("quality_score") >= KEEP_FROM).alias("kept"))


def byte_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenise all documents with a multilingual rank file, and decode the ids again."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    tokens = _table(spark, sf_dir, "documents").select("doc_id", byte_token_ids(F.col("text"), ranks).alias("ids"))
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The faults of all conversations, their cheapest repair and a digest of what it
    leaves."""
    plans = materialize(repair_plans(turns), "repair_plans")
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    both = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    return both.withColumn("sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).withColumnRenamed("sha256", "repaired_sha256")


def repetitive_documents(docs: DataFrame) -> DataFrame:
    """The periodic runs of all documents: their number, the longest, and digests of all
    runs and of the texts without the repeats."""
    found = docs.select("doc_id", repeated_words(F.col("text")).alias("r")).select("doc_id", "r.*")
    longest = F.sort_array(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period)))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    top = found.withColumn("top", F.get(longest, F.lit(0)))
    length = -F.col("top.col1")
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start"),
        length.alias("length"),
        F.col("top.period"),
        F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

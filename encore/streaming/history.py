"""Export rows to clean plays, incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.history import clean_history
from encore.schemas import CLEAN_PLAYS
from encore.sources.exports import CORRUPT, split_corrupt
from encore.streaming.common import read_batches, run_stream, write_batch


def stream_clean_history(rows: DataFrame, sink: str, checkpoint: str, quarantine: str | None = None,
                         available_now: bool = True):
    """Append the clean plays of arriving export rows to the table at
    ``sink``. Rows of unreadable files (stream of export files) go to
    ``quarantine`` as one row per file."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if CORRUPT in batch.columns:
            batch, bad = split_corrupt(batch)
            if quarantine:
                write_batch(bad, quarantine, batch_id)
        write_batch(clean_history(batch), sink, batch_id)

    return run_stream(rows, process, checkpoint, available_now=available_now)


def read_clean_plays(spark: SparkSession, sink: str) -> DataFrame:
    """The clean plays written so far."""
    return read_batches(spark, sink, CLEAN_PLAYS).drop("batch_id")

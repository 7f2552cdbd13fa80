"""Batch-folder sinks and stream runs shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder under the job's sink.

    A batch that runs again after a failure replaces the folder of its
    earlier try, which only this job writes: that is what keeps the sink
    free of repeats."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only by batches before ``before``),
    with the ``batch_id`` column; no rows when nothing was written yet."""
    try:
        df = spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} BIGINT")
    return df if before is None else df.where(F.col(BATCH) < before)


def latest_rows(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the last batch (update-mode output)."""
    best = F.max(F.struct(F.col(BATCH), *[F.col(v) for v in values])).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{v}").alias(v) for v in values])


def run_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", available_now: bool = True, processing_time: str | None = None):
    """Start ``process`` on every micro-batch; with ``available_now`` it
    drains the input that is there and returns when done."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

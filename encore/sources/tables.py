"""Named Parquet tables in a data folder, read with their declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from encore.schemas import INPUTS, SONGS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name``; the declared schema keeps types stable and
    lets the scan prune columns and push filters into Parquet."""
    reader = spark.read
    if name in INPUTS:
        reader = reader.schema(INPUTS[name])
    return reader.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet to a new ``path``; an existing path is
    an error, so a job never deletes data it did not write in this run."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# A warehouse keeps every history load in a folder of its own and lists the finished
# ones, so a load replaces the tables of the one before in a single step, and a load
# that fails changes nothing.

def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_load_folder(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/loads/{uuid.uuid4().hex}"


def _last_load(spark: SparkSession, warehouse: str):
    finished = read_or_empty(spark, f"{warehouse.rstrip('/')}/finished_loads", "number BIGINT, folder STRING")
    return finished.orderBy(F.desc("number"), "folder").first()


def finish_load(spark: SparkSession, warehouse: str, folder: str) -> None:
    """Make the tables in ``folder`` the current ones of the warehouse."""
    last = _last_load(spark, warehouse)
    row = ((last.number if last else 0) + 1, folder.rsplit("/", 1)[1])
    spark.createDataFrame([row], "number BIGINT, folder STRING").coalesce(1).write.mode("append").parquet(
        f"{warehouse.rstrip('/')}/finished_loads")


def current_load(spark: SparkSession, warehouse: str) -> str:
    """The folder with the tables of the last finished load."""
    last = _last_load(spark, warehouse)
    if last is None:
        raise FileNotFoundError(f"no finished history load in {warehouse}")
    return f"{warehouse.rstrip('/')}/loads/{last.folder}"


def read_releases(spark: SparkSession, releases_dir: str) -> DataFrame:
    """Release rows that weekly runs stored, with the week they belong to."""
    return read_or_empty(spark, releases_dir, f"{SONGS}, week_start DATE, run STRING").drop("run")


def append_releases(rows: DataFrame, releases_dir: str) -> None:
    """Store the release rows of one run (with week_start) beside those of earlier runs."""
    (rows.withColumn("run", F.lit(uuid.uuid4().hex)).write.mode("append")
     .partitionBy("week_start", "run").parquet(releases_dir))

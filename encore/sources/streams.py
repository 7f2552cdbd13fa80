"""File streams over input tables and export folders."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import INPUTS
from encore.sources.exports import export_reader, with_source_path


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``: a file stream needs a pattern (or a
    folder) to watch, and the last character in brackets matches itself."""
    path = path.rstrip("/")
    return _glob.escape(path[:-1]) + f"[{path[-1]}]"


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Input table ``name`` of ``data_dir`` as a file stream: new Parquet files
    landing in the table are picked up by later triggers."""
    reader = spark.readStream.schema(INPUTS[name]).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(f"{data_dir.rstrip('/')}/{name}.parquet"))


def read_folder_stream(spark: SparkSession, folder: str, schema: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_export_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Audio export files landing one folder below ``root``, as export rows
    with ``source_path`` and the corrupt-record column of unreadable files."""
    reader = export_reader(spark, streaming=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_source_path(reader.json(f"{root.rstrip('/')}/*/"))

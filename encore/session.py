"""Session settings and shared run folders.

Jobs are written for a large cluster: adaptive execution re-plans joins and
shuffle partition counts at run time and splits skewed join partitions. Run
folders live under the cluster's shared ``spark.checkpoint.dir``, so
materialised tables and stream checkpoints survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (play hours and release weeks
# are defined in UTC) and adaptive query execution with skew-join splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Session defaults: the web UI stays off (it opens a port the jobs never need).
SESSION_CONF = {"spark.ui.enabled": "false"}


def build_session(master: str | None = None, app_name: str = "encore", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_job_conf(spark)
    return spark


def pin_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that run folders lie in: ``spark.checkpoint.dir``, or else
    the session's warehouse folder.

    On a cluster a warehouse on a local disk is refused: each executor would write
    to its own disk, and later reads would miss those files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and root.startswith(("/", "file:")):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/encore/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/encore/rdd")


def stored_folder(df, name: str) -> str:
    """Write ``df`` as a Parquet table to a fresh run folder, and name the folder."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return path


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh run folder under the shared
    checkpoint root and return the table read back.

    Used at layer boundaries (dimensions, catalog, feature table): later steps
    scan a stored table with column pruning and filter pushdown instead of
    re-planning and recomputing a deep lineage, and the stored table survives
    the loss of the executors that computed it.
    """
    return df.sparkSession.read.parquet(stored_folder(df, name))

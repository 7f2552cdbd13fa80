"""encore: listening analytics and group playlist recommendation on Apache Spark.

The package turns streaming-history exports and landed web-API responses into a
song catalog, per-song and per-listener features, and repeatable group playlists.
Every job is a DataFrame plan; Python runs on executors only where a pluggable
genre scorer is supplied.

Layout:
    sources    readers and writers for tables, export files, landed responses
    functions  column expressions shared by the jobs
    operators  DataFrame -> DataFrame building blocks
    plans      whole jobs that read named tables from a data folder
    streaming  incremental versions of the jobs with checkpointed progress
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""Id-list files: one JSON array of track ids per playlist file.

Files are laid out as ``<root>/playlist_id=<id>/<file>``, so the playlist id
comes from partition discovery and each file is read whole as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_id_lists(spark: SparkSession, root: str) -> DataFrame:
    """Rows (playlist_id, pos, song_id), one per array element, 0-based pos.
    A missing folder reads as no rows."""
    empty = spark.createDataFrame([], "playlist_id STRING, pos INT, song_id STRING")
    try:
        # The declared type keeps ids such as 007 as they are.
        files = spark.read.schema("value STRING, playlist_id STRING").option("wholetext", True).text(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    return (files.select("playlist_id",
                         F.posexplode(F.from_json("value", "ARRAY<STRING>")).alias("pos", "song_id"))
            .select("playlist_id", F.col("pos").cast("int").alias("pos"), "song_id"))


def write_id_lists(rows: DataFrame, root: str) -> None:
    """Write (playlist_id, pos, song_id) rows as one JSON array per playlist,
    elements in ``pos`` order. A playlist's list is bounded by the playlist
    length, so it is gathered into one row."""
    lists = (rows.groupBy("playlist_id")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "song_id"))).alias("items"))
             .select("playlist_id", F.to_json(F.col("items.song_id")).alias("value")))
    lists.write.partitionBy("playlist_id").text(root)

from encore.schemas import HEARD_SONGS
from encore.sources.csv_io import read_csv, write_csv
from encore.sources.id_lists import read_id_lists, write_id_lists
from tests.conftest import rows_of


def test_csv_round_trip_is_lossless(spark, scratch):
    rows = [
        ("a", "", None, "plain"),
        ("b", 'say "hi", then', "line\nbreak", "  padded  "),
        ("c", "NA", "None", "null"),
        ("d", "Ünïcødé ✓", "\\N-ish", ","),
        ("e", None, "", '"'),
        ("f", "\\N", "\\", "\\\\N"),
    ]
    df = spark.createDataFrame(rows, HEARD_SONGS)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", HEARD_SONGS)
    assert rows_of(back) == rows_of(df)


def test_id_lists_round_trip_and_missing_folder(spark, scratch):
    queue = spark.createDataFrame([("p1", 0, "x"), ("p1", 1, "y"), ("p1", 2, "y"), ("007", 0, "z")],
                                  "playlist_id STRING, pos INT, song_id STRING")
    write_id_lists(queue, f"{scratch}/queue")
    assert rows_of(read_id_lists(spark, f"{scratch}/queue")) == rows_of(queue)
    assert read_id_lists(spark, f"{scratch}/no-ledger-yet").count() == 0


def test_bulk_load_appends(spark, scratch):
    from encore.sources.csv_io import bulk_load_csv
    df = spark.createDataFrame([("a", "x", None, "al")], HEARD_SONGS)
    write_csv(df, f"{scratch}/in")
    bulk_load_csv(spark, f"{scratch}/in", f"{scratch}/table", HEARD_SONGS)
    bulk_load_csv(spark, f"{scratch}/in", f"{scratch}/table", HEARD_SONGS)
    assert spark.read.parquet(f"{scratch}/table").count() == 2

"""Listening reports on hand-worked plays (all rows are made up for the tests)."""

from pytest import approx

from encore.operators import analytics
from tests.conftest import rows_of, ts

PLAYS = "listener STRING, played_at TIMESTAMP, song_id STRING, ms_played BIGINT"
MINUTE = 60_000


def test_sessions_split_at_pauses_over_thirty_minutes(spark):
    day = "2024-05-03"
    plays = [("ann", ts(day, 10), "a", 3 * MINUTE), ("ann", ts(day, 10, 30), "b", 3 * MINUTE),
             ("ann", ts(day, 11, 1), "c", 3 * MINUTE)]
    got = analytics.listener_session_lengths(spark.createDataFrame(plays + plays, PLAYS))
    assert rows_of(got) == [("ann", 2, 18.0)]


def test_a_session_continues_over_the_end_of_a_month(spark):
    plays = [("bob", ts("2024-01-31", 12), "a", MINUTE), ("bob", ts("2024-01-31", 20), "a", MINUTE),
             ("bob", ts("2024-01-31", 23, 50), "a", MINUTE), ("bob", ts("2024-02-01", 0, 10), "b", MINUTE),
             ("bob", ts("2024-02-01", 9), "b", MINUTE)]
    got = analytics.listener_session_lengths(spark.createDataFrame(plays, PLAYS))
    assert rows_of(got) == [("bob", 4, 1.0)]  # lengths 1, 1, 21 and 1


def test_year_review_counts_repeated_exports_once(spark):
    plays = [("ann", ts("2023-12-31", 23), "a", 2 * MINUTE), ("ann", ts("2023-12-31", 23), "a", MINUTE),
             ("ann", ts("2024-01-01", 1), "a", MINUTE), ("ann", ts("2024-01-02", 1), "b", MINUTE)]
    got = rows_of(analytics.listener_year_review(spark.createDataFrame(plays, PLAYS)))
    assert got == [("ann", 2023, 1, approx(2.0), 1, 1, "a"), ("ann", 2024, 2, approx(2.0), 2, 1, "a")]


def test_reports_of_no_plays_are_empty(spark):
    none = spark.createDataFrame([], PLAYS)
    assert rows_of(analytics.listener_session_lengths(none)) == rows_of(analytics.listener_year_review(none)) == []

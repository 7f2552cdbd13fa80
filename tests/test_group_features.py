"""Group features brought up to date against building them from all plays."""

import os
import random

from encore.operators.features import build_features, group_play_counts
from encore.plans.context import Context
from encore.plans.group_features import add_group_plays, read_group_features, store_group_features
from encore.schemas import FEATURE_COLUMNS, PLAYS
from tests.conftest import rows_of, ts


def test_updates_equal_a_rebuild(spark, scratch, data_root):
    ctx = Context(spark, os.path.join(data_root, "sf0.001"))
    members = ctx.default_members
    tables = (ctx.songs, ctx.artists, ctx.genre_labels)
    songs = [r.song_id for r in ctx.songs.select("song_id").orderBy("song_id").limit(30).collect()]
    rng = random.Random(3)

    def plays(n, listeners, of=songs):
        return [(ts("2024-03-01", rng.randrange(24)), rng.choice(of), rng.choice(listeners), rng.choice([True, False, None]))
                for _ in range(n)]

    # Made-up plays: all members, then one of them and a stranger, then none, then songs outside the catalog.
    lots = [plays(80, members), plays(15, [members[1], "stranger"]), [], plays(5, members[2:], ["unknown", songs[0]])]
    store_group_features(f"{scratch}/group", *tables, spark.createDataFrame(lots[0], PLAYS), members)
    for n in range(1, len(lots)):
        got = add_group_plays(f"{scratch}/group", ctx.songs, spark.createDataFrame(lots[n], PLAYS), members)
        so_far = spark.createDataFrame(sum(lots[: n + 1], []), PLAYS)
        want = build_features(*tables, so_far, members, group_play_counts(so_far, members))
        assert rows_of(got, *FEATURE_COLUMNS) == rows_of(want)
        known = [p for p in lots[n] if p[1] in songs and p[2] in members]
        assert sum(r.new_plays for r in got.collect()) == len(known)
    assert rows_of(read_group_features(spark, f"{scratch}/group")) == rows_of(got)

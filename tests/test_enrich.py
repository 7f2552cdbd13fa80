import json

from pyspark.sql import functions as F

from encore.functions.columns import first_genre, stable_id
from encore.functions.genre_scorer import lexical_label
from encore.operators import enrich
from tests.conftest import rows_of, ts

LABELS = ["pop", "rock", "rap", "country", "indie", "folk", "metal", "jazz", "r&b", "electronic",
          "hip hop", "punk", "classical", "alternative"]
RESP = "k STRING, status INT, fetched_at TIMESTAMP, body STRING"


def test_first_genre_cases(spark):
    cases = [("Indie Rock[1], Pop", "indie rock"), ("Rock;Pop", "rock"), (" , ", None), (None, None),
             ("", None), ("\tJazz [12]\n;x", "jazz")]
    df = spark.createDataFrame(cases, "tags STRING, want STRING")
    got = df.select(first_genre(F.col("tags")).alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]
    literal = spark.createDataFrame([("Rock;Pop",)], "tags STRING").select(first_genre(F.col("tags"), ",").alias("g"))
    assert literal.first().g == "rock;pop"


def test_lexical_label(spark):
    df = spark.createDataFrame([("alternative rock",), ("hip-hop",), ("indie pop",), ("80s",), (None,)], "g STRING")
    got = [r.l for r in df.select(lexical_label(F.col("g"), LABELS).alias("l")).collect()]
    assert got == ["alternative", "hip hop", "indie", "pop", None]


def test_tag_artists_latest_usable_lookup(spark):
    def body(names):
        return json.dumps({"toptags": {"tag": [{"name": n, "count": 1} for n in names]}})

    responses = spark.createDataFrame([
        ("Ann", 200, ts("2025-01-01", 0), body(["old"])),
        ("Ann", 200, ts("2025-01-02", 0), body(["Rock", "", "pop"])),
        ("Ann", 200, ts("2025-01-03", 0), '{"toptags": {"tag": [{"name": "trunc'),
        ("Bob", 404, ts("2025-01-01", 0), '{"error": 6}'),
        ("Cat", 200, ts("2025-01-01", 0), body([])),
        ("ann", 200, ts("2025-01-01", 0), body(["other case"])),
    ], RESP).withColumnRenamed("k", "artist_name")
    artists = spark.createDataFrame([("Ann",), ("Bob",), ("Cat",), ("Dan",)], "artist STRING")
    got = rows_of(enrich.tag_artists(artists, responses))
    assert got == [("Ann", "Rock;;pop"), ("Bob", ""), ("Cat", ""), ("Dan", "")]


def test_classify_with_a_python_scorer(spark):
    genres = spark.createDataFrame([("a", "t", "jazz fusion"), ("b", "t", "jazz fusion"), ("c", "t", "boom"),
                                    ("d", "", None)], "artist STRING, genres STRING, main_genre STRING")

    def make_scorer():
        calls = []

        def score(texts, labels):
            calls.extend(texts)
            if any("boom" in t for t in texts):
                raise RuntimeError("scorer failed")  # made-up failure for the test
            return ["jazz" for _ in texts]
        return score

    got = rows_of(enrich.classify_artist_genres(genres, LABELS, make_scorer), "artist", "predicted_genre")
    assert got == [("a", "jazz"), ("b", "jazz"), ("c", None), ("d", None)]


def test_enrich_tracks_and_resolve(spark):
    def body(name="Song", artists=({"id": "x", "name": "The Band"},), pop=10, **extra):
        d = {"name": name, "artists": list(artists), "album": {"id": "al", "name": "Album", "release_date": "2020-05"},
             "duration_ms": 1000, "explicit": None, "popularity": pop}
        d.update(extra)
        return json.dumps(d)
    responses = spark.createDataFrame([
        ("t1", 200, ts("2025-01-01", 0), body(name="Old")),
        ("t1", 200, ts("2025-01-02", 0), body()),
        ("t1", 429, ts("2025-01-03", 0), '{"error": "rate"}'),
        ("t2", 404, ts("2025-01-01", 0), '{"error": "missing"}'),
        ("t3", 200, ts("2025-01-01", 0), body(artists=())),
        ("t4", 200, ts("2025-01-01", 0), body(pop=None)),
        ("t5", 200, ts("2025-01-01", 0), body(artists=({"id": "y", "name": " the band "},))),
        ("t6", 200, ts("2025-01-01", 0), body()[:30]),
    ], RESP).withColumnRenamed("k", "request_key")
    heard = spark.createDataFrame([(f"t{i}", "n", "a", "b") for i in range(1, 8)],
                                  "song_id STRING, song_name STRING, artist STRING, album STRING")
    tracks = enrich.enrich_tracks(heard, responses)
    assert rows_of(tracks, "song_id", "song_name", "explicit", "release_date") == [
        ("t1", "Song", None, "2020-05"), ("t5", "Song", None, "2020-05")]
    dims = spark.createDataFrame([(7, "The Band", 1)], "artist_id BIGINT, artist_name STRING, genre_id INT")
    assert rows_of(enrich.resolve_song_artists(tracks, dims), "song_id", "artist_id") == [("t1", 7), ("t5", 7)]


def test_genre_dimensions_ids(spark):
    classified = spark.createDataFrame([("The Band", "", None, "rock"), (" the band ", "", None, "pop"),
                                        ("Solo", "", None, None), ("straße", "", None, "jazz")],
                                       "artist STRING, genres STRING, main_genre STRING, predicted_genre STRING")
    followed = spark.createDataFrame([("ext", 99, "THE BAND ", ts("2024-01-01", 0))],
                                     "external_id STRING, artist_id BIGINT, artist_name STRING, followed_at TIMESTAMP")
    labels = spark.createDataFrame([(i, n) for i, n in enumerate(LABELS)], "genre_id INT, genre_name STRING")
    dims = {r.artist_name: r for r in enrich.build_genre_dimensions(classified, followed, labels).collect()}
    assert set(dims) == {" the band ", "Solo", "straße"}
    assert dims[" the band "].artist_id == 99 and dims[" the band "].genre_id == 0
    assert dims["Solo"].genre_id is None
    want = spark.createDataFrame([("STRASSE",)], "n STRING").select(stable_id(F.col("n")).alias("i")).first().i
    assert dims["straße"].artist_id == want == int(__import__("hashlib").md5(b"STRASSE").hexdigest()[:15], 16)


def test_enrichment_failures(spark):
    t = spark.createDataFrame([("a", 500, ts("2025-01-01", 0), "x"), ("a", 404, ts("2025-01-02", 0), "x"),
                               ("b", 200, ts("2025-01-01", 0), "<html>"), ("c", 200, ts("2025-01-01", 0), "{}")], RESP)
    empty = spark.createDataFrame([], RESP)
    got = rows_of(enrich.enrichment_failures(t.withColumnRenamed("k", "request_key"),
                                             empty.withColumnRenamed("k", "artist_name"),
                                             empty.withColumnRenamed("k", "artist_external_id"),
                                             empty.withColumnRenamed("k", "album_id")))
    assert got == [("track", "a", 404, "http_error", 2), ("track", "b", 200, "bad_body", 1)]

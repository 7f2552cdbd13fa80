"""Enrichment from landed lookups: artist tags, main genres, genre labels,
track metadata, the artists dimension and the song catalog."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import first_genre, normal_name, stable_id
from encore.functions.genre_scorer import Scorer, lexical_label, model_labeller
from encore.operators.genre_vectors import label_genres_by_tags
from encore.schemas import SONG_COLUMNS
from encore.sources.responses import field, latest, usable

TAGS_TYPE = "ARRAY<STRUCT<name: STRING>>"
TRACK_ARTISTS_TYPE = "ARRAY<STRUCT<id: STRING, name: STRING>>"


def artist_tag_strings(tag_responses: DataFrame) -> DataFrame:
    """Per artist name, the ';'-joined tag names of its latest usable lookup
    (status 200, JSON with a toptags.tag array); blank names stay as empty
    items. Ties on fetch time go to the greater tag string."""
    tags = (usable(tag_responses)
            .withColumn("tags", field(F.col("doc"), "$.toptags.tag", TAGS_TYPE))
            .where(F.col("tags").isNotNull())
            .select("artist_name", "fetched_at",
                    F.array_join(F.col("tags.name"), ";", "").alias("genres")))
    return latest(tags, ["artist_name"], ["fetched_at", "genres"], ["genres"])


def tag_artists(artists: DataFrame, tag_responses: DataFrame) -> DataFrame:
    """Every listed artist with its tag string; '' when no usable lookup."""
    tags = artist_tag_strings(tag_responses)
    return (artists.join(tags, artists["artist"] == tags["artist_name"], "left")
            .select("artist", F.coalesce(F.col("genres"), F.lit("")).alias("genres")))


def first_genre_of_tags(artist_tags: DataFrame, separators: str = ",;") -> DataFrame:
    """Add main_genre, the first cleaned tag (NULL when there is none)."""
    return artist_tags.withColumn("main_genre", first_genre(F.col("genres"), separators))


def distinct_first_genres(first_genres: DataFrame) -> DataFrame:
    """Distinct non-NULL main genres: each is classified once."""
    return first_genres.select("main_genre").where(F.col("main_genre").isNotNull()).distinct()


def label_genres(genres: DataFrame, labels: Sequence[str],
                 make_scorer: Callable[[], Scorer] | None = None) -> DataFrame:
    """(main_genre, predicted_genre) for distinct genre values; the built-in
    lexical rule unless a Python scorer factory is given."""
    if make_scorer is None:
        return genres.select("main_genre", lexical_label(F.col("main_genre"), labels).alias("predicted_genre"))
    return model_labeller(genres, "main_genre", labels, make_scorer)


def classify_artist_genres(first_genres: DataFrame, labels: Sequence[str],
                           make_scorer: Callable[[], Scorer] | None = None, by_tags: bool = False) -> DataFrame:
    """Every artist with the label predicted for its main genre (NULL genre:
    NULL label). Distinct values are labelled once and joined back. With ``by_tags``,
    labels follow from the tags that artists carry together (see ``genre_vectors``)."""
    genres = distinct_first_genres(first_genres)
    if by_tags:
        predicted = label_genres_by_tags(genres, first_genres, labels).drop("similarity")
    else:
        predicted = label_genres(genres, labels, make_scorer)
    return (first_genres.join(predicted, "main_genre", "left")
            .select("artist", "genres", "main_genre", "predicted_genre"))


def genre_label_names(genre_labels: DataFrame) -> list[str]:
    """The names on the label list, in genre_id order."""
    return [r.genre_name for r in genre_labels.orderBy("genre_id").select("genre_name").collect()]


def build_genre_dimensions(classified: DataFrame, followed: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """The artists dimension: one row per normal form of artist name.

    artist_name is the smallest original name of the form; artist_id the
    smallest followed-artist id of the same form, else a 60-bit MD5 id of the
    form; genre_id the label id of that name's predicted genre.
    """
    per_form = (classified.groupBy(normal_name(F.col("artist")).alias("normal"))
                .agg(F.min(F.struct("artist", "predicted_genre")).alias("first"))
                .select("normal", F.col("first.artist").alias("artist_name"),
                        F.col("first.predicted_genre").alias("predicted_genre")))
    followed_ids = (followed.groupBy(normal_name(F.col("artist_name")).alias("normal"))
                    .agg(F.min("artist_id").alias("followed_id")))
    # The label table is fixed at a handful of rows.
    labels = F.broadcast(genre_labels.select("genre_id", F.col("genre_name").alias("predicted_genre")))
    return (per_form.join(followed_ids, "normal", "left")
            .join(labels, "predicted_genre", "left")
            .select(F.coalesce(F.col("followed_id"), stable_id(F.col("normal"))).alias("artist_id"),
                    "artist_name", F.col("genre_id").cast("int").alias("genre_id")))


def enrich_tracks(heard: DataFrame, track_responses: DataFrame) -> DataFrame:
    """Track metadata of heard songs from their latest usable lookup. A song
    drops out without one, or when that body lacks name, album name,
    duration, popularity or a first artist. Lookups of other songs are left out
    before their bodies are parsed."""
    doc = F.col("doc")
    asked = track_responses.join(heard.select(F.col("song_id").alias("request_key")), "request_key", "left_semi")
    fields = (usable(asked).select(
        F.col("request_key").alias("song_id"), "fetched_at",
        field(doc, "$.name", "STRING").alias("song_name"),
        F.get(field(doc, "$.artists", TRACK_ARTISTS_TYPE), 0).getField("name").alias("artist"),
        field(doc, "$.album.name", "STRING").alias("album"),
        field(doc, "$.album.id", "STRING").alias("album_id"),
        field(doc, "$.duration_ms", "BIGINT").alias("duration_ms"),
        field(doc, "$.explicit", "BOOLEAN").alias("explicit"),
        field(doc, "$.popularity", "INT").alias("popularity"),
        field(doc, "$.album.release_date", "STRING").alias("release_date"),
        F.size(F.coalesce(field(doc, "$.artists", "ARRAY<VARIANT>"), F.array())).alias("n_artists"),
    ))
    values = ["song_name", "artist", "album", "album_id", "duration_ms", "explicit",
              "popularity", "release_date", "n_artists"]
    best = latest(fields, ["song_id"], ["fetched_at"], values)
    return (best.where(F.col("song_name").isNotNull() & F.col("album").isNotNull()
                       & F.col("duration_ms").isNotNull() & F.col("popularity").isNotNull()
                       & (F.col("n_artists") > 0))
            .drop("n_artists"))


def resolve_song_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Artist id of each song's artist, matched on the normal form of the
    name; the dimension holds one row per form, so no song is repeated."""
    dim = artists.select(normal_name(F.col("artist_name")).alias("normal"), "artist_id")
    return (tracks.select("song_id", "artist", normal_name(F.col("artist")).alias("normal"))
            .join(dim, "normal", "left")
            .select("song_id", "artist", "artist_id"))


def build_catalog(tracks: DataFrame, resolved: DataFrame, heard: DataFrame,
                  stored_releases: DataFrame | None = None) -> DataFrame:
    """The songs catalog: enriched songs with resolved artist ids and a heard
    flag, then stored release rows whose song id is still absent."""
    heard_ids = heard.select("song_id").distinct().withColumn("is_listened_before", F.lit(True))
    songs = (tracks.join(resolved.select("song_id", "artist_id"), "song_id", "left")
             .join(heard_ids, "song_id", "left")
             .withColumn("is_listened_before", F.coalesce(F.col("is_listened_before"), F.lit(False)))
             .select(*SONG_COLUMNS))
    if stored_releases is None:
        return songs
    from encore.operators.releases import insert_new_songs
    return songs.unionByName(insert_new_songs(songs, stored_releases).select(*SONG_COLUMNS))


def enrichment_failures(track_responses: DataFrame, tag_responses: DataFrame,
                        album_responses: DataFrame, album_track_responses: DataFrame) -> DataFrame:
    """Lookup keys with no usable response: last status (latest fetch, ties
    to the larger status), 'http_error' when no call returned 200, else
    'bad_body', and the number of attempts."""
    def keyed(df: DataFrame, source: str, key: str) -> DataFrame:
        ok = (F.col("status") == 200) & F.try_parse_json(F.col("body")).isNotNull()
        return df.select(F.lit(source).alias("source"), F.col(key).alias("lookup_key"),
                         "status", "fetched_at", ok.alias("ok"))

    calls = (keyed(track_responses, "track", "request_key")
             .unionByName(keyed(tag_responses, "tag", "artist_name"))
             .unionByName(keyed(album_responses, "album", "artist_external_id"))
             .unionByName(keyed(album_track_responses, "album_tracks", "album_id")))
    return (calls.groupBy("source", "lookup_key")
            .agg(F.max(F.struct("fetched_at", "status")).getField("status").alias("last_status"),
                 F.max(F.col("ok").cast("int")).alias("any_ok"),
                 F.max((F.col("status") == 200).cast("int")).alias("any_200"),
                 F.count(F.lit(1)).alias("attempts"))
            .where(F.col("any_ok") == 0)
            .select("source", "lookup_key", "last_status",
                    F.when(F.col("any_200") == 1, F.lit("bad_body")).otherwise(F.lit("http_error")).alias("reason"),
                    "attempts"))

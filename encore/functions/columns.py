"""Column expressions for plays, names, genres, ids and release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# URI prefix of a track in export files and in the playlist API.
TRACK_URI_PREFIX = "spotify:track:"

# Leading or trailing Unicode white space (spaces, tabs, line breaks, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_track_uri(uri: Column) -> Column:
    """Remove every literal track-URI prefix; other URIs pass through."""
    return F.replace(uri, F.lit(TRACK_URI_PREFIX), F.lit(""))


def format_track_uri(song_id: Column) -> Column:
    """Turn a bare track id back into a track URI."""
    return F.concat(F.lit(TRACK_URI_PREFIX), song_id)


def parse_play_time(ts: Column) -> Column:
    """Export time text as a UTC instant. Text that does not parse fails the
    job, whatever the session's ANSI setting."""
    parsed = F.when(ts.rlike(r"^\d{4}-\d{2}-\d{2}"), ts.try_cast("timestamp"))  # a bare time has no day
    return F.when(ts.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparsable play time: "), ts))).otherwise(parsed)


def listener_from_folder(folder: Column) -> Column:
    """The last white-space separated word of an export folder name."""
    return F.regexp_extract(folder, r"(?U)(\S+)\s*$", 1)


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


# Daypart bounds in UTC hours, inclusive, tested in this order (first wins):
# 10-17 is MORNING, 17-23 is AFTERNOON (so 18-23 in effect), the rest NIGHT.
DAYPARTS = (("MORNING", 10, 17), ("AFTERNOON", 17, 23))
NIGHT = "NIGHT"


def daypart(ts: Column, bounds=DAYPARTS, other: str = NIGHT) -> Column:
    """Daypart of a play time; NULL time falls into ``other``."""
    hour = utc_hour(ts)
    expr = None
    for name, low, high in bounds:
        cond = hour.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def normal_name(name: Column) -> Column:
    """Artist names compared without case or surrounding white space; the
    upper-casing is the full Unicode mapping ('ß' becomes 'SS')."""
    return F.upper(strip_space(name))


def clean_genres(tags: Column, separators: str = ",;") -> Column:
    """The genres of a tag string: drop '[digits]' markers, lower-case, split on
    any of ``separators``, strip items, leave out empty ones."""
    cleaned = F.lower(F.regexp_replace(tags, r"\[\d+\]", ""))
    split_on = "[" + "".join("\\" + c for c in separators) + "]"
    items = F.transform(F.split(cleaned, split_on), strip_space)
    return F.filter(items, lambda item: item != F.lit(""))


def first_genre(tags: Column, separators: str = ",;") -> Column:
    """Main genre of a tag string: the first of its genres."""
    return F.get(clean_genres(tags, separators), 0)


def stable_id(text: Column) -> Column:
    """A 60-bit id: the first 15 hex digits of the MD5 of the UTF-8 text."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def sample_key(seed, song_id: Column) -> Column:
    """Seeded pseudo-random sort key of a song; ordering by it and taking the
    first n rows is a uniform sample that no partitioning can change."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat_ws(":", seed_col.cast("string"), song_id))


def release_day(release_date: Column) -> Column:
    """The day a release date stands for: 'YYYY-MM-DD' itself, 'YYYY-MM' the
    day before that month starts, 'YYYY' 31 December of the year before, so
    that text comparison and week assignment agree."""
    n = F.length(release_date)
    return (
        F.when(n == 4, F.date_sub(F.try_to_date(F.concat(release_date, F.lit("-01-01")), "yyyy-MM-dd"), 1))
        .when(n == 7, F.date_sub(F.try_to_date(F.concat(release_date, F.lit("-01")), "yyyy-MM-dd"), 1))
        .otherwise(F.try_to_date(release_date, "yyyy-MM-dd"))
    )


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)

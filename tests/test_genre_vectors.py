"""Genre labels from tags that occur together. The tag lists are made up for the test, as
listeners might tag artists of these genres."""

import pytest

from encore.operators.enrich import classify_artist_genres, first_genre_of_tags

LABELS = ["pop", "rock", "rap", "country", "indie", "folk", "metal", "jazz", "r&b", "electronic", "hip hop", "punk",
          "classical", "alternative"]

ARTISTS = """
techno;electronic;house;seen live
techno;minimal;electronic
house;electronic;dance;pop
ambient;electronic;idm
ambient;drone;electronic;chillout
idm;electronic;techno
bebop;jazz;saxophone
swing;jazz;big band
bebop;jazz;piano
big band;swing;jazz;seen live
baroque;classical;piano
opera;classical;baroque
romantic;classical;piano;opera
thrash;metal;heavy
death growls;metal;thrash
heavy;metal;rock
grunge;rock;seen live;90s
grunge;alternative;rock;90s
stoner;rock;heavy
garage;rock;60s
bluegrass;country;banjo
americana;country;folk
honky tonk;country;bluegrass
singer-songwriter;folk;acoustic
acoustic;folk;banjo;singer-songwriter
trap;rap;southern
drill;rap;trap
boom bap;hip-hop;90s
boom bap;Hip Hop;turntablism
turntablism;hip hop;instrumental
soul;r&b;motown
neo-soul;r&b;soul
motown;soul;r&b;60s
hardcore;punk;diy
oi;punk;hardcore
emo;punk;diy
shoegaze;indie;dreamy
lo-fi;indie;dreamy;shoegaze
k-idols;pop;dance
eurovision;pop;dance
indie folk;folk;acoustic;indie
""".split("\n")

EXPECTED = {
    "techno": "electronic", "ambient": "electronic", "idm": "electronic", "house": "electronic", "bebop": "jazz", "swing": "jazz",
    "big band": "jazz", "baroque": "classical", "opera": "classical", "romantic": "classical", "thrash": "metal",
    "death growls": "metal", "grunge": "rock", "stoner": "rock", "garage": "rock", "bluegrass": "country", "americana": "country",
    "honky tonk": "country", "singer-songwriter": "folk", "acoustic": "folk", "trap": "rap", "drill": "rap", "boom bap": "hip hop",
    "turntablism": "hip hop", "soul": "r&b", "neo-soul": "r&b", "motown": "r&b", "hardcore": "punk", "oi": "punk", "emo": "punk",
    "shoegaze": "indie", "lo-fi": "indie", "k-idols": "pop", "eurovision": "pop",
}


@pytest.fixture(scope="module")
def tagged(spark):
    odd = [(f"odd {i}", genres) for i, genres in enumerate(["", "folkk", "Jazz[1]", " ; ", "indie folk"])]
    rows = [(f"artist {i}", genres) for i, genres in enumerate(filter(None, ARTISTS))]
    return first_genre_of_tags(spark.createDataFrame(rows + odd, "artist string, genres string"))


def _right(table):
    found = {r.main_genre: r.predicted_genre for r in table.collect()}
    return [found[genre] == label for genre, label in EXPECTED.items() if genre in found]


def test_genres_without_words_in_common_get_their_label(tagged):
    by_tags, by_spelling = (_right(classify_artist_genres(tagged, LABELS, by_tags=how)) for how in (True, False))
    assert sum(by_tags) >= 0.95 * len(by_tags) and sum(by_spelling) < 0.3 * len(by_spelling)


def test_spelling_decides_where_tags_say_nothing(tagged):
    rows = {r.artist: r.predicted_genre for r in classify_artist_genres(tagged, LABELS, by_tags=True).collect()}
    assert len(rows) == tagged.count()
    assert [rows[f"odd {i}"] for i in range(4)] == [None, "folk", "jazz", None] and rows["odd 4"] in ("indie", "folk")


def test_no_artists(tagged):
    assert classify_artist_genres(tagged.limit(0), LABELS, by_tags=True).count() == 0

"""Corpus operators against plain-Python versions of their rules.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from encore.llm import near_duplicates as near
from encore.llm.components import connected_components
from encore.llm.decontamination import benchmark_hits, words_in_spans
from encore.llm.html_text import extracted_text, main_text
from encore.llm.license_scan import NOTICES, find_notices, license_notices
from encore.llm.near_duplicates import near_duplicates, similarity_sketches
from encore.llm.packing import closest_filling, cut_pieces, pack, sequence_plan
from encore.llm.quality_classifier import co_train, log_odds, quality_scores
from encore.llm.quality_rules import quality_verdicts
from encore.llm.sharding import _large_draw, block_counts, shuffle_into_shards
from encore.llm.token_files import code_lengths, decode_documents, encode_documents, read_token_files, write_token_files
from encore.llm.tokens import stored_tokens
from encore.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, shard string, quality string, score string"
TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")


def _words(rng, n):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ren", "tu", "És"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, near and exact copies, and odd rows: nulls, empty, blank, very
    long and repeated ones."""
    rng = random.Random(3)
    texts = [_words(rng, rng.randint(30, 200)) for _ in range(60)]
    texts += [texts[0], texts[1] + " one more", texts[2].replace("ka", "KA"), texts[3] + "\n" + texts[3]]
    texts += ["", " \n\t ", None, "one", "x" * 5000, _words(rng, 20_000), "a  b\tc d \x1c e's DON'T, <|endoftext|>"]
    out = [(i, text, rng.choice(["en", None]), "s1", "x", "x", "x") for i, text in enumerate(texts)]
    return [*out, out[5], (None, texts[0], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_exact_sizes_and_keep_all_rows(docs, rows, empty):
    found = shuffle_into_shards(docs, 7).collect()
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    assert shuffle_into_shards(empty, 7).count() == 0


def test_communication_matrix_fills_every_target():
    sizes, room = np.array([5, 0, 40, 17]), np.array([20, 21, 21])
    matrix = np.array([block_counts(1, sizes, room, b) for b in range(4)])
    assert matrix.min() >= 0 and (matrix.sum(axis=0) == room).all() and (matrix.sum(axis=1) == sizes).all()


def test_draws_from_large_populations():
    rng = np.random.default_rng(2)
    for good, bad, taken in ((8192, 950_000_000, 65_536), (5 * 10**11, 10**12, 10**6), (10**12, 3, 10**12), (0, 10**10, 5)):
        draws = np.array([_large_draw(rng, good, bad, taken) for _ in range(4000)])
        share = good / (good + bad)
        mean, deviation = taken * share, np.sqrt(taken * share * (1 - share) * (good + bad - taken) / (good + bad))
        assert abs(draws.mean() - mean) <= 5 * deviation / np.sqrt(4000) + 1e-6 and draws.max() <= min(good, taken)
        assert abs(draws.std() - deviation) <= 0.06 * deviation + 1e-5
    small = np.array([_large_draw(rng, 5, 7, 6) for _ in range(20_000)])
    chances = np.array([comb(5, k) * comb(7, 6 - k) / comb(12, 6) for k in range(6)])
    assert np.abs(np.bincount(small, minlength=6) / 20_000 - chances).max() < 0.02


def test_all_places_are_equally_likely(spark):
    table = spark.range(12).repartition(3)
    places = np.zeros((12, 12))
    for seed in range(60):
        for row in shuffle_into_shards(table.withColumnRenamed("id", "doc_id"), 3, seed).collect():
            places[row.doc_id, row.shard * 4 + row.slot] += 1
    assert ((places - 5) ** 2 / 5).sum() < 190  # chi-square with 121 degrees of freedom: 1 in 15,000


def test_columns_named_like_the_operators_own(spark):
    names = ["target", "turn", "limits", "n_words", "spans", "items", "start", "_quality"]
    table = spark.createDataFrame([(1, "some words here", "en", "s", *names)], "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(7, "words here")], "item_id long, text string")
    assert shuffle_into_shards(table, 2).first()["turn"] == "turn"
    assert quality_verdicts(table).first()["limits"] == "limits"
    hit = benchmark_hits(table, items).first()
    assert hit["target"] == "target" and hit["n_words"] == 3 and hit["items"] == ["7"]
    assert benchmark_hits(table, items).columns.count("spans") == 1


def test_closest_filling_equals_trying_all_multisets():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        room = rng.randint(0, 80)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1) if s + length * k <= room}
        filling = closest_filling(counts, room)
        assert sum(k * v for k, v in filling.items()) == max(sums)
        assert all(v <= counts[k] for k, v in filling.items())


def test_plan_places_every_piece():
    counts = {2048: 5, 1000: 7, 48: 100, 3: 1}
    plan = sequence_plan(counts)
    assert set(plan["length"]) == set(counts) and len(sequence_plan({})) == 0


@pytest.mark.parametrize("name", TOKENIZERS)
def test_tokens_packing_and_token_files_round_trip(spark, docs, rows, name, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    want = Counter((r[0], np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in rows)
    tokens = stored_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert Counter((r.doc_id, bytes(r.ids)) for r in tokens.collect()) == want

    packed = pack(cut_pieces(tokens)).collect()
    used = {}
    for piece in packed:
        used.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 2048 and [at for at, _ in sorted(places)] == [0, *ends[:-1]]
    assert sum(p.length for p in packed) == sum(len(ids) // 4 * n for (_, ids), n in want.items())

    write_token_files(tokens, str(tmp_path / "files"))
    read = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, bytes(r.ids)) for r in read) == want
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1]]
    ids = [r.doc_id for r in read if r.doc_id is not None]
    assert ids == sorted(ids)


def test_huffman_code_is_complete_and_limited():
    counts = np.array([2**i for i in range(30)] + [0])
    lengths = code_lengths(counts, 8)
    assert lengths.max() == 8 and lengths[-1] == 0 and sum(2.0 ** -int(n) for n in lengths if n) == 1
    ids = [(np.arange(n) % 30).astype("<u4").tobytes() for n in (0, 1, 255, 256, 257, 900)]
    coded = encode_documents(ids, lengths.tobytes())
    sizes = np.array([len(i) // 4 for i in ids])
    assert decode_documents([c[0] for c in coded], [c[1] for c in coded], sizes, lengths.tobytes()) == ids


def test_pipeline_keeps_one_row_of_a_document_loaded_twice(spark):
    text = _words(random.Random(2), 50)
    rows = [(1, text), (1, text), (2, text + " more"), (3, "another text"), (3, None), (None, text), (None, text)]
    left = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, left)) == Counter([rows[0], *rows[3:]])


def _shingles(text, size):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(sets):
    """The smallest id that each set reaches over similar ones, by comparing all pairs."""
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_comparing_all_pairs(docs, rows, empty, size):
    sets = {row[0]: _shingles(row[1], size) for row in rows if row[0] is not None}
    root = _components(sets)
    for row in near_duplicates(docs, size).collect():
        assert row.component_id == root.get(row.doc_id) and row.kept == (row.component_id == row.doc_id or row.doc_id is None)
        assert row.doc_id is None or row.n_shingles == len(sets[row.doc_id])
    assert near_duplicates(empty).count() == 0


def test_documents_that_share_a_bucket_without_being_alike(spark, monkeypatch):
    """Copies drift away from their origin, so that links lead through documents far from
    the head of a bucket; blocks of three make every bucket span several."""
    monkeypatch.setattr(near, "BLOCK_ROWS", 3)
    rng = random.Random(8)
    rows = []
    for _ in range(4):
        words = _words(rng, 120).split()
        for _ in range(40):
            rows.append((len(rows), " ".join(words)))
            if rng.random() < 0.7:
                at = rng.randrange(115)
                words[at : at + 4] = _words(rng, 4).split()
    rng.shuffle(rows)
    root = _components({i: _shingles(text, 5) for i, text in rows})
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == root


def test_common_passages_cause_little_work(spark):
    """Documents with half their words in common are hardly ever compared."""
    rng = random.Random(9)
    common = _words(rng, 100)
    rows = [(i, f"{common} {_words(rng, 100)}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    sketched = docs.select("doc_id", near._described(5)("text").alias("d"))
    buckets = sketched.select("doc_id", F.explode("d.bands").alias("band")).groupBy("band").count()
    compared = buckets.select(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    assert compared < 10 * len(rows)
    assert near_duplicates(docs).where("kept").count() == len(rows)


def test_sketches_are_full_and_estimate_similarity():
    rng = np.random.default_rng(5)
    common, rest = rng.integers(0, 2**63, 800, dtype=np.uint64), rng.integers(0, 2**63, 200, dtype=np.uint64)
    one = np.array([7], np.uint64)
    sketches = similarity_sketches(np.concatenate([common, common, rest, one]), np.array([800, 1000, 1]), 1024)
    assert (sketches != 2**64 - 1).all()
    assert abs((sketches[0] == sketches[1]).mean() - 0.8) < 0.06


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}


def test_quality_rules_count_repetition(spark, docs, rows, empty):
    judged = quality_verdicts(docs)
    assert judged.columns == [c for c in docs.columns if c != "quality"] + ["quality"]
    want = Counter()
    for row in rows:
        words = re.findall("[^ \t-\r]+", row[1] or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        want[row[0], len(words), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words)] += 1
    assert Counter((r.doc_id, r.quality.n_words, r.quality.n_repeat_words, r.quality.base_failed) for r in judged.collect()) == want
    assert quality_verdicts(empty).count() == 0


def test_quality_limits_follow_the_corpus(spark):
    rng = random.Random(4)
    rows = [(i, _words(rng, 60), "en", "s") for i in range(80)] + [(99, re.sub(" ", "%%% ", _words(rng, 60)), "en", "s")]
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("quality.kept").collect()}
    assert kept == set(range(80))


def test_junk_does_not_widen_the_limits_of_its_source(spark):
    rng = random.Random(6)
    rows = [(i, _words(rng, 60) if i % 3 else re.sub(" ", " ## ", _words(rng, 60)), "en", "s") for i in range(600)]
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("quality.kept").collect()}
    assert kept == {i for i in range(600) if i % 3}


def test_benchmark_passages_are_found(spark, docs, empty):
    item = "Alpha beta, gamma delta 5 epsilon zeta eta theta iota kappa lambda"
    items = spark.createDataFrame([(7, item), (12, "short ITEM"), (12, "short ITEM"), (3, ""), (4, None), (None, "nameless thing")], "item_id long, text string")
    text = "x " + item.upper().replace(" ", "-") + " y short item short item z nameless Thing"
    found = benchmark_hits(spark.createDataFrame([(1, text), (2, item[:-7]), (3, None), (3, None)], "doc_id long, text string"), items)
    got = sorted((r.doc_id, r.n_words, r.hit, r["items"]) for r in found.withColumn("hit", words_in_spans(F.col("spans"))).collect())
    assert got == [(1, 21, 18, ["12", "7"]), (2, 11, 11, ["7"]), (3, 0, 0, []), (3, 0, 0, [])]
    assert benchmark_hits(docs, items).count() == docs.count() and benchmark_hits(empty, items).count() == 0
    assert benchmark_hits(docs, items.limit(0)).where(F.size("spans") > 0).count() == 0


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><div class='cookie-banner'>We use cookies</div>"
        "<nav><a href='/'>Home</a></nav>{}<aside>More</aside><form>Name <input></form><section id=comments><article class=comment>"
        "<p>A long reader comment that has much to say about this.</p></article></section><footer>&copy; us</footer>"
    )
    body = "<h1>Head &amp; <i>line</i></h1><p>First\n  paragraph of the story, long enough to count.</p><p>Ok.<p>Last&nbsp;one."
    want = "Head & line\nFirst paragraph of the story, long enough to count.\nOk.\nLast one."
    assert main_text(page.format(f"<article>{body}</article>")) == want
    assert main_text(page.format(f"<div>{body}</div>")) == want
    pages = spark.createDataFrame([(None,), ("",), ("no markup",), ("<p",)], "html string")
    assert [r[0] for r in pages.select(extracted_text(F.col("html"))).collect()] == ["", "", "no markup", "<p"]


def test_license_notices(spark, docs, empty):
    text = "words before. Released under\nthe MIT License. And LICENSED under the Apache license, version 2.0"
    found = license_notices(spark.createDataFrame([(1, text), (2, "the license of the work"), (3, None)], "doc_id long, text string"))
    got = {r.doc_id: [(n.license, n.word) for n in r.notices] for r in found.collect()}
    assert got[1][0][0] == "Apache-2.0" and got[1][1] == ("MIT", 2) and got[2] == got[3] == []
    assert license_notices(docs).where(F.size("notices") > 0).count() == 0 and license_notices(empty).count() == 0


def test_main_text_keeps_all_parts_of_long_pages():
    first, second = ([f"Paragraph {i} of the {part} half, long enough to count as text." for i in range(n)] for part, n in (("first", 9), ("second", 5)))
    html = lambda lines: "".join(f"<p>{line}</p>" for line in lines)
    links = "".join(f"<p><a href=/{i}>Buy this now</a></p>" for i in range(4))
    want = "\n".join([*first, *second, "The end."])
    assert main_text(f"<body><div>{html(first)}{links}{html([*second, 'The end.'])}</div>{links}") == want
    assert main_text(f"<body><article>{html(first)}</article>{links}<article>{html([*second, 'The end.'])}</article>") == want
    assert main_text(f"<body><main><h1>Title</h1><article>{html(first)}</article><p>After</p></main>") == "\n".join(["Title", *first, "After"])


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("Released under the MIT License", ["MIT"]),
        ("Released under the MIT License, see LICENSE", ["MIT"]),
        ("Licensed under the MIT License.", ["MIT"]),
        ("Licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", ["AGPL-3.0"]),
        ("under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License", ["LGPL-2.1"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("under the terms of the GNU General Public License as published by the Free Software Foundation", ["GPL"]),
        ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ["CC-BY-NC-4.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License", ["CC-BY-4.0"]),
        ("Redistribution and use in source and binary forms, with or without modification", ["BSD"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("Released under the MIT License. Licensed under the Apache License, Version 2.0", ["Apache-2.0", "MIT"]),
        ("Made under the “CC0 1.0” dedication", ["CC0-1.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
        ("He works under the general manager of the public library", []),
    ],
)
def test_license_notices_are_told_apart(text, licenses):
    for whole in (text, f"Some words before. {text} and some after it"):
        assert [n["license"] for n in find_notices(pa.array(["", whole, None]))[1]] == licenses


def test_bsd_texts_are_told_apart_by_their_clauses():
    texts = {n.license: n.text for n in NOTICES if n.text.startswith("Redistribution")}
    assert {name: [n["license"] for n in find_notices(pa.array([text]))[0]] for name, text in texts.items()} == {name: [name] for name in texts}


def _labelled(spark, marked, n=900):
    rng = random.Random(8)
    rows = [(i, i % 3 == 0, _words(rng, 40)) for i in range(n)]
    rows = [(i, marked(text, rng) if bad else text, int(bad), int(not bad), "en", "s") for i, bad, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, lang string, source string")


def test_toxicity_on_documents_without_labels(spark, docs, empty):
    table = _labelled(spark, lambda text, rng: f"{text} you {rng.choice(['grumwit', 'zolb'])} {text[:30]} grumwit!").repartition(2)
    labels = table.where("doc_id % 4 != 1").select("doc_id", "toxic")
    scores = toxicity_scores(table.select("doc_id", "text"), labels).join(table, "doc_id").where("doc_id % 4 = 1").collect()
    assert np.mean([(r.score >= 0.3) == r.toxic for r in scores]) > 0.97
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity_scores(empty, labels).count() == 0


def test_quality_classifier_on_documents_without_labels(spark, docs, empty):
    table = _labelled(spark, lambda text, rng: " ".join(w for w in text.split()[:8] for _ in range(6)))
    labels = table.where("doc_id % 4 != 1").select("doc_id", "quality")
    scores = quality_scores(table.drop("quality"), labels).join(table.select("doc_id", "quality"), "doc_id").where("doc_id % 4 = 1")
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in scores.collect()]) > 0.97
    assert {r.quality_score for r in quality_scores(docs, labels.limit(0)).collect()} == {1.0}
    assert quality_scores(empty, labels).count() == 0
    assert quality_scores(docs, labels).count() == docs.count()


def test_classifiers_teach_each_other():
    # Made-up views: three noisy columns each, of which the labels of a few rows say little.
    rng = np.random.default_rng(4)
    truth = rng.integers(0, 2, 4000)
    views = [truth[:, None] * 1.2 + rng.normal(size=(4000, 3)) for _ in range(2)]
    handed_over = []

    def surest(models):
        handed = []
        for view, model in zip(views, models):
            odds = log_odds(view[30:], model)
            rows = np.concatenate([np.argsort(odds)[:800:4], np.argsort(-odds)[:800:4]]) + 30
            handed.append(([v[rows] for v in views], np.repeat([0.0, 1.0], 200)))
            handed_over.append((truth[rows] == handed[-1][1]).mean())
        return handed

    def right(rounds):
        models, combined = co_train([v[:30] for v in views], truth[:30].astype(float), surest, rounds)
        votes = np.column_stack([log_odds(v, m) for v, m in zip(views, models)])
        return ((log_odds(votes, combined) > 0) == truth).mean()

    assert right(3) > right(0) + 0.01 and min(handed_over) > 0.8


def test_few_labels_reach_all_documents(spark):
    table = _labelled(spark, lambda text, rng: " ".join(w for w in text.split()[:8] for _ in range(6))).repartition(3)
    labels = table.where("doc_id < 60").select("doc_id", "quality")
    scores = quality_scores(table.drop("quality"), labels).join(table.select("doc_id", "quality"), "doc_id").where("doc_id >= 60")
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in scores.collect()]) > 0.95

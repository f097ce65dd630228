"""Lexical search and spelling variants against brute force, toxicity on held-out texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from gaugekit.llm import lexical_search, spelling_variants, toxicity

# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, word string, n long, score string, rank string, item string, label int"
EXTRA = ("x", 1, "y", "z", "i", 3)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, *EXTRA) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    names = ["".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    rows = [(i, " ".join(rng.choices(names, weights=range(150, 0, -1), k=rng.randrange(1, 200)))) for i in range(400)]
    rows += [(500 + i, rows[3][1]) for i in range(200)]  # a group of copies
    return [*rows, (3, rows[3][1]), (None, rows[3][1]), (900, None), (901, ""), (902, " \n"), (903, " ".join(rng.choices(names, k=30000)))]


def test_search_equals_the_ranking_in_sql(spark, texts, monkeypatch):
    items = [(1, texts[3][1]), (2, "ABC a a a b"), (2, "abc a a a b"), (3, None), (4, ""), (5, "nowhere"), (None, texts[7][1][:60]), (6, texts[9][1]),
             (6, texts[9][1])]
    con = duckdb.connect()
    for name, key, rows in (("documents", "doc_id", texts), ("benchmark", "item_id", items)):
        con.execute(f"CREATE TABLE {name} ({key} BIGINT, text VARCHAR)")
        con.executemany(f"INSERT INTO {name} VALUES (?, ?)", rows)
    expected = Counter(con.execute(lexical_search.RANKED_SEARCH_SQL).fetchall())
    assert expected.total() == 100
    docs, asked = frame(spark, texts), spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    assert Counter(map(tuple, lexical_search.search(docs, asked).collect())) == expected
    # Small trees and leaves, and several blocks of items.
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 60)
    assert Counter(map(tuple, lexical_search.search(docs, asked, block_bytes=300).collect())) == expected


def test_search_of_nothing(spark, texts):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(frame(spark, texts).limit(0), asked).count() == 0
    assert lexical_search.search(frame(spark, texts), asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize(("tile", "min_letters"), [(4096, 3), (7, 3), (4096, 1)])
def test_variants_equal_comparison_of_all_words(spark, texts, monkeypatch, tile, min_letters):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile)
    texts = [*texts, (800, "abcabcabc " * 50 + "abcabcabd " * 15 + "abcabdabd " * 6)]  # a form that has a form
    counts = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), word)
        for _, text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= min_letters}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(root(w) != form[w] for w in form)
    runs = spelling_variants.letter_runs(frame(spark, texts), min_letters)
    found = spelling_variants.group_variants(runs, min_letters, ratio=2).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_variants_of_nothing(spark, texts):
    assert spelling_variants.group_variants(spelling_variants.letter_runs(frame(spark, texts).limit(0))).count() == 0


def test_segments_equal_repeated_search_for_the_best_one():
    def segments(scores, offset=0):
        """All maximal segments by definition: the best one, then those left and right of it."""
        sums = np.concatenate([[0], np.cumsum(scores)])
        found = [(sums[b] - sums[a], a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not found or max(found)[0] <= 0:
            return []
        _, size, start, stop = max(found)
        start = -start
        return segments(scores[:start], offset) + [(start + offset, stop + offset)] + segments(scores[stop:], offset + stop)

    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(-0.2, 1, rng.integers(0, 25))
        assert [x[:2] for x in toxicity.maximal_segments(scores)] == segments(scores)


def test_toxic_texts_are_found_among_texts_that_taught_nothing(spark):
    rng = random.Random(4)
    plain, bad = [f"word{i}" for i in range(300)], ["fiend", "rotter", "knave", "villain"]

    def text(toxic):
        words = rng.choices(plain, k=rng.randrange(20, 200))
        for _ in range(8 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0)) for i in range(600)]
    docs = frame(spark, [*rows, (700, None), (701, ""), (0, "a"), (None, "fiend")])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (999, 1), (401, None)], "doc_id long, label int")
    model = toxicity.fit(docs, labels)
    scores = [(row.doc_id, row.score) for row in toxicity.score(docs, model).collect()]
    assert len(scores) == 604 and all(0 <= s <= 1 for _, s in scores)
    held = [((i % 5 == 0), s >= toxicity.THRESHOLD) for i, s in scores if i is not None and 400 <= i < 600]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert max(s for i, s in scores if i in (700, 701)) < toxicity.THRESHOLD
    words = dict(rows)
    spans = [row for row in toxicity.passages(docs, model).collect() if row.doc_id in range(1, 600)]
    assert spans and all(set(words[r.doc_id].split()[r.start : r.stop]) & set(bad) for r in spans)


def test_toxicity_without_labels_or_texts(spark, texts):
    docs = frame(spark, texts[:20])
    none = spark.createDataFrame([], "doc_id long, label int")
    assert all(row.score < toxicity.THRESHOLD for row in toxicity.score(docs, toxicity.fit(docs, none)).collect())
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), none)).count() == 0

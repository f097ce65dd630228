"""The text operators against brute-force versions, on small rows that include odd ones.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugekit.llm import (
    decontamination,
    frames,
    html_extraction,
    license_scan,
    mixing,
    near_duplicates,
    paragraph_dedup,
    passages,
    quality_model,
    quality_rules,
    sharding,
    substring_dedup,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, shard string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented(rng, n):
    return " ".join(rng.choice(["river", "gauge", "Été", "stage", "flood", "ice", "x9", "bank"]) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    long, other = invented(rng, 300), invented(rng, 60)
    texts = [None, "", " \n\t ", "one", "a b c", long, long, long.replace("river", "brook", 2), other + "\n" + invented(rng, 40),
             invented(rng, 30) + "\n" + other, "same same " * 40, "tail " + long[200:900], "é" * 150, invented(rng, 4000),
             "Released under the MIT License. " + other[:80], "cc by", "## $$ | <b>\n\nx\nx\ny"]
    return [(i, t, None, f"s{i % 3}" if i % 4 else None, None, "x", "y", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_decontamination_equals_search_of_every_window(spark, rows, docs, empty):
    items = [(7, rows[5][1][100:400]), (8, "a b c"), (9, None), (None, "one"), (10, ""), (11, rows[5][1][100:400])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = terms(text)
        if item is not None and words:
            for i in range(max(1, len(words) - 9)):
                windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    expected = {}
    for i, text, *_ in rows:
        words, hit, held = terms(text), set(), set()
        for window, named in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    held |= named
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        expected[i] = (i, len(words), len(hit), len(held), digest, bool(hit))
    assert any(e[5] for e in expected.values())
    for block in (decontamination.BLOCK_PATTERNS, 9):  # one block of patterns, and several
        found = decontamination.contamination(docs, bench, block=block).collect()
        assert {r.doc_id: tuple(r) for r in found} == expected
    kept = decontamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[5]}
    assert decontamination.contamination(empty, bench).count() == 0


def test_base_rules_equal_counts_by_hand(docs, rows, empty):
    trusted = docs.where("doc_id in (5, 8, 13)").select("doc_id")
    found = {r.doc_id: r for r in quality_rules.judge(docs, trusted).collect()}
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often, inside = Counter(windows), set()
        for k, window in enumerate(windows):
            if often[window] > 1:
                inside.update(range(k, k + 8))
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        expected = (i, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                    len(inside), len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert tuple(found[i])[:7] == expected
        assert not (found[i].base_failed and found[i].kept)
    assert quality_rules.judge(empty, trusted).count() == 0


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(2)
    texts = [(i, invented(rng, 60) if i % 3 else "!! ".join(invented(rng, 60).upper().split()), i % 3 > 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in texts if zlib.crc32(str(i).encode()) % 5] + [(None, 1), (7777, 0)],
                                   "doc_id long, label int")
    weights = quality_model.fit(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score(docs, weights).collect()}
    held = [(scores[i] >= 0.3) == y for i, _, y in texts if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(held) / len(held) > 0.97
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1
    assert (quality_model.fit(docs, labels) == weights).all()
    kept = {r.doc_id for r in quality_model.accepted(docs, weights).collect()}
    assert kept == {i for i, s in scores.items() if s >= quality_model.THRESHOLD}


def test_classes_and_links_equal_all_pairs(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = terms(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    near = {(a, b) for a in sets for b in sets if a != b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in near:
            root[a] = min(root[a], root[b])
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.duplicate_classes(docs).collect()}
    assert near and found == {i: (root[i], sum(a == i for a, _ in near)) for i in sets}
    twice = docs.union(docs.where("doc_id in (5, 9)"))
    kept = near_duplicates.one_of_each(twice)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if root[i] == i)
    assert near_duplicates.duplicate_classes(empty).count() == 0


def test_a_repeated_id_loses_only_its_copied_text(spark):
    rng = random.Random(4)
    copied, unique = invented(rng, 80), invented(rng, 80)
    rows = [(1, copied), (2, copied + " end"), (2, unique), (3, unique), (None, copied)]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, copied), (2, unique)]


def test_tiles_count_each_link_once():
    sets = [np.arange(10), np.arange(10), np.arange(1, 11), np.arange(50, 60)]
    root, links = near_duplicates._compare(sets, np.zeros(4, dtype=int), np.array([1, 2, 1, 1]))
    assert root.tolist() == [0, 0, 0, 3] and links.tolist() == [3, 2, 3, 0]
    root, links = near_duplicates._compare(sets, np.array([0, 1, 0, 1]), np.array([1, 2, 1, 1]))
    assert root.tolist() == [0, 0, 0, 3] and links.tolist() == [2, 2, 2, 0]


def _removed(texts):
    seen, covered = {}, {}
    for i, data in texts:
        mark = bytearray(len(data))
        for k in range(len(data) - 99):
            if seen.setdefault(data[k : k + 100], (i, k)) < (i, k):
                mark[k : k + 100] = b"\1" * 100
        covered[i] = mark
    return covered


def test_substrings_equal_a_scan_of_every_string(docs, rows, empty):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    expected = {i: bytes(b for b, gone in zip(dict(texts)[i], mark, strict=True) if not gone) for i, mark in _removed(texts).items()}
    found = {r.doc_id: r for r in substring_dedup.without_repeats(docs.select("doc_id", "text")).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    assert all(r.n_removed == len((r.text or "").encode()) - len(r.kept) for r in found.values())
    assert sum(r.n_spans for r in found.values()) > 3
    assert substring_dedup.without_repeats(empty).count() == 0


def test_split_anchors_merge_to_the_first_place(monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 150)
    piece = bytes(range(65, 90)) * 4
    batch = pa.RecordBatch.from_pydict({
        "id": pa.array([4, 1, 3, 2]), "at": pa.array([0, 5, 9, 0], pa.int32()), "n": pa.array([1] * 4, pa.int32()),
        "anchor": pa.array([6] * 4), "piece": pa.array([piece] * 4, pa.binary()),
    })
    strings = pa.Table.from_batches(list(substring_dedup._shards(iter([batch])))).sort_by([("code", "ascending"), ("id", "ascending")])
    merged = pa.Table.from_batches(list(substring_dedup._merge(iter(strings.to_batches()))))
    assert sorted(merged["id"].to_pylist()) == [2, 3, 4]


def test_paragraphs_repeat_across_documents(docs, rows, empty):
    found = {(r.doc_id, r.paragraph): r for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    assert not found[8, 0].removed and found[9, 1].removed and found[9, 1].class_doc_id == 8
    assert (13, 0) not in found
    kept = {r.doc_id: r.text for r in paragraph_dedup.without_repeats(docs).collect()}
    assert kept[9] == rows[9][1].split("\n")[0] and kept[8] == rows[8][1] and kept[0] is None
    assert paragraph_dedup.repeated_paragraphs(empty).count() == 0


def test_passages_repeat_inside_lines_and_across_them(spark, docs, rows, empty):
    rng = random.Random(8)
    own, shared = [invented(rng, 100) for _ in range(8)], invented(rng, 60)
    words = shared.split()
    changed = " ".join([*words[:30], "changed", *words[31:]])
    short = "\n".join(" ".join(words[k : k + 6]) for k in range(0, 60, 6))
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]} {shared} {own[3]}", f"{own[4]}\n{short}\n{own[5]}", f"{own[6]} {changed} {own[7]}"]
    mixed = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = paragraph_dedup.repeats(mixed).where("paragraph is null").collect()
    assert sorted((r.doc_id, r.start, r.stop, r.class_doc_id) for r in found) == [(i, 100, 160, 0) for i in (1, 2, 3)]
    kept = [r.text for r in sorted(paragraph_dedup.without_repeats(mixed).collect())]
    assert kept == [texts[0], f"{own[2]} {own[3]}", f"{own[4]}\n{own[5]}", f"{own[6]} {own[7]}"]

    seen, expected = {}, set()
    for i, text, *_ in rows:
        held = terms(text)
        for k in range(len(held) - 19):
            source, at = seen.setdefault(tuple(held[k : k + 20]), (i, k))
            expected.update((i, w) for w in range(max(k, at + 20) if source == i and at < k else k, k + 20) if (source, at) != (i, k))
    spans = passages.repeated_passages(docs).collect()
    covered = {(r.doc_id, w) for r in spans for w in range(r.start, r.stop)}
    assert expected <= covered and len(covered - expected) <= 5 * len(spans)
    assert passages.repeated_passages(empty).count() == 0


def test_licenses(docs, empty):
    found = {r.doc_id: r for r in license_scan.licenses(docs).collect()}
    assert (found[14].base_labels, found[14].labels, found[14].score) == ("mit", "mit", 1.0)
    assert (found[15].base_labels, found[15].first_word, found[15].score) == ("cc-by", 0, 0.5)
    assert (found[0].n_words, found[0].labels, found[0].first_word, found[0].score) == (0, "", None, 0.0)
    assert license_scan.licenses(empty).count() == 0


def test_notices_that_differ_in_one_word_keep_their_own_label(spark):
    gpl = license_scan.NOTICES[1][1]
    by = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    texts = {
        gpl: "gpl,gpl-3.0", gpl.replace("version 3", "version 2"): "gpl,gpl-2.0", gpl.replace("GNU", "GNU Lesser"): "",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        by.format(""): "cc-by-4.0", by.format("-NonCommercial"): "cc-by-nc-4.0", by.format("-ShareAlike"): "",
        f"{by.format('')}. Some words between. {by.format('-NonCommercial')}": "cc-by-4.0,cc-by-nc-4.0",
        "Licensed under the Apache License, Version 2": "apache,apache-2.0", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
    }
    found = license_scan.licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found)] == list(texts.values())


def test_chunks_without_any_license_mix_with_others(spark):
    rows = [(i, "word " * 130_000 if i < 2 else "mit license") for i in range(4)]
    found = license_scan.phrase_labels(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert [r["_named"] for r in sorted(found)] == [[], [], ["mit"], ["mit"]]


def test_pages_of_a_host_give_their_article(spark):
    page = "<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy {0}</div><article><h1>T{0}</h1>" \
           "<p>Same &amp; line<p>Text  {0}<br>more</article><footer>f</footer></body></html>"
    rows = [(i, "http://a.example/p", page.format(i)) for i in range(4)] + [(9, None, None), (10, "http://b.example", "x <b>y</b>")]
    found = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"T{i}\nSame & line\nText {i} more" for i in range(4)} | {9: "", 10: "x y"}


def test_long_lists_of_a_template_are_not_content(spark):
    topics = [f"<li>Topic number {k} of the gauge network</li>" for k in range(200)]
    page = "<body><ul>{}</ul><article><h1>T{}</h1><p>Text {}</article></body>"
    rows = [(i, "http://a.example/p", page.format("".join([f"<li>New {i}</li>"] * (i % 3) + topics), i, f"{i} words " * 9)) for i in range(6)]
    found = html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"T{i}\nText " + (f"{i} words " * 9).strip() for i in range(6)}


def test_mix_meets_targets(spark, docs, empty):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 40), "abcd"[min(3, i % 9)]) for i in range(3000)] + [(-1, None, None), (-2, "w w", None)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture(many)
    assert sorted(found.collect()) == sorted(mixing.mixture(many.repartition(5)).collect())
    assert found.where("taken > 3 * size or taken % greatest(size, 1) != 0").count() == 0
    total = sum(len((t or "").split()) for _, t, _ in rows)
    for r in found.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 40 and r.target <= 3 * r.source_size
    assert abs(sum(r.target for r in found.groupBy("source_size").agg(F.first("target").alias("target")).collect()) - total) < 1e-6 * total
    taken = found.agg(F.sum("taken")).first()[0]
    assert mixing.mixed_documents(many).agg(F.sum(mixing.word_count())).first()[0] == taken
    assert mixing.mixture(docs).count() == docs.count() and mixing.mixture(empty).count() == 0


def test_short_texts_are_drawn_likelier_and_a_long_one_breaks_no_target(spark):
    rows = [(i, "w " * (2 if i % 2 else 32), "ab"[i % 4 < 2]) for i in range(8000)] + [(-1, "w " * 60_000, "b")]
    found = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    totals = found.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(totals) == 2 and all(abs(r.taken - r.target) <= 32 for r in totals)
    less = found.where("target < source_size and size < 60000").groupBy("size").agg(F.avg("taken") / F.first("size")).collect()
    share = dict(map(tuple, less))
    assert 0.1 < share[32] < share[2] - 0.1


def test_shards_are_near_equal_and_slots_gapless(spark, docs, empty):
    rows = [(i, "copy" if i % 3 == 0 else "t" * (i % 50) + str(i)) for i in range(6000)]
    found = sharding.assignments(spark.createDataFrame(rows, "doc_id long, text string"), 8)
    shards = found.groupBy("shard").agg(F.sum("size").alias("size"), F.collect_set("slot").alias("slots"), F.count("*").alias("n")).collect()
    assert len(shards) == 8 and max(s["size"] for s in shards) - min(s["size"] for s in shards) < 200
    assert all(sorted(s.slots) == list(range(s.n)) for s in shards)
    placed = sharding.with_shards(docs, 4)
    assert placed.columns == docs.columns and placed.count() == docs.count()
    assert sharding.assignments(empty).count() == 0


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = {r.node: r.root for r in frames.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 500 for i in range(501, 560)}


ARTICLE = "<h1>Title</h1><p>A text that is long enough.</p><p>More.</p>"


@pytest.mark.parametrize("page", [
    "<div>" * 1200 + ARTICLE + "</div>" * 1200,
    "<![foo[bar]]>" + ARTICLE,
    f'<div class="no-sidebar">{ARTICLE}</div><div class="sidebar">Links</div>',
    f'<div class="content-sidebar-wrap">{ARTICLE}</div>',
    f'<article class="post share-enabled">{ARTICLE}</article><div class="share">Share</div>',
    f'<form id="page"><div class="menu">Home</div>{ARTICLE}<div class="site-footer">End</div></form>',
    f'{ARTICLE}<div class="comments"><article class="comment"><h1>Me too</h1><p>{"long " * 99}</p></article></div>',
])
def test_misleading_pages_give_their_article(page):
    assert html_extraction.main_text(page, None) == "Title\nA text that is long enough.\nMore."


def test_mix_of_documents_with_the_names_it_uses(docs):
    named = docs.withColumns({"target": F.lit("t"), "source_size": F.lit("s")})
    mixed = mixing.mixed_documents(named)
    assert mixed.columns == named.columns and mixed.count() > 0

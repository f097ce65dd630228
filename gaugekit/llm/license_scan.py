"""License scan: which license notices a document carries, and where.

Texts are lower-cased (A to Z) and cut into words. Two searches run on them.
``PHRASES`` names a license wherever the phrase's words stand consecutively.
``NOTICES`` are whole notices, found by diagonal voting: every run of ``GRAM``
words of a document is joined to the same run in a notice, each match votes for
its diagonal (document position less notice position), neighbouring diagonals are
merged so that a few inserted or missing words do not split a notice, and a
candidate counts only if its matches cover ``COVER`` of the notice's words.

Notices of different licenses can differ in one word. A candidate must therefore
have its notice's version numbers and the same ``VARIANTS`` in the document's own
words, and of candidates that overlap only the one with the most matched words counts.

Null and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.llm.tokens import TERMS, Words, list_column, map_texts, per_text

GRAM = 3
# Diagonals at most so many words apart are one place.
SLACK = 4
COVER = 0.8

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as their licenses word them, and the labels they give.
NOTICES = [
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
     "your option) any later version."),
    ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
     "your option) any later version."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
     "License"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
]

# Words that make another license of a similar notice, as they stand between single spaces.
VARIANTS = {
    "noncommercial": "(?:nc|non ?commercial)",
    "sharealike": "(?:sa|share ?alike)",
    "noderivatives": "(?:nd|no ?deriv[a-z]*)",
    "lesser": "gnu (?:lesser|library)",
    "affero": "affero",
}
# A version's zeros decide nothing: 2.0 is also written 2.
VERSION = "[1-9][0-9]*"
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def _words(texts: list[str]) -> Words:
    held = [t.encode() for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in held])]).astype(np.int64)
    return Words(np.frombuffer(b"".join(held), dtype=np.uint8), bounds, TERMS, lower=True)


def _phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Word numbers where the phrase starts, within one text."""
    n = len(phrase)
    at = np.flatnonzero(words.hashes == phrase[0])
    at = at[at + n <= words.stops[at]]
    for i in range(1, n):
        at = at[words.hashes[at + i] == phrase[i]]
    return at


def phrase_labels(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """``docs`` without its text, with ``_words``, ``_places``, ``_first``, ``_last`` and ``_named`` labels."""
    table = phrases or PHRASES
    known = _words(list(table))
    wanted = [(known.hashes[a:b], label) for a, b, label in zip(known.first[:-1], known.first[1:], table.values(), strict=True)]

    def scan(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        words = Words(data, bounds, TERMS, lower=True)
        found = [_phrase_places(words, phrase) for phrase, _ in wanted]
        at = np.sort(np.concatenate(found))
        first = np.searchsorted(at, words.first)
        none = np.diff(first) == 0
        named = [np.searchsorted(np.sort(x), words.first) for x in found]
        held = [sorted({wanted[k][1] for k, x in enumerate(named) if x[i] < x[i + 1]}) for i in range(len(none))]
        place = [per_text(at, first, f) - words.first[:-1] for f in (np.minimum, np.maximum)]
        return {
            "_words": words.counts.astype(np.int64),
            "_places": np.diff(first).astype(np.int64),
            "_first": np.where(none, -1, place[0]),
            "_last": np.where(none, -1, place[1]),
            "_named": pa.array(held, pa.list_(pa.string())),
        }

    added = "_words long, _places long, _first long, _last long, _named array<string>"
    return map_texts(docs, scan, added)


def notice_spans(docs: DataFrame, notices: list[tuple[str, str]] | None = None, gram: int = GRAM) -> DataFrame:
    """Verified notices: ``key`` of the document, ``label``, ``start``, ``stop`` (words) and ``cover``."""
    table = notices or NOTICES
    known = _words([text for _, text in table])
    codes, first = known.grams(gram)
    rows = [
        (number, table[number][0], int(known.counts[number]), place - int(first[number]), int(codes[place].view(np.int64)))
        for number in range(len(table))
        for place in range(int(first[number]), int(first[number + 1]))
    ]
    templates = docs.sparkSession.createDataFrame(rows, "notice int, label string, length int, position int, code long")

    def grams(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        codes, first = Words(data, bounds, TERMS, lower=True).grams(gram)
        return {"codes": list_column(codes.view(np.int64), first)}

    runs = map_texts(docs.select("key", "text"), grams, "codes array<bigint>")
    runs = runs.select("key", F.posexplode("codes").alias("place", "code"))
    votes = (
        runs.join(F.broadcast(templates), "code")
        .groupBy("key", "notice", "label", "length", (F.col("place") - F.col("position")).alias("diagonal"))
        .agg(F.collect_set("position").alias("positions"))
    )
    along = Window.partitionBy("key", "notice").orderBy("diagonal")
    opens = (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK).cast("int")
    first, last = F.col("diagonal") + F.array_min("positions"), F.col("diagonal") + F.array_max("positions")
    merged = (
        votes.withColumn("place", F.sum(F.coalesce(opens, F.lit(1))).over(along))
        .groupBy("key", "notice", "label", "length", "place")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"),
            F.min(first).alias("start"),
            F.max(last + gram).alias("stop"),
            # Where the whole notice stands, with words at its ends that did not match.
            F.greatest(F.min_by("diagonal", first), F.lit(0)).alias("begin"),
            (F.max_by("diagonal", last) + F.col("length")).alias("end"),
        )
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("positions", lambda p: F.sequence(p, p + gram - 1)))))
    matched = F.least(covered, "length")
    likely = merged.withColumn("matched", matched).withColumn("cover", F.col("matched") / F.col("length")).where(F.col("cover") >= COVER)
    return _best_spans(docs, likely, [text for _, text in table])


def _deciding(words: Column) -> tuple[Column, Column]:
    """The version numbers and the variants that an array of words names."""
    line = F.concat(F.lit(" "), F.lower(F.array_join(words, " ")), F.lit(" "))
    named = [F.when(line.rlike(f" {pattern} "), F.lit(name)) for name, pattern in VARIANTS.items()]
    return F.filter(words, lambda w: w.rlike(f"^{VERSION}$")), F.array_compact(F.array(*named))


def _best_spans(docs: DataFrame, likely: DataFrame, notices: list[str]) -> DataFrame:
    """The candidates whose deciding words stand in the document, without those that overlap a better one."""
    known = docs.sparkSession.createDataFrame(list(enumerate(notices)), "notice int, wording string")
    versions, variants = _deciding(F.regexp_extract_all("wording", F.lit(WORD), 0))
    known = known.select("notice", versions.alias("versions"), variants.alias("variants"))
    span = F.struct(
        (-F.col("matched")).alias("rank"), (-F.col("cover")).alias("cover"), "start", "stop", "label", "begin", "end", "versions", "variants"
    )
    found = likely.join(F.broadcast(known), "notice").groupBy("key").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    # Rows that repeat an id and a text have one key and the same notices.
    texts = docs.select("key", "text").join(found, "key").dropDuplicates(["key"])
    texts = texts.select("key", "spans", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"))

    def holds(s: Column) -> Column:
        versions, variants = _deciding(F.slice("words", s["begin"] + 1, s["end"] - s["begin"]))
        return (F.size(F.array_except(s["versions"], versions)) == 0) & (variants == s["variants"])

    def add(kept: Column, s: Column) -> Column:
        apart = ~F.exists(kept, lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"]))
        return F.when(apart, F.concat(kept, F.array(s))).otherwise(kept)

    verified = texts.select("key", F.filter("spans", holds).alias("spans"))
    best = verified.select("key", F.explode(F.aggregate("spans", F.slice("spans", 1, 0), add)).alias("s"))
    return best.select("key", "s.label", "s.start", "s.stop", (-F.col("s.cover")).alias("cover"))


def licenses(docs: DataFrame) -> DataFrame:
    """Per document: word count, phrase places with their ends, and all labels with the best notice's cover.

    A document in which only a phrase names a license scores 0.5.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    notices = notice_spans(keyed).groupBy("key").agg(F.collect_set("label").alias("_noticed"), F.max("cover").alias("_cover"))
    found = phrase_labels(keyed).join(notices, "key", "left")
    noticed = F.coalesce("_noticed", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        F.col("_words").alias("n_words"),
        F.col("_places").alias("n_base"),
        F.when(F.col("_places") > 0, F.col("_first")).alias("first_word"),
        F.when(F.col("_places") > 0, F.col("_last")).alias("last_word"),
        F.array_join(F.array_sort("_named"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_named", noticed)), ",").alias("labels"),
        F.coalesce("_cover", F.when(F.col("_places") > 0, 0.5), F.lit(0.0)).alias("score"),
    )

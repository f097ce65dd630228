"""Repeated paragraphs: passages that several documents share, exactly or nearly.

A paragraph is a line of a text with at least ``MIN_WORDS`` words; shorter lines are
headings, labels and list entries, which repeat for good reasons. Paragraphs are
joined by MinHash bands, narrow ones because a missed copy costs more than a
comparison, and compared on their full sets of word n-grams. Connected paragraphs
form a class, of which the first, by document and position, stays.

Passages inside longer lines, or over several lines, are found by their words
(``passages``), wherever lines begin and end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.frames import join_small
from gaugekit.llm.near_duplicates import near_classes
from gaugekit.llm.passages import repeated_passages
from gaugekit.llm.tokens import LOWER, TERMS, Words

MIN_WORDS = 20
BAND_ROWS = 3
RECALL = 0.999


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its line, from 0), ``text`` and ``n_words`` of every paragraph."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    words = F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+"))
    return lines.withColumn("n_words", words).where(F.col("n_words") >= MIN_WORDS)


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph that has a similar one: its class's first document and paragraph, and whether it goes."""
    found = near_classes(paragraphs(docs), ["doc_id", "paragraph"], BAND_ROWS, RECALL).where("_key is not null").checkpoint()
    place = F.struct("doc_id", "paragraph")
    classes = found.groupBy(F.col("_class").alias("_in")).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n_members"))
    shared = join_small(found, classes.where("n_members > 1").checkpoint(), F.col("_class") == F.col("_in"))
    return shared.select(
        *("doc_id", "paragraph"),
        F.col("first.doc_id").alias("class_doc_id"), F.col("first.paragraph").alias("class_paragraph"),
        "n_members", (place != F.col("first")).alias("removed"),
    )


def repeats(docs: DataFrame) -> DataFrame:
    """All repeated paragraphs, and all passages that repeat earlier words.

    A passage has no ``paragraph`` but the words ``start`` to ``stop`` of its document.
    """
    spans = repeated_passages(docs).drop("row").withColumn("removed", F.lit(True))
    return repeated_paragraphs(docs).unionByName(spans, allowMissingColumns=True)


def _rest(text: str, lines: set[int], spans: list[dict[str, int]]) -> str:
    """A text without some lines and spans of words; a line that loses all its words goes too."""
    data = text.encode()
    held = np.frombuffer(data, dtype=np.uint8)
    words = Words(held, np.array([0, len(data)]), TERMS, lower=True)
    gone = np.zeros(len(data), dtype=bool)
    for span in spans:
        end = int(words.ends[span["stop"] - 1])
        following = int(words.starts[span["stop"]]) if span["stop"] < len(words.starts) else len(data)
        line_end = data.find(b"\n", end, following)
        gone[words.starts[span["start"]] : following if line_end < 0 else line_end] = True
    kept, at = [], 0
    for number, line in enumerate(data.split(b"\n")):
        cut = gone[at : at + len(line)]
        rest = held[at : at + len(line)][~cut]
        at += len(line) + 1
        if number not in lines and not (cut.any() and not TERMS[LOWER[rest]].any()):
            kept.append(rest.tobytes())
    return b"\n".join(kept).decode()


def _without(texts: pa.Array, lines: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts, lines, spans, strict=True)
    return pa.array([
        _rest(t.as_py(), set(n.as_py() or ()), s.as_py() or []) if n.is_valid or s.is_valid else t.as_py() for t, n, s in rows
    ], pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the paragraphs and passages that repeat earlier ones; all other columns as they are."""
    gone = repeated_paragraphs(docs).where("removed").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("paragraph").alias("_gone"))
    spans = repeated_passages(docs).groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    joined = join_small(docs, gone.checkpoint(), F.col("doc_id") == F.col("_id"), "left")
    joined = join_small(joined, spans.checkpoint(), F.xxhash64("doc_id", "text") == F.col("_row"), "left")
    cut = F.arrow_udf(_without, "string")
    return joined.withColumn("text", cut("text", "_gone", "_spans")).drop("_id", "_gone", "_row", "_spans")

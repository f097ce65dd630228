"""Quality classifier: logistic regression on hashed word n-grams.

A text is described by its single words and word pairs, and by the same for its
words' shapes (letter case, digits, signs, and whether a word repeats the one
before). Each n-gram is hashed to one of ``BUCKETS`` weights and counts by its
share of the text, so long and short texts compare. Training follows the
regularised leader, coordinate by coordinate (FTRL-proximal), over a bounded
sample of labelled texts in one task; scoring is a sparse dot product over every
whole text.

Null and empty texts have no n-grams and get the score of the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.tokens import SPACED, Words, list_column, map_texts, mix, per_text, text_column

BUCKETS = 1 << 18
SAMPLE_ROWS = 10_000
PASSES = 3
THRESHOLD = 0.3

# FTRL-proximal: learning rate, its offset, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
# An n-gram's share of a text is multiplied by this before it meets its weight.
SCALE = 10.0

_LOWER, _UPPER, _DIGIT, _SIGN = 1, 2, 4, 8
_CLASSES = np.full(256, _LOWER, dtype=np.uint8)
_CLASSES[:128] = _SIGN
_CLASSES[48:58], _CLASSES[65:91], _CLASSES[97:123] = _DIGIT, _UPPER, _LOWER


def _shapes(words: Words) -> np.ndarray:
    """A small code for each word: its kinds of characters, its last one's kind, and repetition."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.uint64)
    classes = _CLASSES[words.data]
    edges = np.column_stack([words.starts, words.ends]).ravel()
    padded = np.append(classes, np.uint8(0))
    held = np.bitwise_or.reduceat(padded, edges)[::2]
    second = np.where(words.ends - words.starts > 1, padded[words.starts + 1], 0)
    same = np.zeros(len(held), dtype=np.uint64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    code = held.astype(np.uint64) | (second.astype(np.uint64) << np.uint64(4))
    return code | (classes[words.ends - 1].astype(np.uint64) << np.uint64(8)) | (same << np.uint64(12))


def buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight number of every n-gram of each text, and each text's first one."""
    words = Words(data, bounds, SPACED)
    shapes = mix(_shapes(words) + np.uint64(1))
    number = np.arange(len(words.starts))
    after = np.minimum(number + 1, max(0, len(number) - 1))
    last = number + 1 == words.stops
    pairs = [np.where(last, np.uint64(0), h[after]) for h in (words.hashes, shapes)]
    both = np.column_stack([
        words.hashes,
        mix(words.hashes * np.uint64(3) + pairs[0]),
        shapes,
        mix(shapes * np.uint64(3) + pairs[1]),
    ])
    return (both.ravel() >> np.uint64(46)).astype(np.int32), words.first * both.shape[1]


def train(rows: Iterator[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights, with the intercept last, from (n-gram buckets, label) pairs."""
    kept = []
    for codes, label in rows:
        at, count = np.unique(codes, return_counts=True)
        kept.append((np.append(at, BUCKETS), np.append(SCALE * count / max(1, len(codes)), 1.0), float(label)))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for at, value, label in kept:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learnt from about ``sample_rows`` of the labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null in either,
    or without a document, teach nothing. The sample is drawn by a hash of the id,
    so reruns agree. Without any labelled document all weights are zero.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
    share = sample_rows / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def codes(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        return {"codes": list_column(*buckets(data, bounds))}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (codes.values.to_numpy(), label.as_py())
            for batch in batches
            for codes, label in zip(batch.column("codes"), batch.column("label"), strict=True)
        )
        yield pa.RecordBatch.from_pydict({"weights": [train(rows).astype(np.float32).tobytes()]})

    coded = map_texts(texts, codes, "codes array<int>")
    ordered = coded.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    return np.frombuffer(ordered.mapInArrow(learn, "weights binary").first()[0], dtype=np.float32)


def score_column(docs: DataFrame, weights: np.ndarray) -> Column:
    """The score of each text, 0 to 1, higher for better texts."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scores(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        codes, first = buckets(data, bounds)
        sums = per_text(shared.value[codes].astype(np.float64), first)
        margin = shared.value[BUCKETS] + SCALE * sums / np.maximum(1, np.diff(first))
        return {"score": 1 / (1 + np.exp(-np.clip(margin, -35, 35)))}

    return text_column(scores, "score: double")["score"]


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    return docs.select("doc_id", score_column(docs, weights).alias("score"))


def accepted(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    return docs.where(score_column(docs, weights) >= threshold)

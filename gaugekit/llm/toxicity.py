"""Toxic passages: maximum-scoring segments of word log-odds.

Every word has a score, the log-odds that it stands in a toxic text against the
share of toxic texts. Its counts are smoothed by a Dirichlet prior centred on
the rate of the word's beginning, which is smoothed by a shorter beginning in
turn, so that unseen forms of known words have a score too. A linear scan finds
all maximal segments of each text: runs of words that neither a longer nor a
shorter run beats. Under clean text the best segment of ``n`` words follows an
extreme-value law, by which a score of ``S`` or more comes up by chance with
probability ``1 - exp(-n * exp(-rate * S))``. A text's evidence is the sum of
``-log`` of these probabilities over its segments, so that chance finds add
next to nothing. A logistic curve, fitted on texts that taught no word scores,
turns evidence into a score from 0 to 1.

Word counts come from about ``SAMPLE_ROWS`` labelled texts, drawn by a hash of
the id, so reruns agree; every whole text is scored. Null and empty texts have no
words and get the score of no evidence. Extra columns are ignored, and repeated
ids are scored row by row. Without labelled texts of both kinds every word is
plain and every text gets the lowest score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.tokens import TERMS, RollingHash, Words, bound_batches, chunks, mix, text_column

BUCKETS = 1 << 20
SAMPLE_ROWS = 20_000
THRESHOLD = 0.5

# Lengths of a word's beginnings in bytes, from the most general to the word itself.
BEGINNINGS = (3, 5, 7, 1 << 30)
# Weight of the prior, in words.
PRIOR = 2.0
# Taken off every word's score, so that plain words end a segment.
DRIFT = 1.3
# One labelled text in so many fits the extreme-value law and the logistic curve.
CALIBRATION_SHARE = 4

# Word scores and logarithms of evidence are counted in steps of this size, from the lowest to the highest.
STEP, LOWEST, HIGHEST = 0.05, -20.0, 20.0
# Less evidence than this counts as this much.
LEAST_EVIDENCE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of hashed words in toxic and clean texts, and what calibration made of them."""

    toxic: np.ndarray
    clean: np.ndarray
    share: float
    rate: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0


def _codes(words: Words) -> np.ndarray:
    """The bucket of each beginning of each word, one row for each length."""
    if not len(words.starts):
        return np.zeros((len(BEGINNINGS), 0), dtype=np.int64)
    rolling = RollingHash(words.data)
    ends = [np.minimum(words.starts + size, words.ends) for size in BEGINNINGS]
    hashes = [mix(rolling.of(words.starts, end) + np.uint64(level)) for level, end in enumerate(ends)]
    return (np.stack(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def _log_odds(share: np.ndarray | float) -> np.ndarray | float:
    return np.log(share) - np.log1p(-share)


def word_scores(words: Words, model: ToxicityModel) -> np.ndarray:
    """The smoothed log-odds of each word, less the drift."""
    share = np.full(len(words.starts), model.share)
    for codes in _codes(words):
        toxic, clean = model.toxic[codes], model.clean[codes]
        share = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
    return _log_odds(share) - _log_odds(model.share) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """``(start, stop, score)`` of all maximal-scoring segments, by the linear scan of Ruzzo and Tompa.

    Neighbouring scores of one sign enter the scan as one.
    """
    sign = scores > 0
    if not sign.any():
        return []
    edge = np.flatnonzero(np.diff(sign.astype(np.int8), prepend=0, append=0))
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, sum before, sum with it, nearest lower one before
    for start, stop in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        low, high = float(sums[start]), float(sums[stop])
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                found.append((start, stop, low, high, at))
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
    return [(start, stop, high - low) for start, stop, low, high, _ in found]


def evidence(words: Words, model: ToxicityModel) -> np.ndarray:
    """For each text, how surprising its segments would be in a clean text, ``LEAST_EVIDENCE`` at least."""
    scores, out = word_scores(words, model), np.zeros(len(words.first) - 1)
    for text, (first, stop) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        if found := maximal_segments(scores[first:stop]):
            expected = (stop - first) * np.exp(-model.rate * np.array([score for _, _, score in found]))
            out[text] = -np.log(-np.expm1(-np.maximum(expected, 1e-300))).sum()
    return np.maximum(out, LEAST_EVIDENCE)


def _count_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket's words stand in toxic and in clean texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS))
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for row, stop, data, bounds in chunks(batch.column("text")):
                words = Words(data, bounds, TERMS, lower=True)
                kind = np.repeat(labels[row:stop], words.counts)
                for codes in _codes(words):
                    for label in (0, 1):
                        held[label] += np.bincount(codes[kind == label], minlength=BUCKETS)
        seen = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": seen.astype(np.int32), "clean": held[0][seen], "toxic": held[1][seen]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), dtype=np.float32)
        for batch in batches:
            at = batch.column("bucket").to_numpy()
            held[0][at], held[1][at] = batch.column("clean").to_numpy(), batch.column("toxic").to_numpy()
        yield pa.RecordBatch.from_pydict({"clean": [held[0].tobytes()], "toxic": [held[1].tobytes()]})

    counted = labelled.select("text", "label").mapInArrow(count, "bucket int, clean double, toxic double")
    sums = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    row = sums.repartition(1).mapInArrow(gather, "clean binary, toxic binary").first()
    if row is None:
        return np.zeros(BUCKETS, dtype=np.float32), np.zeros(BUCKETS, dtype=np.float32)
    return np.frombuffer(row.toxic, dtype=np.float32), np.frombuffer(row.clean, dtype=np.float32)


def _histogram(labelled: DataFrame, model: ToxicityModel, of_words: bool) -> np.ndarray:
    """Counts by label and step, of word scores or of logarithms of evidence."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    steps = round((HIGHEST - LOWEST) / STEP) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(2 * steps)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for row, stop, data, bounds in chunks(batch.column("text")):
                words = Words(data, bounds, TERMS, lower=True)
                if of_words:
                    values, kind = word_scores(words, shared.value), np.repeat(labels[row:stop], words.counts)
                else:
                    values, kind = np.log(evidence(words, shared.value)), labels[row:stop]
                at = np.rint((np.clip(values, LOWEST, HIGHEST) - LOWEST) / STEP).astype(np.int64)
                held += np.bincount(at + kind * steps, minlength=2 * steps)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"step": seen.astype(np.int32), "n": held[seen]})

    counted = labelled.select("text", "label").mapInArrow(count, "step int, n double").groupBy("step").agg(F.sum("n").alias("n"))
    out = np.zeros(2 * steps)
    for row in counted.collect():
        out[row.step] = row.n
    return out.reshape(2, steps)


def _extreme_value_rate(clean_words: np.ndarray) -> float:
    """The rate at which the mean of ``exp(rate * score)`` over clean words is 1."""
    scores, weight = np.linspace(LOWEST, HIGHEST, len(clean_words)), clean_words / max(1.0, clean_words.sum())
    low, high = 0.05, 5.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if weight @ np.exp(middle * scores) < 1 else (low, middle)
    return low


def _logistic_curve(texts: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps on the counts, with a weak pull towards 0 and 1."""
    at = np.linspace(LOWEST, HIGHEST, texts.shape[1])
    both, weights = np.column_stack([np.ones_like(at), at]), np.array([0.0, 1.0])
    start, pull = weights.copy(), np.diag([0.1, 0.1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(both @ weights, -35, 35)))
        slope = both.T @ (texts[1] - texts.sum(axis=0) * chance) - pull @ (weights - start)
        bend = (both * (texts.sum(axis=0) * chance * (1 - chance))[:, None]).T @ both + pull
        step = np.linalg.solve(bend, slope)
        weights = weights + step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(0.05, float(weights[1]))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model learnt from about ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, else 0); rows with a null
    in either, or without a document, teach nothing.
    """
    bound_batches(docs.sparkSession)
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION_SHARE)) == 0
    teaching, held = texts.where(~calibrates), texts.where(calibrates)
    toxic, clean = _count_words(teaching)
    if not toxic.any() or not clean.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), 0.5)
    toxic_texts = drawn.agg(F.avg("label")).first()[0]
    model = ToxicityModel(toxic, clean, float(np.clip(toxic_texts, 0.001, 0.999)))
    model = replace(model, rate=_extreme_value_rate(_histogram(held, model, of_words=True)[0]))
    intercept, slope = _logistic_curve(_histogram(held, model, of_words=False))
    return replace(model, intercept=intercept, slope=slope)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document, 0 to 1, higher for more toxic texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        found = evidence(Words(data, bounds, TERMS, lower=True), shared.value)
        margin = shared.value.intercept + shared.value.slope * np.minimum(np.log(found), HIGHEST)
        return {"score": 1 / (1 + np.exp(-np.clip(margin, -35, 35)))}

    return docs.select("doc_id", text_column(scores, "score: double")["score"].alias("score"))


def passages(docs: DataFrame, model: ToxicityModel, chance: float = 0.01) -> DataFrame:
    """``doc_id``, first word, word after the last, and score of every passage that clean text has with probability ``chance`` at most.

    Words count from 0 in each text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        words = Words(data, bounds, TERMS, lower=True)
        scored = word_scores(words, shared.value)
        out = []
        for first, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            found = maximal_segments(scored[first:stop])
            least = (np.log(max(1, stop - first)) - np.log(-np.log1p(-chance))) / shared.value.rate
            out.append([{"start": a, "stop": b, "score": s} for a, b, s in found if s >= least])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
        return {"spans": pa.array(out, kind)}

    found = text_column(spans, "spans: array<struct<start:int,stop:int,score:double>>")["spans"]
    return docs.select("doc_id", F.inline(found))

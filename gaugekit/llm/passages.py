"""Repeated passages: runs of words that also stand earlier, wherever lines begin and end.

A window is ``LENGTH`` consecutive words of a text (lower-cased A to Z). It is repeated
if it also starts earlier: in a document of smaller id, or earlier in the same one.

Most windows never repeat, so few are compared. Every window has an anchor, the smallest
hash among its runs of ``RUN`` words; neighbouring windows share anchors, and equal
windows have equal ones. A stretch is all windows of one anchor. One whose anchor is
unique cannot repeat, and one that equals an earlier stretch repeats whole. Only where an
anchor stands in different stretches, at the ends of passages, are single windows compared.

Anchors are counted first, by their hashes alone. The repeated ones set bits in a filter
of fixed size, through which every text is read again, so that stretches of unique words
never leave the task that reads them. The few that pass by chance match nothing later.

Repeated windows that touch are one span, as are those that a few changed words separate
in the same copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.frames import join_small
from gaugekit.llm.tokens import TERMS, Words, chunks, list_column, map_texts

LENGTH = 20
RUN = 8
# So many changed words do not split a span.
CHANGED = 5
# The filter of repeated anchors has so many parts, each of so many bits.
PARTS, PART_BITS = 128, 1 << 20


def _anchored(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All stretches: text, first window, number of windows, and the anchor's hash."""
    number = np.arange(max(0, len(words.starts) - RUN + 1))
    runs = words.ranges(number, number + RUN)
    least, width = (runs & np.uint64(0xFFFFFFFF00000000)) | number.astype(np.uint64), 1
    while width < LENGTH - RUN + 1:
        step = min(width, LENGTH - RUN + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    start = np.flatnonzero(np.arange(len(least)) + LENGTH <= words.stops[: len(least)])
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(words.first, start, side="right") - 1
    opens = np.flatnonzero(np.diff(anchor, prepend=-1) | (np.diff(text, prepend=-1) != 0))
    n = np.diff(np.append(opens, len(start)))
    return text[opens], start[opens], n, runs[anchor[opens]].view(np.int64)


def _anchors(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
    """The anchor's hash of each stretch of each text."""
    text, _, _, anchor = _anchored(Words(data, bounds, TERMS, lower=True))
    return {"anchors": list_column(anchor, np.searchsorted(text, np.arange(len(bounds))))}


def _slot(anchor: np.ndarray) -> np.ndarray:
    return anchor & (PARTS * PART_BITS - 1)


def _repeated_anchors(texts: DataFrame) -> np.ndarray:
    """The filter: a bit for the slot of every anchor that stands in two places or more."""
    anchors = map_texts(texts.select("text"), _anchors, "anchors array<bigint>").select(F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    part = (F.col("anchor").bitwiseAND(PARTS * PART_BITS - 1) / PART_BITS).cast("int")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            slot = _slot(batch.column("anchor").to_numpy())
            for part in np.unique(slot // PART_BITS).tolist():
                held.setdefault(part, np.zeros(PART_BITS, dtype=bool))[slot[slot // PART_BITS == part] % PART_BITS] = True
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(held), pa.int32()), "bits": pa.array([np.packbits(b).tobytes() for b in held.values()], pa.binary()),
        })

    out = np.zeros((PARTS, PART_BITS // 8), dtype=np.uint8)
    for row in repeated.select("anchor").repartition(part).mapInArrow(gather, "part int, bits binary").collect():
        out[row.part] |= np.frombuffer(row.bits, dtype=np.uint8)
    return out.ravel()


def _stretches(data: np.ndarray, bounds: np.ndarray, repeated: np.ndarray) -> dict[str, object]:
    """Each text's stretches that may repeat: first window, how many, the anchor's hash, and that of all their words."""
    words = Words(data, bounds, TERMS, lower=True)
    text, first, n, anchor = _anchored(words)
    slot = _slot(anchor)
    kept = (repeated[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
    text, first, n, anchor = text[kept], first[kept], n[kept], anchor[kept]
    held = pa.StructArray.from_arrays(
        [
            pa.array((first - words.first[text]).astype(np.int32)), pa.array(n.astype(np.int32)),
            pa.array(anchor), pa.array(words.ranges(first, first + n + LENGTH - 1).view(np.int64)),
        ],
        ["at", "n", "anchor", "code"],
    )
    return {"stretches": list_column(held, np.searchsorted(first, words.first))}


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the wanted stretches, with its hash."""
    for batch in batches:
        for row, stop, data, bounds in chunks(batch.column("text")):
            words = Words(data, bounds, TERMS, lower=True)
            wanted = batch.column("wanted").slice(row, stop - row)
            owner = np.repeat(np.arange(stop - row), wanted.value_lengths().to_numpy())
            held = wanted.flatten()
            at, n = (held.field(c).to_numpy().astype(np.int64) for c in ("at", "n"))
            place = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = np.repeat(owner, n)
            start = words.first[owner] + place
            texts = pa.array(owner + row)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(texts), "row": batch.column("row").take(texts),
                "at": place.astype(np.int32), "code": words.ranges(start, start + LENGTH).view(np.int64),
            })


def _spans(hits: pa.Array) -> pa.Array:
    """Spans of words from repeated windows, each with the number of the hit that begins it."""
    out = []
    for row in hits:
        at, n, there, source, own = (row.values.field(c).to_numpy(zero_copy_only=False) for c in ("at", "n", "there", "source", "own"))
        # A text that repeats itself keeps the words it repeats.
        begin = np.where(own, np.maximum(at, there + LENGTH), at)
        by = np.lexsort((there, source, begin))
        start, stop = begin[by], np.maximum.accumulate((at + n + LENGTH - 1)[by])
        shift, source = (there - at)[by], source[by]
        copy = (source[1:] == source[:-1]) & (np.abs(np.diff(shift)) <= CHANGED)
        opens = np.flatnonzero(np.append(True, start[1:] > stop[:-1] + np.where(copy, CHANGED, 0)))
        ends = stop[np.append(opens[1:], len(stop)) - 1]
        out.append([{"start": int(a), "stop": int(b), "hit": int(h)} for a, b, h in zip(start[opens], ends, by[opens], strict=True)])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("hit", pa.int32())])))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Spans that repeat earlier words: ``doc_id``, ``row`` (a hash of id and text), ``start`` and ``stop`` (words), ``class_doc_id``."""
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    added = "stretches array<struct<at:int,n:int,anchor:bigint,code:bigint>>"
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(texts))
    stretches = map_texts(texts, lambda data, bounds: _stretches(data, bounds, shared.value), added)
    found = stretches.select("doc_id", "row", F.inline("stretches")).checkpoint()
    place = F.struct("doc_id", "row", "at")
    alike = found.groupBy("anchor", "code", "n").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).checkpoint()
    # Equal words have equal anchors, so the hash of the words is enough to join by.
    again = alike.where("places > 1").select("code", "first")
    later = join_small(found.drop("anchor"), again, "code").where(place != F.col("first"))

    mixed = alike.groupBy("anchor").agg(F.min("code").alias("least"), F.max("code").alias("most")).where("least < most").select("anchor")
    begins = alike.select("anchor", "first.row", "first.at", "n")
    edges = begins.join(mixed, "anchor").groupBy("row").agg(F.collect_list(F.struct("at", "n")).alias("wanted"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    windows = join_small(texts, edges.checkpoint(), "row").mapInArrow(_windows, f"doc_id {kind}, row long, at int, code long").checkpoint()
    begun = windows.groupBy("code").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    single = join_small(windows, begun.drop("places").checkpoint(), "code").where(place != F.col("first"))

    columns = ["doc_id", "row", "at", "n", "first"]
    hit = F.struct(
        "at", "n", F.col("first.at").alias("there"), F.col("first.row").alias("source"),
        (F.col("first.row") == F.col("row")).alias("own"), F.col("first.doc_id").alias("class_doc_id"),
    )
    hits = later.select(columns).union(single.withColumn("n", F.lit(1)).select(columns))
    hits = hits.groupBy("doc_id", "row").agg(F.collect_list(hit).alias("hits"))
    merged = F.arrow_udf(_spans, "array<struct<start:int,stop:int,hit:int>>")
    spans = hits.withColumn("spans", merged("hits")).select("doc_id", "row", "hits", F.explode("spans").alias("s"))
    return spans.select("doc_id", "row", "s.start", "s.stop", F.col("hits")[F.col("s.hit")]["class_doc_id"].alias("class_doc_id"))

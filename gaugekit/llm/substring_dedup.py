"""Substring deduplication: bytes inside a long string that also occurs earlier.

Texts are UTF-8 bytes. A byte is removed if a string of ``LENGTH`` bytes that covers
it also starts earlier: in a document of smaller id, or earlier in the same one.

Most text never repeats, so a sample finds what can. Every string of ``LENGTH`` bytes
has an anchor, the smallest hash among its runs of ``RUN`` bytes; neighbouring strings
share anchors, and equal strings have equal ones. A stretch is all strings of one
anchor. A stretch whose anchor is unique cannot repeat. One that equals an earlier
stretch repeats whole. What is left are the edges of repeated passages. These go to
shards of bounded size, by anchor: each builds a suffix array, refining groups by prefix
doubling as Larsson and Sadakane do until ``LENGTH`` bytes are compared, and returns
the places of strings it has seen before. An anchor too frequent for one shard is
split; its strings are merged in hash order, by binary search for each one's first
place.

Null texts are empty. Rows that repeat an id count as one document: neither is earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.llm.frames import join_small
from gaugekit.llm.tokens import RollingHash, bound_batches, chunks

LENGTH = 100
# Long enough that runs of common words are rarely anchors of different strings.
RUN = 32
SHARD_BYTES = 1 << 19
# Texts are cut so many at a time, to hold few copies of their bytes.
ROWS = 500


def _take(ids: pa.Array, rows: np.ndarray) -> pa.Array:
    return ids.take(pa.array(rows))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch: its first string's place, how many strings, the anchor's hash, and that of all its bytes."""
    for batch in batches:
        ids = batch.column("doc_id")
        for row, _, data, bounds in chunks(batch.column("text")):
            if len(data) < LENGTH:
                continue
            rolling = RollingHash(data)
            runs = rolling.windows(RUN)
            place = np.arange(len(runs), dtype=np.uint64)
            least, width = (runs & np.uint64(0xFFFFFFFF00000000)) | place, 1
            while width < LENGTH - RUN + 1:
                step = min(width, LENGTH - RUN + 1 - width)
                least, width = np.minimum(least[:-step], least[step:]), width + step
            ends = np.repeat(bounds[1:], np.diff(bounds))[: len(least)]
            start = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends)
            if not len(start):
                continue
            anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            opens = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(start) != 1)))
            first, last = start[opens], start[np.append(opens[1:], len(start)) - 1]
            text = np.searchsorted(bounds, first, side="right") - 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": _take(ids, text + row),
                "at": (first - bounds[text]).astype(np.int32),
                "n": (last - first + 1).astype(np.int32),
                "anchor": runs[anchor[opens]].view(np.int64),
                "code": rolling.of(first, last + LENGTH).view(np.int64),
            })


def suffix_groups(text: np.ndarray, depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` bytes, and each one's rank; equal bytes have equal ranks."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        padded = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
    keys = padded[: len(text)]
    order = np.argsort(keys)
    rank = np.zeros(len(text) + depth, dtype=np.int64)
    slots, known = np.arange(len(text)), 8
    sorted_keys = keys[order]
    while True:
        # A group's rank is its first slot; suffixes alone in their group are done.
        opens = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        rank[order[slots]] = slots[np.flatnonzero(opens)][np.cumsum(opens) - 1]
        if known >= depth:
            return order, rank[: len(text)]
        alone = opens & np.append(opens[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order, rank[: len(text)]
        step = min(known, depth - known)
        held = order[slots]
        keys = (rank[held].astype(np.uint64) << np.uint64(32)) | rank[held + step].astype(np.uint64)
        by = np.argsort(keys)
        order[slots], sorted_keys, known = held[by], keys[by], known + step


def _shard(held: list[tuple[int, int, int, int, bytes]], split: set[int]) -> pa.RecordBatch:
    """The places of a shard's strings that are not their first one, and all places of ``split`` anchors' strings."""
    ids, at, n, anchor = (np.array(x, dtype=np.int64) for x in list(zip(*held, strict=True))[:4])
    pieces = [row[4] for row in held]
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    offset = np.concatenate([[0], np.cumsum([len(p) for p in pieces])[:-1]])
    piece = np.repeat(np.arange(len(n)), n)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    start, place, doc = offset[piece] + inside, at[piece] + inside, ids[piece]
    _, rank = suffix_groups(text)
    by = np.lexsort((place, doc, rank[start]))
    start, place, doc, piece = start[by], place[by], doc[by], piece[by]
    opens = np.append(True, np.diff(rank[start]) != 0)
    first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    # The same place in a repeated row is not later than itself.
    later = (doc != doc[first]) | (place != place[first])
    kept = later | np.isin(anchor[piece], list(split))
    code = RollingHash(text).of(start[kept], start[kept] + LENGTH).view(np.int64)
    return pa.RecordBatch.from_pydict({
        "id": doc[kept], "at": place[kept].astype(np.int32), "code": code, "later": later[kept],
    })


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of pieces in anchor order; an anchor with more pieces than a shard holds is split."""
    held: list[tuple[int, int, int, int, bytes]] = []
    size, split = 0, set()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("id", "at", "n", "anchor", "piece")), strict=True):
            same = bool(held) and held[-1][3] == row[3]
            if size >= SHARD_BYTES * (2 if same else 1):
                carried = {row[3]} if same else set()
                yield _shard(held, split | carried)
                held, size, split = [], 0, carried
            held.append(row)
            size += len(row[4])
    if held:
        yield _shard(held, split)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the shards' strings in hash order, all places but each string's first."""
    last, doc, place = None, None, None
    for batch in batches:
        code, ids, at = (batch.column(c).to_numpy() for c in ("code", "id", "at"))
        if not len(code):
            continue
        first = np.searchsorted(code, code, side="left")
        begin_id, begin_at = ids[first], at[first]
        if code[0] == last:
            run = int(np.searchsorted(code, last, side="right"))
            begin_id[:run], begin_at[:run] = doc, place
        later = batch.column("later").to_numpy(zero_copy_only=False) | (ids != begin_id) | (at != begin_at)
        last, doc, place = code[-1], begin_id[-1], begin_at[-1]
        yield pa.RecordBatch.from_pydict({"id": ids[later], "at": at[later], "n": np.ones(int(later.sum()), np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted stretch."""
    for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, len(whole), ROWS)):
        rows = []
        for number, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "wanted")), strict=True):
            data = (text or "").encode()
            rows += [(number, w["at"], w["n"], w["anchor"], data[w["at"] : w["at"] + w["n"] + LENGTH - 1]) for w in wanted]
        whole = [r for r in rows if len(r[4]) == r[2] + LENGTH - 1]
        columns = list(zip(*whole, strict=True)) or [[]] * 5
        kinds = {"id": pa.int64(), "at": pa.int32(), "n": pa.int32(), "anchor": pa.int64(), "piece": pa.binary()}
        yield pa.RecordBatch.from_pydict({k: pa.array(c, kind) for c, (k, kind) in zip(columns, kinds.items(), strict=True)})


def _joined_spans(places: pa.Array) -> pa.Array:
    """Byte ranges from the places of strings: overlapping and touching ones become one."""
    out = []
    for row in places:
        held = row.values
        at, n = held.field("at").to_numpy(), held.field("n").to_numpy()
        by = np.argsort(at, kind="stable")
        start, stop = at[by], np.maximum.accumulate(at[by] + n[by] + LENGTH - 1)
        opens = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
        ends = stop[np.append(opens[1:], len(stop)) - 1]
        out.append([{"start": int(a), "stop": int(b)} for a, b in zip(start[opens], ends, strict=True)])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id`` and ``spans`` (byte ranges to remove) of every document that repeats something earlier."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    stretches = texts.mapInArrow(_stretches, "doc_id long, at int, n int, anchor long, code long")
    anchors = stretches.groupBy("anchor").count().where("count > 1").select("anchor")
    place, alike = F.struct("doc_id", "at"), Window.partitionBy("anchor")
    first = F.min(place).over(Window.partitionBy("anchor", "code"))
    mixed = F.min("code").over(alike) != F.max("code").over(alike)
    found = stretches.join(anchors, "anchor").select(
        F.col("doc_id").alias("id"), "at", "n", "anchor", mixed.alias("mixed"), (place != first).alias("later")
    )
    found = found.where("later or mixed").checkpoint()

    edges = found.where("not later").groupBy("id").agg(F.collect_set(F.struct("at", "n", "anchor")).alias("wanted"))
    size = found.where("not later").agg(F.sum(F.col("n") + LENGTH)).first()[0] or 0
    pieces = join_small(texts, edges.checkpoint(), F.col("doc_id") == F.col("id")).select("id", "text", "wanted")
    pieces = pieces.mapInArrow(_cut, "id long, at int, n int, anchor long, piece binary")
    spread = pieces.repartition(max(1, -(-size // (4 * SHARD_BYTES))), "anchor").sortWithinPartitions("anchor")
    strings = spread.mapInArrow(_shards, "id long, at int, code long, later boolean")
    merged = strings.repartition("code").sortWithinPartitions("code", "id", "at").mapInArrow(_merge, "id long, at int, n int")
    places = found.where("later").select("id", "at", "n").union(merged)
    joined = F.arrow_udf(_joined_spans, "array<struct<start:int,stop:int>>")
    return places.groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("places")).select(
        "id", joined("places").alias("spans")
    ).checkpoint()


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    parts = [_cut_out(texts.slice(i, ROWS), spans.slice(i, ROWS)) for i in range(0, len(texts), ROWS)]
    return pa.concat_arrays(parts)


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, counts = [], [], []
    for text, held in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        data, at, parts, gone, number = (text or "").encode(), 0, [], 0, 0
        for span in held or ():
            if span["start"] < len(data):
                stop = min(span["stop"], len(data))
                parts.append(data[at : span["start"]])
                at, gone, number = stop, gone + stop - span["start"], number + 1
        kept.append(b"".join([*parts, data[at:]]))
        removed.append(gone)
        counts.append(number)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
        ["kept", "n_removed", "n_spans"],
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans``; columns of these names are replaced."""
    joined = join_small(docs, repeated_spans(docs).select(F.col("id").alias("_id"), "spans"), F.col("doc_id") == F.col("_id"), "left")
    remove = F.arrow_udf(_without, "struct<kept: binary, n_removed: long, n_spans: long>")
    cut = joined.withColumn("_cut", remove("text", "spans"))
    return cut.withColumns({c: F.col(f"_cut.{c}") for c in ("kept", "n_removed", "n_spans")}).drop("_cut", "_id", "spans")

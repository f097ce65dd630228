"""Shards of near equal size by sampled splitters.

Documents are ordered by a key in which equal texts are neighbours. A sample of
keys, drawn by size, gives quantile boundaries; the ranges between them are
measured, and a range that turned out overfull is sampled and divided again. Only
the ranges in which a shard ends are then sorted, to end it at the right document.

A shard's size is the UTF-8 bytes of its texts plus ``OVERHEAD`` for each row; shards
differ by about one document. A large group of equal texts is split like any other
range. Null texts have no bytes; rows equal in id and text stay together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
OVERHEAD = 16
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 20


def text_bytes(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def order_key() -> Column:
    """Equal texts share the upper half; a hash of the id orders them below it."""
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 32), 32)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32))


def _range_of(bounds: np.ndarray, key: str) -> Column:
    """The number of bounds at or below the key."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype(np.int32))

    return find(key)


def _draw(rows: DataFrame, total: int, wanted: int) -> np.ndarray:
    """About ``wanted`` keys, each with a chance in proportion to its size."""
    chance = F.col("size") * (wanted / max(1, total))
    luck = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    return np.sort(np.array([r.key for r in rows.where(luck < chance).select("key").collect()], dtype=np.int64))


def splitters(rows: DataFrame, total: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries of about ``ranges`` ranges of keys, and the size of each range."""
    sample = _draw(rows, total, ranges * SAMPLES_PER_RANGE)
    bounds = np.unique(sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])
    while True:
        held = rows.groupBy(_range_of(bounds, "key").alias("r")).agg(F.sum("size").alias("size")).collect()
        sizes = np.zeros(len(bounds) + 1, dtype=np.int64)
        for r in held:
            sizes[r.r] = r["size"]
        full = np.flatnonzero(sizes > 3 * total / ranges)
        inside = rows.where(_range_of(bounds, "key").isin(full.tolist())) if len(full) else None
        more = _draw(inside, int(sizes[full].sum()), 8 * len(full) * SAMPLES_PER_RANGE) if inside else bounds[:0]
        grown = np.union1d(bounds, more[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])
        if len(grown) == len(bounds):
            return bounds, sizes
        bounds = grown


def shard_ends(rows: DataFrame, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The first key of each shard but the first, and the ranges' boundaries."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    bounds, sizes = splitters(rows, total, shards * RANGES_PER_SHARD)
    before = np.concatenate([[0], np.cumsum(sizes)])
    goals = total * np.arange(1, shards) / shards
    home = np.clip(np.searchsorted(before, goals, side="right") - 1, 0, len(sizes) - 1)
    table = rows.sparkSession.createDataFrame(
        [(int(r), int(before[r]), float(g), int(n)) for n, (r, g) in enumerate(zip(home, goals, strict=True))],
        "r int, before long, goal double, shard int",
    )
    ending = rows.withColumn("r", _range_of(bounds, "key")).where(F.col("r").isin(sorted({int(r) for r in home})))
    running = Window.partitionBy("r").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = ending.withColumn("ahead", F.coalesce(F.sum("size").over(running), F.lit(0)))
    # A document belongs to the next shard if its middle lies beyond the goal.
    beyond = F.col("before") + F.col("ahead") + F.col("size") / 2 >= F.col("goal")
    ends = placed.join(F.broadcast(table), "r").groupBy("shard").agg(
        F.coalesce(F.min(F.when(beyond, F.col("key"))), F.max("key") + 1).alias("key")
    )
    found = sorted((r.shard, r.key) for r in ends.collect())
    return np.array([key for _, key in found], dtype=np.int64), bounds


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with its ``shard``, from 0; a column of that name is replaced."""
    rows = docs.select(order_key().alias("key"), text_bytes().alias("size")).checkpoint()
    ends, _ = shard_ends(rows, shards)
    # Few bounds are compared in place, so that whole documents need not wait for Python.
    passed = [(F.col("_key") >= F.lit(int(end))).cast("int") for end in ends]
    return docs.withColumn("_key", order_key()).withColumn("shard", sum(passed, F.lit(0))).drop("_key")


def assignments(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: size, checksum of the text, shard, and slot (its place in the shard, from 0)."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select("doc_id", text_bytes().alias("size"), crc.alias("text_crc32"), order_key().alias("key")).checkpoint()
    ends, bounds = shard_ends(rows, shards)
    pieces = np.union1d(ends, bounds)
    placed = rows.withColumns({"shard": _range_of(ends, "key"), "piece": _range_of(pieces, "key")})
    counts = placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
    along = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("piece", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("piece").orderBy("key", "doc_id"))
    return placed.withColumn("rank", rank).join(F.broadcast(offsets), "piece").select(
        *("doc_id", "size", "text_crc32", "shard"), (F.col("offset") + F.col("rank") - 1).alias("slot")
    )

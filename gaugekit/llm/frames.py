"""Joins to tables that are usually small, and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side of at most so many narrow rows is sent to every task; a larger one is joined by a shuffle.
SMALL_ROWS = 500_000


def join_small(rows: DataFrame, table: DataFrame, on: str | Column | Sequence[str], how: str = "inner") -> DataFrame:
    """Join a table that has been written or checkpointed, without moving ``rows`` if its row count allows."""
    small = table.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    return rows.join(F.broadcast(table) if small else table, on, how)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every linked node.

    ``links`` has ``a`` and ``b``. Large-star and small-star steps alternate until
    nothing changes; a node with very many links only ever meets its smallest
    neighbour, by an aggregate and a join that Spark can split.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where(F.col("root") > F.col("node")).join(low, "node").select(F.col("root").alias("node"), "low")
        large = large.where(F.col("node") != F.col("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("low").alias("node"), "least"))).alias("e")
        )
        edges = small.select("e.node", F.col("e.least").alias("root")).where(F.col("node") != F.col("root")).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()
        if now == state:
            return edges
        state = now

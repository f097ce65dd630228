"""Rows kept for reuse come back as they were and take little room."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from gaugekit.session import checkpoint_dir, materialize, release


def _bytes_under(folder: str) -> int:
    folder = folder.removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def _vectors(spark, rows: int, width: int):
    """Made-up inputs: the first differs in every row, the second is missing, the rest belong to one of 4 sites."""
    site = (F.col("id") % 4).cast("double")
    values = [F.rand(1), F.lit(None).cast("double"), *[F.sin(site + i) for i in range(2, width)]]
    return spark.range(rows).select("id", F.array(*values).alias("x", metadata={"names": ["a"]}))


def test_kept_vectors_come_back_whole_and_small(spark):
    rows = _vectors(spark, 20_000, 50)
    before = _bytes_under(checkpoint_dir(spark))
    kept = materialize(rows, {"x": 50})
    taken = _bytes_under(checkpoint_dir(spark)) - before
    assert kept.schema["x"].metadata == {"names": ["a"]}
    assert sorted(kept.collect()) == sorted(rows.collect())
    assert 0 < taken < 20_000 * 50 * 8 / 10


def test_released_rows_take_no_room(spark):
    before = _bytes_under(checkpoint_dir(spark))
    kept = materialize(_vectors(spark, 100, 5).withColumn("half", F.col("id") % 2), {"x": 5}, by="half")
    release(kept, ["half=0"])
    assert kept.filter("half = 1").count() == 50 and _bytes_under(checkpoint_dir(spark)) > before
    release(kept)
    assert _bytes_under(checkpoint_dir(spark)) == before

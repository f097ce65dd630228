"""The balanced validation draw against a brute-force ranking of each whole year."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugekit.operators import split as SP
from gaugekit.plans import cleaning as CJ


def _brute_force(frame, test_year=2024, fraction=0.15, seed=42):
    rows = frame.filter(F.year("date") <= test_year).withColumn("_year", F.year("date"))
    whole_year = Window.partitionBy("_year")
    ranked = rows.withColumn(
        "_rank", F.row_number().over(whole_year.orderBy(SP.draw_hash(seed), "site_code", "date"))
    ).withColumn("_n", F.count(F.lit(1)).over(whole_year))
    split = (
        F.when(F.col("_year") == test_year, F.lit("test"))
        .when(F.col("_rank") <= F.floor(F.col("_n") * F.lit(fraction)), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.select("site_code", "date", split.alias("split"))


def _keyed(df):
    return {(r["site_code"], r["date"]): r["split"] for r in df.select("site_code", "date", "split").collect()}


def test_draw_equals_whole_year_ranking(spark, sf_dir):
    frame = CJ._frame(spark, sf_dir)
    assert _keyed(SP.split_balanced(frame)) == _keyed(_brute_force(frame))


def test_draw_is_exact_disjoint_and_complete(spark, sf_dir):
    frame = CJ._frame(spark, sf_dir)
    splits = SP.split_balanced(frame)
    got = splits.groupBy(F.year("date").alias("y"), "split").count().collect()
    per_year = {r["y"]: r["count"] for r in frame.groupBy(F.year("date").alias("y")).count().collect()}
    drawn = {(r["y"], r["split"]): r["count"] for r in got}
    for year, n in per_year.items():
        if year < 2024:
            assert drawn.get((year, "validation"), 0) == math.floor(n * 0.15)
            assert drawn.get((year, "validation"), 0) + drawn.get((year, "train"), 0) == n
        elif year == 2024:
            assert drawn[(year, "test")] == n
        else:
            assert not any(y == year for y, _ in drawn)
    assert splits.count() == splits.select("site_code", "date").distinct().count()


def test_draw_does_not_depend_on_partitioning(spark, sf_dir):
    frame = CJ._frame(spark, sf_dir)
    first = _keyed(SP.split_balanced(frame))
    again = _keyed(SP.split_balanced(frame.repartition(5, "state").sortWithinPartitions(F.rand(3))))
    assert first == again


def test_draw_does_not_depend_on_bucket_count(spark, sf_dir):
    frame = CJ._frame(spark, sf_dir)
    first = _keyed(SP.split_balanced(frame))
    for bits in (1, 4, 10):
        assert _keyed(SP.split_balanced(frame, bits=bits)) == first


def test_the_draw_is_made_once_however_often_the_split_is_read(spark, sf_dir):
    splits = SP.split_balanced(CJ._frame(spark, sf_dir))
    assert not {"Window", "Aggregate"} & set(splits._jdf.queryExecution().optimizedPlan().toString().replace("[", " ").split())

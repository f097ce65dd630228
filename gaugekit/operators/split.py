"""Train, validation and test splits of the modelling frame.

``split_balanced`` draws exactly floor(fraction * n_y) validation rows from
every year before the test year. The draw is by a seeded 64-bit hash of the
row key, so it is repeatable and independent of partitioning and row order.

It never ranks a whole year, and never moves whole rows. The frame is computed
once; the keys of the earlier years fall into 2 ** 20 hash buckets per year (the bucket is
the hash's top bits, so bucket order agrees with hash order). Running totals of the
bucket sizes show in which bucket a year's draw ends; only that bucket is ranked.
This gives one cut for each year, which every row is then compared with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.operators.frame import MODELLING_FRAME_SQL
from gaugekit.session import materialize

# 2 ** 20 buckets per year: the ranked bucket stays near 100,000 rows even for a
# year of 10**11 readings, and the bucket-size table holds at most a million rows
# per year, however many readings there are.
BUCKET_BITS = 20


def split_by_year(frame: DataFrame, train_through: int = 2022, validation_year: int = 2023,
                  test_year: int = 2024) -> DataFrame:
    """split by calendar year: train up to ``train_through``, then validation, then test.

    Rows of later years are dropped.
    """
    year = F.year("date")
    split = (
        F.when(year <= train_through, F.lit("train"))
        .when(year == validation_year, F.lit("validation"))
        .when(year == test_year, F.lit("test"))
    )
    return frame.withColumn("split", split).filter(F.col("split").isNotNull())


def draw_hash(seed: int = 42) -> F.Column:
    """The seeded hash that orders rows for the validation draw."""
    return F.xxhash64(F.lit(seed), F.col("site_code"), F.col("date"))


def _draw_order() -> F.Column:
    return F.struct("_h", "site_code", "date")


def split_balanced(frame: DataFrame, test_year: int = 2024, fraction: float = 0.15,
                   seed: int = 42, bits: int = BUCKET_BITS) -> DataFrame:
    """Test is ``test_year``; exactly floor(fraction * n_y) of each earlier year is validation.

    Later years are dropped. The rest of each earlier year is train. ``bits``
    sets the number of hash buckets per year (2 ** bits); the draw is the
    same for any number of buckets.
    """
    year = F.year("date")
    rows = materialize(frame.filter(year <= test_year)).withColumns({"_year": year, "_h": draw_hash(seed)})
    # A row for each year, kept so that the draw is made once however often the split is read.
    cuts = materialize(_last_drawn(rows.filter(F.col("_year") < test_year), fraction, bits))
    split = (
        F.when(F.col("_year") == test_year, F.lit("test"))
        .when(_draw_order() <= F.col("_cut"), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return rows.join(F.broadcast(cuts), "_year", "left").select(*frame.columns, split.alias("split"))


def _last_drawn(earlier: DataFrame, fraction: float, bits: int) -> DataFrame:
    """Per year, ``_cut``: the place in draw order of its last validation row. No row for a year that gives none."""
    keys = earlier.select("_year", F.shiftright("_h", 64 - bits).alias("_bucket"), "_h", "site_code", "date")
    sizes = keys.groupBy("_year", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy("_year").orderBy("_bucket")
    quota = F.floor(F.sum("_n").over(Window.partitionBy("_year")) * F.lit(fraction))
    filled = sizes.select("_year", "_bucket", "_n", (quota - F.sum("_n").over(by_bucket) + F.col("_n")).alias("_left"))
    last = filled.filter((F.col("_left") > 0) & (F.col("_left") <= F.col("_n"))).drop("_n")
    in_order = Window.partitionBy("_year").orderBy("_h", "site_code", "date")
    ranked = keys.join(F.broadcast(last), ["_year", "_bucket"]).withColumn("_rank", F.row_number().over(in_order))
    return ranked.filter(F.col("_rank") == F.col("_left")).select("_year", _draw_order().alias("_cut"))


def split_summary(splits: DataFrame, frame: DataFrame, target: str = "discharge") -> DataFrame:
    """Per split: rows, percent of all modelling rows, target mean and sample std.

    The denominator counts every modelling row, dropped years included. One
    row per split name, also for an empty split.
    """
    spark = splits.sparkSession
    total = frame.agg(F.count(F.lit(1)).alias("_total"))
    stats = splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(target).alias("target_mean"),
        F.stddev_samp(target).alias("target_std"),
    )
    names = spark.createDataFrame([("train", 0), ("validation", 1), ("test", 2)], "split string, _order int")
    out = names.join(stats, "split", "left").crossJoin(F.broadcast(total))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return out.select(
        "split",
        rows.alias("rows"),
        F.try_divide(rows * F.lit(100.0), F.col("_total")).alias("pct_of_input"),
        "target_mean",
        "target_std",
    ).orderBy("_order")


SPLIT_BY_YEAR_SQL = f"""
WITH m AS ({MODELLING_FRAME_SQL})
SELECT *, CASE WHEN year(date) <= 2022 THEN 'train' WHEN year(date) = 2023 THEN 'validation' ELSE 'test' END AS split
FROM m WHERE year(date) <= 2024
"""

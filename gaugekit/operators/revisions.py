"""What keeping the first stored value of a day costs: measures that later loads or fetches changed or supplied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.operators.clean import null_impossible, sentinel_to_null
from gaugekit.schemas import MEASURES


def day_versions(stored: DataFrame, pivoted: DataFrame) -> DataFrame:
    """Every stored and fetched row of a site's day with ``version``, which orders them.

    Stored rows come first, by id; fetched ones follow by fetch time and request.
    Markers and impossible values are NULL.
    """
    rows = stored.select("site_code", "date", *MEASURES, F.struct(
        F.lit(0).alias("fetched"), F.lit(None).cast("timestamp").alias("at"), F.col("id").alias("number")).alias("version"))
    fetched = pivoted.select("site_code", "date", *MEASURES, F.struct(
        F.lit(1).alias("fetched"), F.col("fetched_at").cast("timestamp").alias("at"), F.col("request_id").alias("number")).alias("version"))
    return null_impossible(sentinel_to_null(rows.unionByName(fetched)))


def revised_readings(versions: DataFrame) -> DataFrame:
    """One row for each measure of a day whose latest known value is not the first version's.

    One aggregate over the versions, combined before the shuffle, so a day loaded
    very often never sits in one task as a group of rows.
    """
    latest = [F.max_by(m, F.when(F.col(m).isNotNull(), F.col("version"))).alias(f"latest_{m}") for m in MEASURES]
    days = versions.groupBy("site_code", "date").agg(
        F.count(F.lit(1)).alias("versions"), F.min_by(F.struct(*MEASURES), "version").alias("kept"), *latest
    )
    measures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"kept.{m}").alias("kept_value"), F.col(f"latest_{m}").alias("latest_value"))
        for m in MEASURES
    ])
    changed = days.select("site_code", "date", "versions", F.inline(measures)).filter(
        F.col("latest_value").isNotNull() & ~F.col("latest_value").eqNullSafe(F.col("kept_value"))
    )
    change = F.when(F.col("kept_value").isNull(), F.lit("filled")).otherwise(F.lit("revised"))
    return changed.select("site_code", "date", "measure", "kept_value", "latest_value", change.alias("change"), "versions")

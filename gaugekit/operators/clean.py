"""Cleaning of the stored readings: first-stored row per day, markers and
impossible values as NULL.

Deduplication is an aggregate, not a ranking window: every measure is taken
``min_by`` the id, so each map task collapses the copies of a day before the
shuffle. A gauge that was re-loaded many times (one site-day may recur
thousands of times) therefore never lands as one huge group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.functions.measures import nan_to_null, sentinel_to_null as _sentinel_expr, within_range
from gaugekit.schemas import MEASURES

_WATERDATA_COLUMNS = ["id", "site_code", "date", *MEASURES]


def sentinel_to_null(readings: DataFrame) -> DataFrame:
    """-999 and NaN become NULL in all five measures; every row is kept."""
    return readings.withColumns({m: _sentinel_expr(m) for m in MEASURES})


def null_impossible(readings: DataFrame) -> DataFrame:
    """Values outside their inclusive valid range become NULL; rows are kept.

    NaN counts as NULL. A -999 marker is an ordinary value here, so it turns
    NULL in the four ruled measures and stays in ``stream_elevation``.
    """
    return readings.withColumns({m: within_range(m, nan_to_null(m)) for m in MEASURES})


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """The first stored row (smallest id) of each (site_code, date).

    Values are not looked at: a first row holding -999 beats a later row with
    a value. ``min_by`` keeps NULL values of the chosen row as they are.
    """
    firsts = readings.groupBy("site_code", "date").agg(
        F.min("id").alias("id"), *[F.min_by(m, "id").alias(m) for m in MEASURES]
    )
    return firsts.select(*_WATERDATA_COLUMNS)


def clean_dataset(readings: DataFrame) -> DataFrame:
    """One row per site and day, markers and impossible values as NULL.

    No row is dropped for its values; floods above 1,000,000 ft³/s stay.
    Applying it to its own output changes nothing.
    """
    return null_impossible(sentinel_to_null(dedupe_readings(readings)))


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Write a clean table partitioned by calendar year as a new table.

    No extra shuffle: the dedupe aggregate already spread the rows by key, and
    each task writes its share of every year folder.
    """
    (
        clean.withColumn("year", F.year("date"))
        .write.mode("errorifexists")
        .partitionBy("year")
        .parquet(path)
    )


# DuckDB statement of clean_dataset over a view named waterdata.
CLEAN_DATASET_SQL = """
SELECT id, site_code, date,
  CASE WHEN discharge = -999 OR isnan(discharge) OR discharge < 0 THEN NULL ELSE discharge END AS discharge,
  CASE WHEN gage_height = -999 OR isnan(gage_height) OR gage_height < 0 THEN NULL ELSE gage_height END AS gage_height,
  CASE WHEN stream_elevation = -999 OR isnan(stream_elevation) THEN NULL ELSE stream_elevation END AS stream_elevation,
  CASE WHEN temperature = -999 OR isnan(temperature) OR temperature < -50 OR temperature > 50 THEN NULL
       ELSE temperature END AS temperature,
  CASE WHEN dissolved_oxygen = -999 OR isnan(dissolved_oxygen) OR dissolved_oxygen < 0 OR dissolved_oxygen > 50
       THEN NULL ELSE dissolved_oxygen END AS dissolved_oxygen
FROM (SELECT *, row_number() OVER (PARTITION BY site_code, date ORDER BY id) AS rn FROM waterdata)
WHERE rn = 1
"""

SENTINEL_TO_NULL_SQL = """
SELECT id, site_code, date,
  CASE WHEN discharge = -999 OR isnan(discharge) THEN NULL ELSE discharge END AS discharge,
  CASE WHEN gage_height = -999 OR isnan(gage_height) THEN NULL ELSE gage_height END AS gage_height,
  CASE WHEN stream_elevation = -999 OR isnan(stream_elevation) THEN NULL ELSE stream_elevation END AS stream_elevation,
  CASE WHEN temperature = -999 OR isnan(temperature) THEN NULL ELSE temperature END AS temperature,
  CASE WHEN dissolved_oxygen = -999 OR isnan(dissolved_oxygen) THEN NULL ELSE dissolved_oxygen END AS dissolved_oxygen
FROM waterdata
"""

NULL_IMPOSSIBLE_SQL = """
SELECT id, site_code, date,
  CASE WHEN isnan(discharge) OR discharge < 0 THEN NULL ELSE discharge END AS discharge,
  CASE WHEN isnan(gage_height) OR gage_height < 0 THEN NULL ELSE gage_height END AS gage_height,
  CASE WHEN isnan(stream_elevation) THEN NULL ELSE stream_elevation END AS stream_elevation,
  CASE WHEN isnan(temperature) OR temperature < -50 OR temperature > 50 THEN NULL ELSE temperature END AS temperature,
  CASE WHEN isnan(dissolved_oxygen) OR dissolved_oxygen < 0 OR dissolved_oxygen > 50 THEN NULL
       ELSE dissolved_oxygen END AS dissolved_oxygen
FROM waterdata
"""

DEDUPE_READINGS_SQL = """
SELECT id, site_code, date, discharge, gage_height, stream_elevation, temperature, dissolved_oxygen
FROM (SELECT *, row_number() OVER (PARTITION BY site_code, date ORDER BY id) AS rn FROM waterdata)
WHERE rn = 1
"""

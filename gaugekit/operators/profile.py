"""Profiles and audits of the stored readings, before and after cleaning.

Every audit is one aggregate over one scan: the conditional counts share a
single pass, and Spark plans them as partial (map-side) and final aggregates,
so the shuffle carries one small row per task, not the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gaugekit.functions.measures import is_real_value, nan_to_null, out_of_range
from gaugekit.functions.numeric import rounded_percent, rounded_ratio
from gaugekit.operators.clean import CLEAN_DATASET_SQL
from gaugekit.operators.frame import MODELLING_FRAME_SQL
from gaugekit.schemas import MEASURES, SENTINEL

_RANGE_COUNTS = {
    "negative_discharge": "discharge",
    "negative_gage": "gage_height",
    "extreme_temp": "temperature",
    "extreme_do": "dissolved_oxygen",
}


def _range_counts() -> list:
    return [F.count_if(out_of_range(m)).alias(name) for name, m in _RANGE_COUNTS.items()]


def quality_check(readings: DataFrame, ignore_sentinel: bool = False) -> DataFrame:
    """Impossible-value counts and ranges over rows with discharge or gage height.

    NaN counts as NULL. A row is used where discharge <> -999 or gage_height
    <> -999 under SQL NULL logic. By default -999 counts as negative or
    extreme and can be the minimum; with ``ignore_sentinel`` the marker is
    read as missing in every measure, so only real values are counted and
    ranged.
    """
    df = readings.withColumns({m: nan_to_null(m) for m in MEASURES})
    used = df.filter((F.col("discharge") != SENTINEL) | (F.col("gage_height") != SENTINEL))
    if ignore_sentinel:
        used = used.withColumns({m: F.when(F.col(m) != SENTINEL, F.col(m)) for m in MEASURES})
    return used.agg(
        *_range_counts(),
        F.max("discharge").alias("max_discharge"),
        F.min("discharge").alias("min_discharge"),
        F.max("gage_height").alias("max_gage_height"),
        F.min("gage_height").alias("min_gage_height"),
    )


def duplicate_count(readings: DataFrame) -> DataFrame:
    """Rows beyond the first of each (site_code, date).

    Counted per key first, so the partial aggregate folds the copies of a
    busy key before the shuffle; NULL keys count as a key like any other.
    """
    per_key = readings.groupBy("site_code", "date").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("dupe_records"))


def missing_patterns(readings: DataFrame, min_rows: int = 100, top: int = 20) -> DataFrame:
    """Sites with more than ``min_rows`` rows whose discharge is most often -999."""
    per_site = readings.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("discharge") == SENTINEL).alias("missing_discharge"),
        F.count_if(F.col("gage_height") == SENTINEL).alias("missing_gage"),
        F.count_if(F.col("temperature") == SENTINEL).alias("missing_temp"),
        F.count_if(F.col("dissolved_oxygen") == SENTINEL).alias("missing_do"),
    )
    return (
        per_site.filter(F.col("total_records") > min_rows)
        .withColumn("pct_missing_discharge", rounded_percent(F.col("missing_discharge"), F.col("total_records")))
        .orderBy(F.desc("pct_missing_discharge"), F.asc("site_code"))
        .limit(top)
    )


_MARKER_COUNTS = {
    "discharge_999": "discharge",
    "gage_999": "gage_height",
    "temp_999": "temperature",
    "do_999": "dissolved_oxygen",
    "elev_999": "stream_elevation",
}


def _marker_counts() -> list:
    return [F.count_if(F.col(m) == SENTINEL).alias(name) for name, m in _MARKER_COUNTS.items()]


def sentinel_audit(clean: DataFrame) -> DataFrame:
    """-999 markers still present in each measure; zero on a clean table."""
    return clean.agg(*_marker_counts())


def duplicate_keys(readings: DataFrame, top: int = 25) -> DataFrame:
    """Up to ``top`` (site_code, date) keys occurring more than once, by key."""
    return (
        readings.groupBy("site_code", "date")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
        .orderBy("site_code", "date")
        .limit(top)
    )


def range_audit(clean: DataFrame) -> DataFrame:
    """Values still breaking each of the four range rules; zero on a clean table."""
    return clean.agg(*_range_counts())


_PRESENT_COUNTS = {"discharge": "discharge", "gage": "gage_height", "temp": "temperature", "do": "dissolved_oxygen"}


def _present_counts() -> list:
    present = [F.count(m).alias(f"has_{s}") for s, m in _PRESENT_COUNTS.items()]
    return [F.count(F.lit(1)).alias("total_records"), *present]


def missing_summary(clean: DataFrame) -> DataFrame:
    """Non-NULL counts and percent missing of four measures after cleaning."""
    return missing_shares(clean.agg(*_present_counts()))


def missing_shares(counts: DataFrame) -> DataFrame:
    """``missing_summary`` from a row that holds its counts, such as that of ``clean_audit``."""
    total = F.col("total_records")
    shares = [rounded_percent(total - F.col(f"has_{s}"), total).alias(f"pct_missing_{s}") for s in _PRESENT_COUNTS]
    return counts.select("total_records", *[f"has_{s}" for s in _PRESENT_COUNTS], *shares)


def clean_audit(clean: DataFrame) -> DataFrame:
    """The counts of ``sentinel_audit``, ``range_audit`` and ``missing_summary`` in one row, from one scan."""
    return clean.agg(*_marker_counts(), *_range_counts(), *_present_counts())


def bad_values(audit: Row) -> dict[str, int]:
    """From the row of ``clean_audit``: the counts of markers and of values out of range that are not zero."""
    return {name: audit[name] for name in (*_MARKER_COUNTS, *_RANGE_COUNTS) if audit[name]}


def extreme_events(clean: DataFrame, site: str = "13555555", threshold: float = 1_000_000.0) -> DataFrame:
    """Clean days of one site with discharge strictly above ``threshold``."""
    hits = clean.filter((F.col("site_code") == F.lit(site)) & (F.col("discharge") > F.lit(float(threshold))))
    return hits.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(site).alias("site_code"), F.lit(float(threshold)).alias("threshold"), "count"
    )


def dataset_overview(readings: DataFrame) -> DataFrame:
    """Rows, distinct sites, first and last day, year span and rows per site."""
    per_site = readings.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    totals = per_site.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_records"),
        F.count("site_code").alias("named_sites"),
        F.count(F.lit(1)).alias("groups"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("latest_date"),
    )
    # count(DISTINCT site_code) skips NULL: only named sites count.
    return totals.select(
        "total_records",
        F.col("named_sites").alias("total_sites"),
        "first_date",
        "latest_date",
        (F.year("latest_date") - F.year("first_date")).alias("year_range"),
        F.try_divide(F.col("total_records").cast("double"), F.col("named_sites")).alias("records_per_site"),
    )


def state_summary(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per state: joined rows, distinct sites and date range; most rows first.

    Readings are first folded to one row per site (map-side partial
    aggregation), so the join and the state grouping see one row per site
    instead of one per reading.
    """
    per_site = readings.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    joined = per_site.join(sites.select("site_code", "state"), "site_code", "inner")
    return (
        joined.groupBy("state")
        .agg(
            F.sum("n").cast("long").alias("total_records"),
            F.count_distinct("site_code").alias("unique_sites"),
            F.min("lo").alias("earliest_date"),
            F.max("hi").alias("latest_date"),
        )
        .orderBy(F.desc("total_records"), F.asc("state"))
    )


_AVAILABILITY_PLACES = {
    "discharge": 2,
    "gage_height": 1,
    "stream_elevation": 1,
    "temperature": 2,
    "dissolved_oxygen": 2,
}


def parameter_availability(readings: DataFrame) -> DataFrame:
    """Rows carrying a real value (not -999, NULL or NaN) per measure, with percents."""
    counts = readings.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(is_real_value(m)).alias(f"{m}_available") for m in MEASURES],
    )
    return counts.select(
        "*",
        *[
            rounded_percent(F.col(f"{m}_available"), F.col("total_records"), places).alias(f"{m}_pct")
            for m, places in _AVAILABILITY_PLACES.items()
        ],
    )


def detect_outliers(
    readings: DataFrame,
    measures: Sequence[str] | None = None,
    threshold: float = 3.0,
    limit: int = 100,
) -> DataFrame:
    """Per measure, the ``limit`` rows farthest beyond ``threshold`` sample stds.

    The mean and std of every measure come from one aggregate (a tiny,
    one-row-per-measure table); the per-measure top-k runs as a window group
    limit, which keeps at most ``limit`` rows per measure in each task before
    the shuffle. Unknown measure names are skipped.
    """
    chosen = [m for m in (measures or MEASURES) if m in MEASURES]
    if not chosen:
        schema = "measure string, id bigint, site_code string, date date, value double, z double"
        return readings.sparkSession.createDataFrame([], schema)
    long = readings.unpivot(["id", "site_code", "date"], chosen, "measure", "value").filter(
        is_real_value("value")
    )
    stats = long.groupBy("measure").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    dev = F.abs(F.col("value") - F.col("mean"))
    flagged = (
        long.join(F.broadcast(stats), "measure")
        .withColumn("dev", dev)
        .filter(F.col("dev") > F.lit(float(threshold)) * F.col("sd"))
    )
    order = Window.partitionBy("measure").orderBy(F.desc("dev"), "site_code", "date", "id")
    top = flagged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return top.select(
        "measure", "id", "site_code", "date", "value", rounded_ratio(F.col("dev") / F.col("sd"), 2).alias("z")
    )


def location_coverage(frame: DataFrame) -> DataFrame:
    """Modelling rows and the percent of them whose site has a latitude."""
    counts = frame.agg(F.count(F.lit(1)).alias("total_rows"), F.count("latitude").alias("with_latitude"))
    return counts.select(
        "total_rows",
        "with_latitude",
        F.try_divide(F.col("with_latitude") * F.lit(100.0), F.col("total_rows")).alias("pct_with_latitude"),
    )


QUALITY_CHECK_SQL = """
WITH r AS (
  SELECT CASE WHEN isnan(discharge) THEN NULL ELSE discharge END AS discharge,
         CASE WHEN isnan(gage_height) THEN NULL ELSE gage_height END AS gage_height,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(dissolved_oxygen) THEN NULL ELSE dissolved_oxygen END AS dissolved_oxygen
  FROM waterdata)
SELECT count_if(discharge < 0) AS negative_discharge, count_if(gage_height < 0) AS negative_gage,
       count_if(temperature < -50 OR temperature > 50) AS extreme_temp,
       count_if(dissolved_oxygen < 0 OR dissolved_oxygen > 50) AS extreme_do,
       max(discharge) AS max_discharge, min(discharge) AS min_discharge,
       max(gage_height) AS max_gage_height, min(gage_height) AS min_gage_height
FROM r WHERE discharge <> -999 OR gage_height <> -999
"""

# DuckDB statement of quality_check with the -999 marker read as missing.
QUALITY_CHECK_WITHOUT_MARKERS_SQL = """
WITH r AS (
  SELECT CASE WHEN isnan(discharge) OR discharge = -999 THEN NULL ELSE discharge END AS discharge,
         CASE WHEN isnan(gage_height) OR gage_height = -999 THEN NULL ELSE gage_height END AS gage_height,
         CASE WHEN isnan(temperature) OR temperature = -999 THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(dissolved_oxygen) OR dissolved_oxygen = -999 THEN NULL ELSE dissolved_oxygen END
           AS dissolved_oxygen
  FROM waterdata)
SELECT count_if(discharge < 0) AS negative_discharge, count_if(gage_height < 0) AS negative_gage,
       count_if(temperature < -50 OR temperature > 50) AS extreme_temp,
       count_if(dissolved_oxygen < 0 OR dissolved_oxygen > 50) AS extreme_do,
       max(discharge) AS max_discharge, min(discharge) AS min_discharge,
       max(gage_height) AS max_gage_height, min(gage_height) AS min_gage_height
FROM r WHERE discharge IS NOT NULL OR gage_height IS NOT NULL
"""

DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM waterdata)
     - (SELECT count(*) FROM (SELECT DISTINCT site_code, date FROM waterdata)) AS dupe_records
"""

MISSING_PATTERNS_SQL = """
SELECT site_code, count(*) AS total_records,
       count_if(discharge = -999) AS missing_discharge, count_if(gage_height = -999) AS missing_gage,
       count_if(temperature = -999) AS missing_temp, count_if(dissolved_oxygen = -999) AS missing_do,
       ((20000 * count_if(discharge = -999) + count(*)) // (2 * count(*))) / 100.0 AS pct_missing_discharge
FROM waterdata GROUP BY site_code HAVING count(*) > 100
ORDER BY pct_missing_discharge DESC, site_code LIMIT 20
"""

SENTINEL_AUDIT_SQL = f"""
WITH clean AS ({CLEAN_DATASET_SQL})
SELECT count_if(discharge = -999) AS discharge_999, count_if(gage_height = -999) AS gage_999,
       count_if(temperature = -999) AS temp_999, count_if(dissolved_oxygen = -999) AS do_999,
       count_if(stream_elevation = -999) AS elev_999
FROM clean
"""

DUPLICATE_KEYS_SQL = f"""
WITH clean AS ({CLEAN_DATASET_SQL})
SELECT site_code, date, count(*) AS count FROM clean GROUP BY site_code, date HAVING count(*) > 1
ORDER BY site_code, date LIMIT 25
"""

RANGE_AUDIT_SQL = f"""
WITH clean AS ({CLEAN_DATASET_SQL})
SELECT count_if(discharge < 0) AS negative_discharge, count_if(gage_height < 0) AS negative_gage,
       count_if(temperature < -50 OR temperature > 50) AS extreme_temp,
       count_if(dissolved_oxygen < 0 OR dissolved_oxygen > 50) AS extreme_do
FROM clean
"""

MISSING_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_DATASET_SQL})
SELECT count(*) AS total_records, count(discharge) AS has_discharge, count(gage_height) AS has_gage,
       count(temperature) AS has_temp, count(dissolved_oxygen) AS has_do,
       ((20000 * (count(*) - count(discharge)) + count(*)) // (2 * count(*))) / 100.0 AS pct_missing_discharge,
       ((20000 * (count(*) - count(gage_height)) + count(*)) // (2 * count(*))) / 100.0 AS pct_missing_gage,
       ((20000 * (count(*) - count(temperature)) + count(*)) // (2 * count(*))) / 100.0 AS pct_missing_temp,
       ((20000 * (count(*) - count(dissolved_oxygen)) + count(*)) // (2 * count(*))) / 100.0 AS pct_missing_do
FROM clean
"""

EXTREME_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_DATASET_SQL})
SELECT '13555555' AS site_code, 1000000.0::DOUBLE AS threshold, count(*) AS count
FROM clean WHERE site_code = '13555555' AND discharge > 1000000
"""

DATASET_OVERVIEW_SQL = """
SELECT count(*) AS total_records, count(DISTINCT site_code) AS total_sites, min(date) AS first_date,
       max(date) AS latest_date, year(max(date)) - year(min(date)) AS year_range,
       count(*) / count(DISTINCT site_code) AS records_per_site
FROM waterdata
"""

STATE_SUMMARY_SQL = """
SELECT s.state, count(*) AS total_records, count(DISTINCT w.site_code) AS unique_sites,
       min(w.date) AS earliest_date, max(w.date) AS latest_date
FROM waterdata w JOIN sitelocations s ON w.site_code = s.site_code
GROUP BY s.state ORDER BY total_records DESC, s.state
"""

CLEAN_STATE_SUMMARY_SQL = f"WITH clean AS ({CLEAN_DATASET_SQL})" + STATE_SUMMARY_SQL.replace(
    "FROM waterdata w", "FROM clean w"
)

PARAMETER_AVAILABILITY_SQL = """
WITH c AS (
  SELECT count(*) AS total_records,
    count_if(discharge <> -999 AND NOT isnan(discharge)) AS discharge_available,
    count_if(gage_height <> -999 AND NOT isnan(gage_height)) AS gage_height_available,
    count_if(stream_elevation <> -999 AND NOT isnan(stream_elevation)) AS stream_elevation_available,
    count_if(temperature <> -999 AND NOT isnan(temperature)) AS temperature_available,
    count_if(dissolved_oxygen <> -999 AND NOT isnan(dissolved_oxygen)) AS dissolved_oxygen_available
  FROM waterdata)
SELECT *,
  ((20000 * discharge_available + total_records) // (2 * total_records)) / 100.0 AS discharge_pct,
  ((2000 * gage_height_available + total_records) // (2 * total_records)) / 10.0 AS gage_height_pct,
  ((2000 * stream_elevation_available + total_records) // (2 * total_records)) / 10.0 AS stream_elevation_pct,
  ((20000 * temperature_available + total_records) // (2 * total_records)) / 100.0 AS temperature_pct,
  ((20000 * dissolved_oxygen_available + total_records) // (2 * total_records)) / 100.0 AS dissolved_oxygen_pct
FROM c
"""

DETECT_OUTLIERS_SQL = """
WITH long AS (
  UNPIVOT (SELECT id, site_code, date, discharge, gage_height, stream_elevation, temperature, dissolved_oxygen
           FROM waterdata)
  ON discharge, gage_height, stream_elevation, temperature, dissolved_oxygen INTO NAME measure VALUE value),
real AS (SELECT * FROM long WHERE value <> -999 AND NOT isnan(value)),
stats AS (SELECT measure, avg(value) AS mean, stddev_samp(value) AS sd FROM real GROUP BY measure),
flagged AS (
  SELECT r.measure, id, site_code, date, value, abs(value - mean) AS dev, sd FROM real r JOIN stats USING (measure)
  WHERE abs(value - mean) > 3 * sd),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY dev DESC, site_code, date, id) AS rk FROM flagged)
SELECT measure, id, site_code, date, value, round(dev / sd, 2) AS z FROM ranked WHERE rk <= 100
"""

LOCATION_COVERAGE_SQL = f"""
WITH modelling_frame AS ({MODELLING_FRAME_SQL})
SELECT count(*) AS total_rows, count(latitude) AS with_latitude,
       100.0 * count(latitude) / count(*) AS pct_with_latitude
FROM modelling_frame
"""

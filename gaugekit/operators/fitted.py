"""Statistics fitted on training rows and the features that attach them.

Fitted tables hold one row per site, or per site and day of year, so they
grow with the number of sites, not with readings. They are joined without a
broadcast hint: adaptive execution broadcasts them when their measured size
is small and uses a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.schemas import CLIMATOLOGY_STATS, GEO_FEATURES, SITE_STATS

TRAIN_THROUGH = 2022
Z_EPSILON = 1e-6


def training_rows(frame: DataFrame, train_through: int = TRAIN_THROUGH) -> DataFrame:
    """Modelling rows of years up to ``train_through``, the default train split."""
    return frame.filter(F.year("date") <= train_through)


def fit_climatology(train: DataFrame) -> DataFrame:
    """Per (site_code, day_of_year): mean, sample std, min, max and quartiles.

    Quartiles interpolate linearly between closest ranks (``percentile`` is
    exact); a group holds at most one value per training year.
    """
    return (
        train.withColumn("day_of_year", F.dayofyear("date"))
        .groupBy("site_code", "day_of_year")
        .agg(
            F.avg("gage_height").alias("gage_h_climate_mean"),
            F.stddev_samp("gage_height").alias("gage_h_climate_std"),
            F.min("gage_height").alias("gage_h_climate_min"),
            F.max("gage_height").alias("gage_h_climate_max"),
            F.percentile("gage_height", [0.25, 0.75]).alias("_q"),
        )
        .select(
            "site_code",
            "day_of_year",
            *CLIMATOLOGY_STATS[:4],
            F.col("_q")[0].alias("gage_h_climate_quant_25"),
            F.col("_q")[1].alias("gage_h_climate_quant_75"),
        )
    )


def approx_climatology(train: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The climatology with sketch quartiles, for very large training sets.

    Counts and moments stay exact; ``percentile_approx`` returns a value of
    the group whose rank is within about n / accuracy of the exact rank, in
    bounded memory per group.
    """
    return (
        train.withColumn("day_of_year", F.dayofyear("date"))
        .groupBy("site_code", "day_of_year")
        .agg(
            F.count("gage_height").alias("n"),
            F.avg("gage_height").alias("gage_h_climate_mean"),
            F.stddev_samp("gage_height").alias("gage_h_climate_std"),
            F.min("gage_height").alias("gage_h_climate_min"),
            F.max("gage_height").alias("gage_h_climate_max"),
            F.percentile_approx("gage_height", [0.25, 0.75], accuracy).alias("_q"),
        )
        .select(
            "site_code",
            "day_of_year",
            "n",
            *CLIMATOLOGY_STATS[:4],
            F.col("_q")[0].alias("gage_h_climate_quant_25"),
            F.col("_q")[1].alias("gage_h_climate_quant_75"),
        )
    )


def _earliest_known(column: str) -> F.Column:
    """Value on the earliest date on which ``column`` is not NULL."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("date")))


def fit_site_stats(train: DataFrame) -> DataFrame:
    """Per site: gage-height mean, sample std, min, max; earliest known elevation and position."""
    return train.groupBy("site_code").agg(
        F.avg("gage_height").alias("site_gage_height_mean"),
        F.stddev_samp("gage_height").alias("site_gage_height_std"),
        F.min("gage_height").alias("site_gage_height_min"),
        F.max("gage_height").alias("site_gage_height_max"),
        _earliest_known("stream_elevation").alias("site_elevation"),
        _earliest_known("latitude").alias("site_latitude"),
        _earliest_known("longitude").alias("site_longitude"),
    )


def fit_seasonality(train: DataFrame) -> DataFrame:
    """Per site: sample std of its month-of-year mean gage heights, years pooled."""
    monthly = train.groupBy("site_code", F.month("date").alias("month")).agg(F.avg("gage_height").alias("m"))
    return monthly.groupBy("site_code").agg(F.stddev_samp("m").alias("site_gage_height_seasonality"))


def geo_columns(lat: str = "site_latitude", lon: str = "site_longitude") -> dict[str, F.Column]:
    """Sine and cosine of the fitted position, in radians."""
    return {
        "latitude_sine": F.sin(F.radians(lat)),
        "latitude_cosine": F.cos(F.radians(lat)),
        "longitude_sine": F.sin(F.radians(lon)),
        "longitude_cosine": F.cos(F.radians(lon)),
    }


def geo_features(site_stats: DataFrame) -> DataFrame:
    return site_stats.select("site_code", *[c.alias(n) for n, c in geo_columns().items()])


def attach_climatology(frame: DataFrame, climatology: DataFrame) -> DataFrame:
    """Left join by (site_code, day_of_year), then anomaly and z-score."""
    keyed = frame.withColumn("_doy", F.dayofyear("date"))
    clim = climatology.select(F.col("site_code"), F.col("day_of_year").alias("_doy"), *CLIMATOLOGY_STATS)
    joined = keyed.join(clim, ["site_code", "_doy"], "left").drop("_doy")
    anomaly = F.col("gage_height") - F.col("gage_h_climate_mean")
    return joined.withColumns(
        {
            "gage_height_anomaly": anomaly,
            "gage_height_z_score": anomaly / (F.col("gage_h_climate_std") + F.lit(Z_EPSILON)),
        }
    )


CLIMATOLOGY_MAP = "_climatology"


def site_profile(site_stats: DataFrame, climatology: DataFrame) -> DataFrame:
    """One row per site: its fitted statistics and its climatology keyed by day of year.

    A site has at most 366 climatology rows, so the map is bounded whatever
    the number of readings. Joining this table by ``site_code`` alone lets the
    feature transform reuse the per-site partitioning of its row windows,
    instead of shuffling the wide frame again by (site_code, day_of_year).
    """
    days = climatology.groupBy("site_code").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("day_of_year"), F.struct(*CLIMATOLOGY_STATS)))
        ).alias(CLIMATOLOGY_MAP)
    )
    return site_stats.join(days, "site_code", "full")


def climatology_from_profile(frame: DataFrame) -> DataFrame:
    """The climatology of each row's day of year, from a joined ``site_profile``; anomaly and z-score."""
    day = F.try_element_at(F.col(CLIMATOLOGY_MAP), F.dayofyear("date"))
    out = frame.withColumns({name: day[name] for name in CLIMATOLOGY_STATS}).drop(CLIMATOLOGY_MAP)
    anomaly = F.col("gage_height") - F.col("gage_h_climate_mean")
    return out.withColumns(
        {
            "gage_height_anomaly": anomaly,
            "gage_height_z_score": anomaly / (F.col("gage_h_climate_std") + F.lit(Z_EPSILON)),
        }
    )


def climatology_features(frame: DataFrame, climatology: DataFrame) -> DataFrame:
    out = attach_climatology(frame, climatology)
    return out.select("site_code", "date", *CLIMATOLOGY_STATS, "gage_height_anomaly", "gage_height_z_score")


def centroid(frame: DataFrame, site_stats: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The row-weighted mean fitted position of a frame: one row, or one per group.

    Computed from per-site row counts of the frame, so only its site column
    is read and the rows behind it are folded map-side; the mean over rows
    equals sum(n_site * position) / sum(n_site) over sites with a position.
    """
    groups = list(groups)
    counts = frame.groupBy(*groups, "site_code").agg(F.count(F.lit(1)).alias("_n"))
    known = counts.join(site_stats.select("site_code", "site_latitude", "site_longitude"), "site_code", "inner")

    def weighted(col: str) -> F.Column:
        weight = F.sum(F.when(F.col(col).isNotNull(), F.col("_n")))
        return F.try_divide(F.sum(F.col("_n") * F.col(col)), weight)

    aggs = [weighted("site_latitude").alias("centroid_latitude"), weighted("site_longitude").alias("centroid_longitude")]
    return known.groupBy(*groups).agg(*aggs) if groups else known.agg(*aggs)


def with_centroid_distance(frame: DataFrame, center: DataFrame) -> DataFrame:
    """Adds the centroid and the flat distance in degrees from it.

    ``center`` is the one-row output of ``centroid``, joined as a broadcast of
    known size one.
    """
    joined = frame.crossJoin(F.broadcast(center))
    return joined.withColumn(
        "distance_from_centroid",
        F.sqrt(
            F.pow(F.col("site_latitude") - F.col("centroid_latitude"), 2)
            + F.pow(F.col("site_longitude") - F.col("centroid_longitude"), 2)
        ),
    )


def attach_site_stats(frame: DataFrame, site_stats: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Left joins of the fitted site tables, position encodings and centroid distance."""
    joined = frame.join(site_stats.select("site_code", *SITE_STATS), "site_code", "left").join(
        seasonality, "site_code", "left"
    )
    center = centroid(frame, site_stats)
    return with_centroid_distance(joined.withColumns(geo_columns()), center).drop(
        "centroid_latitude", "centroid_longitude"
    )


def site_features(frame: DataFrame, site_stats: DataFrame, seasonality: DataFrame) -> DataFrame:
    out = attach_site_stats(frame, site_stats, seasonality)
    return out.select(
        "site_code", "date", *SITE_STATS, "site_gage_height_seasonality", *GEO_FEATURES, "distance_from_centroid"
    )


def centroid_distance(frame: DataFrame, site_stats: DataFrame) -> DataFrame:
    joined = frame.select("site_code", "date").join(
        site_stats.select("site_code", "site_latitude", "site_longitude"), "site_code", "left"
    )
    out = with_centroid_distance(joined, centroid(frame, site_stats))
    return out.select("site_code", "date", "centroid_latitude", "centroid_longitude", "distance_from_centroid")


def encode_site(frame: DataFrame, train: DataFrame) -> DataFrame:
    """Each row's site as its mean training gage height; NULL for unseen sites."""
    means = train.groupBy("site_code").agg(F.avg("gage_height").alias("encoded_site_code"))
    return frame.select("site_code", "date").join(means, "site_code", "left")



def _frame_sql() -> str:
    from gaugekit.operators.frame import MODELLING_FRAME_SQL

    return MODELLING_FRAME_SQL


# DuckDB statements of the fitted statistics, training rows being years <= 2022.
_TRAIN_SQL = f"SELECT * FROM ({_frame_sql()}) WHERE year(date) <= 2022"

FIT_CLIMATOLOGY_SQL = f"""
SELECT site_code, dayofyear(date) AS day_of_year,
  avg(gage_height) AS gage_h_climate_mean, stddev_samp(gage_height) AS gage_h_climate_std,
  min(gage_height) AS gage_h_climate_min, max(gage_height) AS gage_h_climate_max,
  quantile_cont(gage_height, 0.25) AS gage_h_climate_quant_25,
  quantile_cont(gage_height, 0.75) AS gage_h_climate_quant_75
FROM ({_TRAIN_SQL}) GROUP BY site_code, dayofyear(date)
"""

FIT_SITE_STATS_SQL = f"""
SELECT site_code,
  avg(gage_height) AS site_gage_height_mean, stddev_samp(gage_height) AS site_gage_height_std,
  min(gage_height) AS site_gage_height_min, max(gage_height) AS site_gage_height_max,
  arg_min(stream_elevation, date) FILTER (WHERE stream_elevation IS NOT NULL) AS site_elevation,
  arg_min(latitude, date) FILTER (WHERE latitude IS NOT NULL) AS site_latitude,
  arg_min(longitude, date) FILTER (WHERE longitude IS NOT NULL) AS site_longitude
FROM ({_TRAIN_SQL}) GROUP BY site_code
"""

FIT_SEASONALITY_SQL = f"""
SELECT site_code, stddev_samp(m) AS site_gage_height_seasonality
FROM (SELECT site_code, month(date) AS month, avg(gage_height) AS m FROM ({_TRAIN_SQL}) GROUP BY ALL)
GROUP BY site_code
"""

GEO_FEATURES_SQL = f"""
SELECT site_code, sin(radians(site_latitude)) AS latitude_sine, cos(radians(site_latitude)) AS latitude_cosine,
  sin(radians(site_longitude)) AS longitude_sine, cos(radians(site_longitude)) AS longitude_cosine
FROM ({FIT_SITE_STATS_SQL})
"""

CLIMATOLOGY_FEATURES_SQL = f"""
SELECT m.site_code, m.date, c.gage_h_climate_mean, c.gage_h_climate_std, c.gage_h_climate_min,
  c.gage_h_climate_max, c.gage_h_climate_quant_25, c.gage_h_climate_quant_75,
  m.gage_height - c.gage_h_climate_mean AS gage_height_anomaly,
  (m.gage_height - c.gage_h_climate_mean) / (c.gage_h_climate_std + 0.000001) AS gage_height_z_score
FROM ({_frame_sql()}) m
LEFT JOIN ({FIT_CLIMATOLOGY_SQL}) c ON m.site_code = c.site_code AND dayofyear(m.date) = c.day_of_year
"""

CENTROID_DISTANCE_SQL = f"""
WITH j AS (
  SELECT m.site_code, m.date, s.site_latitude, s.site_longitude
  FROM ({_frame_sql()}) m LEFT JOIN ({FIT_SITE_STATS_SQL}) s ON m.site_code = s.site_code),
c AS (SELECT avg(site_latitude) AS centroid_latitude, avg(site_longitude) AS centroid_longitude FROM j)
SELECT site_code, date, centroid_latitude, centroid_longitude,
  sqrt(pow(site_latitude - centroid_latitude, 2) + pow(site_longitude - centroid_longitude, 2))
    AS distance_from_centroid
FROM j CROSS JOIN c
"""

SITE_FEATURES_SQL = f"""
WITH j AS (
  SELECT m.site_code, m.date, s.*, z.site_gage_height_seasonality
  FROM ({_frame_sql()}) m LEFT JOIN ({FIT_SITE_STATS_SQL}) s ON m.site_code = s.site_code
  LEFT JOIN ({FIT_SEASONALITY_SQL}) z ON m.site_code = z.site_code),
c AS (SELECT avg(site_latitude) AS clat, avg(site_longitude) AS clon FROM j)
SELECT j.site_code, date, site_gage_height_mean, site_gage_height_std, site_gage_height_min, site_gage_height_max,
  site_elevation, site_latitude, site_longitude, site_gage_height_seasonality,
  sin(radians(site_latitude)) AS latitude_sine, cos(radians(site_latitude)) AS latitude_cosine,
  sin(radians(site_longitude)) AS longitude_sine, cos(radians(site_longitude)) AS longitude_cosine,
  sqrt(pow(site_latitude - clat, 2) + pow(site_longitude - clon, 2)) AS distance_from_centroid
FROM j CROSS JOIN c
"""

ENCODE_SITE_SQL = f"""
SELECT m.site_code, m.date, e.encoded_site_code
FROM ({_frame_sql()}) m
LEFT JOIN (SELECT site_code, avg(gage_height) AS encoded_site_code FROM ({_TRAIN_SQL}) GROUP BY site_code) e
  ON m.site_code = e.site_code
"""

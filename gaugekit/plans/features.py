"""Jobs of the feature pipeline over the stored tables.

The standalone feature jobs take every modelling row as the frame and the
rows up to 2022 as training rows; ``training_dataset`` splits first and fits
on the train split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.functions.calendar import calendar_columns, cyclical_columns, date_from_ordinal as _from_ordinal
from gaugekit.operators import features as FE
from gaugekit.operators import fitted as FT
from gaugekit.operators import windows as WN
from gaugekit.plans.cleaning import _frame
from gaugekit.schemas import CYCLICAL_FEATURES
from gaugekit.session import materialize


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _frame(spark, data_dir)
    return frame.select("site_code", "date", *[c.alias(n) for n, c in calendar_columns().items()])


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _frame(spark, data_dir)
    cyc = cyclical_columns(F.dayofyear("date"), F.month("date"))
    return frame.select("site_code", "date", *[cyc[n].alias(n) for n in CYCLICAL_FEATURES])


def date_from_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = calendar_features(spark, data_dir)
    return cal.select(
        "site_code", "date", "year", "day_of_year",
        _from_ordinal(F.col("year"), F.col("day_of_year")).alias("rebuilt_date"),
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.lag_features(_frame(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.rolling_features(_frame(spark, data_dir))


def delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.delta_features(_frame(spark, data_dir))


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.trend_slope(_frame(spark, data_dir))


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.temperature_features(_frame(spark, data_dir))


def fit_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fit_climatology(FT.training_rows(_frame(spark, data_dir)))


def approx_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.approx_climatology(FT.training_rows(_frame(spark, data_dir)))


def climatology_features(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _frame(spark, data_dir)
    return FT.climatology_features(frame, FT.fit_climatology(FT.training_rows(frame)))


def fit_site_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fit_site_stats(FT.training_rows(_frame(spark, data_dir)))


def fit_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fit_seasonality(FT.training_rows(_frame(spark, data_dir)))


def site_features(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _frame(spark, data_dir)
    train = FT.training_rows(frame)
    return FT.site_features(frame, FT.fit_site_stats(train), FT.fit_seasonality(train))


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.geo_features(fit_site_stats(spark, data_dir))


def centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _frame(spark, data_dir)
    return FT.centroid_distance(frame, FT.fit_site_stats(FT.training_rows(frame)))


def encode_site(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _frame(spark, data_dir)
    return FT.encode_site(frame, FT.training_rows(frame))


def create_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every modelling row, statistics fitted on the rows up to 2022.

    The frame is computed once and kept: the fit reads it twice (climatology,
    site statistics) and the transform once more, and recomputing it would
    repeat the dedupe shuffle of the whole stored table each time.
    """
    frame = materialize(_frame(spark, data_dir))
    return FE.create_features(frame, FT.training_rows(frame))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.impute_features(create_features(spark, data_dir))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_null_profile(create_features(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.assemble_features(impute_features(spark, data_dir))



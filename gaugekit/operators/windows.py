"""Per-site row windows: lags, rolling statistics, deltas, trend and temperature.

All windows count rows, not days, and share one specification per site in
date order, so Spark plans every window column of a frame as one shuffle by
site and one sort. After cleaning a site has at most one row per day, so a
site's partition is bounded by the length of its record, however often its
days were re-loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugekit.schemas import LAGS, ROLLING_WINDOWS

SITE = ("site_code",)


def site_window(by: Sequence[str] = SITE, order: str = "date") -> WindowSpec:
    """Rows of one site (or one split and site) in date order."""
    return Window.partitionBy(*by).orderBy(order)


def lag_columns(by: Sequence[str] = SITE, value: str = "gage_height") -> dict[str, Column]:
    w = site_window(by)
    return {f"gage_height_lag_{k}": F.lag(value, k).over(w) for k in LAGS}


def rolling_columns(by: Sequence[str] = SITE, value: str = "gage_height") -> dict[str, Column]:
    """Mean, sample std, min and max over the row and up to w - 1 rows before it."""
    base = site_window(by)
    cols: dict[str, Column] = {}
    for w in ROLLING_WINDOWS:
        frame = base.rowsBetween(1 - w, Window.currentRow)
        cols[f"gage_height_rolling_mean_{w}"] = F.avg(value).over(frame)
        cols[f"gage_height_rolling_std_{w}"] = F.stddev_samp(value).over(frame)
        cols[f"gage_height_rolling_min_{w}"] = F.min(value).over(frame)
        cols[f"gage_height_rolling_max_{w}"] = F.max(value).over(frame)
    return cols


def delta_columns(by: Sequence[str] = SITE, value: str = "gage_height") -> dict[str, Column]:
    w = site_window(by)
    return {f"gage_height_delta_{k}d": F.col(value) - F.lag(value, k).over(w) for k in LAGS}


POSITION = "_position"


def with_position(df: DataFrame, by: Sequence[str] = SITE) -> DataFrame:
    """Adds the row position within its site, which the trend regresses on."""
    return df.withColumn(POSITION, F.row_number().over(site_window(by)))


def trend_columns(by: Sequence[str] = SITE, value: str = "gage_height", rows: int = 7) -> dict[str, Column]:
    """Least-squares slope of the value against row position over the last ``rows`` rows.

    NULL with fewer than two values in the frame; 0 if the frame holds a
    NULL; else the slope. Needs the position column of ``with_position``;
    the slope is shift-invariant, so the site-wide position serves as the
    position within the frame.
    """
    frame = site_window(by).rowsBetween(1 - rows, Window.currentRow)
    present = F.count(value).over(frame)
    size = F.count(F.lit(1)).over(frame)
    slope = F.regr_slope(F.col(value), F.col(POSITION).cast("double")).over(frame)
    return {
        f"gage_height_trend_{rows}d": F.when(present < 2, F.lit(None).cast("double"))
        .when(present < size, F.lit(0.0))
        .otherwise(slope)
    }


def temperature_columns(by: Sequence[str] = SITE, value: str = "temperature") -> dict[str, Column]:
    """Previous row's temperature, 7-row mean skipping NULLs, above-freezing flag."""
    w = site_window(by)
    return {
        "temperature_lag_1": F.lag(value, 1).over(w),
        "temperature_rolling_7": F.avg(value).over(w.rowsBetween(-6, Window.currentRow)),
        "temp_above_freezing": F.when(F.col(value) > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
    }


def _keyed(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.select("site_code", "date", *[c.alias(n) for n, c in cols.items()])


def lag_features(frame: DataFrame) -> DataFrame:
    return _keyed(frame, lag_columns())


def rolling_features(frame: DataFrame) -> DataFrame:
    return _keyed(frame, rolling_columns())


def delta_features(frame: DataFrame) -> DataFrame:
    return _keyed(frame, delta_columns())


def trend_slope(frame: DataFrame) -> DataFrame:
    return _keyed(with_position(frame), trend_columns())


def temperature_features(frame: DataFrame) -> DataFrame:
    return _keyed(frame, temperature_columns())


# DuckDB statements of the window features over the modelling frame.
_SITE_ORDER = "PARTITION BY site_code ORDER BY date"


def _frame_sql() -> str:
    from gaugekit.operators.frame import MODELLING_FRAME_SQL

    return MODELLING_FRAME_SQL


LAG_FEATURES_SQL = f"""
WITH m AS ({_frame_sql()})
SELECT site_code, date,
  lag(gage_height, 1) OVER ({_SITE_ORDER}) AS gage_height_lag_1,
  lag(gage_height, 7) OVER ({_SITE_ORDER}) AS gage_height_lag_7,
  lag(gage_height, 14) OVER ({_SITE_ORDER}) AS gage_height_lag_14,
  lag(gage_height, 30) OVER ({_SITE_ORDER}) AS gage_height_lag_30
FROM m
"""

ROLLING_FEATURES_SQL = f"""
WITH m AS ({_frame_sql()})
SELECT site_code, date,
""" + ",\n".join(
    f"  {fn}(gage_height) OVER ({_SITE_ORDER} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW) "
    f"AS gage_height_rolling_{stat}_{w}"
    for w in (7, 14, 30)
    for stat, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"))
) + "\nFROM m"

DELTA_FEATURES_SQL = f"""
WITH m AS ({_frame_sql()})
SELECT site_code, date,
  gage_height - lag(gage_height, 1) OVER ({_SITE_ORDER}) AS gage_height_delta_1d,
  gage_height - lag(gage_height, 7) OVER ({_SITE_ORDER}) AS gage_height_delta_7d,
  gage_height - lag(gage_height, 14) OVER ({_SITE_ORDER}) AS gage_height_delta_14d,
  gage_height - lag(gage_height, 30) OVER ({_SITE_ORDER}) AS gage_height_delta_30d
FROM m
"""

TREND_SLOPE_SQL = f"""
WITH m AS (SELECT *, row_number() OVER ({_SITE_ORDER}) AS pos FROM ({_frame_sql()}))
SELECT site_code, date,
  CASE WHEN count(gage_height) OVER f < 2 THEN NULL
       WHEN count(gage_height) OVER f < count(*) OVER f THEN 0.0
       ELSE regr_slope(gage_height, pos::DOUBLE) OVER f END AS gage_height_trend_7d
FROM m
WINDOW f AS ({_SITE_ORDER} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_FEATURES_SQL = f"""
WITH m AS ({_frame_sql()})
SELECT site_code, date,
  lag(temperature, 1) OVER ({_SITE_ORDER}) AS temperature_lag_1,
  avg(temperature) OVER ({_SITE_ORDER} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS temperature_rolling_7,
  CASE WHEN temperature > 0 THEN 1.0 ELSE 0.0 END AS temp_above_freezing
FROM m
"""

"""Calendar parts and their cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def calendar_columns(date: str = "date") -> dict[str, Column]:
    """Year, month, ordinal day, weekday (Monday 0), ISO week and season.

    Season is 0 for December to February, 1 March to May, 2 June to August
    and 3 September to November.
    """
    d = F.col(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_year": F.dayofyear(d),
        "day_of_week": F.weekday(d),
        "week_of_year": F.weekofyear(d),
        "season": F.floor((F.month(d) % 12) / 3).cast("int"),
    }


def cyclical_columns(day_of_year: Column, month: Column) -> dict[str, Column]:
    """Sine and cosine of day of year over 365.25 and of month over 12."""
    doy = TWO_PI * day_of_year / F.lit(365.25)
    mon = TWO_PI * month / F.lit(12.0)
    return {
        "day_of_year_sine": F.sin(doy),
        "day_of_year_cosine": F.cos(doy),
        "month_sine": F.sin(mon),
        "month_cosine": F.cos(mon),
    }


def date_from_ordinal(year: Column, day_of_year: Column) -> Column:
    """January 1 of ``year`` plus ``day_of_year - 1`` days."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), (day_of_year - 1).cast("int"))


def _frame_sql() -> str:
    from gaugekit.operators.frame import MODELLING_FRAME_SQL

    return MODELLING_FRAME_SQL


# DuckDB statements of the calendar features over the modelling frame.
CALENDAR_FEATURES_SQL = f"""
SELECT site_code, date, year(date)::INT AS year, month(date)::INT AS month, dayofyear(date)::INT AS day_of_year,
  (isodow(date) - 1)::INT AS day_of_week, week(date)::INT AS week_of_year,
  floor((month(date) % 12) / 3)::INT AS season
FROM ({_frame_sql()})
"""

CYCLICAL_FEATURES_SQL = f"""
SELECT site_code, date,
  sin(2 * pi() * dayofyear(date) / 365.25) AS day_of_year_sine,
  cos(2 * pi() * dayofyear(date) / 365.25) AS day_of_year_cosine,
  sin(2 * pi() * month(date) / 12) AS month_sine, cos(2 * pi() * month(date) / 12) AS month_cosine
FROM ({_frame_sql()})
"""

DATE_FROM_ORDINAL_SQL = f"""
SELECT site_code, date, year(date)::INT AS year, dayofyear(date)::INT AS day_of_year,
  (make_date(year(date)::INT, 1, 1) + (dayofyear(date) - 1)::INT) AS rebuilt_date
FROM ({_frame_sql()})
"""

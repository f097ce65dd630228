"""Estimates from a saved bundle, the audit of feature tables, input importance, rating curves and revisions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from gaugekit.operators import rating, revisions
from gaugekit.plans import cleaning
from gaugekit.schemas import FEATURE_NAMES, MODELLING_COLUMNS, WATERDATA
from tests.conftest import compare_with_sql

WIDTH = len(FEATURE_NAMES)
FRAME = ", ".join(f"{c} {t}" for c, t in zip(
    MODELLING_COLUMNS, ["string", "date", *["double"] * 7, "string"], strict=True))


def readings(days, flow=lambda n: 10.0 + n):
    start = date(2020, 1, 1)
    return [(n + 1, site, start + timedelta(days=n), flow(n), float(n % 7 + height), None, None, None)
            for site, height in (("a", 1), ("b", 5)) for n in range(days)]


def test_rating_curve_of_a_known_law(spark, duck, sf_dir):
    train = [(n + 1, "a", date(2020, 1, n + 1), flow, height, None, None, None) for n, (height, flow) in enumerate([(1.0, 2.0), (2.0, 8.0), (3.0, 18.0)])]
    flat = [(10, "flat", date(2020, 1, 1), 5.0, 2.0, None, None, None), (11, "flat", date(2020, 1, 2), 6.0, 2.0, None, None, None)]
    test = [(20, "a", date(2024, 1, 1), 32.0, 4.0, None, None, None), (21, "a", date(2024, 1, 2), 0.0, 0.0, None, None, None)]
    found = rating.rating_curves(spark.createDataFrame([*train, *flat, *test], WATERDATA)).collect()
    assert [(r.site_code, r.n_train, r.n_test, r.r2) for r in found] == [("a", 3, 1, None)]
    assert (found[0].slope, found[0].intercept, found[0].mae) == pytest.approx((2.0, math.log(2), 0.0), abs=1e-9)
    compare_with_sql(cleaning.rating_curves(spark, sf_dir), duck, rating.RATING_CURVES_SQL, rel=1e-6, abs_tol=1e-6)


def test_revisions_compare_the_first_version_with_the_last_known_value(spark):
    day, empty = date(2020, 5, 1), -999.0
    stored = spark.createDataFrame([
        (1, "a", day, 5.0, empty, 1.0, 20.0, 3.0), (9, "a", day, 6.0, 2.0, 9.0, 75.0, 3.0), (2, "one", day, 5.0, 1.0, 1.0, 1.0, 1.0)], WATERDATA)
    columns = "request_id long, site_code string, date date, discharge double, gage_height double, stream_elevation double, temperature double, " \
              "dissolved_oxygen double, fetched_at timestamp_ntz"
    fetched = spark.createDataFrame([
        (4, "a", day, 7.0, empty, 1.0, empty, float("nan"), datetime(2020, 6, 2)), (5, "a", day, 8.0, empty, empty, -60.0, 3.0, datetime(2020, 6, 1))], columns)
    found = revisions.revised_readings(revisions.day_versions(stored, fetched)).collect()
    assert {tuple(r) for r in found} == {
        ("a", day, "discharge", 5.0, 7.0, "revised", 4), ("a", day, "gage_height", None, 2.0, "filled", 4)}

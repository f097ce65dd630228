"""Reports and imputation over the feature pipeline, against brute-force Python over the same rows."""

from __future__ import annotations

import math
import statistics

import pytest

from gaugekit.operators import split as SP
from gaugekit.plans import cleaning as CJ
from gaugekit.plans import features as J
from gaugekit.schemas import DERIVED_FEATURES, FEATURE_NAMES
from tests.conftest import assert_rows_match


@pytest.fixture(scope="module")
def featured_rows(spark, sf_dir):
    return J.create_features(spark, sf_dir).collect()


def _inputs(row):
    return [row["gage_height"], row["stream_elevation"], *row["derived"]]


def test_impute_features_drops_and_fills(spark, sf_dir, featured_rows):
    lag1, lag7 = (2 + DERIVED_FEATURES.index(n) for n in ("gage_height_lag_1", "gage_height_lag_7"))
    want = {}
    for r in featured_rows:
        x = _inputs(r)
        if x[lag1] is None or x[lag7] is None:
            continue
        want[(r["site_code"], r["date"])] = [0.0 if v is None else v for v in x]
    got = {(r["site_code"], r["date"]): _inputs(r) for r in J.impute_features(spark, sf_dir).collect()}
    assert got == want


def test_feature_null_profile(spark, sf_dir, featured_rows):
    total = len(featured_rows)
    lag1, lag7 = (2 + DERIVED_FEATURES.index(n) for n in ("gage_height_lag_1", "gage_height_lag_7"))
    dropped = sum(1 for r in featured_rows if _inputs(r)[lag1] is None or _inputs(r)[lag7] is None)
    counts = {n: 0 for n in FEATURE_NAMES}
    for r in featured_rows:
        for n, v in zip(FEATURE_NAMES, _inputs(r)):
            counts[n] += v is None
    ranked = sorted((n for n in FEATURE_NAMES if counts[n] > 0), key=lambda n: (-counts[n], n))[:15]
    want = [(n, counts[n], 100.0 * counts[n] / total, total, dropped, 100.0 * dropped / total) for n in ranked]
    got = [tuple(r) for r in J.feature_null_profile(spark, sf_dir).collect()]
    assert_rows_match(got, want, ordered=True)


def test_split_summary(spark, sf_dir):
    frame = CJ._frame(spark, sf_dir)
    total = frame.count()
    by_split: dict[str, list[float]] = {"train": [], "validation": [], "test": []}
    for r in SP.split_balanced(frame).select("split", "discharge").collect():
        by_split[r["split"]].append(r["discharge"])
    want = []
    for name, values in by_split.items():
        std = statistics.stdev(values) if len(values) > 1 else None
        mean = statistics.fmean(values) if values else None
        want.append((name, len(values), 100.0 * len(values) / total, mean, std))
    got = [tuple(r) for r in CJ.split_summary(spark, sf_dir).collect()]
    assert_rows_match(got, want, ordered=True, rel=1e-9)


def test_approx_climatology_keeps_exact_moments(spark, sf_dir):
    exact = {(r["site_code"], r["day_of_year"]): r for r in J.fit_climatology(spark, sf_dir).collect()}
    approx = J.approx_climatology(spark, sf_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["site_code"], r["day_of_year"])]
        for c in ("gage_h_climate_mean", "gage_h_climate_std", "gage_h_climate_min", "gage_h_climate_max"):
            if e[c] is None:
                assert r[c] is None
            else:
                assert math.isclose(r[c], e[c], rel_tol=1e-9, abs_tol=1e-9)
        if r["n"]:
            lo, hi = e["gage_h_climate_min"], e["gage_h_climate_max"]
            assert lo <= r["gage_h_climate_quant_25"] <= r["gage_h_climate_quant_75"] <= hi

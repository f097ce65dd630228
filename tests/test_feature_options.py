"""The feature options: row windows before the split, and a fitted centroid."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugekit.operators import fitted as FT
from gaugekit.plans import cleaning as CJ
from gaugekit.plans import features as J
from gaugekit.plans import model as M
from gaugekit.schemas import DERIVED_FEATURES, LAG_FEATURES


def test_windows_before_split_look_back_over_all_splits(spark, sf_dir):
    out = M.windows_before_split(spark, sf_dir)
    lags = J.lag_features(spark, sf_dir)
    got = out.select("site_code", "date", "split",
                     *[F.col("derived")[DERIVED_FEATURES.index(n)].alias(n) for n in LAG_FEATURES])
    joined = got.join(lags.select("site_code", "date", *[F.col(n).alias("w_" + n) for n in LAG_FEATURES]),
                      ["site_code", "date"])
    rows = joined.collect()
    assert len(rows) == out.count() > 0
    assert {r["split"] for r in rows} == {"train", "validation", "test"}
    for r in rows:
        for n in LAG_FEATURES:
            assert r[n] == (r["w_" + n] if r["w_" + n] is not None else 0.0)


def test_windows_by_split_differ_from_windows_before_split(spark, sf_dir):
    frame = CJ._frame(spark, sf_dir)
    lag1 = DERIVED_FEATURES.index("gage_height_lag_1")
    a = M.build_training_dataset(frame).filter("split = 'validation'").select(
        "site_code", "date", F.col("derived")[lag1].alias("lag"))
    b = M.build_training_dataset(frame, windows_by_split=False).filter("split = 'validation'").select(
        "site_code", "date", F.col("derived")[lag1].alias("lag_before"))
    differ = a.join(b, ["site_code", "date"]).filter(F.col("lag") != F.col("lag_before")).count()
    assert differ > 0


@pytest.fixture(scope="module")
def fitted(spark, sf_dir):
    return M.fitted_centroid_distance(spark, sf_dir).collect()


def test_fitted_centroid_is_shared_by_all_splits(fitted):
    centers = {(r["centroid_latitude"], r["centroid_longitude"]) for r in fitted}
    assert len(centers) == 1
    assert {r["split"] for r in fitted} == {"train", "validation", "test"}


def test_fitted_centroid_is_the_train_split_centroid(spark, sf_dir, fitted):
    from gaugekit.operators import split as SP

    splits = SP.split_balanced(CJ._frame(spark, sf_dir))
    train = splits.filter("split = 'train'")
    stats = FT.fit_site_stats(train).collect()
    counts = {r["site_code"]: r["count"] for r in train.groupBy("site_code").count().collect()}
    lat_w = sum(counts[s["site_code"]] for s in stats if s["site_latitude"] is not None)
    lat = sum(counts[s["site_code"]] * s["site_latitude"] for s in stats if s["site_latitude"] is not None) / lat_w
    assert fitted[0]["centroid_latitude"] == pytest.approx(lat, rel=1e-12)
    by_site = {s["site_code"]: s for s in stats}
    for r in fitted:
        s = by_site.get(r["site_code"])
        if s is None or s["site_latitude"] is None or s["site_longitude"] is None:
            assert r["distance_from_centroid"] is None
        else:
            want = ((s["site_latitude"] - r["centroid_latitude"]) ** 2
                    + (s["site_longitude"] - r["centroid_longitude"]) ** 2) ** 0.5
            assert r["distance_from_centroid"] == pytest.approx(want, rel=1e-12)


def test_builder_fitted_centroid_matches_the_query(spark, sf_dir, fitted):
    frame = CJ._frame(spark, sf_dir)
    out = M.build_training_dataset(frame, fitted_centroid=True)
    dist = DERIVED_FEATURES.index("distance_from_centroid")
    got = {(r["site_code"], r["date"]): r["d"] for r in out.select("site_code", "date", F.col("derived")[dist].alias("d")).collect()}
    want = {(r["site_code"], r["date"]): r["distance_from_centroid"] for r in fitted}
    for key, value in got.items():
        assert value == pytest.approx(want[key] if want[key] is not None else 0.0, rel=1e-12)

"""The feature builder against the single-family feature jobs, and its plan.

Each family job is checked against DuckDB elsewhere; here the 56 derived
inputs that ``create_features`` packs must equal those jobs' columns row by
row, the result must not depend on the shuffle partition count, and the plan
must stay JVM-side with one shuffle of the wide frame.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from gaugekit.operators import features as FE
from gaugekit.operators import fitted as FT
from gaugekit.plans import cleaning as CJ
from gaugekit.plans import features as J
from gaugekit.schemas import DERIVED_FEATURES, MEASURES
from gaugekit.session import materialize
from tests.conftest import assert_rows_match

FAMILY_JOBS = [
    J.calendar_features,
    J.cyclical_features,
    J.lag_features,
    J.rolling_features,
    J.delta_features,
    J.trend_slope,
    J.temperature_features,
    J.climatology_features,
    J.site_features,
    J.encode_site,
]


@pytest.fixture(scope="module")
def featured(spark, sf_dir):
    return J.create_features(spark, sf_dir)


def _family_columns(spark, sf_dir):
    joined = None
    for job in FAMILY_JOBS:
        part = job(spark, sf_dir)
        joined = part if joined is None else joined.join(part, ["site_code", "date"], "inner")
    return joined


def test_derived_inputs_equal_family_jobs(spark, sf_dir, featured):
    families = _family_columns(spark, sf_dir)
    unpacked = featured.select(
        "site_code", "date", *[F.col("derived")[i].alias(n) for i, n in enumerate(DERIVED_FEATURES)]
    )
    cols = ["site_code", "date", *DERIVED_FEATURES]
    expected = [tuple(r[c] for c in cols) for r in families.select(*cols).collect()]
    actual = [tuple(r[c] for c in cols) for r in unpacked.select(*cols).collect()]
    actual = [tuple(float(x) if isinstance(x, int) and i >= 2 else x for i, x in enumerate(row)) for row in actual]
    expected = [tuple(float(x) if isinstance(x, int) and i >= 2 else x for i, x in enumerate(row))
                for row in expected]
    assert len(actual) == CJ.modelling_frame(spark, sf_dir).count()
    assert_rows_match(actual, expected, rel=1e-9, abs_tol=1e-9)


def test_result_does_not_depend_on_partition_count(spark, sf_dir, featured):
    before = featured.collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = J.create_features(spark, sf_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)

    def flat(rows):
        return [(r["site_code"], r["date"], *r["derived"]) for r in rows]

    assert_rows_match(flat(after), flat(before), rel=1e-12, abs_tol=1e-12)


def _formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_plan_stays_in_the_jvm(featured):
    plan = _formatted_plan(featured)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_every_window_is_partitioned_by_site(featured):
    plan = _formatted_plan(featured)
    windows = re.findall(r"\(\d+\) Window\n.*?\nArguments: (.*?)\n", plan, flags=re.S)
    assert windows
    for args in windows:
        assert re.search(r"\], \[site_code#\d+\], \[date#\d+ ASC", args), args


def _wide_exchanges(plan):
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]: (.*?)\nArguments: (.*?)\n", plan)
    wide = [e for e in exchanges if "gage_height#" in e[1] and "temperature#" in e[1]
            and not e[2].startswith("SinglePartition")]
    return [e for e in wide if int(e[0]) > 5], exchanges


def test_split_frame_is_shuffled_once(spark, sf_dir):
    from gaugekit.operators import split as SP

    splits = materialize(SP.split_balanced(CJ._frame(spark, sf_dir)))
    model = FE.FeatureBuilder(partition_cols=("split", "site_code")).fit(splits.filter("split = 'train'"))
    big, exchanges = _wide_exchanges(_formatted_plan(model.transform(splits)))
    assert len(big) == 1, exchanges


def test_wide_frame_is_shuffled_once(spark, sf_dir):
    frame = materialize(CJ._frame(spark, sf_dir))
    plan = _formatted_plan(FE.create_features(frame, FT.training_rows(frame)))
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]: (.*?)\nArguments: (.*?)\n", plan)
    wide = [e for e in exchanges if "gage_height#" in e[1] and "temperature#" in e[1]
            and not e[2].startswith("SinglePartition")]
    # the row windows' shuffle, plus the per-site row counts the centroid folds map-side
    big = [e for e in wide if int(e[0]) > 5]
    assert len(big) == 1, exchanges


def test_rows_move_without_what_their_date_gives(spark):
    # Made-up readings of one site.
    days = spark.range(40).select(
        F.lit("01").alias("site_code"), F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        *[F.col("id").cast("double").alias(m) for m in (*MEASURES, "latitude", "longitude")], F.lit("TX").alias("state"), F.lit("train").alias("split"))
    made = FE.create_features(days, partition_cols=("split", "site_code"))
    plan = made._jdf.queryExecution().analyzed().toString()
    assert "day_of_year_sine" in plan.split("RepartitionByExpression")[0]
    assert "day_of_year_sine" not in plan.split("RepartitionByExpression")[1]

"""The oracle and brute-force checks again, over tables with NULL measures,
copied payload requests and repeated keys."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from gaugekit.plans import ingest as J
from tests.conftest import compare_with_sql
from tests.test_cleaning_oracle import CASES as CLEANING_CASES
from tests.test_features_oracle import CASES as FEATURE_CASES
from tests import test_payloads as P
from tests.test_payloads import brute_pivot, brute_readings


@pytest.mark.parametrize("job,sql,ordered", CLEANING_CASES, ids=[c[0].__name__ for c in CLEANING_CASES])
def test_cleaning_job_on_odd_rows(spark, odd_dir, odd_duck, job, sql, ordered):
    compare_with_sql(job(spark, odd_dir), odd_duck, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql", FEATURE_CASES, ids=[c[0].__name__ for c in FEATURE_CASES])
def test_feature_job_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_duck, sql, rel=1e-7, abs_tol=1e-7)


def test_copied_requests_are_read_once(spark, odd_dir):
    df = pd.read_parquet(os.path.join(odd_dir, "payloads.parquet"))
    assert df["request_id"].duplicated().any()
    landed = df.drop_duplicates(subset=["request_id"]).to_dict("records")
    want = brute_pivot(brute_readings(landed, "iv"))
    got = J.daily_pivot(spark, odd_dir).collect()
    assert len(got) == len(want)
    assert {(r["request_id"], r["date"]) for r in got} == {(w["request_id"], w["date"]) for w in want}


@pytest.fixture(scope="module")
def odd_landed(odd_dir):
    df = pd.read_parquet(os.path.join(odd_dir, "payloads.parquet"))
    return df.drop_duplicates(subset=["request_id"]).to_dict("records")


@pytest.mark.parametrize("check", [P.test_parameter_catalog, P.test_complete_readings, P.test_validate_records,
                                   P.test_parse_instant_values, P.test_parse_daily_values,
                                   P.test_parse_sites_first_occurrence, P.test_ingest_summary,
                                   P.test_ingest_adds_only_new_days_in_arrival_order],
                         ids=lambda f: f.__name__.removeprefix("test_"))
def test_payload_check_on_odd_rows(spark, odd_dir, odd_landed, check):
    check(spark, odd_dir, odd_landed)

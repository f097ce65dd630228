"""Shared fixtures: one local session, the test tables and a DuckDB oracle.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from gaugekit.session import build_session

TABLES = ["waterdata", "sitelocations", "payloads"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gaugekit-test-")
    session = build_session(
        "gaugekit-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    yield con
    con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_rows_match(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Compare two lists of tuples; floats within tolerance, NULL == NaN."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"

    def key(row):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)

    if not ordered:
        actual = sorted(actual, key=key)
        expected = sorted(expected, key=key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {x} != {y}\n{a}\n{e}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def compare_with_sql(df, duck_con, sql, ordered=False, rel=1e-9, abs_tol=1e-9):
    columns = df.columns
    actual = rows_of([r.asDict() for r in df.collect()], columns)
    pdf = duck_con.execute(sql).df()
    assert list(pdf.columns) == columns, f"columns {list(pdf.columns)} != {columns}"
    expected = rows_of(pdf.to_dict("records"), columns)
    assert_rows_match(actual, expected, rel=rel, abs_tol=abs_tol, ordered=ordered)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULL measures, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, t)}.parquet')")
    yield con
    con.close()

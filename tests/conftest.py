"""Shared fixtures: one local Spark session, the test data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from nextbasket.session import build_session

TABLES = ["receipt_lines", "products", "product_groups", "stores", "group_vectors"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", "nextbasket-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_for(sf01)


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal values row by row after sorting."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    a = sorted((tuple(_norm(v) for v in row) for row in actual[cols].itertuples(index=False)),
               key=lambda r: repr(r if key is None else tuple(r[cols.index(k)] for k in key)))
    e = sorted((tuple(_norm(v) for v in row) for row in expected[cols].itertuples(index=False)),
               key=lambda r: repr(r if key is None else tuple(r[cols.index(k)] for k in key)))
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert values_close(x, y, rel, abs_tol), (c, ra, re_)


def values_close(x, y, rel: float, abs_tol: float) -> bool:
    if isinstance(x, tuple) or isinstance(y, tuple):
        return (isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y)
                and all(values_close(a, b, rel, abs_tol) for a, b in zip(x, y)))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return x == y

"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
connection over the raw exports for the reference SQL."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from tidemark.plans import Warehouse
from tidemark.session import build_session
from tidemark.sources.schemas import SOURCE_SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(
        "local[8]", app_name="tidemark-tests", shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.ui.enabled": "false", "spark.driver.memory": "8g",
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def warehouses(spark):
    """One warehouse per test-data scale, so models are built once per run."""
    cache: dict[str, Warehouse] = {}

    def get(scale: str) -> Warehouse:
        if scale not in cache:
            cache[scale] = Warehouse(spark, data_dir(scale))
        return cache[scale]

    return get


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(scale: str) -> duckdb.DuckDBPyConnection:
        if scale not in cache:
            cache[scale] = duck_over(data_dir(scale))
        return cache[scale]

    return get


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if type(v).__name__ in ("date", "Timestamp", "datetime") else v
    return v


def normalised_rows(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(df, con, sql):
    """The Spark frame and the SQL result hold the same multiset of rows."""
    columns = df.columns
    got = normalised_rows([r.asDict() for r in df.collect()], columns)
    res = con.execute(f"SELECT {', '.join(f'\"{c}\"' for c in columns)} FROM ({sql})")
    names = [d[0] for d in res.description]
    want = normalised_rows([dict(zip(names, r)) for r in res.fetchall()], columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")

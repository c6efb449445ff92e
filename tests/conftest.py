"""Shared fixtures: a local Spark session, the table folders, and a SQL comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["flights", "archives", "airports", "carriers"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="flightlab-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flightlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(tables_dir).sql(sql)
    cols = rel.columns
    rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return cols, rows


#: Spark's names of the types that SQL results have.
KINDS = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "FLOAT": "float", "VARCHAR": "string", "BOOLEAN": "boolean"}


def assert_matches_sql(df, tables_dir: str, sql: str, rel_tol: float = 1e-6) -> None:
    """The DataFrame holds the same columns, types and multiset of rows as the SQL."""
    cols, expected = rows_of_sql(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    kinds = [KINDS.get(str(kind)) for kind in duck(tables_dir).sql(sql).types]
    assert [(c, kind) for (c, _), kind in zip(df.dtypes, kinds) if kind] == [x for x, kind in zip(df.dtypes, kinds) if kind]
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)

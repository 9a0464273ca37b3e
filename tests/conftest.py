"""Shared fixtures: a local Spark session and DuckDB views over the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["cities", "city_seed", "weather_current", "weather_forecast",
          "weather_predictions", "current_payloads", "forecast_payloads"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="isotherm-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("isotherm-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Warsaw")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in _norm(r)))


def _same(x, y) -> bool:
    """Equal, floats to within half a millionth wherever their digits would round."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(map(_same, x, y))
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) <= 5e-7
    return x == y or (isinstance(x, float) or isinstance(y, float)) and _norm(x) == _norm(y)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [_norm(r, places) for r in cur.fetchall()]


def spark_rows(df, places: int = 6) -> tuple[list[str], list[tuple]]:
    return df.columns, [_norm(r, places) for r in df.collect()]


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str):
    cols_a, a = spark_rows(spark_df, 12)
    cols_b, b = duck_rows(con, sql, 12)
    assert cols_a == cols_b, (cols_a, cols_b)
    a, b = _sorted(a), _sorted(b)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _same(x, y), (x, y)

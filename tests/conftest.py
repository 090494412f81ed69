"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the test data")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ratinglab-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ratinglab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("ratings", "catalogue", "archive_lines"):
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_row(a: tuple, b: tuple, tol: float = 2e-6) -> bool:
    """Rows match when every value is equal, floats to within `tol`: values
    already rounded to six places can still differ by one unit in the last
    place when the exact result sits on a rounding tie."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, tuple) and isinstance(y, tuple):
            if not same_row(x, y, tol):
                return False
        elif isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def rows_of_sql(con, sql: str, timestamp_columns=()) -> list[tuple]:
    wrapped = sql
    if timestamp_columns:
        repl = ", ".join(f"CAST(epoch({c}) AS BIGINT) AS {c}" for c in timestamp_columns)
        wrapped = f"SELECT * REPLACE ({repl}) FROM ({sql}) z"
    rel = con.execute(wrapped)
    cols = [c[0] for c in rel.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def rows_of_df(df, columns) -> list[tuple]:
    from pyspark.sql import functions as F

    ts = {f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp"}
    df = df.select(*[F.unix_seconds(c).alias(c) if c in ts else F.col(c) for c in columns])
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def timestamp_columns(df) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp"]

"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import decimal
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = tempfile.mkdtemp(prefix="civicledger-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("civicledger-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def normalise(value):
    """Comparable form of a cell from Spark or DuckDB."""
    import datetime

    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 4)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_rows(rows, columns):
    return sorted((tuple(normalise(r[c]) for c in columns) for r in rows), key=repr)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return as_rows([r.asDict() for r in df.collect()], columns)


def duck_rows(sf_dir: str, sql: str, columns):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return as_rows([dict(zip(names, r)) for r in cur.fetchall()], columns)

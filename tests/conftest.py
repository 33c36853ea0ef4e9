"""Shared fixtures: one local Spark session, the test data folders, DuckDB, and
helpers to build small tables and compare result sets."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

from seqalert.runtime import build_session
from seqalert.sources.tables import SCHEMAS

TABLES = ["seq_files", "seq_lines", "codon_table_rows", "syslog_records", "published_alerts", "log_file_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("seqalert-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        target = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{target}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def assert_same_as_sql(df, data_dir: str, sql: str) -> None:
    rel = duck_for(data_dir).sql(sql)
    assert df.columns == rel.columns
    got = rows_of(df)
    want = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    assert got == want, (f"extra {list((got - want).items())[:3]} "
                         f"missing {list((want - got).items())[:3]}")


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write small tables (lists of tuples) as ``<dir>/<name>.parquet`` and
    return the folder, for jobs that take a data folder."""
    def make(**tables):
        folder = tmp_path / "data"
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
                .parquet(str(folder / f"{name}.parquet"))
        return str(folder)
    return make


@pytest.fixture
def work(tmp_path):
    """A fresh folder for job outputs and checkpoints."""
    return str(tmp_path / "work")

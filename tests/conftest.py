"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` copies of the tables (and ``odd``, a small copy with nulls,
repeated rows and repeated keys, beside them when present).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("tick_archive", "feed_log", "stream_checkpoints", "asset_responses", "list_responses", "spot_responses")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def table_folders() -> list[str]:
    """Copies of the tables the comparisons run over: ``TEST_SCALES`` (comma-separated
    folder names, default ``sf0.01,odd``), looked up under ``TEST_DATA_DIR`` and beside it."""
    base = data_dir()
    folders = []
    for name in os.environ.get("TEST_SCALES", "sf0.01,odd").split(","):
        for candidate in (base / name, base.parent / name):
            if candidate.is_dir():
                folders.append(candidate)
                break
    return [str(f) for f in folders]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tickline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def smoke_folder() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(params=table_folders(), ids=lambda p: Path(p).name, scope="session")
def folder(request) -> str:
    return request.param


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()

from __future__ import annotations

import os

import duckdb
import pytest

from topup_analytics.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="topup-analytics-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    """A scale of the tables, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


def read_rows(data_dir: str, table: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"select {columns} from '{data_dir}/{table}.parquet'").fetchall()

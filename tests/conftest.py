import os
import tempfile

import pytest

from bloomstar.session import build_session

EXPORT_TABLES = ["order_lines", "customer_master", "product_master", "order_submissions", "intake_log"]


def data_dir(name: str) -> str:
    """A folder of exports under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    # spark.checkpoint.dir is kept when the environment sets it; otherwise
    # the library falls back to a fresh local folder (local mode only).
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="bloomstar-warehouse-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="bloomstar-case-")


def duck_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_over_frames(frames: dict):
    """DuckDB connection with pandas/arrow frames registered under their names."""
    import duckdb

    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame)
    return con

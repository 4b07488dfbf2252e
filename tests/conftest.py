from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def build_session(*args, **kwargs):
    from marketlake.session import build_session as build
    return build(*args, **kwargs)


DATA = Path(os.environ["TEST_DATA_DIR"])
EXPORT_TABLES = ["customers", "sellers", "products", "category_translation", "market_orders",
                 "order_items", "order_payments", "order_reviews", "landed_files"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-tests-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return DATA


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marketlake-test-")


def duckdb_over(folder: Path):
    import duckdb
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalised(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))

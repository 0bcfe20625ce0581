"""Shared fixtures: one local Spark session, the bundled tables, DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from lendscope.session import build_session

TABLES = ["applications", "application_csv_lines", "status_updates", "model_scores", "branches"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendscope-tests-")
    session = build_session("local[4]", "lendscope-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def norm(v):
    """Comparable form of a value: NaN as a marker, timestamps without zone, lists as tuples."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "hour") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.10g}" if isinstance(x, float) else str(x)) for x in row)


def sorted_rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_sort_key)


def close(a, b) -> bool:
    """Equal, with floats allowed a relative difference of 1e-6 (engines sum differently)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, root: str, sql: str):
    cols, rows = duck_rows(root, sql)
    assert df.columns == cols
    got, want = sorted_rows(df.collect()), sorted_rows(rows)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:3]

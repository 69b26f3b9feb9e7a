"""Shared fixtures: one local Spark session, the test tables, and row comparison helpers."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest

from boldframe.session import build_session
from boldframe.sources.tables import STUDY_TABLES

TABLES = tuple(STUDY_TABLES)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="boldframe-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _exact(value):
    if isinstance(value, (list, tuple)):
        return tuple(_exact(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _exact(value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, _exact(v)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return _norm(value, 0)
    return value


def normalised(rows, digits: int = 6) -> list[tuple]:
    """Rows in a canonical order (floats rounded only for ordering), with exact values kept."""
    keyed = [(tuple(_norm(v, digits) for v in row), tuple(_exact(v) for v in row)) for row in rows]
    keyed.sort(key=lambda pair: _key(pair[0]))
    return [exact for _, exact in keyed]


def spark_rows(df, columns) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def assert_same_rows(actual, expected, digits: int = 6):
    """Same multiset of rows; doubles agree to a relative 1e-9."""
    a, e = normalised(actual, digits), normalised(expected, digits)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs reference {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"

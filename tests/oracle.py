"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("snapshot_history", "api_responses", "api_requests", "game_catalog", "platform_overrides", "store_app_lists")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str, digits: int = 6) -> int:
    """Spark rows equal DuckDB rows as multisets (doubles rounded); returns the row count."""
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    con = duck(tables_dir)
    exp = rows_of(con.execute(sql).fetchall(), digits)
    assert [c.lower() for c in spark_df.columns] == [d[0].lower() for d in con.execute(sql).description]
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert _close(a, b), (a, b)
    return len(got)


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True

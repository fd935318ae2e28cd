"""Small history tables built inside tests."""

from __future__ import annotations

import datetime as dt

from launchpulse.schemas import SNAPSHOT_COLUMNS, ddl

HISTORY_DDL = ddl([(n, t) for n, t in SNAPSHOT_COLUMNS] + [("seq", "bigint")])
NAMES = [n for n, _ in SNAPSHOT_COLUMNS] + ["seq"]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def history(spark, rows: list[dict]):
    """History rows from dicts; absent columns are NULL and seq defaults to the position."""
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("seq", i)
        if isinstance(r.get("timestamp"), str):
            r["timestamp"] = ts(r["timestamp"])
        out.append(tuple(r.get(n) for n in NAMES))
    return spark.createDataFrame(out, HISTORY_DDL)

"""Conforming history rows to the canonical typed schema, and row-level history views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType
from pyspark.sql.window import Window

from launchpulse.functions.dates import parse_release_date, snapshot_key
from launchpulse.schemas import SNAPSHOT_COLUMNS, history_columns

KEY_COLUMNS = ["app_id", "timestamp"]
# Ids per numbering bucket of the chronological listing.
SEQ_BLOCK = 1 << 20


def typed(df: DataFrame, name: str, target: str) -> Column:
    """Column ``name`` of ``df`` as ``target``; absent columns, bad text and NaN become NULL."""
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    col = F.col(name)
    source = df.schema[name].dataType
    text = isinstance(source, StringType)
    if source.simpleString() == target and target != "double":
        return col
    if target == "double":
        col = (F.trim(col) if text else col).try_cast("double")
        col = F.nanvl(col, F.lit(None).cast("double"))
    elif target in ("bigint", "int"):
        if text or not isinstance(source, NumericType) or source.typeName() in ("double", "float"):
            # Counts may be written as "92.0"; read through double first.
            col = F.nanvl((F.trim(col) if text else col).try_cast("double"), F.lit(None).cast("double"))
        col = col.try_cast(target)
    elif target == "string":
        # Release dates may be parsed already; as ISO dates they parse again to the same day.
        dated = isinstance(source, (DateType, TimestampType))
        col = F.date_format(col, "yyyy-MM-dd") if dated else col.cast("string")
    else:
        col = (F.trim(col) if text else col).try_cast(target)
    return col.alias(name)


def conform_history(
    df: DataFrame, parse_dates: bool = True, drop_invalid: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Canonical 19 columns plus ``seq`` and those in ``keep``; release text parsed; rows without id or time dropped."""
    cols = []
    for name, t in SNAPSHOT_COLUMNS:
        c = typed(df, name, t)
        if name == "release_date" and parse_dates:
            c = parse_release_date(c).alias(name)
        cols.append(c)
    cols.append(typed(df, "seq", "bigint"))
    out = df.select(*cols, *keep)
    if drop_invalid:
        out = out.where(F.col("app_id").isNotNull() & F.col("timestamp").isNotNull())
    return out


def clean_history(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Rows with id and time, typed, projected to ``columns`` (release date kept as text) and those in ``keep`` as they are."""
    wanted = list(columns) if columns else [n for n, _ in SNAPSHOT_COLUMNS] + ["seq"]
    types = dict(SNAPSHOT_COLUMNS + [("seq", "bigint")])
    read = list(dict.fromkeys(KEY_COLUMNS + wanted))
    out = df.select(*[typed(df, n, types[n]) for n in read], *keep)
    out = out.where(F.col("app_id").isNotNull() & F.col("timestamp").isNotNull())
    return out.select(*wanted, *keep)


def project_canonical(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[n for n in names if n in present])


def union_snapshots(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name; absent columns are NULL and duplicates stay."""
    if not frames:
        raise ValueError("no tables to union")
    # Pairwise (balanced) unions keep the analysed plan shallow for many inputs.
    level = list(frames)
    while len(level) > 1:
        nxt = []
        for i in range(0, len(level), 2):
            if i + 1 < len(level):
                nxt.append(level[i].unionByName(level[i + 1], allowMissingColumns=True))
            else:
                nxt.append(level[i])
        level = nxt
    return level[0]


def filter_history(
    df: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Inclusive time bounds (a bare date means its midnight) and an exact category list."""
    cond = F.lit(True)
    if start_date:
        cond = cond & (F.col("timestamp") >= F.to_timestamp(F.lit(start_date)))
    if end_date:
        cond = cond & (F.col("timestamp") <= F.to_timestamp(F.lit(end_date)))
    if categories:
        cond = cond & F.col("category").isin(list(categories))
    return df.where(cond)


def chronological_history(df: DataFrame, n: int | None = None) -> DataFrame:
    """Rows in (timestamp NULLs last, seq) order with a 1-based ``pos``; optional first ``n``.

    A preview is a top-k (``TakeOrderedAndProject``).  The full ordering is
    numbered without a global window: rows are bucketed by exact poll time and
    a block of ``seq`` (an order-preserving key, so a collection of any size
    splits into blocks of at most ``SEQ_BLOCK`` ids).  A bucket's offset is the
    number of rows of earlier days, from a window with one row per day, plus
    that of earlier buckets of its own day; rows are numbered inside their
    bucket.
    """
    rows = df.where(F.col("app_id").isNotNull()).select("app_id", "timestamp", "player_count", "seq")
    order = [F.col("timestamp").asc_nulls_last(), F.col("seq").asc_nulls_last()]
    if n is not None:
        top = rows.orderBy(*order).limit(int(n))
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("pos"), *rows.columns)
    bucketed = rows.withColumn("_b_ts", F.col("timestamp")).withColumn(
        "_b_seq", F.floor(F.col("seq") / F.lit(SEQ_BLOCK))
    )
    buckets = ["_b_ts", "_b_seq"]
    sizes = bucketed.groupBy(*buckets).agg(F.count("*").alias("_n"))
    sizes = sizes.withColumn("_day", F.to_date("_b_ts"))
    days = sizes.groupBy("_day").agg(F.sum("_n").alias("_d")).select(
        F.col("_day").alias("_of"), (F.sum("_d").over(Window.orderBy(F.col("_day").asc_nulls_last())) - F.col("_d")).alias("_before")
    )
    in_day = Window.partitionBy("_day").orderBy(F.col("_b_ts").asc_nulls_last(), F.col("_b_seq").asc_nulls_last())
    offsets = sizes.join(days, F.col("_day").eqNullSafe(F.col("_of"))).select(
        F.col("_b_ts").alias("_o_ts"),
        F.col("_b_seq").alias("_o_seq"),
        (F.col("_before") + F.sum("_n").over(in_day) - F.col("_n")).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy(*buckets).orderBy(*order))
    joined = bucketed.join(
        offsets, F.col("_b_ts").eqNullSafe(F.col("_o_ts")) & F.col("_b_seq").eqNullSafe(F.col("_o_seq"))
    )
    return joined.select((F.col("_offset") + local).cast("bigint").alias("pos"), *rows.columns)


def history_extent(df: DataFrame) -> DataFrame:
    """One row: rows, distinct titles, first and last poll time."""
    h = clean_history(df, ["app_id", "timestamp"])
    return h.agg(
        F.count("*").alias("rows"),
        F.count_distinct("app_id").alias("games"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def snapshot_keys(df: DataFrame) -> DataFrame:
    """Minute collection key for every row; NULL when the time is NULL."""
    return df.select("seq", typed(df, "timestamp", "timestamp"), snapshot_key("timestamp").alias("snapshot_key"))


def history_schema_ddl() -> str:
    return ", ".join(f"{n} {t}" for n, t in history_columns())

"""What changed and when: dated versions of store details, and differences between the store's weekly app lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from launchpulse.operators.catalog import tracked_ids

DETAILS = ["name", "release_date", "metacritic_score", "genres", "price", "is_free"]


def _starts(value: str, over) -> Column:
    """1 where ``value`` differs from the row before, and in the first row."""
    same = (F.row_number().over(over) > 1) & F.col(value).eqNullSafe(F.lag(value).over(over))
    return F.when(same, 0).otherwise(1)


def title_versions(history: DataFrame) -> DataFrame:
    """Runs of polls with equal store details, numbered per title, with the time from and to which each was valid.

    Polls without id, time or name are left out, and copies (equal ``seq``) count once.  Runs are first found within each day
    of a title; only these, a few a day, are then joined where a run goes on over midnight.  So no task sorts all polls of a
    title.
    """
    polls = history.where("app_id IS NOT NULL AND timestamp IS NOT NULL AND name IS NOT NULL").select(
        "app_id", "timestamp", "seq", F.to_date("timestamp").alias("day"),
        F.struct(*(F.nanvl(c, F.lit(None).cast("double")).alias(c) if c == "metacritic_score" else F.col(c) for c in DETAILS)).alias("details"))
    in_day = Window.partitionBy("app_id", "day").orderBy("timestamp", "seq")
    marked = polls.select("*", _starts("details", in_day).alias("start"), _starts("seq", in_day).alias("first_copy"))
    runs = (
        marked.withColumn("run", F.sum("start").over(in_day)).groupBy("app_id", "day", "run")
        .agg(F.min("timestamp").alias("since"), F.sum("first_copy").alias("polls"), F.first("details").alias("details"))
    )
    by_time = Window.partitionBy("app_id").orderBy("day", "run")
    versions = (
        runs.withColumn("start", _starts("details", by_time)).withColumn("version", F.sum("start").over(by_time))
        .groupBy("app_id", "version")
        .agg(F.min("since").alias("valid_from"), F.sum("polls").alias("polls"), F.first("details").alias("details"))
    )
    until = F.lead("valid_from").over(Window.partitionBy("app_id").orderBy("version"))
    return versions.select("app_id", F.col("version").cast("int"), "valid_from", until.alias("valid_to"), "details.*", "polls")


def app_list_pages(lists: DataFrame) -> DataFrame:
    """``snapshot_ts``, ``request_key`` and ``apps`` of every page requested; ``apps`` is NULL if no answer had a list.

    Of several answers the one with the largest ``seq`` counts.
    """
    body = F.get_json_object("body", "$.applist.apps")
    apps = F.when(F.col("ok") & body.startswith("["), F.from_json(body, "array<struct<appid: bigint, name: string>>"))
    pages = lists.select("snapshot_ts", "request_key", "seq", apps.alias("apps"))
    return pages.groupBy("snapshot_ts", "request_key").agg(
        F.max_by("apps", F.when(F.col("apps").isNotNull(), F.col("seq"))).alias("apps"))


def store_catalog_changes(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apps that were added, removed or renamed between each complete list of the store's apps and the complete one before.

    A list is complete if all its pages were answered.  An app's name is its smallest non-empty one.  Every entry is compared
    twice, as the later and as the earlier side, so one grouping by list and app finds all changes.
    """
    pages = app_list_pages(lists)
    complete = pages.groupBy("snapshot_ts").agg(F.bool_and(F.col("apps").isNotNull()).alias("whole")).where("whole")
    # One row for each weekly list.
    order = Window.orderBy("snapshot_ts")
    sides = complete.select("snapshot_ts", F.lead("snapshot_ts").over(order).alias("next"), F.lag("snapshot_ts").over(order).alias("last"))
    entries = pages.join(sides, "snapshot_ts").select("snapshot_ts", "next", "last", F.inline("apps")).where("appid IS NOT NULL")
    side = lambda ts, later: F.struct(ts.alias("ts"), F.lit(later).alias("later"))
    compared = entries.select(
        F.explode(F.array(side(F.when(F.col("last").isNotNull(), F.col("snapshot_ts")), True), side(F.col("next"), False))).alias("at"),
        "appid", F.nullif("name", F.lit("")).alias("name")).where("at.ts IS NOT NULL")
    later = F.col("at.later")
    apps = compared.groupBy(F.col("at.ts").alias("snapshot_ts"), F.col("appid").alias("app_id")).agg(
        F.bool_or(later).alias("now"), F.bool_or(~later).alias("before"),
        F.min(F.when(later, F.col("name"))).alias("name"), F.min(F.when(~later, F.col("name"))).alias("previous_name"))
    change = F.when(~F.col("before"), "added").when(~F.col("now"), "removed").when(~F.col("name").eqNullSafe(F.col("previous_name")), "renamed")
    tracked = tracked_ids(catalog).withColumn("tracked", F.lit(True))
    return apps.withColumn("change", change).where("change IS NOT NULL").join(tracked, "app_id", "left").select(
        "snapshot_ts", "app_id", "change", "name", "previous_name", F.coalesce("tracked", F.lit(False)).alias("tracked"))

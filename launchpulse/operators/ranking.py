"""Top-k titles, chosen series, and the latest collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from launchpulse.functions.dates import snapshot_key
from launchpulse.operators.conform import clean_history
from launchpulse.operators.features import poll_order


def top_games_by_mean(history: DataFrame, n: int = 5, player_col: str = "player_count") -> DataFrame:
    """The ``n`` titles with the highest mean (ties to the lower id), ranked 1..n.

    The ranking is a top-k over one row per title (``TakeOrderedAndProject``);
    only the ``n`` survivors are numbered.
    """
    h = clean_history(history, ["app_id", "timestamp", player_col])
    means = h.groupBy("app_id").agg(F.avg(player_col).alias("mean_players")).where(
        F.col("mean_players").isNotNull()
    )
    order = [F.col("mean_players").desc(), F.col("app_id").asc()]
    top = means.orderBy(*order).limit(int(n))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "app_id", "mean_players"
    )


def top_game_series(
    history: DataFrame,
    app_ids: Sequence[int] | None = None,
    n: int = 5,
    min_points: int = 2,
    player_col: str = "player_count",
) -> DataFrame:
    """Every poll of the chosen titles (or the top ``n`` by mean) with 2+ polls, labelled by first name."""
    h = clean_history(history, ["app_id", "name", "timestamp", "seq", player_col])
    if app_ids:
        chosen = h.where(F.col("app_id").isin([int(a) for a in app_ids]))
    else:
        ids = top_games_by_mean(history, n, player_col).select("app_id")
        # At most n ids: a bounded broadcast.
        chosen = h.join(F.broadcast(ids), "app_id", "left_semi")
    labels = chosen.groupBy("app_id").agg(F.min_by("name", poll_order()).alias("label"), F.count("*").alias("_n")).where(
        F.col("_n") >= min_points
    )
    return chosen.join(labels.drop("_n"), "app_id").select(
        "app_id", "label", "timestamp", F.col(player_col).alias("player_count"), "seq"
    )


def latest_snapshot(history: DataFrame, as_of: str | None = None) -> DataFrame:
    """All rows of the most recent collection (largest minute key), optionally as of a time."""
    h = clean_history(history, ["app_id", "name", "category", "timestamp", "player_count", "seq"])
    if as_of:
        h = h.where(F.col("timestamp") <= F.to_timestamp(F.lit(as_of)))
    latest = h.agg(F.date_trunc("minute", F.max("timestamp"))).first()[0]
    # A plain bound on the stored column is pushed down to the scan.
    return h.where(F.col("timestamp") >= F.lit(latest)) if latest else h.limit(0)


def top_game_per_snapshot(history: DataFrame) -> DataFrame:
    """Per minute key: the title with the most players (ties to the lower id, then larger seq)."""
    h = clean_history(history, ["app_id", "name", "timestamp", "player_count", "seq"])
    rank = F.struct(F.col("player_count"), (-F.col("app_id")).alias("neg_id"), F.col("seq"))
    g = h.groupBy(snapshot_key("timestamp").alias("snapshot_key")).agg(
        F.max_by(F.struct("app_id", "name", "player_count"), rank).alias("top")
    )
    return g.select(
        "snapshot_key",
        F.col("top.app_id").alias("top_app_id"),
        F.col("top.name").alias("top_name"),
        F.col("top.player_count").alias("top_players"),
    )

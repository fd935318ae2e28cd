"""Catalog membership and per-title lookup keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.functions.titles import clean_title, subreddit_key, twitter_query, word_chars, youtube_query

UNCATEGORIZED = "uncategorized"
PLATFORM_KEYS = ["twitch_name", "google_trends_keyword", "reddit_subreddit", "twitter_query", "youtube_query"]


def first_category(catalog: DataFrame) -> DataFrame:
    """One row per listed id: the category with the smallest rank that lists it."""
    return catalog.groupBy("app_id").agg(F.min_by("category", "category_rank").alias("category"))


def assign_category(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Category of each id in ``ids``: its first catalog category, else ``uncategorized``."""
    return ids.join(first_category(catalog), "app_id", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit(UNCATEGORIZED))
    )


def polled_categories(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog category of every distinct polled id (the history's own category is ignored)."""
    ids = history.where(F.col("app_id").isNotNull()).select("app_id").distinct()
    return assign_category(ids, catalog).select("app_id", "category")


def tracked_ids(catalog: DataFrame) -> DataFrame:
    """Distinct ids listed in any category."""
    return catalog.select("app_id").where(F.col("app_id").isNotNull()).distinct()


def distinct_titles(history: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Distinct non-NULL titles, compared exactly; empty titles dropped unless ``keep_empty``."""
    t = history.select("name").where(F.col("name").isNotNull())
    if not keep_empty:
        t = t.where(F.col("name") != "")
    return t.distinct()


def title_keys(titles: DataFrame) -> DataFrame:
    """Default lookup keys of each title (``name`` column in)."""
    n = F.col("name")
    return titles.select(
        "name",
        clean_title(n).alias("clean_name"),
        subreddit_key(n).alias("subreddit_key"),
        word_chars(n).alias("tag"),
        twitter_query(n).alias("twitter_query"),
        youtube_query(n).alias("youtube_query"),
    )


def resolve_platform_keys(titles: DataFrame, overrides: DataFrame) -> DataFrame:
    """Five lookup keys per title: a non-NULL exact-title override wins, else the default."""
    defaults = title_keys(titles).select(
        "name",
        F.col("clean_name").alias("d_twitch_name"),
        F.col("name").alias("d_google_trends_keyword"),
        F.col("subreddit_key").alias("d_reddit_subreddit"),
        F.col("twitter_query").alias("d_twitter_query"),
        F.col("youtube_query").alias("d_youtube_query"),
    )
    ov = overrides.select("name", *[F.col(k).alias(f"o_{k}") for k in PLATFORM_KEYS])
    joined = defaults.join(ov, "name", "left")
    return joined.select("name", *[F.coalesce(F.col(f"o_{k}"), F.col(f"d_{k}")).alias(k) for k in PLATFORM_KEYS])


def match_key(name: Column) -> Column:
    """Equal for spellings of one title that differ in case, blanks, trademark marks, year tags or edition suffixes only.

    NULL if nothing is left that has a letter or digit.
    """
    key = F.regexp_replace(clean_title(F.upper(name)), r"(?U)\s+", " ")
    return F.when(key.rlike(r"[\p{L}\p{N}]"), key)


def repair_platform_overrides(overrides: DataFrame, history: DataFrame) -> DataFrame:
    """Overrides whose name equals no title, each with the titles without an override that it may have been meant for.

    An override that fits no such title has one row, with a NULL ``title``.
    """
    titles = distinct_titles(history)
    dead = overrides.join(titles, "name", "left_anti").withColumn("key", match_key(F.col("name")))
    free = titles.join(overrides.select("name"), "name", "left_anti").select(F.col("name").alias("title"), match_key(F.col("name")).alias("key"))
    return dead.join(free, "key", "left").select("name", "title", *PLATFORM_KEYS)

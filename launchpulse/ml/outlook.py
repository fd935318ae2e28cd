"""Launch peaks to expect of titles that are still to be released, with a range for each.

A title that is weeks from release has weaker signals than it will have at launch.  So past launches are looked at from as far
ahead: their signals are those of the 30 days that ended so many weeks before release.  Peaks and signals differ by orders of
magnitude, hence all are compared as logarithms.  Ranges come from how far forecasts were off for titles that the model had not
seen, apart for near and far releases.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.functions.dates import parse_release_date
from launchpulse.ml import prepare as prep
from launchpulse.ml.validation import BY_CUTOFF, MIN_TITLES, medians_by
from launchpulse.operators.conform import clean_history
from launchpulse.operators.features import _last_over, _mean_over, partial_sums, poll_order
from launchpulse.operators.quantiles import exact_quantiles
from launchpulse.session import work_dir

AHEAD_DAYS = 90
#: Releases of each span of so many days ahead are forecast from past launches seen from its middle.
SPAN = 30
FOLDS = 5
SIGNALS = ["trends", "posts", "tweets", "viewers", "subs", "active"]
#: Columns of the history that the signals are means or last values of.
MEANS = {"google_trends_avg": "trends", "reddit_recent_posts": "posts", "twitter_recent_count": "tweets", "twitch_viewer_count": "viewers"}
LASTS = {"reddit_subscribers": "subs", "reddit_active_users": "active"}
#: What a poll counts for, besides the spans before a release: the launch peak, or a title that is due at a cutoff.
PEAK, DUE = -1, -2
#: Strength of the penalty on large weights.
PENALTY = 0.1


def _signals(within: Column) -> list[Column]:
    means = [F.log1p(_mean_over(p, within)).alias(p) for p in ("trends", "posts", "tweets", "viewers")]
    return means + [F.log1p(_last_over(p, within).cast("double")).alias(p) for p in ("subs", "active")]


def _known_releases(polls: DataFrame) -> DataFrame:
    """Release day of each dated title as known at each cutoff."""
    # A title has few different dates, so these are parsed once and not for each poll.
    told = polls.groupBy("app_id", "known_from", "release_date").agg(F.max(poll_order()).alias("told")).persist()
    # The last cutoff is the latest at which a poll became known.
    last = F.lit(told.agg(F.max("known_from")).first()[0]).cast("date")
    dated = told.withColumn("release", F.to_date(parse_release_date(F.col("release_date")))).where("release IS NOT NULL")
    cutoffs = F.sequence(F.col("known_from"), last, F.expr("INTERVAL 1 MONTH"))
    return dated.withColumn("cutoff", F.explode(cutoffs)).groupBy(*BY_CUTOFF).agg(F.max_by("release", "told").alias("release"))


def titles_seen_ahead(history: DataFrame) -> DataFrame:
    """Past and upcoming titles at each cutoff with the signals of 30 days and ``span``, how far ahead of release these end.

    Past titles have a row for each span and their peak as ``label``, a logarithm; upcoming ones have none.  Polls are summed
    by title, release day and the first cutoff at which they were known, so only these few sums are repeated for each cutoff.
    """
    typed = clean_history(history, ["app_id", "timestamp", "seq", "release_date", "player_count", *MEANS, *LASTS], keep=["landed_at"])
    polls = typed.withColumn("known_from", F.add_months(F.trunc(F.greatest("timestamp", "landed_at"), "month"), 1))
    releases = _known_releases(polls).persist()
    ahead = F.datediff("release", "cutoff")
    is_past, is_due = F.col("release") <= F.date_sub("cutoff", 7), ahead.between(0, AHEAD_DAYS - 1)
    titles = releases.where(is_past | is_due).groupBy("app_id").agg(
        F.collect_set(F.when(is_past, F.col("release"))).alias("launched"), F.collect_set(F.when(is_due, F.col("cutoff"))).alias("due"))

    day, spans = F.to_date("timestamp"), range(AHEAD_DAYS // SPAN)

    def before(release: Column) -> Column:
        early = F.datediff(release, day) - SPAN // 2 - 1
        part = F.when(F.datediff(day, release).between(0, 6), PEAK).when(early.between(0, AHEAD_DAYS - 1), F.floor(early / SPAN).cast("int"))
        return F.struct(release.alias("at"), part.alias("part"))

    def lately(cutoff: Column) -> Column:
        return F.struct(cutoff.alias("at"), F.when((F.col("known_from") <= cutoff) & (day >= F.date_sub(cutoff, 30)), DUE).alias("part"))

    uses = F.filter(F.concat(F.transform("launched", before), F.transform("due", lately)), lambda use: use["part"].isNotNull())
    sums = polls.join(titles, "app_id").withColumn("use", F.explode(uses)).groupBy("app_id", "known_from", "use.at", "use.part").agg(
        *partial_sums(MEANS, {"player_count": "players"}, LASTS)).persist()

    seen = releases.where(is_past).join(sums.where(F.col("part") != DUE).withColumnRenamed("at", "release"), ["app_id", "release"])
    past = seen.where("known_from <= cutoff").groupBy(*BY_CUTOFF).agg(
        F.log1p(F.max(F.when(F.col("part") == PEAK, F.col("players_max"))).cast("double")).alias("label"),
        F.array(*(F.struct(F.lit(k).alias("span"), *_signals(F.col("part") == k)) for k in spans)).alias("spans"))
    past = past.where("label IS NOT NULL").select(*BY_CUTOFF, F.lit(None).cast("int").alias("days_ahead"), "label", F.inline("spans"))
    lately_seen = sums.where(F.col("part") == DUE).withColumnRenamed("at", "cutoff")
    upcoming = releases.where(is_due).withColumn("days_ahead", ahead).join(lately_seen, BY_CUTOFF, "left").groupBy(*BY_CUTOFF, "days_ahead").agg(
        F.lit(None).cast("double").alias("label"), F.floor(F.col("days_ahead") / SPAN).cast("int").alias("span"), *_signals(F.lit(True)))
    return past.unionByName(upcoming)


def ridge(moments: np.ndarray) -> np.ndarray:
    """Base and weights of the linear model with the least squared error and penalty, inputs and label brought to deviation 1.

    ``moments`` has the sums of all products of (1, inputs ..., label).
    """
    mean = moments[0] / moments[0, 0]
    spread = moments / moments[0, 0] - np.outer(mean, mean)
    sd = np.sqrt(np.maximum(np.diag(spread), 0))
    weights = np.zeros(len(mean) - 2)
    used = np.flatnonzero(sd[1:-1] > 1e-9 * np.abs(mean[1:-1])) + 1
    if sd[-1] > 1e-9 * abs(mean[-1]) and len(used):
        scaled = spread[np.ix_(used, used)] / np.outer(sd[used], sd[used]) + PENALTY / sd[-1] * np.eye(len(used))
        weights[used - 1] = np.linalg.solve(scaled, spread[used, -1] / sd[used]) / sd[used]
    return np.array([mean[-1] - weights @ mean[1:-1], *weights])


def launch_outlook(history: DataFrame, coverage: float = 0.8, seed: int = 42) -> DataFrame:
    """Expected launch peak of every title due within 90 days of each first of a month, as known then.

    ``low`` and ``high`` are meant to hold the real peak in a share ``coverage`` of cases.  Signals that a title lacks count as
    the median of past titles.  Cutoffs with fewer than ten past titles have no rows.
    """
    spark = history.sparkSession
    fold = F.floor(prep.test_fraction(F.concat(F.lit("fold:"), F.col("app_id").cast("string")), seed) * FOLDS).cast("int")
    folder = work_dir(spark, "outlook")
    titles_seen_ahead(history).withColumn("fold", fold).write.parquet(folder)
    rows = spark.read.parquet(folder)
    past = rows.where("label IS NOT NULL")
    sizes = past.where("span = 0").groupBy("cutoff").count().where(F.col("count") >= MIN_TITLES)
    medians = medians_by(past.join(sizes, "cutoff"), "cutoff", SIGNALS)
    usual = spark.createDataFrame([(c, [m.get(s) or 0.0 for s in SIGNALS]) for c, m in medians.items()], "cutoff date, usual array<double>")
    inputs = F.array(*(F.coalesce(s, F.col("usual")[i]) for i, s in enumerate(SIGNALS)), F.col("span").cast("double"))
    rows = rows.join(usual, "cutoff").withColumn("inputs", inputs).persist()
    # One pass sums up what all models need.  The model that has not seen a fold comes from the sums of the others.
    terms = [F.lit(1.0), *(F.col("inputs")[i] for i in range(len(SIGNALS) + 1)), F.col("label")]
    products = F.array(*(F.sum(a * b) for a in terms for b in terms))
    moments = {c: np.zeros((FOLDS + 1, len(terms), len(terms))) for c in medians}
    for cutoff, k, sums in rows.where("label IS NOT NULL").groupBy("cutoff", "fold").agg(products).collect():
        moments[cutoff][k] = np.reshape(sums, (len(terms), len(terms)))
    models = []
    for cutoff, parts in moments.items():
        for unseen in range(FOLDS + 1):  # no title is in the last one
            seen = parts.sum(axis=0) - parts[unseen]
            if seen[0, 0]:
                base, *weights = ridge(seen).tolist()
                models.append((cutoff, unseen, weights, base))
    weights = spark.createDataFrame(models, "cutoff date, fold int, weights array<double>, base double")
    product_sum = F.aggregate(F.zip_with("inputs", "weights", lambda x, w: x * w), F.col("base"), lambda total, v: total + v)
    # Upcoming titles are forecast by the model that has seen all past ones.
    scored = rows.withColumn("fold", F.when(F.col("label").isNull(), FOLDS).otherwise(F.col("fold"))).join(
        weights, ["cutoff", "fold"]).withColumn("expected", product_sum)
    off = scored.where("label IS NOT NULL").withColumn("off", F.col("label") - F.col("expected"))
    tail = (1 - coverage) / 2
    ranges = exact_quantiles(off, ["cutoff", "span"], "off", [tail, 1 - tail], ["below", "above"])
    players = lambda log: F.greatest(F.expm1(log), F.lit(0.0))
    nothing = F.lit(0.0)
    return scored.where("label IS NULL").join(ranges, ["cutoff", "span"]).select(
        F.col("cutoff").cast("timestamp").alias("cutoff"), "app_id", "days_ahead", players(F.col("expected")).alias("prediction"),
        players(F.col("expected") + F.least("below", nothing)).alias("low"),
        players(F.col("expected") + F.greatest("above", nothing)).alias("high"))

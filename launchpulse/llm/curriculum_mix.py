"""Mix sources to target weights along a time-varying curriculum.

Each source gets a share of all words by its weight, but never more than ``MAX_PASSES`` times what it holds; the rest
goes to the others by weight.  During training (time 0 to 1) a source's rate changes linearly: sources of the lowest
weight fade out, those of the highest fade in.  The rate is integrated into a cumulative demand for words; inverting it
gives the time at which each word of the source, read in a fixed shuffled order, is due.  Documents are then range-sorted
by that time.

Built-in functions only.  The running word count inside a source is taken in two steps, over hash slots and inside
each slot, so that a source with most of the rows spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.llm.rows import WORD, word_count

MAX_PASSES = 3
WEIGHTS = 3
SLOTS = 1024
#: Change of a source's rate around its mean: from 1 - RAMP to 1 + RAMP for the highest weight, reversed for the lowest.
RAMP = 0.5


def source_targets(slots: DataFrame) -> DataFrame:
    """Words that the mix takes from each source: ``source``, ``source_size``, ``weight``, ``target``.

    Sources in order of their code points, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on.  A level L gives every source
    the smaller of weight * L and its limit, so that the sum is the number of all words.  The sources that reach their
    limit are those with the smallest limit for their weight.  The windows here hold one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    after = tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % WEIGHTS + 1)
        .withColumn("limit", MAX_PASSES * F.col("source_size"))
        .withColumn("total", F.sum("source_size").over(everyone))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("limit") >= F.col("weight") * F.col("level"), F.col("level"))).over(everyone))
        .withColumn("target", F.least(F.col("limit").cast("double"),
                                      F.coalesce(F.col("weight") * F.col("level"), F.col("limit").cast("double"))))
        .select("source", "source_size", "weight", "target")
    )


def due_time(share: Column, ramp: Column) -> Column:
    """Training time at which a source has handed out ``share`` of its words: the inverse of (1 - r) t + r t^2."""
    return 2 * share / (1 - ramp + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * share))


MADE = ("size", "source_size", "target", "taken", "uses")


def _planned(docs: DataFrame) -> DataFrame:
    """The documents with the columns of ``MADE``, unsorted."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in MADE]
    sized = docs.select(
        F.struct(*rest).alias("row"), F.col("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id").alias("turn"),
    ).withColumn("slot", F.pmod(F.col("turn"), F.lit(SLOTS)))
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        slots.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
        .join(source_targets(slots).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("slot").alias("in_slot"), "slot_start", "source_size", "weight", "target")
    )
    inside = Window.partitionBy("source", "slot").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    part = F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("wanted") - F.col("passes") * F.col("source_size") - F.col("start")))
    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.col("passes")), lambda k: F.struct(
            (k * F.col("source_size") + F.col("start")).alias("first"),
            F.when(k < F.col("passes"), F.col("size")).otherwise(F.col("part")).alias("words"))),
        lambda use: use["words"] > 0)
    ramp = RAMP * (2 * (F.col("weight") - 1) / (WEIGHTS - 1) - 1)
    due = lambda use: due_time((use["first"] + use["words"] / 2) / F.col("wanted"), F.col("ramp"))
    return (
        sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("in_slot")))
        .withColumn("start", F.col("before") + F.col("slot_start"))
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("wanted div source_size")).otherwise(F.lit(0)))
        .withColumn("part", part)
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("part"))
        .withColumn("ramp", ramp)
        .withColumn("uses", F.transform(uses, lambda use: F.struct(due(use).alias("due"), use["words"].alias("words"))))
        .select("row.*", *MADE)
    )


def curriculum_mix(docs: DataFrame) -> DataFrame:
    """Add to each document what the mix takes from it, and sort by the time of its first use.

    Needs ``doc_id``, ``text`` and ``source``; other columns stay.  Adds ``size`` (words), ``source_size``, ``target``
    (words to take from the source), ``taken`` (words taken, repeats counted) and ``uses``, an array with the training
    time ``due`` and the number of ``words`` of each use.  Columns of those names are replaced.

    Every pass over a source takes whole documents; only the last document of its last pass is taken in part, so that a
    source meets its target to the word.  Documents without words, with NULL texts too, are never taken and come last.
    NULL is a source of its own.  Repeated rows count as rows of their own.  An empty table gives an empty result.
    """
    return _planned(docs).orderBy(F.get("uses", F.lit(0))["due"].asc_nulls_last(), "doc_id")


def training_order(docs: DataFrame, whole: bool = False) -> DataFrame:
    """The mixed corpus: a row for each use of a document, with the columns of ``docs``, sorted by due time.

    A document that is taken in part brings its first words, joined by one space.  With ``whole`` it comes whole or not at
    all, whichever is nearer to its source's target, and no text is changed.  Documents that are not taken are left out.
    """
    # working columns must not meet the caller's
    held = {c: c if c in ("doc_id", "source", "text") else f"_{k}" for k, c in enumerate(docs.columns)}
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), 1, F.col("use.words").cast("int"))
    cut = F.when(F.col("use.words") < F.col("size"), F.array_join(words, " ")).otherwise(F.col("text"))
    taken = 2 * F.col("use.words") >= F.col("size") if whole else F.lit(True)
    return (
        _planned(docs.withColumnsRenamed(held)).select("*", F.explode("uses").alias("use"))
        .where(taken).withColumn("text", F.col("text") if whole else cut)
        .orderBy("use.due", "doc_id")
        .select(*(F.col(name).alias(c) for c, name in held.items()))
    )

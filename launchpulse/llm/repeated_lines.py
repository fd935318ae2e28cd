"""Remove passages of three lines that an earlier place already holds.

Every three consecutive lines of a document form a window.  Equal windows meet by their hash; all but the first, by
document id and position, are repeats.  The lines of a document's repeated windows, overlaps merged, are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.rows import doc_order, row_key

WINDOW_LINES = 3


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents with later copies of three-line windows cut out of ``text``; adds ``n_lines`` and ``n_removed``.

    Lines end at ``\\n`` and count unchanged, blank ones too, but a window without any word never counts.  Texts of
    fewer than three lines, NULL and empty ones stay as they are.  Rows without ``doc_id`` rank last.  Rows that repeat
    a whole document row, id included, are one document: none is a copy of the other.  Other columns stay; existing
    ones named ``n_lines`` or ``n_removed`` are replaced.

    Windows are combined by hash before they are shuffled, and a window found everywhere is one row on the side it is
    joined with, so Spark can split its copies over many tasks.
    """
    keyed = docs.select(
        row_key(F.col("doc_id"), F.col("text")).alias("row_key"), doc_order(F.col("doc_id")).alias("doc"),
        F.split("text", "\n", -1).alias("lines"))
    windows = (
        keyed.where(F.size("lines") >= WINDOW_LINES)
        .select("row_key", "doc", F.explode(F.expr("""
            transform(sequence(0, size(lines) - 3), i -> struct(i as start,
                xxhash64(lines[i], lines[i + 1], lines[i + 2]) as hash,
                xxhash64(1, lines[i + 2], lines[i + 1], lines[i]) as check,
                concat(lines[i], lines[i + 1], lines[i + 2]) rlike '[^\\\\x20\\\\x09-\\\\x0D]' as solid))""")).alias("w"))
        .where("w.solid").select("row_key", "doc", "w.start", "w.hash", "w.check")
    )
    firsts = (
        windows.groupBy("hash", "check")
        .agg(F.min(F.struct("doc", "start")).alias("first"), F.max(F.struct("doc", "start")).alias("last"))
        .where("first < last").select("hash", "check", "first")
    )
    covered = (
        windows.join(firsts, ["hash", "check"]).where(F.struct("doc", "start") > F.col("first"))
        .groupBy("row_key").agg(F.collect_set("start").alias("starts"))
    )
    removed = F.expr("array_distinct(flatten(transform(starts, s -> array(s, s + 1, s + 2))))")
    kept = F.expr("transform(array_except(sequence(0, size(_lines) - 1), _cut), i -> _lines[i])")
    columns = {
        "text": F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.greatest(F.coalesce(F.size("_lines"), F.lit(0)), F.lit(0)).cast("long"),
        "n_removed": F.greatest(F.coalesce(F.size("_cut"), F.lit(0)), F.lit(0)).cast("long"),
    }
    return (
        docs.withColumns({"_row": row_key(F.col("doc_id"), F.col("text")), "_lines": F.split("text", "\n", -1)})
        .join(covered.select(F.col("row_key").alias("_row"), removed.alias("_cut")), "_row", "left")
        .withColumns(columns).select(*docs.drop("n_lines", "n_removed").columns, "n_lines", "n_removed")
    )

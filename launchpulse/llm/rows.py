"""Row keys, word counts and job sizes shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
LAST = (1 << 63) - 1


def word_count(text: Column) -> Column:
    """Number of words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def doc_order(doc_id: Column) -> Column:
    """The document's rank among all: its id; rows without one come last."""
    return F.coalesce(doc_id.cast("long"), F.lit(LAST))


def row_key(doc_id: Column, text: Column) -> Column:
    """Equal for repeated rows only, so that results find their rows again."""
    return F.xxhash64(F.lit(7), doc_id, text)


def shard_count(df: DataFrame, column: str, shard_bytes: int, least: int = 64) -> int:
    """Shards needed for about ``shard_bytes`` of text each."""
    total = df.agg(F.sum(F.octet_length(F.col(column)))).first()[0] or 0
    return max(least, -(-total // shard_bytes))

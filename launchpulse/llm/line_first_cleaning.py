"""Line-first cleaning: judge every line of a document, drop the lines that fail, then judge what is left.

Everything here is built-in column functions, so the whole job stays in one scan without an exchange.

A line fails when it is
- navigation: it holds three or more separators (``|``, ``»``, ``›``, ``•``), at least one for every four words,
- bad punctuation: at least three words, of which 30 % or more carry a run of symbols, or it is written in capitals
  throughout and shouts with ``!!``,
- boilerplate: up to 30 words with a phrase of cookie, script, rights or sign-in notices.

A document is rejected when the failing lines hold more than half of its word characters, or when the whole text is
too short or repeats itself (see ``base_failed``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.rows import WORD

#: Phrases of notices that web pages add around their text.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "log in to",
    "privacy policy", "sign in to", "sign up for", "skip to content", "subscribe to our", "terms of service",
    "terms of use",
)
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST = 0.5
REPEAT_WINDOW = 5


def fails(line: Column) -> Column:
    """Whether a line breaks one of the rules above."""
    words = F.regexp_count(line, F.lit(WORD))
    separators = F.regexp_count(line, F.lit("[|»›•]"))
    symbols = F.regexp_count(line, F.lit(r"[#*$%&<>=~^]{2,}"))
    shouts = line.contains("!!") & (F.upper(line) == line)
    navigation = (separators >= 3) & (separators * 4 >= words)
    punctuation = (words >= 3) & ((symbols * 10 >= words * 3) | shouts)
    boilerplate = F.lower(line).rlike("|".join(BOILERPLATE)) & (words <= 30)
    return navigation | punctuation | boilerplate


#: Words are numbered from 1.  A window becomes one number: its hash with the position in the low bits.  After sorting,
#: equal windows are neighbours, and their words are compared before they count.
PACKED_WINDOWS = """
    if(size(words) < 5, array(), sort_array(transform(sequence(1, size(words) - 4), i ->
        shiftleft(xxhash64(words[i - 1], words[i], words[i + 1], words[i + 2], words[i + 3]), bits) | i)))
"""
REPEATED_STARTS = """
    array_sort(transform(filter(packed, (p, k) ->
        (shiftright(get(packed, k - 1), bits) <=> shiftright(p, bits)
            and slice(words, cast(get(packed, k - 1) & low as int), 5) = slice(words, cast(p & low as int), 5))
        or (shiftright(get(packed, k + 1), bits) <=> shiftright(p, bits)
            and slice(words, cast(get(packed, k + 1) & low as int), 5) = slice(words, cast(p & low as int), 5))),
        p -> cast(p & low as int)))
"""
COVERED_WORDS = """
    aggregate(transform(repeated, (s, k) -> least(5, coalesce(get(repeated, k + 1) - s, 5))), 0L, (n, x) -> n + x)
"""


def clean_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts, the verdict and the cleaned text to every row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``lost`` (share of word characters in failing lines), ``kept`` and ``clean_text``; columns of those names are
    replaced.  A NULL or empty text has no words, so it fails, and its cleaned text is empty.  Repeated rows each get
    their own equal result.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost", "kept",
            "clean_text")
    has_word = lambda line: line.rlike(WORD)
    chars = lambda part: F.length(F.regexp_replace(part, r"[\x20\x09-\x0D]+", ""))
    body = F.coalesce(F.col(text), F.lit(""))
    rest = [F.col(f"`{c}`") for c in df.columns if c not in made]
    counted = (
        df.select(F.struct(*rest).alias("row"), body.alias("body"), F.regexp_extract_all(body, F.lit(WORD), 0).alias("words"),
                  F.filter(F.split(body, "\n", -1), has_word).alias("lines"))
        .withColumn("bits", F.expr("cast(ceil(log2(size(words) + 2)) as int)"))
        .withColumn("low", F.expr("shiftleft(1L, bits) - 1"))
        .withColumn("packed", F.expr(PACKED_WINDOWS))
        .withColumn("repeated", F.expr(REPEATED_STARTS))
        .withColumn("good", F.filter("lines", lambda line: ~fails(line)))
        .select("row", "body", "good",
                F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.expr(COVERED_WORDS).alias("n_repeat_words"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        counted.withColumn("clean_text", F.array_join("good", "\n"))
        .withColumn("base_failed", base_failed)
        .withColumn("lost", F.when(F.col("word_chars") > 0, 1 - chars(F.col("clean_text")) / F.col("word_chars"))
                    .otherwise(F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MAX_LOST))
        .select("row.*", *made)
    )

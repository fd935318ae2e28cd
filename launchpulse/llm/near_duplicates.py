"""Groups of near-duplicate documents by SuperMinHash, banding, exact confirmation and connected components.

A document is the set of its shingles, runs of a given number of words (two unless told otherwise), lower-cased.  SuperMinHash gives every shingle a random rank at each of
the signature's places, one permutation step at a time, and stops as soon as no later step can lower a place; long
documents need one or two steps.  Documents that agree on all places of a band are candidates, and their full sets
decide.  Equal sets are one document from the start.

Inside a bucket of candidates, all are first compared with one centre only, the member with the most candidates overall,
which in a group of edited copies is the text they come from.  Members that this leaves outside the centre's group are
then compared with all members of other groups, so no link that could join two groups is lost, and those that are
connected already never meet in pairs.  Nor do those whose parity sketches differ in more places than linked sets can:
a sketch has one bit for each of ``SKETCH_BITS`` classes of shingles, set when the document holds an odd number of them, so
each shingle that only one of two documents has changes at most one bit.

Banding is a matter of chance: two documents of exactly 80 % similarity share no band, and so are missed, about once in
70,000 cases, and more similar ones far less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.components import components
from launchpulse.llm.rows import LAST
from launchpulse.llm.text_arrays import LOWER, U64, WORDS, Chunk, mix, text_chunks, word_hashes, word_spans
from launchpulse.session import checkpoint_root

SHINGLE_WORDS = 2
BANDS, BAND_PLACES = 28, 5
PERCENT = 80
SKETCH_BITS = 1024
STEPS = mix(np.arange(1, BANDS * BAND_PLACES + 1, dtype=U64))


def shingle_sets(chunk: Chunk, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document; a shorter text is one shingle, one without words none."""
    data = LOWER[chunk.data]
    starts, ends, first = word_spans(data, chunk.offsets)
    sums = WORDS.sums(word_hashes(data, starts, ends))
    windows = WORDS.windows(sums, words)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(windows[a : b - words + 1]))
        else:
            sets.append(WORDS.spans(sums, np.array([a]), np.array([b])) if b > a else windows[:0])
    return sets


def super_minhash(shingles: np.ndarray, places: int = len(STEPS)) -> np.ndarray:
    """Signature of a set: at each place the smallest of step + random fraction over all shingles sent there."""
    lowest = np.full(places, np.inf)
    rows, order = np.arange(len(shingles)), None
    for step in range(places if len(shingles) else 0):
        x = mix(shingles + STEPS[step])
        pick = step + (mix(x ^ STEPS[0]) % U64(places - step)).astype(np.int64)
        if step == 0:
            at = first = pick
        else:
            if order is None:
                order = np.tile(np.arange(places, dtype=np.uint8), (len(shingles), 1))
                order[rows, first] = 0
            at = order[rows, pick]
            order[rows, pick] = order[rows, step]
        np.minimum.at(lowest, at, step + (x >> U64(11)) * 2.0**-53)
        if lowest.max() < step + 1:
            break
    return lowest


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = signatures.view(U64).reshape(len(signatures), BANDS, BAND_PLACES)
    keys = np.tile(STEPS[:BANDS], (len(signatures), 1))
    for k in range(BAND_PLACES):
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each class of shingles one bit, whether the set holds an odd number of them."""
    counts = np.bincount((mix(shingles) % U64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(U64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, U64)
    return pa.ListArray.from_arrays(ends, pa.array(flat.view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch, "text"):
            sets = shingle_sets(chunk, words)
            keys = band_keys(np.stack([super_minhash(s) for s in sets]))
            yield pa.record_batch({
                "doc": batch.column("doc")[chunk.first : chunk.last],
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                "set_a": np.array([mix(s).sum(dtype=U64) for s in sets], U64).view(np.int64),
                "set_b": np.array([mix(s ^ STEPS[1]).sum(dtype=U64) for s in sets], U64).view(np.int64),
                "bands": _lists(list(keys)),
            })


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch, "text"):
            sets = shingle_sets(chunk, words)
            yield pa.record_batch({
                "doc": batch.column("doc")[chunk.first : chunk.last],
                "shingles": _lists(sets),
                "sketch": _lists([parity_sketch(s) for s in sets]),
            })


def _may_link(sketch: str, n: str, other_sketch: str, other_n: str) -> Column:
    """False only for two sets that differ in too many shingles to be linked."""
    apart = sum(F.bit_count(F.col(sketch)[i].bitwiseXOR(F.col(other_sketch)[i])) for i in range(SKETCH_BITS // 64))
    return (100 + PERCENT) * apart <= (100 - PERCENT) * (F.col(n) + F.col(other_n))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(100 * both >= PERCENT * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")
    )


#: Rows without an id get numbers above this one, by text, so that they rank last and stay apart.
UNNAMED = LAST - (1 << 40)


def _number() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST) - F.pmod(F.xxhash64("text"), F.lit(1 << 40)))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the group) and ``kept`` (whether it is that one).

    Needs ``doc_id`` and ``text``; other columns are ignored.  Two documents are linked when their sets of shingles of
    ``words`` words share 80 % of their union; a group is all that links reach.  NULL and empty texts, and those without words, have an empty set
    and stand alone.  Rows that share an id are one document, and each gets a result.  Rows without an id come after all
    others; a group of such rows only has no ``component_id``.  An empty table gives an empty result.
    """
    named = lambda column: F.when(F.col(column) <= UNNAMED, F.col(column))
    return _grouped(docs, words).select(
        named("doc").alias("doc_id"), "n_shingles", named("group").alias("component_id"),
        (F.col("doc") == F.col("group")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with one of each group of near-duplicates, the one with the smallest id; columns stay as they are.

    Repeated rows are near-duplicates too, so one of them stays.
    """
    kept = _grouped(docs, words).where(F.col("doc") == F.col("group")).select(F.col("doc").alias("_doc")).distinct()
    return docs.withColumn("_doc", _number()).join(kept, "_doc", "left_semi").dropDuplicates(["_doc", "text"]).drop("_doc")


def _grouped(docs: DataFrame, words: int) -> DataFrame:
    """Number of each row's document, size of its set, and the smallest number in its group."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(_number().alias("doc"), "text")
    signed = texts.mapInArrow(
        partial(_signatures, words=words), "doc long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc").alias("head"), F.first("bands").alias("bands"))
    members = classes.select("head", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    met = members.join(shared, ["band", "key"]).checkpoint()
    weights = met.groupBy("head").agg(F.sum("size").alias("weight"))
    centres = met.join(weights, "head").groupBy("band", "key").agg(
        F.max_by("head", F.struct("weight", -F.col("head"))).alias("centre"))
    buckets = met.drop("size").join(centres, ["band", "key"]).checkpoint()
    heads = buckets.select(F.col("head").alias("doc")).distinct()
    sets = texts.join(heads, "doc").mapInArrow(
        partial(_sets, words=words), "doc long, shingles array<long>, sketch array<long>").dropDuplicates(["doc"]).checkpoint()
    links = _confirmed(
        buckets.where("head != centre").select(F.least("centre", "head").alias("a"), F.greatest("centre", "head").alias("b"))
        .distinct(), sets).checkpoint()
    groups = components(links)
    place = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    placed = (
        buckets.join(place("head"), "head", "left").join(place("centre"), "centre", "left")
        .select("band", "key", "head", "n_shingles", F.coalesce("head_group", "head").alias("group"),
                F.coalesce("centre_group", "centre").alias("main")).checkpoint()
    )
    split = placed.where("group != main").select("band", "key").distinct()
    sketched = placed.join(split, ["band", "key"], "left_semi").join(
        sets.select(F.col("doc").alias("head"), "sketch"), "head").checkpoint()
    outside = sketched.where("group != main").select(
        "band", "key", F.col("head").alias("other"), F.col("group").alias("other_group"), F.col("n_shingles").alias("n_other"),
        F.col("sketch").alias("other_sketch"))
    rest = outside.join(sketched, ["band", "key"]).where(
        (F.col("group") != F.col("other_group"))
        & (100 * F.least("n_shingles", "n_other") >= PERCENT * F.greatest("n_shingles", "n_other"))
        & _may_link("sketch", "n_shingles", "other_sketch", "n_other")
    ).select(F.least("head", "other").alias("a"), F.greatest("head", "other").alias("b")).distinct()
    more = _confirmed(rest, sets).checkpoint()
    if not more.isEmpty():
        groups = components(links.union(more))
    return (
        signed.drop("bands").join(classes.drop("bands"), same, "left")
        .join(groups.withColumnRenamed("node", "head"), "head", "left")
        .select("doc", "n_shingles", F.coalesce("component", "head", "doc").alias("group"))
    )

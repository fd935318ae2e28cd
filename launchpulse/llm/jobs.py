"""Corpus jobs over a folder of landed tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function takes the session and the folder, works on its whole table and returns one row for each document, page or
match, with the figures and digests by which results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.llm import (
    centroid_clusters, curriculum_mix, exact_search, line_first_cleaning, near_duplicates, page_text, personal_data, piece_lattice,
    repeated_lines, repeated_passages, shared_substrings, toxicity, whitening,
)
from launchpulse.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", *more)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Toxicity model from the ``labels`` that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is: ``score`` from 0 to 1 and ``predicted``."""
    docs = _texts(spark, tables_dir)
    scored = toxicity.score_toxicity(docs, fit_toxicity(spark, docs, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of 20 words from an earlier place."""
    cut = repeated_passages.remove_repeated_passages(_texts(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_texts(spark, tables_dir))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def shared_substring_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that repeat 50 bytes of an earlier document."""
    cut = shared_substrings.remove_shared_substrings(_texts(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the three-line passages of earlier places."""
    return repeated_lines.remove_repeated_lines(_texts(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")


def curriculum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix takes from each document, and when it is due."""
    mixed = curriculum_mix.curriculum_mix(_texts(spark, tables_dir, "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "uses")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return exact_search.top_k(read_table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0, k=20, scale=64)


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first quality figures of each document, and whether it is kept."""
    judged = line_first_cleaning.clean_lines(_texts(spark, tables_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")


def piece_segmentation(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The three best segmentations of each document, and whether the best one decodes to the same text.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    words = piece_lattice.load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    done = piece_lattice.decode(piece_lattice.encode(_texts(spark, tables_dir), words, n=3), words)
    return done.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "score", "others",
                       (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's coordinates along the 16 strongest directions of the table, scaled to variance 1; one row for each."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=16, scale=64)
    # A squared distance beyond the range of a long is NULL.
    return white.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error",
                        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"),
        "identity_error")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with the number of addresses, card and phone numbers."""
    base = ("email", "ip", "card", "phone")
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    found = personal_data.find_personal_data(_texts(spark, tables_dir))
    return found.select(
        "doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kinds(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each vector among 16, after three rounds of moving the centroids."""
    done = centroid_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3, scale=64)
    return done.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                       F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))

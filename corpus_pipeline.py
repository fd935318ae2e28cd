"""Prepare a text corpus for training, stage by stage.

Toxic documents go, passages of three lines stay at their first place only, one document of each group of near-duplicates
stays, the sources are mixed to target weights in training order, and the texts are cut into vocabulary pieces.  Each
stage is written before the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.llm import curriculum_mix, jobs, near_duplicates, piece_lattice, repeated_lines, toxicity
from launchpulse.session import work_dir
from launchpulse.sources.tables import read_table

#: Near-duplicates share runs of five words; shorter runs would also link documents that only use the same phrases.
SHINGLE_WORDS = 5


#: Columns that the stages work on.
USED = ("doc_id", "text", "source")


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage while other columns have names that its working columns can't take; drops what it adds."""
    names = {c: c if c in USED else f"column {k}" for k, c in enumerate(docs.columns)}
    done = stage(docs.withColumnsRenamed(names))
    return done.select(*(F.col(f"`{name}`").alias(c) for c, name in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.fit_toxicity(spark, docs.select("doc_id", "text"), sf_dir)
    return _apart(docs, lambda d: toxicity.score_toxicity(d, model).where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of three lines that an earlier place holds; ``n_chars`` follows the text."""
    cut = _apart(docs, repeated_lines.remove_repeated_lines)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _apart(docs, lambda d: near_duplicates.drop_near_duplicates(d, SHINGLE_WORDS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each use of a document in training, in order; documents stay whole."""
    return curriculum_mix.training_order(docs, whole=True)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ids of their vocabulary pieces: ``pieces``, ``score`` and ``others``.

    Where the documents have a column of such a name, theirs stays and the new one's name begins with ``piece_``.
    """
    words = piece_lattice.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    made = ("pieces", "score", "others")
    names = {c: f"column {k}" for k, c in enumerate(docs.columns) if c in made}
    done = piece_lattice.encode(docs.withColumnsRenamed(names), words)
    done = done.withColumnsRenamed({c: f"piece_{c}" for c in names})
    return done.withColumnsRenamed({name: c for c, name in names.items()})


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each one returns is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Score documents for toxicity, with disguised words restored first.

Each document's words and their beginnings are the evidence.  For a piece of evidence found in ``n`` labelled documents,
``t`` of them toxic, the chance that a document holding it is toxic is (t + s * base) / (n + s), with the labels' base
rate; a document's score comes from its strongest evidence.  The strength ``s`` and the final scale are fitted on the
labelled documents with each one's own label left out, so that chance finds in small samples don't count for much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.letter_model import LetterModel, gram_counts, restored_texts
from launchpulse.llm.text_arrays import BYTE_CODES, BYTES, LOWER, U64, text_chunks, word_spans

SLOTS = 1 << 20
#: Evidence of a word: itself, and its first bytes.
PREFIXES = (4, 5, 6)
STRENGTHS = (1.0, 2.0, 5.0, 10.0, 20.0, 50.0)
SAMPLE_ROWS = 20_000

IN_WORD = np.zeros(256, bool)
IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True


def evidence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all evidence, and the document number of each."""
    starts, ends, _ = word_spans(data, offsets, IN_WORD)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    sums = BYTES.sums(BYTE_CODES[LOWER[data]])
    slots, docs = [BYTES.spans(sums, starts, ends) % U64(SLOTS)], [doc]
    for size in PREFIXES:
        long = ends - starts > size
        slots.append((BYTES.spans(sums, starts[long], starts[long] + size) + U64(size)) % U64(SLOTS))
        docs.append(doc[long])
    return np.concatenate(slots).astype(np.int64), np.concatenate(docs)


def all_evidence(data: np.ndarray, offsets: np.ndarray, model: LetterModel) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of the texts as written and as restored."""
    parts = [evidence(data, offsets), evidence(*restored_texts(data, offsets, model))]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def strongest(values: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Largest value of each of ``n`` documents, 0 without any."""
    out = np.zeros(n, values.dtype)
    np.maximum.at(out, doc, values)
    return out


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit_scale(p: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float, float]:
    """Slope, shift and loss of the logistic curve that turns a document's strongest evidence into its score."""
    x = np.stack([_logit(p), np.ones(len(p))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(rounds):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (q - toxic) + 1e-2 * (w - [1, 0])
        w = w - np.linalg.solve((x.T * (q * (1 - q))) @ x + 1e-2 * np.eye(2), slope)
        w = np.clip(w, [0.05, -20], [20, 20])
    q = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return float(w[0]), float(w[1]), float(-np.mean(toxic * np.log(q) + (1 - toxic) * np.log(1 - q)))


class ToxicityModel:
    """A letter model for disguised words, the weight of each slot of evidence, and the final scale."""

    def __init__(self, letters: LetterModel, weights: np.ndarray, slope: float, shift: float):
        self.letters, self.weights, self.slope, self.shift = letters, weights, slope, shift

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        slots, doc = all_evidence(data, offsets, self.letters)
        top = strongest(self.weights[slots], doc, len(offsets) - 1).astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(self.slope * _logit(np.maximum(top, self.weights.min())) + self.shift, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of documents.

    The letter model counts all of ``docs``.  Labels are sampled by a hash of the id down to about ``sample_rows``; rows
    with a NULL in either column are ignored.  Without usable labels of both kinds every score is the base rate.
    """
    letters = LetterModel(gram_counts(docs))
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    n, toxic = usable.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = (toxic + 0.5) / (n + 1)
    share = min(1.0, sample_rows / max(n, 1))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")  # at most the sample

    def per_doc(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            label = batch.column("toxic").to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch, "text"):
                slots, doc = all_evidence(chunk.data, chunk.offsets, letters)
                once = np.unique(doc * SLOTS + slots)
                yield once // SLOTS, once % SLOTS, label[chunk.first : chunk.last]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, bad = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        for doc, slots, label in per_doc(batches):
            found += np.bincount(slots, minlength=SLOTS)
            bad += np.bincount(slots[label[doc] == 1], minlength=SLOTS)
        slot = np.flatnonzero(found)
        yield pa.record_batch({"slot": slot, "n": found[slot], "t": bad[slot]})

    counted = (
        rows.mapInArrow(count, "slot long, n long, t long").groupBy("slot").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
        .where("t >= 2").toPandas()
    )
    n_all, t_all = np.zeros(SLOTS), np.zeros(SLOTS)
    n_all[counted.slot.to_numpy(np.int64)], t_all[counted.slot.to_numpy(np.int64)] = counted.n, counted.t

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, slots, label in per_doc(batches):
            own, known = label[doc], n_all[slots] > 0
            top = [
                strongest(np.where(known, (t_all[slots] - own + s * base) / np.maximum(n_all[slots] - 1 + s, s), 0), doc, len(label))
                for s in STRENGTHS
            ]
            yield pa.record_batch({"toxic": label.astype(np.int32)} | {f"s{k}": x for k, x in enumerate(top)})

    columns = ", ".join(f"s{k} double" for k in range(len(STRENGTHS)))
    tops = rows.mapInArrow(left_out, f"toxic int, {columns}").toPandas()
    if not 0 < tops.toxic.sum() < len(tops):
        return ToxicityModel(letters, np.full(SLOTS, base, np.float32), 1.0, 0.0)
    floor = base / 10
    fits = [(*fit_scale(np.maximum(tops[f"s{k}"], floor).to_numpy(), tops.toxic.to_numpy()), s) for k, s in enumerate(STRENGTHS)]
    slope, shift, _, s = min(fits, key=lambda f: f[2])
    weights = np.where(n_all > 0, (t_all + s * base) / (n_all + s), 0)
    return ToxicityModel(letters, np.maximum(weights, floor).astype(np.float32), slope, shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on) to every row.

    Only ``text`` is read, whole.  A NULL or empty text scores like one without evidence.  Other columns stay; existing
    ones named ``score`` or ``predicted`` are replaced.  Repeated rows score alike.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("score", "predicted")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "score double", "predicted int"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [held.value.scores(c.data, c.offsets) for c in text_chunks(batch, "text")]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"])

    return rest.mapInArrow(score, schema)

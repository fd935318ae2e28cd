"""Cut every 50-byte string that a document with a smaller id holds too, found by sorting suffixes.

Sorting all suffixes of a corpus in one place is out of reach, so texts are first cut into pieces that meet their equals:

1. Each 50-byte window chooses one of its 24-byte grams, the one with the smallest hash.  Equal windows choose equal grams.
   Grams that stand in one document only are done with.
2. For every other gram, the piece of text that its windows cover goes to the gram's bucket, once for each distinct piece
   of a shard.  All copies of a window now are in one bucket.
3. A bucket sorts the suffixes of its distinct pieces by induction (see ``induced_sort``).  Neighbours that share 50 bytes
   are the same string, and the smallest document id among them decides which places are repeats.
4. Answers return as one bit for each window, and every shard cuts its own documents.

Buckets and shards have a fixed size, so their number grows with the corpus, and text that stands in every document costs one piece
for each shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.induced_sort import sorted_suffixes
from launchpulse.llm.packed import bucket_of, lengths, pack, unpack
from launchpulse.llm.rows import doc_order, shard_count
from launchpulse.llm.text_arrays import BYTE_CODES, BYTES, U64, covered_runs, spread, text_chunks, window_minima

WINDOW = 50
GRAM = 24
CHOICES = WINDOW - GRAM + 1
SHARD_BYTES = 2 << 20
#: Working memory is a multiple of these: bytes hashed at once, and bytes of pieces whose suffixes are sorted at once.
CHUNK_BYTES, SORTED_BYTES = 1 << 18, 1 << 19
BITS = (1 << np.arange(CHOICES)).astype(np.uint32)


class Pieces:
    """The documents of a shard by id, and their pieces: each gram's windows, first to last, with the text they cover."""

    def __init__(self, docs: pa.Table):
        order = np.argsort(docs["_doc"].to_numpy(), kind="stable")
        self.docs = docs.take(order).combine_chunks()
        ids = self.docs["_doc"].to_numpy()
        self.data, parts, base, row = [], [], 0, 0
        bounds = [np.zeros(1, np.int64)]
        for batch in self.docs.to_batches():
            for chunk in text_chunks(batch, "text", CHUNK_BYTES):
                key, piece, start, count, at, doc = self._cut(chunk.data, chunk.offsets)
                parts.append((key, piece, start + base, count, at, ids[doc + row]))
                self.data.append(chunk.data)
                bounds.append(chunk.offsets[1:] + base)
                base += len(chunk.data)
                row += chunk.last - chunk.first
        self.data = np.concatenate(self.data) if self.data else np.zeros(0, np.uint8)
        self.bounds = np.concatenate(bounds)
        self.key, self.piece, self.start, self.count, self.at, self.doc = map(np.concatenate, zip(*parts))

    @staticmethod
    def _cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        sums = BYTES.sums(BYTE_CODES[data])
        grams = BYTES.windows(sums, GRAM)
        room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        starts = np.flatnonzero(room >= WINDOW)
        if not len(starts):
            none = np.zeros(0, np.int64)
            return none.astype(U64), none.astype(U64), none, none, none, none
        least = window_minima(grams, CHOICES)[starts]
        wanted = np.zeros(len(grams) + CHOICES - 1, U64)
        wanted[starts + CHOICES - 1] = least
        grams_chosen = np.flatnonzero(~window_minima(~wanted, CHOICES)[: len(grams)] == grams)
        pick = np.searchsorted(grams_chosen, starts)
        missed = np.arange(len(starts))
        while len(missed := missed[grams[grams_chosen[pick[missed]]] != least[missed]]):
            pick[missed] += 1
        first = np.flatnonzero(np.append(True, (np.diff(pick) != 0) | (np.diff(starts) != 1)))
        count = np.diff(np.append(first, len(starts)))
        start, gram = starts[first], grams_chosen[pick[first]]
        return (grams[gram], BYTES.spans(sums, start, start + count + WINDOW - 1), start, count, gram - start,
                np.searchsorted(offsets, start, side="right") - 1)

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct grams in ascending order, whether each stands in several documents, and each piece's gram among them."""
        keys, which = np.unique(self.key, return_inverse=True)
        low, high = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(low, which, self.doc)
        np.maximum.at(high, which, self.doc)
        return keys, low < high, which

    def distinct(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order of the pieces whose gram is ``shared``; in it, where each distinct piece begins, and each one's number."""
        order = np.flatnonzero(shared)
        order = order[np.lexsort((self.doc[order], self.piece[order], self.key[order]))]
        new = np.append(True, (np.diff(self.piece[order]) != 0) | (np.diff(self.key[order]) != 0))[: len(order)]
        return order, np.flatnonzero(new), np.cumsum(new) - 1

    def without(self, first: np.ndarray, last: np.ndarray) -> pa.Table:
        """The documents after removal of the given runs of bytes; runs that meet at the end of a text are two."""
        removed = np.zeros(len(self.data) + 1, np.int8)
        removed[first] += 1
        removed[last] -= 1
        removed = np.cumsum(removed[:-1], dtype=np.int8) > 0
        begins = removed & ~np.append(False, removed[:-1])[: len(removed)]
        inner = self.bounds[self.bounds < len(removed)]
        begins[inner] = removed[inner]
        gone, runs = (np.diff(np.append(0, np.cumsum(x))[self.bounds]) for x in (removed, begins))
        size = np.diff(self.bounds)
        cuts = np.append(0, np.cumsum(size - gone)).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(cuts), pa.py_buffer(self.data[~removed])])
        out = self.docs.drop_columns(["_doc", "_shard", "text"])
        for name, values in (("kept", kept), ("n_bytes", size), ("n_removed", gone), ("n_spans", runs)):
            out = out.append_column(name, values if isinstance(values, pa.Array) else pa.array(values.astype(np.int64)))
        return out


def _slices(size: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Runs of items, first to last, with about ``most`` bytes each and one item at least."""
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // most, prepend=-1)) if len(size) else np.zeros(0, np.int64)
    return list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(size)]))


def repeated_windows(text: np.ndarray, count: np.ndarray, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each piece one bit per window: whether a document with a smaller id has it too."""
    size = count + WINDOW - 1
    start = np.cumsum(size) - size
    key, piece = np.zeros(len(doc), U64), np.zeros(len(doc), U64)
    for a, b in _slices(size, CHUNK_BYTES):
        sums = BYTES.sums(BYTE_CODES[text[start[a] : start[b - 1] + size[b - 1]]])
        own = start[a:b] - start[a]
        key[a:b] = BYTES.spans(sums, own + at[a:b], own + at[a:b] + GRAM)
        piece[a:b] = BYTES.spans(sums, own, own + size[a:b])
    order = np.lexsort((doc, piece, key))
    new_key = np.append(True, np.diff(key[order]) != 0)[: len(order)]
    new = new_key | np.append(True, np.diff(piece[order]) != 0)[: len(order)]
    kind, heads = np.cumsum(new) - 1, order[new]
    kinds_of_key = np.bincount(np.cumsum(new_key)[new] - 1) if len(order) else order
    least = np.repeat(doc[heads][:, None], CHOICES, axis=1)
    # a key with one distinct piece needs no search; keys don't share windows, so some are sorted at a time
    bytes_of_key = np.add.reduceat(size[heads], np.cumsum(kinds_of_key) - kinds_of_key) if len(order) else order
    unclear = np.flatnonzero(kinds_of_key > 1)
    first = (np.cumsum(kinds_of_key) - kinds_of_key)[unclear]
    for a, b in _slices(bytes_of_key[unclear], SORTED_BYTES):
        kinds = np.repeat(first[a:b], kinds_of_key[unclear[a:b]]) + spread(kinds_of_key[unclear[a:b]])
        _search(text, start, count, doc, heads[kinds], kinds, least)
    bits = np.zeros(len(doc), np.uint32)
    bits[order] = (least[kind] < doc[order][:, None]) @ BITS
    return bits


def _search(text, start, count, doc, own: np.ndarray, kinds: np.ndarray, least: np.ndarray) -> None:
    """Write to ``least`` the smallest document id that holds each window of the pieces ``own``."""
    size = count[own] + WINDOW - 1
    inside = spread(size + 1)
    part = np.repeat(np.arange(len(own)), size + 1)
    source = np.minimum(start[own][part] + inside, len(text) - 1)
    values = np.where(inside < size[part], text[source].astype(np.int64) + 1, 0)
    suffix, same = sorted_suffixes(values, WINDOW)
    whole = inside[suffix] < count[own][part[suffix]]
    group, suffix = np.cumsum(~same)[whole], suffix[whole]
    first = np.flatnonzero(np.append(True, np.diff(group) != 0))
    lowest = np.minimum.reduceat(doc[own][part[suffix]], first)
    least[kinds[part[suffix]], inside[suffix]] = np.repeat(lowest, np.diff(np.append(first, len(suffix))))


def _answers(rows: pa.Table, values: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """Values that belong to the entries of ``rows``, sent back row by row."""
    cuts = (np.append(0, np.cumsum(sizes)) * values.itemsize).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(values))])
    return pa.table({"shard": rows["shard"].combine_chunks(), "target": rows["target"].combine_chunks(), "answer": data})


def _in_order(answers: pa.Table, kind: str, dtype) -> np.ndarray:
    """The answers of one kind, by bucket, as the entries were sent."""
    own = answers.filter(pc.equal(answers["kind"], kind)).sort_by("target")
    return unpack(own, "answer", dtype)


def remove_shared_substrings(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Replace ``text`` by ``kept``, the UTF-8 bytes that no 50-byte string of an earlier document covers.

    Earlier means a smaller ``doc_id``.  Strings are judged on the texts as given and never reach over the end of a text.
    Adds ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes); other columns stay, existing ones of these
    names are replaced.  ``kept`` is binary, as a cut may fall inside a character.  NULL and empty texts have no bytes.
    Repeats inside one document, and so between rows that share an id or have none, are no copies.  Rows without an id
    rank last.  An empty table gives an empty result.
    """
    shards = shard_count(docs, "text", shard_bytes)
    rest = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    sharded = rest.withColumn("_doc", doc_order(F.col("doc_id"))).withColumn("_shard", F.pmod(F.xxhash64("_doc"), F.lit(shards)))

    def sent(rows: pa.Table, batch: pa.RecordBatch) -> pa.Table:
        shard = rows["_shard"][0].as_py() if rows.num_rows else 0
        return pa.table({"shard": np.full(batch.num_rows, shard)} | {n: batch[n] for n in batch.schema.names})

    def ask_grams(rows: pa.Table) -> pa.Table:
        keys, several, _ = Pieces(rows).grams()
        return sent(rows, pack(bucket_of(keys, shards), keys=keys, several=several))

    def tell_grams(rows: pa.Table) -> pa.Table:
        keys, several = unpack(rows, "keys", U64), unpack(rows, "several", bool)
        _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
        shared = (n + np.bincount(which, several, len(n)))[which] > 1
        return _answers(rows, shared, lengths(rows, "keys", 8))

    def ask_pieces(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = Pieces(rows)
        order, first, _ = own.distinct(_in_order(answers, "grams", bool)[own.grams()[2]])
        pick = order[first]
        bucket, size = bucket_of(own.key[pick], shards), own.count[pick] + WINDOW - 1
        text = own.data[np.repeat(own.start[pick], size) + spread(size)]
        numbers = pack(bucket, counts=own.count[pick].astype(np.uint8), ats=own.at[pick].astype(np.uint8), docs=own.doc[pick])
        texts = pack(np.repeat(bucket, size), texts=text)
        return sent(rows, pa.record_batch({n: numbers[n] for n in numbers.schema.names} | {"texts": texts["texts"]}))

    def tell_pieces(rows: pa.Table) -> pa.Table:
        count, at = (unpack(rows, name, np.uint8).astype(np.int64) for name in ("counts", "ats"))
        bits = repeated_windows(unpack(rows, "texts", np.uint8), count, at, unpack(rows, "docs", np.int64))
        return _answers(rows, bits, lengths(rows, "counts", 1))

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = Pieces(rows)
        order, first, number = own.distinct(_in_order(answers, "grams", bool)[own.grams()[2]])
        bits = _in_order(answers, "pieces", np.uint32)[number]
        bits[own.doc[order] > own.doc[order[first]][number]] = BITS.sum()
        order, bits = order[bits > 0], bits[bits > 0]
        window = spread(own.count[order])
        repeated = np.repeat(bits, own.count[order]) >> window.astype(np.uint32) & 1 > 0
        runs = covered_runs((np.repeat(own.start[order], own.count[order]) + window)[repeated], WINDOW)
        return own.without(*runs)

    told = "shard long, target long, answer binary"
    grams = (
        sharded.groupBy("_shard").applyInArrow(ask_grams, "shard long, target long, keys binary, several binary")
        .groupBy("target").applyInArrow(tell_grams, told).withColumn("kind", F.lit("grams"))
    )
    pieces = (
        sharded.groupBy("_shard").cogroup(grams.groupBy("shard"))
        .applyInArrow(ask_pieces, "shard long, target long, counts binary, ats binary, docs binary, texts binary")
        .groupBy("target").applyInArrow(tell_pieces, told).withColumn("kind", F.lit("pieces"))
    )
    schema = ", ".join([
        *(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.drop("text").schema),
        "kept binary", "n_bytes long", "n_removed long", "n_spans long"])
    return sharded.groupBy("_shard").cogroup(grams.union(pieces).groupBy("shard")).applyInArrow(cut, schema)

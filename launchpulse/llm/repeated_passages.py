"""Cut every passage of twenty or more words that an earlier place already holds, located by phrase automata.

1. Phrases of eight words are sampled by content: from the thirteen in every window of twenty words the one with the
   smallest hash.  Equal windows choose equal phrases, so a window can only recur if its phrase does.
2. Phrases found twice or more are compiled into Aho-Corasick automata over words.  Documents are dealt into shards, and
   each shard has its own automaton with the recurring phrases of its texts, so no automaton outgrows its shard.
3. All documents stream through their automaton.  The windows around each occurrence are compared with those of the
   other shards, and the earliest place of each is left alone.

Between shards only packed 64-bit fingerprints travel, one for each distinct phrase or window of a shard, so a passage
that stands in every document is as cheap as one that stands in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.packed import bucket_of, lengths, pack, unpack
from launchpulse.llm.rows import doc_order, shard_count
from launchpulse.llm.text_arrays import U64, WORDS, covered_runs, text_chunks, window_minima, word_hashes, word_spans

WINDOW_WORDS = 20
PHRASE_WORDS = 8
SHARD_BYTES = 4 << 20
DIGITS = 32


class Shard:
    """The documents of one shard in order of their ids: word hashes, and where each document's words begin."""

    def __init__(self, docs: pa.Table):
        order = np.argsort(docs["_doc"].to_numpy(), kind="stable")
        self.docs = docs.take(order).combine_chunks()
        self.ids = self.docs["_doc"].to_numpy()
        self.chunks, hashes, first = [], [], [np.zeros(1, np.int64)]
        for batch in self.docs.to_batches():
            for chunk in text_chunks(batch, "text"):
                starts, ends, words = word_spans(chunk.data, chunk.offsets)
                self.chunks.append((chunk.data, chunk.offsets, starts, ends, words))
                hashes.append(word_hashes(chunk.data, starts, ends))
                first.append(words[1:] + first[-1][-1])
        self.words = np.concatenate(hashes) if hashes else np.zeros(0, U64)
        self.first = np.concatenate(first)
        self.sums = WORDS.sums(self.words)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of all windows of ``size`` words that stay inside a document."""
        hashes = WORDS.windows(self.sums, size)
        room = np.repeat(self.first[1:], np.diff(self.first))[: len(hashes)] - np.arange(len(hashes))
        starts = np.flatnonzero(room >= size)
        return starts, hashes[starts]

    def place(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document id, and start counted from its first word."""
        doc = np.searchsorted(self.first, starts, side="right") - 1
        return self.ids[doc], starts - self.first[doc]

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the sampled phrases."""
        hashes = WORDS.windows(self.sums, PHRASE_WORDS)
        spare = WINDOW_WORDS - PHRASE_WORDS
        if len(hashes) <= spare:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        least = np.zeros(len(hashes) - spare, U64)
        starts, _ = self.windows(WINDOW_WORDS)
        least[starts] = window_minima(hashes, spare + 1)[starts]
        edge = np.zeros(spare, U64)
        chosen = ~window_minima(~np.concatenate([edge, least, edge]), spare + 1) == hashes
        at = np.flatnonzero(chosen)
        return at, hashes[at]

    def occurrences(self, recurring: np.ndarray) -> np.ndarray:
        """Start of every occurrence of the recurring phrases, found by an automaton over the shard's words."""
        at, hashes = self.phrases()
        at = at[np.isin(hashes, recurring)]
        if not len(at):
            return at
        text, size = self._spelled()
        automaton = ahocorasick.Automaton()
        for start in at.tolist():
            automaton.add_word(text[start * size : (start + PHRASE_WORDS) * size], 0)
        automaton.make_automaton()
        found = []
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist()):
            if b - a >= WINDOW_WORDS:
                # a search copies all of the string it is given, so it gets one document only
                found += [end + a * size for end, _ in automaton.iter(text[a * size : b * size])]
        return np.array(found, np.int64) // size - (PHRASE_WORDS - 1)

    def _spelled(self) -> tuple[str, int]:
        """All words as numbers of equally many digits, and how many.

        A node of the automaton looks through its children one by one, so it must not have one for every word.  First
        digits have signs of their own; a match can only begin with a word.
        """
        _, ids = np.unique(self.words, return_inverse=True)
        size = 1
        while DIGITS**size < len(ids):
            size += 1
        digits = ids[:, None] // DIGITS ** np.arange(size) % DIGITS + 48
        digits[:, 0] += DIGITS
        return digits.astype(np.uint32).tobytes().decode("utf-32-le"), size

    def without(self, removed: np.ndarray) -> list[str]:
        """Each document's words that are not ``removed``, joined by one space."""
        texts, done = [], 0
        for data, offsets, starts, ends, words in self.chunks:
            kept = np.flatnonzero(~removed[done : done + len(starts)])
            done += len(starts)
            doc = np.searchsorted(words, kept, side="right") - 1
            last = np.append(doc[1:] != doc[:-1], True) if len(doc) else np.zeros(0, bool)
            stop = ends[kept] + ~last  # the byte after a word becomes the blank before the next
            data = data.copy()
            data[ends[kept][~last]] = 32
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, starts[kept], 1)
            np.add.at(edge, stop, -1)
            size = np.bincount(doc, stop - starts[kept], minlength=len(offsets) - 1).astype(np.int64)
            raw = data[np.cumsum(edge[:-1]) > 0].tobytes()
            cuts = np.cumsum([0, *size]).tolist()
            texts += [raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]
        return texts


def firsts(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, document and start; in that order, where each entry's key begins, and whether it stands later."""
    order = np.lexsort((starts, docs, keys))
    keys, docs, starts = keys[order], docs[order], starts[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    group = np.repeat(new, np.diff(np.append(new, len(keys))))
    return order, group, (docs != docs[group]) | (starts != starts[group])


def _recurring(group: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Whether an entry's key has several entries, or one that stands for several places."""
    return np.bincount(group, 1 + again, minlength=len(group))[group] > 1


def _shard_of(rows: pa.Table, name: str) -> np.ndarray:
    return np.repeat(rows["shard"].to_numpy(), lengths(rows, name, 8))


def _sent(shard: int, buckets: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    rows = pack(bucket_of(keys, buckets), keys=keys, **columns)
    return pa.table({"shard": np.full(rows.num_rows, shard)} | {n: rows[n] for n in rows.schema.names})


def remove_repeated_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Documents without the words of any 20-word window that also starts earlier; adds ``n_words`` and ``n_removed``.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one.  Windows are judged on the
    texts as given.  ``text`` becomes the words that stay, joined by one space; other columns stay, and existing ones
    named ``n_words`` or ``n_removed`` are replaced.  NULL and empty texts have no words, and texts of fewer than
    twenty words are never cut.  Rows without an id rank last, as one document.  Rows that repeat a document row are
    the same place, so none is a copy of the other.  An empty table gives an empty result.
    """
    shards = shard_count(docs, "text", shard_bytes)
    rest = docs.drop("n_words", "n_removed")
    sharded = rest.withColumn("_doc", doc_order(F.col("doc_id"))).withColumn("_shard", F.pmod(F.xxhash64("_doc"), F.lit(shards)))

    def sample(rows: pa.Table) -> pa.Table:
        keys, n = np.unique(Shard(rows).phrases()[1], return_counts=True)
        return _sent(rows["_shard"][0].as_py(), shards, keys, again=(n > 1).astype(np.uint8))

    def recurring(rows: pa.Table) -> pa.Table:
        keys, again, shard = unpack(rows, "keys", U64), unpack(rows, "again", np.uint8), _shard_of(rows, "keys")
        order = np.argsort(keys)
        new = np.searchsorted(keys[order], keys[order])
        found = order[_recurring(new, again[order])]
        return pa.Table.from_batches([pack(shard[found], keys=keys[found])])

    def locate(rows: pa.Table, phrases: pa.Table) -> pa.Table:
        if not rows.num_rows or not phrases.num_rows:
            none = np.zeros(0, U64)
            return _sent(0, shards, none, docs=none, starts=none, again=none)
        shard = Shard(rows)
        near = np.zeros(len(shard.words) + 1, np.int64)
        at = shard.occurrences(unpack(phrases, "keys", U64))
        np.add.at(near, np.maximum(at - (WINDOW_WORDS - PHRASE_WORDS), 0), 1)
        np.add.at(near, at + 1, -1)
        starts, keys = shard.windows(WINDOW_WORDS)
        inside = np.cumsum(near)[starts] > 0
        keys = keys[inside]
        ids, places = shard.place(starts[inside])
        order, group, later = firsts(keys, ids, places)
        first = order[np.unique(group)]
        again = np.bincount(group, later, minlength=len(group))[np.unique(group)] > 0
        return _sent(rows["_shard"][0].as_py(), shards, keys[first], docs=ids[first], starts=places[first], again=again.astype(np.uint8))

    def compare(rows: pa.Table) -> pa.Table:
        keys, again, shard = unpack(rows, "keys", U64), unpack(rows, "again", np.uint8), _shard_of(rows, "keys")
        order, group, later = firsts(keys, unpack(rows, "docs", np.int64), unpack(rows, "starts", np.int64))
        found = _recurring(group, again[order])
        return pa.Table.from_batches([pack(shard[order][found], keys=keys[order][found], later=later[found].astype(np.uint8))])

    def cut(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        shard = Shard(rows)
        removed = np.zeros(len(shard.words) + 1, np.int64)
        if repeats.num_rows:
            known, elsewhere = unpack(repeats, "keys", U64), unpack(repeats, "later", np.uint8) > 0
            by_key = np.argsort(known)
            starts, keys = shard.windows(WINDOW_WORDS)
            at = np.minimum(np.searchsorted(known[by_key], keys), len(known) - 1)
            hit = known[by_key][at] == keys
            starts, keys, elsewhere = starts[hit], keys[hit], elsewhere[by_key][at][hit]
            order, _, later = firsts(keys, *shard.place(starts))
            first, last = covered_runs(starts[order][later | elsewhere[order]], WINDOW_WORDS)
            removed[first] += 1
            np.add.at(removed, last, -1)
        removed = np.cumsum(removed[:-1]) > 0
        n = np.diff(shard.first)
        gone = np.diff(np.concatenate([[0], np.cumsum(removed)])[shard.first])
        out = shard.docs.drop_columns(["_doc", "_shard"])
        out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(shard.without(removed), pa.string()))
        return out.append_column("n_words", pa.array(n)).append_column("n_removed", pa.array(gone))

    to = "target long, keys binary"
    phrases = (
        sharded.groupBy("_shard").applyInArrow(sample, f"shard long, {to}, again binary")
        .groupBy("target").applyInArrow(recurring, to)
    )
    repeats = (
        sharded.groupBy("_shard").cogroup(phrases.groupBy("target"))
        .applyInArrow(locate, f"shard long, {to}, docs binary, starts binary, again binary")
        .groupBy("target").applyInArrow(compare, f"{to}, later binary")
    )
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "n_words long", "n_removed long"])
    return sharded.groupBy("_shard").cogroup(repeats.groupBy("target")).applyInArrow(cut, schema)

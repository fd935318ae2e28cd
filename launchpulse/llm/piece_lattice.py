"""N-best segmentation of texts into SentencePiece vocabularies, and the way back.

All pieces that match somewhere in a text form a lattice.  Forward Viterbi gives each position the best score of what lies
before it.  A backward A* search uses these scores as its estimate; they are exact, so complete segmentations come out in
order of score and nothing else is expanded.

No piece reaches from a letter over a following blank or over a line break, so lattices are cut there: every distinct
word is searched once and the lists of the words are merged into those of the document.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from launchpulse.llm.text_arrays import U64, Rolling, mix, spread, text_chunks

PARTS = re.compile(r" *[^ \n]+|\n| +")
CROSSES = re.compile(r"[^ ] |\n")
UNKNOWN_STEP = 10.0
DECODED_ROWS = 256
#: Waiting steps of a search after which those that can't be among the best are left out.
MOST_WAITING = 1000
INF = float("inf")
CHARACTERS = Rolling(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Pieces with blanks written as blanks.

    ``texts`` has the bytes behind every id, ``reach`` the length of the longest piece by its first two characters.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    texts: list[bytes]
    longest: int
    reach: dict[str, int]
    unknown: float


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces, byte_ids, texts = {}, [0] * 256, []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            value = int(piece[3:5], 16)
            byte_ids[value] = k
            texts.append(bytes([value]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            texts.append(b"")
        else:
            text = piece.replace("▁", " ")
            pieces[text] = (k, model.get_score(k))
            texts.append(text.encode())
    if any(CROSSES.search(p) for p in pieces):
        raise ValueError("a piece reaches over the end of a word")
    reach: dict[str, int] = {}
    for piece in pieces:
        reach[piece[:2]] = max(len(piece), reach.get(piece[:2], 1))
    return Vocabulary(pieces, byte_ids, texts, max(map(len, pieces)), reach, min(s for _, s in pieces.values()) - UNKNOWN_STEP)


def split(text: str) -> list[str]:
    """The parts of a text, with one blank put before it, that no piece reaches across."""
    return PARTS.findall(" " + text) if text else []


def edges(word: str, end: int, words: Vocabulary) -> Iterator[tuple[int, tuple[int, ...], float]]:
    """Start, ids and score of every piece that ends at ``end``; a character without a piece of its own is its bytes."""
    get = words.pieces.get
    for start in range(max(0, end - words.longest), end):
        found = get(word[start:end])
        if found:
            yield start, found[:1], found[1]
    if not get(word[end - 1]):
        yield end - 1, tuple(words.byte_ids[b] for b in word[end - 1].encode()), words.unknown


def forward(word: str, words: Vocabulary) -> tuple[list[float], list[float], list[int]]:
    """Best and second-best score of any segmentation up to each position, and where the best one's last piece starts."""
    get, reach, size = words.pieces.get, words.reach.get, len(word)
    best, second, back = [0.0] + [-INF] * size, [-INF] * (size + 1), [0] * (size + 1)
    for start in range(size):
        one, two = best[start], second[start]
        for end in range(start + 1, min(size, start + reach(word[start : start + 2], 1)) + 1):
            found = get(word[start:end])
            if found:
                score = found[1]
            elif end == start + 1:
                score = words.unknown
            else:
                continue
            total = one + score
            if total > best[end]:
                second[end], best[end], back[end] = max(best[end], two + score), total, start
            elif total > second[end]:
                second[end] = total
    return best, second, back


def n_best(word: str, n: int, words: Vocabulary) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best segmentations of one word, as (score, ids), by A* from its end.

    Forward scores are exact, so each waiting step stands for a whole segmentation of known score that no other step
    shares.  Therefore only the best ``n`` need to wait: from time to time the others are left out, and memory stays small.
    """
    before = forward(word, words)[0]
    waiting, found, turn = [(-before[-1], 0, len(word), 0.0, None)], [], 1
    while waiting and len(found) < n:
        _, _, end, behind, path = heapq.heappop(waiting)
        if end == 0:
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            found.append((behind, tuple(ids)))
            continue
        for start, own, score in edges(word, end, words):
            heapq.heappush(waiting, (-(before[start] + score + behind), turn, start, score + behind, (own, path)))
            turn += 1
        if len(waiting) > MOST_WAITING:
            waiting = heapq.nsmallest(n - len(found), waiting)
    return found


class PieceTable:
    """Hashes of all pieces, to match the parts of many words at once."""

    SLOTS = 1 << 20

    def __init__(self, words: Vocabulary):
        texts = list(words.pieces)
        codes, first = _codes(texts)
        hashes = CHARACTERS.spans(CHARACTERS.sums(codes), first[:-1], first[1:])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([words.pieces[t][0] for t in texts], np.int32)[order]
        self.scores = np.array([words.pieces[t][1] for t in texts])[order]
        self.maybe = np.zeros(self.SLOTS, bool)
        self.maybe[hashes % U64(self.SLOTS)] = True

    def match(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and score of the piece behind each hash; -1 and minus infinity where there is none."""
        ids, scores = np.full(len(hashes), -1, np.int32), np.full(len(hashes), -INF)
        asked = np.flatnonzero(self.maybe[hashes & U64(self.SLOTS - 1)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[asked]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[asked]
        ids[asked[hit]], scores[asked[hit]] = self.ids[at[hit]], self.scores[at[hit]]
        return ids, scores


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts as numbers, and where each text begins."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return mix(codes.astype(U64) + U64(1)), np.cumsum([0, *map(len, texts)])


class Segmenter(dict):
    """Best ids (as bytes), best score and distance to the second best of each word, kept for the last words seen."""

    KEPT_WORDS = 300_000
    BATCH_WORDS, BATCH_LENGTH = 8192, 48

    def __init__(self, words: Vocabulary):
        super().__init__()
        self.words, self.table = words, PieceTable(words)
        self.readings: dict[str, list[tuple[float, tuple[int, ...]]]] = {}

    def learn(self, found: set[str]) -> None:
        """Search many new words at once; long ones and those with unknown characters wait until they are asked for."""
        new = sorted((w for w in found if len(w) <= self.BATCH_LENGTH and w not in self), key=len, reverse=True)
        if len(self) + len(new) > self.KEPT_WORDS:
            self.clear()
            new = sorted((w for w in found if len(w) <= self.BATCH_LENGTH), key=len, reverse=True)
        for k in range(0, len(new), self.BATCH_WORDS):
            self._forward(new[k : k + self.BATCH_WORDS])

    def _forward(self, texts: list[str]) -> None:
        """``forward`` for words in order of falling length: one step handles one position of all words."""
        codes, first = _codes(texts)
        size, n, start = np.diff(first), len(texts), first[:-1]
        sums = CHARACTERS.sums(codes)
        room = np.repeat(first[1:], size) - np.arange(len(codes))
        ids, scores = [], []
        for length in range(1, min(self.words.longest, int(size[0])) + 1):
            fits = np.flatnonzero(room >= length)
            own_ids, own_scores = np.full(len(codes), -1, np.int32), np.full(len(codes), -INF)
            own_ids[fits], own_scores[fits] = self.table.match(CHARACTERS.spans(sums, fits, fits + length))
            ids.append(own_ids)
            scores.append(own_scores)
        best, second = np.full((size[0] + 1, n), -INF), np.full((size[0] + 1, n), -INF)
        back = np.zeros((size[0] + 1, n), np.int64)
        best[0] = 0
        for end in range(1, size[0] + 1):
            m = int(np.searchsorted(-size, -end, side="right"))
            one, two, step = best[end, :m], second[end, :m], back[end, :m]
            for length in range(min(len(scores), end), 0, -1):
                score = scores[length - 1][start[:m] + end - length]
                total, next_total = best[end - length, :m] + score, second[end - length, :m] + score
                better = total > one
                np.copyto(two, np.where(better, np.maximum(one, next_total), np.maximum(two, total)))
                one[better], step[better] = total[better], length
        word, at = np.arange(n), size.copy()
        known = np.bincount(np.repeat(word, size), ids[0] < 0, minlength=n) == 0
        word, parts = word[known], []
        while len(word):
            length = back[at[word], word]
            at[word] -= length
            parts.append((word, np.array(ids)[length - 1, start[word] + at[word]]))
            word = word[at[word] > 0]
        if parts:
            owner, pieces = (np.concatenate(x) for x in zip(*parts[::-1]))
            order = np.argsort(owner, kind="stable")
            raw = pieces[order].astype(np.int32).tobytes()
            cuts = (4 * np.append(0, np.cumsum(np.bincount(owner, minlength=n)))).tolist()
            top, next_top = best[size, np.arange(n)], second[size, np.arange(n)]
            top, gap = top.tolist(), (np.where(known, top, 0) - next_top).tolist()
            for k in np.flatnonzero(known).tolist():
                self[texts[k]] = (raw[cuts[k] : cuts[k + 1]], top[k], gap[k])

    def __missing__(self, word: str) -> tuple[bytes, float, float]:
        best, second, back = forward(word, self.words)
        ids: list[int] = []
        end = len(word)
        while end:
            start = back[end]
            found = self.words.pieces.get(word[start:end])
            ids += found[:1] if found else [self.words.byte_ids[b] for b in reversed(word[start:end].encode())]
            end = start
        out = self[word] = (np.array(ids[::-1], np.int32).tobytes(), best[-1], best[-1] - second[-1])
        return out

    def _readings(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        if word not in self.readings:
            if len(self.readings) >= self.KEPT_WORDS // 10:
                self.readings.clear()
            self.readings[word] = n_best(word, n, self.words)
        return self.readings[word]

    def segment(self, parts: list[str], n: int) -> tuple[bytes, float, list[tuple[float, list[tuple[int, tuple[int, ...]]]]]]:
        """Ids and score of the best segmentation of a text cut into ``parts``, and the next ``n`` - 1 as the words they change.

        A further segmentation changes only words whose second reading is among the ``n`` - 1 nearest, so only those
        are searched.
        """
        ids, scores, gaps = zip(*map(self.__getitem__, parts)) if parts else ((), (), ())
        score = sum(scores)
        merged: list[tuple[float, list]] = [(0.0, [])]
        if n > 1 and parts:
            gaps = np.array(gaps)
            near = np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) > n - 1 else np.arange(len(gaps))
            for k in np.sort(near).tolist():
                if gaps[k] < INF:
                    readings = self._readings(parts[k], n)
                    merged = heapq.nsmallest(n, (
                        (loss + readings[0][0] - own, changes + [(k, other)] * (rank > 0))
                        for loss, changes in merged for rank, (own, other) in enumerate(readings)))
        return b"".join(ids), score, [(score - loss, changes) for loss, changes in merged[1:]]


NEXT = pa.list_(pa.struct([
    ("score", pa.float64()), ("changes", pa.list_(pa.struct([("word", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))


def encode(docs: DataFrame, words: Vocabulary, n: int = 3) -> DataFrame:
    """Add the ``n`` best segmentations of ``text``, whole, to every row.

    Adds ``pieces`` (ids of the best), ``score`` and ``others``: score and changed words of each of the next best, where
    words are numbered from 0 in the text with one blank put before it.  Columns of those names are replaced.  A NULL or
    empty text has no pieces and no others.  Equal texts get equal results, equal scores any order among them.
    """
    held = docs.sparkSession.sparkContext.broadcast(words)  # as large as the vocabulary
    rest = docs.drop("pieces", "score", "others")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "pieces array<int>", "score double",
                        "others array<struct<score: double, changes: array<struct<word: int, pieces: array<int>>>>>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(held.value)
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                raw, ends = chunk.data.tobytes(), chunk.offsets.tolist()
                texts = [split(raw[a:b].decode()) for a, b in zip(ends[:-1], ends[1:])]
                segmenter.learn(set(chain.from_iterable(texts)))
                done = [segmenter.segment(parts, n) for parts in texts]
                ids = pa.array(np.frombuffer(b"".join([d[0] for d in done]), np.int32))
                cuts = np.cumsum([0, *(len(d[0]) // 4 for d in done)]).astype(np.int32)
                others = [[{"score": s, "changes": [{"word": k, "pieces": p} for k, p in c]} for s, c in d[2]] for d in done]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(chunk.first, chunk.last - chunk.first).columns, pa.ListArray.from_arrays(cuts, ids),
                     pa.array([d[1] for d in done], pa.float64()), pa.array(others, NEXT)],
                    names=[*batch.schema.names, "pieces", "score", "others"])

    return rest.mapInArrow(run, schema)


def decode(encoded: DataFrame, words: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text behind ``pieces``; NULL pieces give NULL, no pieces an empty text."""
    held = encoded.sparkSession.sparkContext.broadcast(words)
    rest = encoded.drop("decoded")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "decoded string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = held.value.texts
        size = np.array([len(t) for t in texts])
        first, flat = np.cumsum(size) - size, np.frombuffer(b"".join(texts), np.uint8)
        for batch in batches:
            for k in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(k, DECODED_ROWS)
                pieces = part.column("pieces")
                ids = pieces.flatten().to_numpy()
                raw = flat[np.repeat(first[ids], size[ids]) + spread(size[ids])].tobytes()
                ends = np.append(0, np.cumsum(size[ids]))
                cuts = ends[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy()))].tolist()
                decoded = [raw[a + 1 : b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.string(), mask=pieces.is_null().to_numpy(zero_copy_only=False))],
                    names=[*batch.schema.names, "decoded"])

    return rest.mapInArrow(run, schema)

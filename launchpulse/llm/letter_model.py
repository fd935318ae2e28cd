"""Restore words whose letters are disguised, as the most likely reading under a character language model.

A disguised word is seen as the output of a noisy channel: letters may have become look-alike signs (``1d10t``), stand
apart (``i d i o t``, ``i.d.i.o.t``) or be repeated (``idiooot``).  All letters that each sign can stand for form a lattice,
in which a separator is either nothing or the end of a word, and the Viterbi path through it is the restored text.  The
model counts sequences of letters of any script, within words.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a sign can stand for; ``*`` hides any letter.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "",
}
#: Signs that also stand around words as punctuation.
PUNCTUATION = "!|+*"
ORDER = 4
LATIN = "abcdefghijklmnopqrstuvwxyz"

#: Kind of each code point.
OTHER, LETTER, SIGN, SPACE = range(4)
KIND = np.fromiter(
    (LETTER if c.isalpha() else SPACE if c.isspace() else OTHER for c in map(chr, range(sys.maxunicode + 1))), np.uint8)
KIND[[ord(c) for c in LOOKALIKES]] = SIGN


def gram_counts(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """How often each letter, or end of a word, follows the up to three signs before it in its word.

    Words are runs of letters, lower-cased, with a blank at both ends.
    """

    def rows(total: Counter) -> pa.RecordBatch:
        return pa.record_batch({"gram": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            texts = pc.utf8_lower(pc.fill_null(batch.column(text).cast(pa.large_string()), ""))
            words = pc.value_counts(pc.list_flatten(pc.split_pattern_regex(texts, r"\PL+")))
            for word, n in zip(words.field(0).to_pylist(), words.field(1).to_pylist()):
                if word:
                    word = f" {word} "
                    for end in range(2, len(word) + 1):
                        total[word[max(0, end - ORDER) : end]] += n
            if len(total) > 1_000_000:
                yield rows(total)
                total.clear()
        yield rows(total)

    grams = docs.select(text).mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(grams.gram, grams.n.tolist()))


class LetterModel:
    """Model of letters in their words, with the shorter contexts mixed in, and the decoder of disguised words."""

    KEPT = 200_000

    def __init__(self, counts: dict[str, int], weight: float = 5.0):
        self.weight, self.seen, self.after = weight, Counter(), Counter()
        for gram, n in counts.items():
            for k in range(len(gram)):
                self.seen[gram[k:]] += n
                self.after[gram[k:-1]] += n
        self.letters = "".join(sorted({*LATIN, *(g for g in self.seen if len(g) == 1 and g != " ")}))
        self.logs: dict[str, float] = {}
        self.hidden: dict[str, str] = {}
        self.known: dict[str, str] = {}

    def _chance(self, gram: str) -> float:
        shorter = self._chance(gram[1:]) if len(gram) > 1 else 1 / (len(self.letters) + 1)
        return (self.seen.get(gram, 0) + self.weight * shorter) / (self.after.get(gram[:-1], 0) + self.weight)

    def _log(self, gram: str) -> float:
        found = self.logs.get(gram)
        if found is None:
            if len(self.logs) >= self.KEPT:
                self.logs.clear()
            found = self.logs[gram] = log(self._chance(gram))
        return found

    def _hidden(self, context: str) -> str:
        """Letters that are known to follow the last two signs, or else all."""
        context = context[-2:]
        if context not in self.hidden:
            self.hidden[context] = "".join(c for c in self.letters if context + c in self.seen) or self.letters
        return self.hidden[context]

    def restore(self, word: str) -> str:
        """The likeliest text behind ``word``, which is in lower case."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= self.KEPT:
                self.known.clear()
            found = self.known[word] = self._decode(word)
        return found

    @staticmethod
    def _steps(word: str) -> Iterator[tuple[str, bool]]:
        """Each sign, and whether it may be left out as a repetition; one blank for separators."""
        k = 0
        while k < len(word):
            c, run = word[k], 1
            while k + run < len(word) and word[k + run] == c:
                run += 1
            if c in LOOKALIKES or c.isalpha():
                yield c, False
                if run > 1:
                    yield c, run > 2
            else:
                yield " ", False
            k += run

    def _decode(self, word: str) -> str:
        paths: dict[str, tuple] = {" ": (0.0, None)}
        for sign, optional in self._steps(word):
            after = dict(paths) if optional or sign == " " else {}
            for context, (score, path) in paths.items():
                if sign == " ":
                    read = "" if context == " " else " "
                elif optional:
                    read = context[-1]
                else:
                    read = self._hidden(context) if sign == "*" else LOOKALIKES.get(sign, sign)
                for letter in read:
                    new = score + self._log(context + letter)
                    state = " " if letter == " " else (context + letter)[1 - ORDER :]
                    if state not in after or new > after[state][0]:
                        after[state] = (new, (path, letter))
            paths = after
        ends = ((score + (0.0 if context == " " else self._log(context + " ")), path) for context, (score, path) in paths.items())
        _, path = max(ends, key=lambda end: end[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def disguised_words(texts: list[str]) -> Iterator[tuple[int, str]]:
    """Document number and text of every word that may be disguised; ``texts`` are in lower case.

    These are words with a look-alike sign beside a letter or another such sign, or with a letter three times in a row,
    and runs of single letters or signs with anything else between them.
    """
    whole = "\n".join(texts) + "\n"
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    doc_of = lambda at: np.searchsorted(firsts, at, side="right") - 1
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = KIND[codes]
    mark, sign = (kind == LETTER) | (kind == SIGN), kind == SIGN
    odd = np.zeros(len(codes), bool)
    odd[:-1] = mark[1:] & mark[:-1] & (sign[1:] | sign[:-1])
    odd[:-2] |= (kind[:-2] == LETTER) & (codes[:-2] == codes[1:-1]) & (codes[:-2] == codes[2:])
    spaces = np.concatenate([[-1], np.flatnonzero(kind == SPACE)])
    words = np.unique(np.searchsorted(spaces, np.flatnonzero(odd)))
    starts, ends = spaces[words - 1] + 1, spaces[words]

    closing = np.isin(codes, [ord(c) for c in PUNCTUATION])
    a, b = _runs(closing)
    closes = (a > 0) & mark[a - 1] & ~mark[b]
    change = np.zeros(len(codes) + 1, np.int8)
    change[a[closes]] += 1
    change[b[closes]] -= 1
    at = np.flatnonzero(mark & (np.cumsum(change[:-1]) == 0))
    apart = np.concatenate([[True], np.diff(at) > 1, [True]])
    single = apart[1:] & apart[:-1]
    a, b = _runs(single[1:] & single[:-1] & (doc_of(at[1:]) == doc_of(at[:-1])))
    starts, ends = np.concatenate([starts, at[a]]), np.concatenate([ends, at[b] + 1])
    for doc, start, end in zip(doc_of(starts).tolist(), starts.tolist(), ends.tolist()):
        yield doc, whole[start:end]


def restored_texts(data: np.ndarray, offsets: np.ndarray, model: LetterModel) -> tuple[np.ndarray, np.ndarray]:
    """For each document its restored words, in the same form as the documents themselves.

    Signs around a word are read both as letters and as punctuation.
    """
    raw = data.tobytes()
    texts = [raw[a:b].decode("utf-8", "replace").lower() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    words: list[list[str]] = [[] for _ in texts]
    for doc, word in disguised_words(texts):
        for read in {word, word.rstrip(PUNCTUATION), word.strip(PUNCTUATION)}:
            if read:
                words[doc].append(model.restore(read))
    done = [" ".join(own).encode() for own in words]
    return np.frombuffer(b"".join(done), np.uint8), np.cumsum([0, *map(len, done)])

"""Unbroken texts, pages wrapped in a form, and callers' columns in the corpus pipeline."""

import itertools
import os
import tracemalloc

import pytest

from launchpulse.llm import page_text, piece_lattice
from launchpulse.llm.piece_lattice import Vocabulary


@pytest.fixture(scope="module")
def words():
    """Made-up vocabulary of a few pieces and all bytes."""
    scores = {"a": -3.0, "b": -3.5, "ab": -4.0, "ba": -4.5, "aba": -6.0, "bb": -8.0}
    pieces = {text: (k, score) for k, (text, score) in enumerate(scores.items())}
    texts = [t.encode() for t in pieces] + [bytes([b]) for b in range(256)]
    reach = {p[:2]: max(len(q) for q in pieces if q[:2] == p[:2]) for p in pieces}
    return Vocabulary(pieces, list(range(6, 262)), texts, 3, reach, -20.0)


def _every(word, words):
    """Scores of all segmentations of a word."""
    if not word:
        return [0.0]
    heads = [(k, words.pieces[word[:k]][1]) for k in range(1, 4) if word[:k] in words.pieces and len(word) >= k]
    return [score + rest for k, score in heads for rest in _every(word[k:], words)]


def test_best_readings_of_short_words(words):
    for size in range(1, 8):
        for letters in itertools.product("ab", repeat=size):
            word = "".join(letters)
            expected = sorted(_every(word, words), reverse=True)[:4]
            found = piece_lattice.n_best(word, 4, words)
            assert [s for s, _ in found] == pytest.approx(expected)
            assert len({ids for _, ids in found}) == len(found)
            assert all(b"".join(words.texts[i] for i in ids).decode() == word for _, ids in found)


def test_a_long_unbroken_word_takes_little_memory(words):
    word = "abbaé" * 40_000
    tracemalloc.start()
    readings = piece_lattice.n_best(word, 3, words)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(readings) == 3 and most < 200e6
    assert all(b"".join(words.texts[i] for i in ids).decode() == word for _, ids in readings)


ARTICLE = "The council met on Monday. It agreed on a new bridge over the river, which opens in spring."


@pytest.mark.parametrize("inner", [f"<article><p>{ARTICLE}</p></article>", f"<div><p>{ARTICLE}</p></div>"])
def test_a_form_around_the_page_is_a_wrapper(inner):
    page = f"<html><body><form id='aspnet'><nav>Home About</nav>{inner}<footer>Imprint</footer></form></body></html>"
    assert page_text.main_text(page) == ARTICLE
    page = f"<html><body>{inner}<form>Your address <input> <button>Send</button></form></body></html>"
    assert page_text.main_text(page) == ARTICLE

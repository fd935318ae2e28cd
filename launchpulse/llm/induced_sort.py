"""Sort all suffixes of a byte string by induction, with queues that move to disk when they grow.

Only suffixes at local minima (a byte smaller than the one before, up to the next larger one) are compared.  They are
named by induction over their pieces, and pairs of names are renamed, level by level, until names cover the wanted depth.
All other suffixes follow: removing suffixes from the queues in order also gives the order of those that start one byte
earlier.  There is one first-in-first-out queue for each byte value; as a byte's turn comes exactly once, these queues
together are a priority queue, and each hands over whole arrays.  Neighbours in the final order are compared by 64-bit
hashes of their first values.  The finished order itself is held in memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

from launchpulse.llm.text_arrays import BYTES, U64

MEMORY_ITEMS = 1 << 23


class Queues:
    """First-in-first-out queues of positions by byte value; blocks beyond ``MEMORY_ITEMS`` wait in a private file."""

    def __init__(self, values: int, memory_items: int = MEMORY_ITEMS):
        self.blocks: list[list] = [[] for _ in range(values)]
        self.free, self.file = memory_items, None

    def push(self, value: np.ndarray, items: np.ndarray) -> None:
        order = np.argsort(value, kind="stable")
        value, items = value[order], items[order]
        first = np.flatnonzero(np.append(True, value[1:] != value[:-1])) if len(value) else order
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(value)]):
            block = items[a:b]
            if self.free < len(block):
                self.file = self.file or tempfile.TemporaryFile()
                self.blocks[value[a]].append((self.file.seek(0, 2), len(block)))
                self.file.write(block.tobytes())
            else:
                self.free -= len(block)
                self.blocks[value[a]].append(block.copy())

    def pop(self, value: int) -> np.ndarray:
        """All waiting items of one value, in order of arrival."""
        out = []
        for block in self.blocks[value]:
            if isinstance(block, tuple):
                self.file.seek(block[0])
                block = np.frombuffer(self.file.read(8 * block[1]), np.int64)
            else:
                self.free += len(block)
            out.append(block)
        self.blocks[value] = []
        return np.concatenate(out) if out else np.zeros(0, np.int64)


def rising(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the next one; true for the last."""
    n = len(text)
    differs = np.append(text[1:] != text[:-1], True)
    nearest = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return np.append(text[1:] > text[:-1], True)[nearest]


def induce(text: np.ndarray, up: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from the order of those at local minima."""
    values = int(text.max()) + 1
    seeds, falling, climbing = Queues(values), Queues(values), Queues(values)
    seeds.push(text[minima], minima)
    downs: list[np.ndarray] = []
    for value in range(values):
        batch, own = falling.pop(value), []
        while len(batch):
            own.append(batch)
            before = batch[batch > 0] - 1
            before = before[text[before] >= value]
            falling.push(text[before], before)
            batch = falling.pop(value)
        downs.append(np.concatenate(own) if own else batch)
        before = seeds.pop(value)
        before = before[before > 0] - 1
        falling.push(text[before], before)
    parts: list[np.ndarray] = []
    last = len(text) - 1
    for value in range(values - 1, -1, -1):
        batch, own = climbing.pop(value), []
        if value == text[last]:
            batch = np.append(batch, last)  # the end of the text
        while len(batch):
            own.append(batch)
            before = batch[batch > 0] - 1
            before = before[up[before] & (text[before] <= value)]
            climbing.push(text[before], before)
            batch = climbing.pop(value)
        parts.append(np.concatenate(own)[::-1] if own else batch)
        parts.append(downs[value])
        before = downs[value][::-1]
        before = before[before > 0] - 1
        before = before[up[before] & (text[before] < value)]
        climbing.push(text[before], before)
    return np.concatenate(parts[::-1])


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order of their first ``depth`` values, and whether each shares them with the one before.

    Values are whole numbers from 0 up.  The search adds an end below all values; a suffix that reaches it early is
    smaller than a longer one and shares its prefix with none.
    """
    text = np.append(text + 1, 0)
    up = rising(text)
    minima = np.flatnonzero(up & np.append(False, ~up[:-1]))
    sums = BYTES.sums((text.astype(U64) + U64(1)) * U64(0xBF58476D1CE4E5B9))
    if len(minima) > 1:
        is_minimum = np.zeros(len(text), bool)
        is_minimum[minima] = True
        order = induce(text, up, minima)
        order = order[is_minimum[order]]
        number = np.zeros(len(text), np.int64)
        number[minima] = np.arange(len(minima))
        ends = np.append(minima[1:] + 1, len(text))[number[order]]
        piece = BYTES.spans(sums, order, ends)
        names = np.zeros(len(minima), np.int64)
        names[number[order]] = np.cumsum(np.append(False, (piece[1:] != piece[:-1]) | ((ends - order)[1:] != (ends - order)[:-1])))
        reach = 1
        while 2 * reach < depth and names.max() + 1 < len(names):
            after = np.zeros(len(names), np.int64)
            after[:-reach] = names[reach:] + 1
            names = np.unique(names * (names.max() + 2) + after, return_inverse=True)[1]
            reach *= 2
        minima = minima[np.argsort(names, kind="stable")]
    order = induce(text, up, minima)[1:]
    room = len(text) - 1 - order >= depth
    prefix = BYTES.spans(sums, order, np.minimum(order + depth, len(text)))
    return order, np.append(False, (prefix[1:] == prefix[:-1]) & room[1:] & room[:-1])

"""A run-length compressed Burrows-Wheeler index of a text collection.

The Burrows-Wheeler transform of repetitive text has few, long runs of equal
letters. The index keeps those runs and one text position sampled for each of them;
the text itself and its suffix order are needed only while the index is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Symbols packed into the first sort key.
PACKED = 7


def suffix_order(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it differs from the one before within ``width`` symbols.

    Symbols are 0 to 511; ``width`` is at least 7. Doubles the compared length each
    round; only suffixes that aren't apart yet are sorted again.
    """
    n, depth, names = len(text), PACKED, None
    padded = np.concatenate([text.astype(np.int64), np.zeros(PACKED, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(PACKED):
        key = (key << 9) | padded[k : k + n]
    order = np.argsort(key)
    slots, keys, rank = np.arange(n), key[order], np.empty(n, np.int64)
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        if names is None and 2 * depth >= width:
            names = rank.copy()  # equal names: equal over ``depth`` symbols
            overlap = width - depth
        # A slot is settled when its group has one member: a new group follows at once.
        open_ = ~(new & np.append(new[1:], True))
        slots = slots[open_]
        if not len(slots) and names is not None:
            break
        at = order[slots]
        after = at + depth
        keys = (rank[at] << 32) | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(keys, kind="stable")
        order[slots], keys = at[by], keys[by]
        depth *= 2
    end = np.append(names, -1)[np.minimum(order + overlap, n)]
    differs = np.ones(n, bool)
    differs[1:] = (names[order][1:] != names[order][:-1]) | (end[1:] != end[:-1])
    return order, differs


class RunIndex:
    """Index of ``parts``, in which every match of ``width`` symbols leads to its earliest place.

    Runs also end where the next ``width`` symbols change, so all rows of a run start
    with the same string; the position sampled for a run is its earliest, and
    ``earliest`` is the smallest sample among the runs of one string.
    """

    def __init__(self, parts: list[bytes], width: int):
        self.width = width
        lengths = np.array([len(p) for p in parts], np.int64)
        self.ends = np.cumsum(lengths + 1) - 1  # each part is closed by symbol 0
        text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 1
        text[self.ends] = 0
        order, differs = suffix_order(text, width)
        before = text[order - 1]  # the transform; the first suffix is preceded by the last symbol
        starts = np.flatnonzero(differs | np.concatenate([[True], before[1:] != before[:-1]]))
        letters, sizes = before[starts], np.diff(np.append(starts, len(text)))
        by_letter = np.argsort(letters, kind="stable")
        jump = np.empty(len(starts), np.int64)
        jump[by_letter] = np.cumsum(sizes[by_letter]) - sizes[by_letter]
        samples = np.minimum.reduceat(order, starts)
        strings = np.cumsum(differs[starts]) - 1
        self.starts, self.jump, self.next = starts, jump, np.append(starts[1:], len(text))
        self.landing = np.empty(len(starts), np.int64)  # the run that a run's first row jumps into
        self.landing[by_letter] = np.searchsorted(starts, jump[by_letter], "right") - 1
        self.earliest = np.minimum.reduceat(samples, np.flatnonzero(differs[starts]))[strings]
        rows = np.empty(len(text), np.int64)
        rows[order] = np.arange(len(text))
        self.last_rows, self.lengths = rows[self.ends], lengths

    def _run_of(self, row: np.ndarray, run: np.ndarray) -> np.ndarray:
        """The run of each row, from a run at or a little before it."""
        behind = np.flatnonzero(row >= self.next[run])
        for _ in range(8):
            if not len(behind):
                return run
            run[behind] += 1
            behind = behind[row[behind] >= self.next[run[behind]]]
        run[behind] = np.searchsorted(self.starts, row[behind], "right") - 1
        return run

    def statistics(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Stream all parts backwards through the index together.

        Yields the length matched so far, the parts still streaming, and for each the
        earliest text position of the ``width`` symbols that its match starts with.
        """
        part, row = np.arange(len(self.lengths)), self.last_rows
        run = np.searchsorted(self.starts, row, "right") - 1
        for matched in range(1, int(self.lengths.max(initial=0)) + 1):
            going = self.lengths[part] >= matched
            part, row, run = part[going], row[going], run[going]
            row = self.jump[run] + row - self.starts[run]  # one letter further back
            run = self._run_of(row, self.landing[run])
            yield matched, part, self.earliest[run]

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """(part, offset) of every ``width`` symbols that also start earlier in the collection."""
        parts, offsets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for matched, part, earliest in self.statistics():
            if matched >= self.width:
                again = earliest < self.ends[part] - matched
                parts.append(part[again])
                offsets.append(self.lengths[part[again]] - matched)
        return np.concatenate(parts), np.concatenate(offsets)

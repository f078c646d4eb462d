"""Periodic runs of words, caught online with dyadic square catchers.

A run is a maximal stretch of words with a smallest period that fits into it at
least twice, so it begins with a square.  The first half of a square with period p holds an aligned block
of some power-of-two width m with 2 * m - 1 <= p <= 4 * m - 2.  Each completed
block is therefore a catcher: when it comes again that far on, the words
around both places are compared.  Every appended word first advances the
comparisons that were still open at the end, then meets the catchers of
every width; what is found merges into runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from edpanel.llm.words import word_hashes

#: A run has at least this many words.
SHORTEST_RUN = 12
#: Words appended at a time.
STEP_WORDS = 1 << 17

REPETITIONS = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_NO_CODES = np.zeros(0, dtype=np.uint64)


class _Catchers:
    """The completed blocks of one width, and the hashes that the next width still needs."""

    def __init__(self, width: int):
        self.width = width
        self.blocks = _NO_CODES
        self.tail = _NO_CODES
        self.next_place = 0  # the first place whose stretch of `width` words isn't complete


def _equal_from(codes: np.ndarray, later: np.ndarray) -> int:
    """How many leading items two arrays of one length share, comparing ever longer parts."""
    done, step = 0, 16
    while done < len(codes):
        differs = codes[done:done + step] != later[done:done + step]
        first = int(differs.argmax())
        if differs[first]:
            return done + first
        done += len(differs)
        step = min(2 * step, 1 << 16)
    return done


class RunFinder:
    """Keeps the runs of a word sequence that grows at its end.

    Its memory is a few numbers per word.  Words are given as 64-bit hashes.
    """

    def __init__(self, shortest: int = SHORTEST_RUN):
        self.shortest = shortest
        self.codes = _NO_CODES
        self.levels: list[_Catchers] = []
        self.found: dict[tuple[int, int], int] = {}  # (start, period): end
        self.open: set[tuple[int, int]] = set()  # stretches that keep their period up to the end

    def append(self, words: np.ndarray) -> None:
        """Add words to the end and find the runs that they begin or prolong."""
        self.codes = np.concatenate([self.codes, words])
        reopened, self.open = self.open, set()
        for start, period in reopened:
            self._compare(start, len(self.codes) - len(words) - period, period)
        hashes, width = words, 1
        while True:
            if len(self.levels) < width.bit_length():
                self.levels.append(_Catchers(width))
            level = self.levels[width.bit_length() - 1]
            self._catch(level, hashes)
            held = np.concatenate([level.tail, hashes])
            if len(self.codes) < 8 * width - 2:
                level.tail = held  # no square is long enough yet for the next width
                return
            level.tail = held[len(held) - width:]
            # A stretch of twice the width is known by the hashes of its halves.
            hashes = held[:-width] * np.uint64(0x9E3779B97F4A7C15) + held[width:]
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            width *= 2

    def _catch(self, level: _Catchers, hashes: np.ndarray) -> None:
        width, first = level.width, level.next_place
        level.next_place = first + len(hashes)
        level.blocks = np.concatenate([level.blocks, hashes[-first % width::width]])
        # Exactly two aligned blocks begin 2 * width - 1 to 4 * width - 2 words before a place.
        begin = max(first, 2 * width - 1)
        nearer = np.arange(begin - 2 * width + 1, level.next_place - 2 * width + 1) // width
        for blocks in (nearer, nearer - 1):
            hits = np.flatnonzero((level.blocks[blocks] == hashes[begin - first:]) & (blocks >= 0))
            if len(hits):
                self._merge(width, blocks[hits] * width, hits + begin)

    def _merge(self, width: int, starts: np.ndarray, places: np.ndarray) -> None:
        """Join blocks that came again at `places` into stretches, and compare the words around them."""
        periods = places - starts
        if self.found:
            # A repeat inside a known run whose period divides the distance is part of that run.
            begins, lengths, known = np.array(self.runs()).T
            ends = begins + lengths
            # Where an earlier run reaches further than the next one, it stays the one to look at.
            furthest = np.maximum.accumulate(np.where(ends == np.maximum.accumulate(ends), np.arange(len(ends)), 0))
            before = np.searchsorted(begins, starts, side="right") - 1
            run = furthest[before]
            new = (before < 0) | (ends[run] < places + width) | (periods % known[run] != 0)
            starts, periods = starts[new], periods[new]
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        begins = np.flatnonzero((np.diff(periods, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != width))
        first, last, period = starts[begins], starts[np.append(begins, len(starts))[1:] - 1] + width, periods[begins]
        # Less than a block can be added on either side, or else the next block would have come again too.
        most = last - first + 2 * (width - 1) + period
        likely = (most >= np.maximum(self.shortest, 2 * period)) | (last + width + period > len(self.codes))
        for a, b, p in zip(first[likely].tolist(), last[likely].tolist(), period[likely].tolist()):
            self._compare(a - _equal_from(self.codes[:a][::-1], self.codes[p:a + p][::-1]), b, p)

    def _compare(self, start: int, known: int, period: int) -> None:
        """Follow a stretch from `start` whose words up to `known` come again after `period` words."""
        end = known + period + _equal_from(self.codes[known:len(self.codes) - period], self.codes[known + period:])
        if end == len(self.codes):
            self.open.add((start, period))
        if end - start >= max(self.shortest, 2 * period):
            self.found[start, period] = end

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs so far, by start and then period."""
        least: dict[tuple[int, int], int] = {}
        for (start, period), end in self.found.items():
            least[start, end] = min(period, least.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in least.items())


def word_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a word sequence."""
    finder = RunFinder(shortest)
    for at in range(0, len(words), STEP_WORDS):
        finder.append(words[at:at + STEP_WORDS])
    return finder.runs()


def _collapsed(data: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period, joined by one space."""
    words = data.split()
    if runs:
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [word for word, inside in zip(words, np.cumsum(steps).tolist()) if not inside]
    return b" ".join(words)


def find_repetitions(text: Column | str, shortest: int = SHORTEST_RUN) -> Column:
    """(n_words, runs, collapsed) of each whole text.

    `runs` has all maximal stretches of at least `shortest` words in which some
    smallest period fits twice or more, as (start, length, period) in words,
    counted from 0.  `collapsed` keeps one period of each.  Words are parted by ASCII
    white space.  A null text counts as empty: it has no words and no runs.
    """
    def find(texts: pa.Array) -> pa.Array:
        counts, found, kept = [], [], []
        for text in texts:
            data = (text.as_py() or "").encode()
            words = word_hashes(data)
            runs = word_runs(words, shortest)
            counts.append(len(words))
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            kept.append(_collapsed(data, runs))
        run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, run_type), pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["n_words", "runs", "collapsed"])

    return F.arrow_udf(find, REPETITIONS)(F.col(text) if isinstance(text, str) else text)

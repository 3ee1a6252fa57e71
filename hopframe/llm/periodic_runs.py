"""Stretches of words that repeat with a fixed period.

A run of at least ``exponent`` periods covers several multiples of its period, so comparing the
words at those multiples finds every run; their number over all periods is harmonic. How far a
run reaches from such a candidate is answered by a grammar made by recompression: equal
neighbours become blocks, then neighbours become pairs, and so on until nothing repeats. Two
equal passages are cut alike, but for a symbol at either end, so a query climbs the grammar,
comes down again and looks at few symbols of each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hopframe.llm.text import with_text_results

MIN_LENGTH = 6
MIN_PERIODS = 4
# Candidates are checked in blocks of about this many.
CANDIDATES = 1 << 21

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
RESULTS = T.StructType([T.StructField("runs", T.ArrayType(RUN)),
                        T.StructField("collapsed", T.StringType())])


@dataclass
class Level:
    """Symbols of one level; ``first`` has where each symbol of the next level begins."""

    symbols: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    blocks: bool


class Grammar:
    """Recompression of a sequence whose first and last symbols occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        distinct, blocks = int(symbols.max()) + 1, True
        while True:
            if blocks:
                begins = np.append(True, symbols[1:] != symbols[:-1])
            else:
                # A random half of the symbols may open a pair, the others may close one.
                opens = np.random.default_rng(len(self.levels)).integers(0, 2, distinct) > 0
                begins = np.append(True, ~(opens[symbols[:-1]] & ~opens[symbols[1:]]))
            first = np.append(np.flatnonzero(begins), len(symbols))
            size = np.diff(first)
            self.levels.append(Level(symbols, first, np.cumsum(begins) - 1, blocks))
            head = symbols[first[:-1]]
            tail = size if blocks else np.where(size > 1, symbols[first[1:] - 1] + 1, 0)
            names, symbols = np.unique(head * (int(tail.max()) + 1) + tail, return_inverse=True)
            distinct, blocks = len(names), not blocks
            if distinct == len(symbols):
                self.levels.append(Level(symbols, first[:0], first[:0], blocks))
                return

    def common(self, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
        """How many symbols are equal from positions i and j on, to the right (1) or left (-1).

        ``i`` and ``j`` differ everywhere.
        """
        begin, i, j = i, i.copy(), j.copy()
        height = np.zeros(len(i), np.int64)
        going = np.arange(len(i))
        for h, level in enumerate(self.levels):
            going = going[level.symbols[i[going]] == level.symbols[j[going]]]
            if not len(going):
                break
            a, b = i[going], j[going]
            up_a, up_b = level.parent[a], level.parent[b]
            if step > 0:
                rest_a, rest_b = level.first[up_a + 1] - a, level.first[up_b + 1] - b
            else:
                rest_a, rest_b = a - level.first[up_a] + 1, b - level.first[up_b] + 1
            size_a = level.first[up_a + 1] - level.first[up_a]
            size_b = level.first[up_b + 1] - level.first[up_b]
            # What is left of the two parents differs: they part within this level.
            part = rest_a != rest_b
            shared = step * np.minimum(rest_a, rest_b)[part]
            i[going[part]] += shared
            j[going[part]] += shared
            # Whole parents are compared on the next level, the rest of cut ones is equal.
            move = np.where((rest_a == size_a) & (rest_b == size_b), 0, step)[~part]
            going = going[~part]
            i[going], j[going] = up_a[~part] + move, up_b[~part] + move
            height[going] = h + 1
        for h in range(int(height.max(initial=0)), 0, -1):
            below, at = self.levels[h - 1], np.flatnonzero(height >= h)
            a, b = i[at], j[at]
            size = np.minimum(below.first[a + 1] - below.first[a],
                              below.first[b + 1] - below.first[b]) if below.blocks else 1
            a, b = (below.first[a], below.first[b]) if step > 0 else (
                below.first[a + 1] - 1, below.first[b + 1] - 1)
            shared = step * np.where(below.symbols[a] == below.symbols[b], size, 0)
            i[at], j[at] = a + shared, b + shared
        return np.abs(i - begin)


def harmonic_candidates(words: np.ndarray, begin: np.ndarray, sizes: np.ndarray,
                        periods: int = MIN_PERIODS):
    """Blocks of (position, period) where the words at three multiples of a period are equal.

    ``begin`` and ``sizes`` give each text's place among ``words``. Every run of ``periods``
    periods, four or more, has such a position at an even multiple of its period.
    """
    most = sizes // periods
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    n = (sizes[text] - 1) // (2 * period)
    ends = np.cumsum(n)
    start = 0
    while start < len(n):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CANDIDATES, "right")))
        count = n[start:stop]
        q = np.repeat(period[start:stop], count)
        nth = np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(begin[text[start:stop]], count) + 2 * q * nth
        same = words[at] == words[at + q]
        at, q = at[same], q[same]
        # The next word lies within the run too, and so does its like one period on.
        same = (words[at] == words[at + 2 * q]) & (words[at + 1] == words[at + 1 + q])
        yield at[same], q[same]
        start = stop


def _smallest_periods(rows: np.ndarray) -> np.ndarray:
    """One row per stretch (start, end, period), which has all multiples of its period too."""
    rows = np.unique(rows, axis=0)
    return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[:len(rows)]]


def find_runs(words: np.ndarray, begin: np.ndarray, sizes: np.ndarray,
              min_length: int = MIN_LENGTH, periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs as rows (text, start, length, period), sorted; start counts within the text.

    Words are numbers; before, between and after the texts lie words found nowhere else.
    """
    found, grammar = [np.zeros((0, 3), np.int64)], None
    # End and period of a run already found around each word.
    known = np.ones((2, len(words)), np.int64)
    for at, q in harmonic_candidates(words, begin, sizes, periods):
        new = (known[0, at] <= at + 2 * q) | (q % known[1, at] > 0)
        at, q = at[new], q[new]
        if not len(at):
            continue
        grammar = grammar or Grammar(words)
        start = at - grammar.common(at - 1, at + q - 1, -1)
        end = at + q + grammar.common(at, at + q, 1)
        long = end - start >= np.maximum(min_length, periods * q)
        found.append(_smallest_periods(np.column_stack([start, end, q])[long]))
        for run_start, run_end, period in found[-1].tolist():
            known[:, run_start:run_end] = [[run_end], [period]]
    rows = _smallest_periods(np.concatenate(found))
    text = np.searchsorted(begin, rows[:, 0], "right") - 1
    rows = np.column_stack([text, rows[:, 0] - begin[text], rows[:, 1] - rows[:, 0], rows[:, 2]])
    return rows[np.lexsort(rows.T[::-1])]


def _mark_runs(texts: list, min_length: int, periods: int) -> list:
    words = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    begin = np.cumsum(sizes + 1) - sizes
    flat = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode()
    codes = np.full(len(flat) + len(texts) + 1, -1, np.int64)
    inside = np.ones(len(codes), bool)
    inside[np.append(begin - 1, len(codes) - 1)] = False
    codes[inside] = flat.indices.to_numpy()
    codes[~inside] = len(flat.dictionary) + np.arange(len(texts) + 1)
    runs = find_runs(codes, begin, sizes, min_length, periods)
    rows: list[list] = [[] for _ in texts]
    for text, start, length, period in runs.tolist():
        rows[text].append({"start": start, "length": length, "period": period})
    for text in np.unique(runs[:, 0]).tolist():
        kept = np.ones(len(words[text]), bool)
        for run in rows[text]:
            kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
        words[text] = [words[text][i] for i in np.flatnonzero(kept).tolist()]
    return [rows, [b" ".join(w).decode() for w in words]]


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                  periods: int = MIN_PERIODS, keep: list[str] | None = None) -> DataFrame:
    """Add the ``runs`` of each text, and the text ``collapsed`` to one period of each run.

    A run is a stretch of words with smallest period q, at least ``min_length`` words and
    ``periods`` times q long (four times or more), that cannot be extended with that period.
    Words are what spaces, tabs and line breaks separate; ``start`` counts them from 0, and runs
    are sorted by start, then period. ``collapsed`` drops the words that any run contains after
    its first period and joins the others with single spaces. A null or empty text has no runs
    and collapses to an empty one. Other columns are carried along, or those that ``keep``
    names; any called ``runs`` or ``collapsed`` is replaced.
    """
    if periods < MIN_PERIODS:
        raise ValueError(f"runs are found from {MIN_PERIODS} periods on, not {periods}")
    return with_text_results(docs, text, RESULTS,
                             lambda: lambda texts: _mark_runs(texts, min_length, periods), keep)

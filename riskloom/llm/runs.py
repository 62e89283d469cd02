"""Passages that repeat themselves: periodic runs of words, found in a grammar of the text.

A run of period ``p`` that is four periods long covers four neighbouring points of the grid ``0, p,
2p, ...``, and the words there are equal.  That leaves few candidates.  How far each one really
reaches is read off a run-length grammar made by recompression: blocks of one symbol and pairs of
different symbols are replaced in turns until a single symbol is left.  Equal passages are replaced
alike but for their rims, so the common extension of two places is found by climbing the grammar
and coming down again, a few comparisons on each level.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.text import mix

#: A run spans at least this many periods and this many words.
PERIODS, MIN_WORDS = 4, 6
#: Bytes of text read or words written at once, candidates extended at once, and words in a group of texts.
PIECE, CANDIDATES, GROUP_WORDS = 1 << 20, 1 << 18, 1 << 17
GAP = re.compile(rb"[\x20\x09-\x0D]")
RESULT = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string")
RESULT_NAMES = [field.split()[0] for field in RESULT.split(", ")]


class Grammar:
    """The levels of a recompressed sequence, whose last symbol must occur only there.

    ``levels`` holds for each level its symbols, the place of each one's parent on the next level,
    the first child of each parent, and whether the step to the next level joins blocks or pairs.
    """

    def __init__(self, sequence: np.ndarray):
        self.levels, turn = [], 0
        symbols = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
        while len(symbols) > 1:
            blocks = turn % 2 == 0
            opens = np.ones(len(symbols), bool)
            if blocks:
                opens[1:] = symbols[1:] != symbols[:-1]
            else:
                side = mix(symbols + (turn << 40)) & np.uint64(1) > 0
                down, up = side[:-1] & ~side[1:], ~side[:-1] & side[1:]
                opens[1:] = ~(down if down.sum() >= up.sum() else up)
            first = np.flatnonzero(opens)
            if len(first) < len(symbols):
                size = np.diff(np.append(first, len(symbols)))
                second = size if blocks else np.where(size > 1, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
                self.levels.append((symbols.astype(np.int32), (np.cumsum(opens) - 1).astype(np.int32),
                                    np.append(first, len(symbols)).astype(np.int32), blocks))
                symbols = np.unique(symbols[first] * (len(symbols) + 1) + second, return_inverse=True)[1]
            turn += 1

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words from ``left`` on equal those from ``right`` on; ``left < right``."""
        x, y = left.astype(np.int64), right.astype(np.int64)
        fell, going = np.zeros(len(x), np.int64), np.arange(len(x))
        for level, (symbols, parent, first, blocks) in enumerate(self.levels):
            a, b = x[going], y[going]
            inside = np.flatnonzero((first[parent[a]] != a) | (first[parent[b]] != b))
            over = np.zeros(len(going), bool)
            if len(inside):  # up to the end of the parent that one of the two is in
                a, b = a[inside], b[inside]
                same = symbols[a] == symbols[b]
                rest, other = first[parent[a] + 1] - a, first[parent[b] + 1] - b
                step = np.where(same, np.minimum(rest, other) if blocks else 1, 0)
                x[going[inside]] += step
                y[going[inside]] += step
                over[inside] = ~same | (rest != other if blocks else False)
            fell[going[over]] = level
            going = going[~over]
            x[going], y[going] = parent[x[going]], parent[y[going]]
        for level in range(len(self.levels) - 1, -1, -1):  # the symbols differ; do their first parts?
            symbols, _, first, blocks = self.levels[level]
            at = np.flatnonzero(fell > level)
            a, b = first[x[at]].astype(np.int64), first[y[at]].astype(np.int64)
            step = np.minimum(first[x[at] + 1] - a, first[y[at] + 1] - b) if blocks else 1
            step = np.where(symbols[a] == symbols[b], step, 0)
            x[at], y[at] = a + step, b + step
        return x - left


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``(start, end, period)`` of every run, by start and end.

    ``words`` are numbers that stand for words, the last one occurring only there; no run is longer
    than ``longest``.
    """
    grids = []
    for period in range(1, longest // PERIODS + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(at):
            grids.append(np.stack([at * period, np.full(len(at), period)]))
    if not grids:
        return np.zeros((0, 3), np.int64)
    grammar, found = Grammar(words), []
    candidates = np.concatenate(grids, axis=1)
    for i in range(0, candidates.shape[1], CANDIDATES):
        at, period = candidates[:, i: i + CANDIDATES]
        reach = grammar.common(at, at + period)
        kept = reach > 2 * period  # else no run starts within the period before this point
        at, period, reach = at[kept], period[kept], reach[kept]
        low, high = np.maximum(at - period + 1, 0), at.copy()
        while (low < high).any():  # the first word from which the period holds up to this point
            middle = (low + high) // 2
            holds = grammar.common(middle, middle + period) >= at - middle
            low, high = np.where(holds, low, middle + 1), np.where(holds, middle, high)
        end = at + period + reach
        whole = (end - high >= np.maximum(PERIODS * period, MIN_WORDS)) & ((high == 0) | (words[high - 1] != words[high - 1 + period]))
        found.append(np.stack([high, end, period], axis=1)[whole])
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]  # the smallest period of each
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class WordGroup:
    """Texts whose runs are looked for together, as numbers that stand for their words."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.ids, self.texts, self.size = [], [], 0

    def add(self, doc_id: int | None, text: bytes | memoryview) -> None:
        parts, start = [], 0
        while start < len(text):
            gap = GAP.search(text, start + PIECE)
            end = gap.start() if gap else len(text)
            words = bytes(text[start:end]).split()
            parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            start = end
        self.ids.append(doc_id)
        self.texts.append(np.concatenate([*parts, [-1 - len(self.texts)]]))  # no other word is equal to the last one
        self.size += len(self.texts[-1])

    def result(self) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in self.texts])
        first = np.append(0, np.cumsum(sizes))
        runs = find_runs(np.concatenate(self.texts), int(sizes.max()) - 1)
        bounds = np.searchsorted(runs[:, 0], first)
        names = list(self.numbers)
        rows = []
        for i, (doc_id, text) in enumerate(zip(self.ids, self.texts)):
            kept, text_runs = text[:-1], runs[bounds[i]: bounds[i + 1]] - [first[i], first[i], 0]
            best = (None,) * 4
            if len(text_runs):
                start, end, period = text_runs.T
                edges = np.zeros(len(text), np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, end, -1)
                kept = kept[np.cumsum(edges)[:-1] == 0]
                longest = int(np.lexsort((period, start, start - end))[0])
                length = int(end[longest] - start[longest])
                best = int(start[longest]), length, int(period[longest]), 1000 * length // int(period[longest])
            lines = "".join(f"{s},{e - s},{p}\n" for s, e, p in text_runs.tolist())
            rows.append((doc_id, len(text_runs), *best, hashlib.sha256(lines.encode()).hexdigest(), joined_digest(names, kept)))
        return pa.record_batch([pa.array(c, pa.string() if k > 5 else pa.int64()) for k, c in enumerate(zip(*rows))], RESULT_NAMES)


def joined_digest(names: list[bytes], words: np.ndarray) -> str:
    """SHA-256 of the words that ``words`` stand for, joined by single spaces."""
    digest = hashlib.sha256()
    for i in range(0, len(words), PIECE):
        digest.update((b" " if i else b"") + b" ".join(map(names.__getitem__, words[i: i + PIECE].tolist())))
    return digest.hexdigest()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each one cut down to its first period.

    Words are maximal stretches without ASCII white space, numbered from 0.  A run is a stretch of
    words in which words ``period`` apart are equal, with the smallest such period, at least four
    periods and six words long, and not extended by the words around it.  Runs may overlap.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (1,000 * length / period,
    rounded down) of the longest run, of equal ones that with the smallest start, or NULL;
    ``runs_sha256`` over the lines ``start,length,period`` of all runs by start and period, and
    ``collapsed_sha256`` over the words that are left, joined by single spaces.  NULL and empty
    texts have no words; repeated rows give repeated results; an empty table gives no rows.

    Texts are read in pieces of a megabyte.  A task holds the numbers of one text's words, or of a
    few thousand short texts' words, never a text's words themselves.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = WordGroup()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                group.add(doc_id, memoryview(text.as_buffer()) if text.is_valid else b"")
                if group.size > GROUP_WORDS:
                    yield group.result()
                    group = WordGroup()
            if group.ids:
                yield group.result()

    return docs.select("doc_id", "text").mapInArrow(collapsed, RESULT)

"""Finds benchmark items in training text: BM25 retrieval with block-max WAND, then overlap.

The benchmark items form an inverted index, and every passage of every training text queries it.
An item's term weights are its BM25 weights divided by their sum, so a passage that holds the
whole item scores 1, whatever the item's length.  Term weights come from the whole benchmark, and
passages are as long as suits each item, so one item's matches don't hang on how the rest are stored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import PUNCTUATION, run_hashes, text_chunks, words

#: Words in the shortest stretch of text that items are looked for in.
SHORTEST = 32
#: Items in one broadcast index; a larger benchmark is searched index by index.
INDEX_ITEMS = 20_000
#: BM25 saturation and length constants; postings that share one maximum.
K1, B, POSTINGS = 1.2, 0.75, 64
_KIND = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def split_answer(text: str) -> tuple[str, str]:
    """An item's question and answer: all but its last sentence, and that; a lone sentence is a question."""
    ends = [m.end() for m in re.finditer(r"[.!?]+\s+", text.strip())]
    return (text.strip()[: ends[-1]], text.strip()[ends[-1]:]) if ends else (text.strip(), "")


def _hashed(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's words."""
    out = []
    for _, data, bounds in text_chunks(pa.array(texts, pa.string())):
        starts, ends, per_text = words(data, bounds, PUNCTUATION)
        out += np.split(run_hashes(data, starts, ends), per_text[1:-1])
    return out


def _pairs(terms: np.ndarray) -> set:
    """Word pairs; the word itself if there is only one."""
    terms = terms.tolist()
    return set(zip(terms, terms[1:])) if len(terms) > 1 else set(terms)


class Benchmark:
    """How many items there are, how long they are on average, and how many have each term."""

    def __init__(self):
        self.items, self.words, self.spread = 0, 0, Counter()

    def add(self, texts: list[str]) -> None:
        for terms in _hashed(texts):
            self.items += 1
            self.words += len(terms)
            self.spread.update(np.unique(terms).tolist())

    def weights(self, terms: np.ndarray) -> dict[int, float]:
        """The BM25 weights of an item's terms as parts of their sum."""
        damp = K1 * (1 - B + B * len(terms) * self.items / max(self.words, 1))
        raw = {t: np.log(1 + (self.items - self.spread[t] + 0.5) / (self.spread[t] + 0.5)) * n * (K1 + 1) / (n + damp)
               for t, n in Counter(terms.tolist()).items()}
        total = sum(raw.values())
        return {t: w / total for t, w in raw.items()}


class ItemIndex:
    """Postings of items of similar length, with each term's best weight overall and by posting block."""

    def __init__(self, ids: list[int], questions: list[np.ndarray], answers: list[np.ndarray], stretch: int,
                 benchmark: Benchmark, threshold: float):
        self.ids, self.stretch, self.threshold = ids, stretch, threshold
        self.questions, self.answers = [_pairs(x) for x in questions], [_pairs(x) for x in answers]
        postings: dict[int, list] = {}
        for i, parts in enumerate(zip(questions, answers)):
            for t, w in benchmark.weights(np.concatenate(parts)).items():
                postings.setdefault(t, []).append((i, w))
        self.terms = np.array(sorted(postings), np.uint64)
        self.items = [[i for i, _ in postings[t]] for t in self.terms.tolist()]
        self.weights = [[w for _, w in postings[t]] for t in self.terms.tolist()]
        self.best = np.array([max(w) for w in self.weights])
        self.block_best = [[max(w[k: k + POSTINGS]) for k in range(0, len(w), POSTINGS)] for w in self.weights]
        self._part_terms(len(ids))

    def _part_terms(self, n: int) -> None:
        """Sets the common terms apart: together they give no item half of the threshold."""
        self.common_part, self.telling = np.zeros(n), np.ones(len(self.terms), bool)
        for t in sorted(range(len(self.terms)), key=lambda t: -len(self.items[t])):
            part = self.common_part[self.items[t]] + self.weights[t]
            if part.max() < self.threshold / 2:
                self.common_part[self.items[t]], self.telling[t] = part, False
        sizes = np.array([len(x) if k else 0 for x, k in zip(self.items, self.telling)], np.int64)
        self.first, self.sizes = np.cumsum(sizes) - sizes, sizes
        self.flat_items = np.array([i for x, k in zip(self.items, self.telling) if k for i in x], np.int64)
        self.flat_weights = np.array([w for x, k in zip(self.weights, self.telling) if k for w in x])

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that score the threshold or more for a passage's distinct terms (block-max WAND)."""
        cursors, found, end = [[self.items[t][0], 0, t] for t in terms], [], len(self.ids)
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for k, (_, _, t) in enumerate(cursors):
                bound += self.best[t]
                if bound >= self.threshold:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            near, jump = 0.0, end
            for _, at, t in cursors[: pivot + 1]:
                at = bisect_left(self.items[t], item, at)
                if at < len(self.items[t]):
                    near += self.block_best[t][at // POSTINGS]
                    jump = min(jump, self.items[t][min(len(self.items[t]), (at // POSTINGS + 1) * POSTINGS) - 1] + 1)
            if near < self.threshold:  # no item up to the end of these blocks can score enough
                target = max(item + 1, min(jump, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end))
            else:
                score = 0.0
                for _, at, t in cursors[: pivot + 1]:
                    at = bisect_left(self.items[t], item, at)
                    if at < len(self.items[t]) and self.items[t][at] == item:
                        score += self.weights[t][at]
                if score >= self.threshold - 1e-9:
                    found.append((item, score))
                target = item + 1
            moved = []
            for c in cursors[: pivot + 1]:
                at = bisect_left(self.items[c[2]], target, c[1])
                if at < len(self.items[c[2]]):
                    moved.append([self.items[c[2]][at], at, c[2]])
            cursors = moved + cursors[pivot + 1:]
        return found

    def passages(self, places: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Passages that may score enough, by the telling terms' exact part and the common terms' bound.

        ``places`` has the stretch of text that each known term lies in.  A passage is two
        adjacent stretches, each as long as the longest item here, so every item lies whole in one.
        """
        sizes = self.sizes[terms]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[terms] - (ends - sizes), sizes)
        key = np.repeat(places, sizes) * len(self.ids) + self.flat_items[at]
        keys, inverse = np.unique(np.concatenate([key, key - len(self.ids)]), return_inverse=True)
        sums = np.bincount(inverse, np.tile(self.flat_weights[at], 2), len(keys))
        enough = sums + self.common_part[keys % len(self.ids)] >= self.threshold - 1e-9
        return np.unique(keys[enough] // len(self.ids))

    def leaks(self, hashes: np.ndarray, per_text: np.ndarray, overlap: float) -> Iterator[tuple[int, int, tuple]]:
        """``(text, item id, (score, question overlap, answer overlap))`` for passages that hold an item.

        ``hashes`` are the words of some texts, ``per_text`` the texts' bounds in them.
        """
        place = np.arange(len(hashes)) - np.repeat(per_text[:-1], np.diff(per_text))
        stretches = np.append(0, np.cumsum(-(-np.diff(per_text) // self.stretch) + 1)) + 1
        stretch = np.repeat(stretches[:-1], np.diff(per_text)) + place // self.stretch
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[term] == hashes
        telling = np.flatnonzero(known & self.telling[term])
        for passage in self.passages(stretch[telling], term[telling]):
            a, b = np.searchsorted(stretch, (passage, passage + 2))
            inside = _pairs(hashes[a:b]) | set(hashes[a:b].tolist())
            text = int(np.searchsorted(stretches, passage + 1, "right")) - 1
            for item, score in self.search(np.unique(term[a:b][known[a:b]]).tolist()):
                shares = [len(x & inside) / len(x) if x else 1.0 for x in (self.questions[item], self.answers[item])]
                if min(shares) >= overlap:
                    yield text, self.ids[item], (score, *shares)


def build_indexes(rows: list[tuple[int, str]], benchmark: Benchmark, threshold: float) -> list[ItemIndex]:
    """An index for each class of item lengths: up to 32 words, up to 64 and so on."""
    questions, answers = (_hashed(list(x)) for x in zip(*(split_answer(text) for _, text in rows)))
    classes: dict[int, list[int]] = {}
    for i, parts in enumerate(zip(questions, answers)):
        classes.setdefault(max(SHORTEST, 1 << (sum(map(len, parts)) - 1).bit_length()), []).append(i)
    return [ItemIndex([rows[i][0] for i in own], [questions[i] for i in own], [answers[i] for i in own], stretch, benchmark, threshold)
            for stretch, own in sorted(classes.items())]


def text_leaks(indexes: list[ItemIndex], texts: pa.Array, overlap: float) -> list[list[dict]]:
    """For each text, the items that it holds, each with its best passage's figures."""
    out: list[dict] = [{} for _ in range(len(texts))]
    for first, data, bounds in text_chunks(texts):
        starts, ends, per_text = words(data, bounds, PUNCTUATION)
        hashes = run_hashes(data, starts, ends)
        for index in indexes:
            for text, item, figures in index.leaks(hashes, per_text, overlap):
                out[first + text][item] = max(figures, out[first + text].get(item, figures))
    names = ("score", "question_overlap", "answer_overlap")
    return [[{"item_id": item, **dict(zip(names, x))} for item, x in sorted(found.items())] for found in out]


def find_leaks(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
               threshold: float = 0.6, overlap: float = 0.6) -> Column:
    """The benchmark items that each text holds, as an array of structs, empty if none.

    An item counts when a passage of the text reaches ``threshold`` of the item's full BM25 score
    and holds at least ``overlap`` of the word pairs of its question and of its answer.  Case and
    punctuation don't matter.  NULL and empty texts hold nothing; items without id or words are
    ignored, repeated ones count once.
    """
    rows = items.where(F.col(id_col).isNotNull() & F.col(text_col).rlike(r"[\p{L}\p{N}]")).select(F.col(id_col).cast("long"), text_col)
    rows = rows.distinct().orderBy(*rows.columns)
    benchmark = Benchmark()
    for block in _blocks(rows):
        benchmark.add([text for _, text in block])
    found = [_searcher(items.sparkSession, build_indexes(block, benchmark, threshold), overlap)(text) for block in _blocks(rows)]
    if not found:
        return F.array().cast(_KIND)
    return F.concat(*found) if len(found) > 1 else found[0]


def _blocks(rows: DataFrame) -> Iterator[list]:
    """The rows in blocks of ``INDEX_ITEMS``, fetched from one partition at a time."""
    fetched = iter(rows.toLocalIterator())
    while block := list(islice(fetched, INDEX_ITEMS)):
        yield block


def _searcher(spark: SparkSession, indexes: list[ItemIndex], overlap: float):
    held = spark.sparkContext.broadcast(indexes)

    def search(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))])
        return pa.array(text_leaks(held.value, texts, overlap), pa.list_(kind))

    return F.arrow_udf(search, _KIND)

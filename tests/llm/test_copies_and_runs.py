"""Exact duplicates, periodic runs and whitened vectors, against plain versions of each."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import runs
from riskloom.llm.recipes import exact_duplicates
from riskloom.llm.runs import Grammar, find_runs, periodic_runs
from riskloom.llm.whitening import whiten


def test_exact_duplicates_equal_a_plain_grouping(spark):
    rng = random.Random(2)
    sentences = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(5, 90))) + "." for _ in range(30)]
    texts = [" ".join(rng.choices(sentences, k=rng.choice((1, 2, 40, 200)))) for _ in range(40)]
    texts += [t.replace(" ", rng.choice(("\n", "  ", ""))) for t in texts[:25]] + [None, "", " \t\x0b", "x" * 9000, "x" * 9001, "x" * 9000 + "\n", "a b", "ab"]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_size long").repartition(5)
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(flat.encode()).hexdigest())
                  for flat, g in groups.items() for _, i in g)
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == want
    # Codes that many different chunks share must not change anything.
    assert sorted(map(tuple, exact_duplicates(docs, lambda c: F.length(c).cast("long") % 7).collect())) == want


def test_exact_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "ab"), (3, "ab"), (None, "c"), (5, "c")], "doc_id long, text string")
    found = sorted(exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert [tuple(r) for r in found] == [(3, None, 3, False), (3, None, 3, False), (5, 5, 2, True), (None, 5, 2, False), (None, None, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def plain_runs(words):
    """Every run by comparing all words with those a period on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_grammar_extensions_equal_word_by_word_comparison():
    rng = random.Random(7)
    for _ in range(60):
        words = [rng.randrange(2) for _ in range(rng.randint(2, 90))] + [-1]
        pairs = [(i, j) for j in range(len(words)) for i in range(j)]
        want = [next(k for k in range(len(words)) if words[i + k] != words[j + k]) for i, j in pairs]
        assert Grammar(np.array(words)).common(*np.array(pairs).T).tolist() == want


def test_runs_equal_word_by_word_comparison():
    rng = random.Random(5)
    for _ in range(500):
        words = [rng.randrange(rng.choice((1, 2, 3, 5))) for _ in range(rng.randint(1, 80))]
        if rng.random() < 0.5:
            words = words[:20] + words[: rng.randint(1, 9)] * 9 + words[:7]
        assert list(map(tuple, find_runs(np.array([*words, -1]), len(words)).tolist())) == plain_runs(words)


def test_periodic_runs_of_texts(spark, monkeypatch):
    monkeypatch.setattr(runs, "PIECE", 50)
    long_text = "start " + "one two\tthree " * 3000 + "end"
    rows = [(1, "go go  go go\ngo go stop"), (2, None), (3, " \n"), (4, "a b c"), (5, long_text), (5, long_text), (None, "é é é é é é")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    found = sorted(periodic_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    whole = (5, 1, 1, 9000, 3, 3000000, digest("1,9000,3\n"), digest("start one two three end"))
    assert [tuple(r) for r in found] == [
        (1, 1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("go stop")), (2, 0, None, None, None, None, digest(""), digest("")),
        (3, 0, None, None, None, None, digest(""), digest("")), (4, 0, None, None, None, None, digest(""), digest("a b c")),
        whole, whole, (None, 1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("é"))]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_whitening_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).round(3).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 150 + vectors[:50]))
    odd = [(900, None), (901, []), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [1.0] * 5), (906, [1e30] * 6)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, n int").repartition(4)
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    for weigh_copies, fit in ((False, np.unique(x, axis=0)), (True, x)):
        found = whiten(df, components=4, weigh_copies=weigh_copies).toPandas()
        centre = fit.mean(axis=0)
        values, axes = np.linalg.eigh(np.cov((fit - centre).T, bias=True))
        want = (x - centre) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        got = found.pivot(index="vec_id", columns="component", values="whitened")
        assert got.index.tolist() == [i for i, _ in rows] and got.columns.tolist() == [1, 2, 3, 4]
        assert np.allclose(np.abs(got.to_numpy()), np.abs(want), atol=1e-9)
        one = found[found.component == 1].sort_values("vec_id")
        assert (one.n == len(fit)).all() and (one.deviation == ((x * len(fit) - fit.sum(axis=0)) ** 2).sum(axis=1)).all()
        assert np.allclose(one.explained, values[-1] / values.sum()) and found.identity_error.max() < 1e-9
    assert whiten(df.limit(0)).count() == whiten(df.where("vec_id = 1")).count() == 0

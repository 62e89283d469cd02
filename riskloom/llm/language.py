"""Language identification with averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import text_chunks

#: Rows per language that the model is fitted on at most, on average.
ROWS_PER_LANGUAGE = 700
BUCKETS, DIMENSIONS, SIZES = 1 << 14, 16, (2, 3, 4)
UNKNOWN = "und"
#: Letters keep their (lower-cased) byte; every other ASCII byte counts as a word boundary.
_LETTER = np.full(256, 0x20, np.uint32)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"): ord("z") + 1] = _LETTER[ord("A"): ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def subwords(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword size: the buckets of all subwords, and their bounds for each text.

    A subword is a run of 2 to 4 bytes inside a word, where its first or last byte may be the
    boundary of the word.
    """
    padded = np.full(len(data) + len(bounds) + 1, 0x20, np.uint32)
    starts = bounds[:-1] + np.arange(1, len(bounds))
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded[place] = _LETTER[data]
    inner = padded != 0x20
    for size in SIZES:
        n = len(padded) - size + 1
        code = np.full(n, size, np.uint32)
        for j in range(size):
            code = code * np.uint32(0x01000193) ^ padded[j: j + n]
        ok = inner[:n] | inner[size - 1:] if size == 2 else inner[1: n + 1]
        for j in range(2, size - 1):
            ok = ok & inner[j: j + n]
        at = np.flatnonzero(ok)
        code = code[at]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        ends = np.searchsorted(at, np.append(starts - 1, len(padded)))
        yield (code >> np.uint32(18)).astype(np.int64), ends


def _counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Subword buckets and their shares for each text."""
    for _, data, bounds in text_chunks(texts):
        parts = list(subwords(data, bounds))
        for i in range(len(bounds) - 1):
            found = np.concatenate([codes[ends[i]: ends[i + 1]] for codes, ends in parts])
            buckets, counts = np.unique(found, return_counts=True)
            yield buckets.astype(np.int32), (counts / max(1, len(found))).astype(np.float32)


def _subword_shares(texts: pa.Array) -> pa.Array:
    rows = [{"buckets": b, "shares": s} for b, s in _counts(texts)]
    return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))


class LanguageModel:
    """Scores of texts for the languages it has learned.

    ``table`` holds, for each subword bucket, its embedding's share in every language's logit.
    Probabilities are softened by ``temperature``; below ``threshold`` a text is rejected.
    """

    def __init__(self, languages: list[str], table: np.ndarray, bias: np.ndarray,
                 temperature: float, threshold: float):
        self.languages, self.table, self.bias = languages, table, bias
        self.temperature, self.threshold = temperature, threshold

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(self.languages)))
        for first, data, bounds in text_chunks(texts):
            sums, n = np.zeros((len(bounds) - 1, len(self.languages))), np.zeros(len(bounds) - 1)
            for codes, ends in subwords(data, bounds):
                n += np.diff(ends)
                for k in range(len(self.languages)):
                    run = np.append(0.0, np.cumsum(self.table[k][codes], dtype=np.float64))
                    sums[:, k] += np.diff(run[ends])
            out[first: first + len(sums)] = sums / np.maximum(n, 1)[:, None]
        return softmax((out + self.bias) / self.temperature)

    def predict(self, text: Column) -> Column:
        """``struct(lang, score, accepted)`` for each text.

        ``lang`` is ``und``, with score 0, for NULL and for texts without a letter; these and
        texts whose score is below the calibrated threshold are not accepted.
        """
        model = self

        @F.arrow_udf("struct<lang:string,score:double>")
        def scored(texts: pa.Array) -> pa.Array:
            p = model.probabilities(texts)
            best = p.argmax(axis=1) if len(p) else np.zeros(0, int)
            names = pa.array([model.languages[k] for k in best], pa.string())
            return pa.StructArray.from_arrays([names, pa.array(p.max(axis=1) if len(p) else [], pa.float64())], ["lang", "score"])

        found = scored(text)
        has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.struct(
            F.when(has_letter, found["lang"]).otherwise(UNKNOWN).alias("lang"),
            F.when(has_letter, found["score"]).otherwise(0.0).alias("score"),
            (has_letter & (found["score"] >= self.threshold)).alias("accepted"))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True)) if len(x) else x
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Fits on about ``ROWS_PER_LANGUAGE`` rows of each language, picked by a hash of their id.

    Rows whose id, text or language is NULL teach nothing.  Only subword shares of the picked
    rows reach the driver, where stochastic gradient descent runs in numpy.  A fifth of them is
    held back to set the temperature and the rejection threshold.  Without any labelled row
    every text gets ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1), 1.0, 1.1)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, ROWS_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    shares_of = F.arrow_udf(_subword_shares, "struct<buckets:array<int>,shares:array<float>>")
    rows = (known.where(draw < share[F.col(lang_col)])
            .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), shares_of(F.col(text_col)).alias("f"))
            .toArrow().sort_by([("id", "ascending"), ("lang", "ascending")]))
    languages = sorted(sizes)
    places = {x: k for k, x in enumerate(languages)}
    target = np.array([places[x] for x in rows["lang"].to_pylist()], int)
    features = [(np.asarray(x["buckets"].values), np.asarray(x["shares"].values)) for x in rows["f"].combine_chunks()] if len(rows) else []
    return _descend(languages, features, target, epochs, np.random.default_rng(seed))


def _descend(languages: list[str], features: list, target: np.ndarray, epochs: int,
             rng: np.random.Generator) -> LanguageModel:
    order = rng.permutation(len(target))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for i in rng.permutation(used):
            buckets, shares = features[i]
            if not len(buckets):
                continue
            pooled = shares @ embedding[buckets]
            error = softmax((pooled @ weights + bias)[None])[0]
            error[target[i]] -= 1
            back = weights @ error
            weights -= 0.05 * rate * np.outer(pooled, error)
            bias -= 0.001 * rate * error
            embedding[buckets] -= rate * np.outer(shares, back)
    table = (embedding @ weights).T.copy()
    held = held if len(held) >= 20 else used
    logits = np.array([table[:, b] @ s + bias for b, s in (features[i] for i in held)]).reshape(-1, len(languages))
    truth = target[held]

    def loss(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.1, 10, 41), key=loss) if len(truth) else 1.0
    best = softmax(logits / temperature).max(axis=1) if len(truth) else np.ones(1)
    # Ordinary texts must pass, so at most one in a thousand held-back rows may fall below.
    return LanguageModel(languages, table, bias, float(temperature), float(min(0.5, np.quantile(best, 0.001))))

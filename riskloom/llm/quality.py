"""Document quality from random-indexing word vectors and a small calibrated neural network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import mix, run_hashes, text_chunks

#: Labelled rows that the network is fitted on at most, picked by a hash of their id.
LABELLED_ROWS = 8000
#: Hashed vocabulary, vector length, and non-zero entries of a word's random index vector.
VOCABULARY, DIMENSIONS, NONZERO = 1 << 14, 32, 2
HIDDEN = 24
_SLICES = 64
_KINDS = np.full(256, 1, np.uint8)  # 0 space, 1 other signs, 2 digits, 3 small letters, 4 capitals
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[ord("0"): ord("9") + 1] = 2
_KINDS[ord("a"): ord("z") + 1] = _KINDS[0x80:] = 3
_KINDS[ord("A"): ord("Z") + 1] = 4


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary places of all tokens, and the tokens' bounds of each text.

    A token is a run of letters, of digits or of other signs; one capital may open a word.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    kind = _KINDS[data]
    change = np.append(True, kind[1:] != kind[:-1])
    change[bounds[(bounds < len(data))]] = True
    opens = np.flatnonzero(change)
    single = np.append(np.diff(opens) == 1, False) & (kind[opens] == 4)
    joined = np.flatnonzero(single[:-1] & (kind[opens[1:]] == 3) & ~np.isin(opens[1:], bounds)) + 1 if len(opens) > 1 else []
    starts = np.delete(opens, joined)
    ends = np.append(starts[1:], len(data))
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    return (run_hashes(data, starts, ends, fold=False) % np.uint64(VOCABULARY)).astype(np.int64), np.searchsorted(starts, bounds)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each word's random index vector."""
    draws = mix(np.arange(1, VOCABULARY * NONZERO + 1, dtype=np.uint64)).reshape(VOCABULARY, NONZERO)
    return (draws % np.uint64(DIMENSIONS)).astype(np.int64), np.where(draws >> np.uint64(63), 1.0, -1.0)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' index vectors for each word, in slices of the vocabulary."""
    places, signs = _index_vectors()
    total = np.zeros(VOCABULARY * DIMENSIONS)
    for batch in batches:
        for _, data, bounds in text_chunks(batch.column(0)):
            words, per_text = tokens(data, bounds)
            if len(words) < 2:
                continue
            inside = np.ones(len(words), bool)
            inside[per_text[per_text < len(words)]] = False  # no pair reaches into the next text
            left, right = words[:-1][inside[1:]], words[1:][inside[1:]]
            for a, b in ((left, right), (right, left)):
                for k in range(NONZERO):
                    total += np.bincount(a * DIMENSIONS + places[b, k], signs[b, k], len(total))
    parts = total.astype(np.float32).reshape(_SLICES, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES)), pa.array([x.tobytes() for x in parts], pa.binary())],
                                     names=["slice", "sums"])


def _summed(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(VOCABULARY * DIMENSIONS // _SLICES)
    for batch in batches:
        for x in batch.column("sums"):
            total += np.frombuffer(x.as_buffer(), np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())],
                                     names=["slice", "sums"])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit-length context vectors of the hashed vocabulary, from every text of ``docs``.

    Tasks add up their texts' co-occurrences in an array of fixed size (2 MB), so what reaches
    the driver does not grow with the corpus.
    """
    rows = (docs.select(text_col).mapInArrow(_contexts, "slice long, sums binary")
            .groupBy("slice").applyInArrow(_summed, "slice long, sums binary").toArrow().sort_by("slice"))
    if not len(rows):
        return np.zeros((VOCABULARY, DIMENSIONS), np.float32)
    sums = np.frombuffer(b"".join(rows["sums"].to_pylist()), np.float64).reshape(VOCABULARY, DIMENSIONS)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text, the mean's length, the mean similarity of a word to the
    next one, and the logarithm of the word count.

    The word vectors have unit length, so both means are near 1 when a text repeats itself.
    """
    out = np.zeros((len(texts), vectors.shape[1] + 3))
    for first, data, bounds in text_chunks(texts):
        words, ends = tokens(data, bounds)
        for i in range(len(bounds) - 1):
            found = words[ends[i]: ends[i + 1]]
            if len(found):
                each = vectors[found]
                mean, follow = each.mean(axis=0), np.vdot(each[1:], each[:-1]) / len(found)
                out[first + i] = [*mean, np.linalg.norm(mean), follow, np.log(len(found))]
    return out


class QualityModel:
    """Two dense layers over pooled word vectors; logits are divided by ``temperature``."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], scale: tuple, temperature: float = 1.0):
        self.vectors, self.layers, self.scale, self.temperature = vectors, layers, scale, temperature

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.scale[0]) / self.scale[1] @ w1 + b1) @ w2 + b2

    def score(self, text: Column) -> Column:
        """The probability that a text is good; NULL and empty texts get that of no words."""
        model = self

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            z = model.logits(pooled(texts, model.vectors)) / model.temperature
            return pa.array(1 / (1 + np.exp(-np.clip(z, -50, 50))), pa.float64())

        return scored(text)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", epochs: int = 60, seed: int = 11) -> QualityModel:
    """Word vectors from all of ``docs``, and a network fitted on labelled ones.

    Uses at most ``LABELLED_ROWS`` ids of ``labels``.  NULL ids and labels are ignored; an id
    with several labels takes the rounded mean, ties good.  A fifth of the rows sets the temperature.  Without
    labelled rows every score is 0.5.
    """
    vectors = word_vectors(docs, text_col)
    picked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg((F.avg(label_col) >= 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS))

    @F.arrow_udf("array<double>")
    def pool(texts: pa.Array) -> pa.Array:
        return pa.array(list(pooled(texts, vectors)), pa.list_(pa.float64()))

    # The broadcast side has LABELLED_ROWS rows at most.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
            .select("id", "label", pool("text").alias("x")).toArrow().sort_by("id"))
    if not len(rows):
        none = [np.zeros((DIMENSIONS + 3, 1)), np.zeros(1), np.zeros(1), 0.0]
        return QualityModel(vectors, none, (0.0, 1.0))
    x = np.array(rows["x"].to_pylist())
    return _descend(vectors, x, rows["label"].to_numpy().astype(float), epochs, np.random.default_rng(seed))


def _descend(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, epochs: int, rng: np.random.Generator) -> QualityModel:
    """Adam on the logistic loss, then the temperature with the least loss on held-back rows."""
    order = rng.permutation(len(y))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    layers = [rng.normal(0, 0.3, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    model = QualityModel(vectors, layers, (x[used].mean(axis=0), x[used].std(axis=0) + 1e-6))
    z = (x - model.scale[0]) / model.scale[1]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            hidden = np.tanh(z[batch] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (1 - hidden ** 2)
            step += 1
            for k, g in enumerate((z[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * layers[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                layers[k] -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    held = held if len(held) >= 20 else used
    out, sign = model.logits(x[held]), 2 * y[held] - 1
    model.temperature = float(min(np.geomspace(0.2, 10, 41), key=lambda t: np.logaddexp(0, -sign * out / t).mean()))
    return model

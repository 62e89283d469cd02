"""Whitening of embedding vectors over their distinct values.

Equal vectors are grouped first.  The covariance is fitted on the groups, each weighing one or as
many as it has members, every distinct vector is whitened once, and the results are joined back to
the rows.  Vectors are put on a grid of whole numbers, so that equality and sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.groups import join_groups
from riskloom.llm.storage import written

#: A component whose variance is below this share of the largest one is noise and left out.
NO_VARIANCE = 1e-12
#: Entries from this size on take no part; the grid of smaller ones is exact in a double.
LIMIT = 2.0 ** 31


def whiten(vectors: DataFrame, components: int = 16, weigh_copies: bool = False, steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row for each vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``; each entry ``c`` becomes the whole number
    ``floor(steps * c) + shift``.  Vectors that are NULL or empty, or hold entries that are NULL,
    not finite or 2^31 and more in size, are left out, and so are those of another length than
    most distinct vectors have (of lengths equally frequent, the greater counts).  Repeated rows
    give repeated results.  ``n`` is the weight of all distinct vectors: their number or, with
    ``weigh_copies``, that of their rows.  ``deviation`` is the exact sum over dimensions of
    ``(n * x - sum)^2``, NULL beyond 64 bits.  Components without variance are left out: an empty
    table, or one with a single distinct vector, gives no rows.  ``identity_error`` tells how far the
    covariance of the whitened vectors is from the identity, in its worst entry.

    The driver holds one matrix of dimension by dimension and nothing that grows with the rows.
    """
    entry = F.col("embedding")
    usable = F.coalesce(F.size(entry) > 0, F.lit(False)) & F.forall(
        entry, lambda c: F.coalesce((F.abs(c) < LIMIT) & ~F.isnan(c), F.lit(False)))
    rows = vectors.where(usable).select(
        "vec_id", F.transform(entry, lambda c: F.floor(c.cast("double") * steps) + shift).alias("x"))
    distinct = written(rows.groupBy("x").agg(F.count("*").alias("copies")), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths.size if lengths else 1
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    distinct = distinct.where(F.size("x") == size).withColumn("weight", weight)
    n, sums = _sums(distinct, "x", size)
    values, axes = np.linalg.eigh(_covariance(distinct, "x", n, sums))
    order = np.argsort(-values)[:components]
    order = order[values[order] > NO_VARIANCE * max(values.max(), 0)]
    scaled = axes[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            far = x * n - sums
            square, rough = (far * far).sum(axis=1), (far.astype(float) ** 2).sum(axis=1)
            yield pa.record_batch([
                *(batch.column(c) for c in ("x", "copies", "weight")), pa.array(square, mask=rough > 2.0 ** 62.99),
                _lists(far / n @ scaled)], ["x", "copies", "weight", "deviation", "whitened"])

    whitened = written(distinct.mapInArrow(project, "x array<long>, copies long, weight long, deviation long, whitened array<double>"), "whitened")
    error = 0.0
    if len(order):
        _, total = _sums(whitened, "whitened", len(order))
        error = float(np.abs(_covariance(whitened, "whitened", n, total) - np.eye(len(order))).max())
    share = F.array(*[F.lit(float(v)) for v in values[order] / max(values.sum(), 1e-300)]).cast("array<double>")
    return (join_groups(rows, whitened, ["x"], "copies")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _sums(vectors: DataFrame, column: str, size: int) -> tuple[int, np.ndarray]:
    """Total weight, and the weighted sum of each dimension; sums of whole numbers are exact."""
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = 0, 0
        for batch in batches:
            w = batch.column("weight").to_numpy()
            weight, total = weight + int(w.sum()), total + (_matrix(batch.column(column), size) * w[:, None]).sum(axis=0)
        if weight:
            yield pa.record_batch([pa.array(np.arange(size)), pa.array(np.full(size, weight)), pa.array(total)], ["at", "weight", "total"])

    found = (vectors.select(column, "weight").mapInArrow(partial, f"at long, weight long, total {kind}")
             .groupBy("at").agg(F.sum("weight"), F.sum("total")).orderBy("at").collect())
    return (found[0][1], np.array([r[2] for r in found])) if found else (1, np.zeros(size, np.int64))


def _covariance(vectors: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """The weighted covariance, divisor ``n``; vectors are centred before they are multiplied."""
    size = len(sums)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (_matrix(batch.column(column), size) * n - sums) / n
            total += centred.T @ (centred * batch.column("weight").to_numpy()[:, None])
        yield pa.record_batch([pa.array(np.arange(size)), _lists(total)], ["at", "line"])

    def added(table: pa.Table) -> pa.Table:
        line = _matrix(table.column("line").combine_chunks(), size).sum(axis=0)
        return pa.table({"at": table.column("at")[:1], "line": _lists(line[None, :])})

    kind = "at long, line array<double>"
    found = vectors.select(column, "weight").mapInArrow(partial, kind).groupBy("at").applyInArrow(added, kind).collect()
    matrix = np.zeros((size, size))
    for r in found:
        matrix[r.at] = r.line
    return matrix / n

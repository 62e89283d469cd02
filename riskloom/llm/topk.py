"""Exact top-k inner-product search with ball trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the executors at a time, vectors in one tree, and vectors in a leaf.
QUERY_BLOCK, SHARD_ROWS, LEAF_ROWS = 8192, 16384, 128


class BallTree:
    """Vectors in nested balls; a ball bounds the inner product of a query with all it holds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors = vectors
        self.nodes: list[tuple] = []  # centre, radius, first, last, left child, right child
        self._split(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _split(self, first: int, last: int) -> int:
        rows = self.vectors[self.order[first:last]]
        centre = rows.mean(axis=0)
        away = np.linalg.norm(rows - centre, axis=1)
        at = len(self.nodes)
        self.nodes.append((centre, away.max(), first, last, -1, -1))
        if last - first > LEAF_ROWS and away.max() > 0:
            far = rows[away.argmax()]
            other = rows[np.linalg.norm(rows - far, axis=1).argmax()]
            half = (last - first) // 2
            self.order[first:last] = self.order[first:last][np.argpartition(rows @ (other - far), half)]
            left, right = self._split(first, first + half), self._split(first + half, last)
            self.nodes[at] = (centre, away.max(), first, last, left, right)
        return at


class TopK:
    """The best vectors so far of every query; its k-th score prunes all trees searched later."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.largest = np.abs(queries).max(initial=0)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.full = np.full(len(ids), -np.inf)

    def search(self, tree: BallTree) -> None:
        self.exact = self.largest * np.abs(tree.vectors).max(initial=0) * tree.vectors.shape[1] < 2 ** 53
        self._visit(tree, 0, np.arange(len(self.own)))

    def _bound(self, tree: BallTree, node: int, rows: np.ndarray) -> np.ndarray:
        centre, radius = tree.nodes[node][:2]
        reach = self.norms[rows] * radius
        return self.queries[rows] @ centre + reach + 1e-9 * (reach + self.norms[rows] * np.linalg.norm(centre)) + 1e-6

    def _visit(self, tree: BallTree, node: int, rows: np.ndarray) -> None:
        rows = rows[self._bound(tree, node, rows) >= self.full[rows]]
        if not len(rows):
            return
        _, _, first, last, left, right = tree.nodes[node]
        if left < 0:
            for a in range(first, last, 4 * LEAF_ROWS):
                self._offer(rows, tree.ids[a: min(last, a + 4 * LEAF_ROWS)], tree.vectors[a: min(last, a + 4 * LEAF_ROWS)])
            return
        # Each query goes to the child with its higher bound first.
        prefers = self._bound(tree, left, rows) >= self._bound(tree, right, rows)
        for child, group in ((left, rows[prefers]), (right, rows[~prefers]), (right, rows[prefers]), (left, rows[~prefers])):
            if len(group):
                self._visit(tree, child, group)

    def _offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        queries = self.queries[rows]
        scores = (queries @ vectors.T if self.exact else queries.astype(np.int64) @ vectors.T.astype(np.int64)).astype(np.int64)
        own = self.own[rows][:, None] == ids
        better = ((scores >= self.full[rows][:, None]) & ~own).any(axis=1)
        rows, scores, own = rows[better], scores[better], own[better]
        scores = np.concatenate([self.scores[rows], np.where(own, np.iinfo(np.int64).min, scores)], axis=1)
        names = np.concatenate([self.ids[rows], np.where(own, np.iinfo(np.int64).max, ids)], axis=1)
        # ~score reverses the order without overflow.
        order = np.lexsort((names, ~scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(names, order, 1)
        last = self.scores[rows, -1].astype(float)
        self.full[rows] = np.where(self.ids[rows, -1] == np.iinfo(np.int64).max, -np.inf, last)

    def rows(self) -> pa.RecordBatch:
        real = self.ids != np.iinfo(np.int64).max
        query = np.broadcast_to(self.own[:, None], real.shape)[real]
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(self.ids[real]), pa.array(self.scores[real])],
                                          names=["query_id", "id", "score"])


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors as whole numbers held in doubles."""
    values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return batch.column(0).to_numpy(zero_copy_only=False), values.reshape(batch.num_rows, -1)


def _searching(queries, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size = TopK(*queries.value, k), [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(_matrix(batch))
                size += batch.num_rows
            if size >= SHARD_ROWS:
                best.search(BallTree(*map(np.concatenate, zip(*held))))
                held, size = [], 0
        if held:
            best.search(BallTree(*map(np.concatenate, zip(*held))))
        yield best.rows()

    return run


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
          k: int = 10, scale: int = 1024) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the k rows with the largest inner product of each query.

    Components become ``floor(scale * x)``, so scores are whole numbers and exact.  Ties go to the
    smaller id.  Every task builds ball trees over its rows and keeps each query's k-th score from
    tree to tree; the tasks' candidates are merged by query.  Queries are read in blocks of about
    ``QUERY_BLOCK``, which bounds what is broadcast.

    NULL and empty vectors and those with NULL or non-finite components take no part, nor do rows
    with a NULL id.  Only vectors as long as the query's are its candidates, other than rows with
    its own id.  A repeated query id is asked once, with its smallest vector; repeated candidate
    rows all count.
    """
    spark = vectors.sparkSession
    usable = F.expr(f"size(`{vector_col}`) > 0 and forall(`{vector_col}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & usable)
    asked = rows.where(is_query).select(F.col(id_col).cast("long").alias("id"), whole.alias("v"))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), whole.alias("v"))
    asked = asked.groupBy("id").agg(F.min("v").alias("v"))
    found = None
    for size, count in sorted(asked.groupBy(F.size("v")).count().collect()):
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            part = asked.where((F.size("v") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
            if not len(part):
                continue
            queries = spark.sparkContext.broadcast(_matrix(part.combine_chunks().to_batches()[0]))
            one = rows.where(F.size("v") == size).mapInArrow(_searching(queries, k), "query_id long, id long, score long")
            found = one if found is None else found.union(one)
    if found is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))

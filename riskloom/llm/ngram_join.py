"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold.  All
n-grams are put in one global order, rarest first, and the order is cut vertically into
fragments.  A linking pair must share an n-gram among the first few of both documents, so only
those are shuffled to find candidate pairs; the overlap of a candidate pair is counted in every
fragment separately and summed per pair, so no task ever holds two whole sets of a huge text.

Groups of copies stay cheap.  Equal sets share one node from the start.  Members of a group
that share an n-gram are first compared with one pivot only; afterwards just the pairs that lie
in different components are compared, so a group of near copies never expands into all pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.storage import written
from riskloom.llm.text import mix, shingle_sets

#: Frequent n-grams that get a place of their own in the global order (2 MB when broadcast).
RANKED = 1 << 17
#: N-grams counted at a time within a task, and the count in such a block that is worth reporting.
COUNT_BLOCK, COUNT_FLOOR = 1 << 22, 8
#: Prefix n-grams held by a task before they are handed on, and those meant for one bucket.
PREFIX_BLOCK, BUCKET = 1 << 20, 1 << 19
#: Fragments of the n-gram order, by hash; the frequent n-grams form one more.
FRAGMENTS = 8
_ENTRY = np.dtype([("shingle", "i8"), ("node", "i8"), ("size", "i4"), ("place", "i4")])


def _profile(width: int):
    """Per text its set size and node; per block of n-grams those that many texts share."""

    def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= COUNT_FLOOR
        n = int(often.sum())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64())] * 3 + [pa.array(found[often]), pa.array(counts[often])],
            names=["id", "size", "node", "shingle", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held, seen = [], 0, set()
        for batch in batches:
            sizes, nodes = [], []
            for _, found in shingle_sets(batch.column(1), width):
                node = _node(found)
                sizes.append(len(found))
                nodes.append(node)
                if node is not None and node not in seen:
                    seen.add(node)
                    sets.append(found)
                    held += len(found)
                if held >= COUNT_BLOCK:
                    yield frequent(sets)
                    sets, held, seen = [], 0, set()
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), none, none],
                names=["id", "size", "node", "shingle", "count"])
        if sets:
            yield frequent(sets)

    return run


def _node(found: np.ndarray) -> int | None:
    """A 64-bit digest of a whole n-gram set, which equal sets share; None for an empty set."""
    if not len(found):
        return None
    total = mix(found.view(np.uint64) + np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(found))])).view(np.int64)[0])


def _ranks(found: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """-1 for n-grams outside the frequent ones, else their place among these.

    ``ranked`` has the frequent n-grams, sorted by hash, beside their places.
    """
    if not len(ranked):
        return np.full(len(found), -1)
    at = np.minimum(np.searchsorted(ranked["shingle"], found), len(ranked) - 1)
    return np.where(ranked["shingle"][at] == found, ranked["place"][at], -1)


def _by_byte(entries: np.ndarray) -> bytes:
    """The entries compressed: all first bytes, then all second ones and so on, which packs far better."""
    return zlib.compress(entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).T.tobytes(), 1)


def _from_bytes(blob: bytes) -> np.ndarray:
    """The entries that ``_by_byte`` compressed."""
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(blob), np.uint8).reshape(_ENTRY.itemsize, -1).T).view(_ENTRY).ravel()


def _prefixes(width: int, percent: int, ranked, buckets: int):
    """The first n-grams of every distinct set in the global order, packed by bucket.

    A rare n-gram goes to the bucket of its hash.  A frequent one needs no check that others
    have it, so its entries are spread over the buckets from ``buckets`` on.
    """

    def packed(entries: list[np.ndarray], homes: list[np.ndarray]) -> pa.RecordBatch:
        entries, homes = np.concatenate(entries), np.concatenate(homes)
        order = np.lexsort((entries["shingle"], homes))
        entries, homes = entries[order], homes[order]
        cuts = np.flatnonzero(np.append(True, homes[1:] != homes[:-1]))
        ends = np.append(cuts[1:], len(homes))
        return pa.RecordBatch.from_arrays(
            [pa.array(homes[cuts]), pa.array([_by_byte(entries[a:b]) for a, b in zip(cuts, ends)], pa.binary())],
            names=["bucket", "entries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, homes, held, seen = [], [], 0, set()
        for batch in batches:
            for _, found in shingle_sets(batch.column(0), width):
                node = _node(found)
                if node is None or node in seen:
                    continue
                seen.add(node)
                n = len(found)
                rank = _ranks(found, ranked.value)
                often = rank >= 0
                first = n - -(-percent * n // 100) + 1
                if often.any():
                    last = found[often][np.argsort(rank[often])]
                    order = np.append(found[~often], last)[:first]
                else:
                    order = found[:first]
                entry = np.empty(len(order), _ENTRY)
                entry["shingle"], entry["node"], entry["size"] = order, node, n
                entry["place"] = np.arange(len(order))
                home = (order.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                rare = n - int(often.sum())
                home[rare:] = buckets + (home[rare:] + node) % buckets
                entries.append(entry)
                homes.append(home)
                held += len(order)
                if held >= PREFIX_BLOCK:
                    yield packed(entries, homes)
                    entries, homes, held, seen = [], [], 0, set()
        if entries:
            yield packed(entries, homes)

    return run


def _shared(buckets: int):
    """Of one bucket, the entries whose n-gram at least two different sets have."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = [x.as_py() for batch in batches for x in batch.column("entries")]
        rows = np.concatenate([_from_bytes(b) for b in blobs])
        rows = rows[np.lexsort((rows["node"], rows["shingle"]))]
        same = rows["shingle"][1:] == rows["shingle"][:-1]
        rows = rows[np.append(True, ~(same & (rows["node"][1:] == rows["node"][:-1])))]
        if key[0].as_py() < buckets:
            same = rows["shingle"][1:] == rows["shingle"][:-1]
            rows = rows[np.append(False, same) | np.append(same, False)]
        yield pa.RecordBatch.from_arrays([pa.array(rows[c]) for c in _ENTRY.names], names=list(_ENTRY.names))

    return run


def _fragments(width: int, ranked):
    """Every set cut into the fragments of the n-gram order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, parts, lists = [], [], []
            for _, found in shingle_sets(batch.column(0), width):
                part = (found >> 61) + FRAGMENTS // 2
                part[_ranks(found, ranked.value) >= 0] = FRAGMENTS
                for k in np.unique(part):
                    nodes.append(_node(found))
                    parts.append(int(k))
                    lists.append(found[part == k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(parts, pa.int32()), pa.array(lists, pa.list_(pa.int64()))],
                names=["node", "fragment", "shingles"])

    return run


def _fits(percent: int) -> str:
    """Whether two sets can link whose first common n-gram has these places: all other common ones come after it."""
    return f"(100 + {percent}) * least(size_a - place_a, size_b - place_b) >= {percent} * (size_a + size_b)"


def _meeting(placed: DataFrame, percent: int) -> DataFrame:
    """The pairs from different components that share an n-gram early enough in both orders to link.

    ``placed`` has each set's prefix n-grams with its own component ``root`` and that of the n-gram's
    pivot, ``main``; one set of a pair is outside the latter.  An n-gram late in a set's order brings
    it no partner, so many sets that share a passage but differ in other parts never meet.
    """
    busy = written(placed.groupBy("shingle").agg(F.min("size").alias("smallest"), F.count_if(F.expr("root != main")).alias("outside"))
                   .where("outside > 0").select("shingle", "smallest"), "ngram-open")
    early = written(placed.join(busy, "shingle")
                    .where(f"(100 + {percent}) * (size - place) >= {percent} * (size + greatest(smallest, size * {percent} div 100))")
                    .select("shingle", "node", "size", "place", "main", "root"), "ngram-early")
    left = early.where("root != main").selectExpr("shingle", "node as a", "size as size_a", "place as place_a", "root as root_a")
    right = early.selectExpr("shingle", "node as b", "size as size_b", "place as place_b", "root as root_b", "main")
    return (left.join(right, "shingle").where("root_a != root_b and (root_b = main or a < b)").where(_fits(percent))
            .selectExpr("least(a, b) as a", "greatest(a, b) as b", "if(a < b, size_a, size_b) as size_a", "if(a < b, size_b, size_a) as size_b")
            .distinct())


def _reaching(shared: DataFrame, percent: int) -> DataFrame:
    """The pairs that can still reach the threshold, from one row for each common n-gram of their prefixes.

    Past the shorter prefix's end, and past the last common n-gram, at most all the rest of a set
    can be common.
    """
    rest = f"greatest(size_a, size_b) * {percent} div 100"
    return (shared.groupBy("a", "b", "size_a", "size_b")
            .agg(F.count("*").alias("common"), F.max("place_a").alias("last_a"), F.max("place_b").alias("last_b"))
            .where(f"(100 + {percent}) * (common + least({rest}, size_a - last_a - 1, size_b - last_b - 1)) >= {percent} * (size_a + size_b)")
            .select("a", "b", "size_a", "size_b"))


def _verified(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the threshold: overlaps counted by fragment, then summed by pair."""
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("shingles").alias("of_a"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("shingles").alias("of_b"))
    return (pairs.join(left, "a").join(right, ["b", "fragment"])
            .groupBy("a", "b", "size_a", "size_b")
            .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("common"))
            .where(f"(100 + {percent}) * common >= {percent} * (size_a + size_b)")
            .select("a", "b"))


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 75) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Documents link when ``100 * |A & B| >= percent * |A | B|`` over their sets of ``width``-word
    n-grams (lower-cased A-Z, words split at ASCII white space; a text with fewer words counts
    as one n-gram).  ``component_id`` is the smallest id that links reach, the row's own
    included.  NULL, empty and blank texts have 0 n-grams and stay alone.  Repeated rows are
    kept, each with its component.  A row with a NULL id is kept, links with nothing and has a
    NULL component.  Other columns of ``docs`` are ignored.  N-grams and sets are compared by
    64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    facts = written(texts.mapInArrow(_profile(width), "id long, size long, node long, shingle long, count long"),
                    "ngram-profile")
    sets = facts.where("shingle is null").withColumn("node", F.expr("if(id is null, null, node)"))
    texts = texts.where("id is not null")
    top = (facts.where("shingle is not null").groupBy("shingle").agg(F.sum("count").alias("count"))
           .orderBy(F.desc("count"), "shingle").limit(RANKED).toArrow())
    places = np.empty(len(top), np.dtype([("shingle", "i8"), ("place", "i8")]))
    places["shingle"], places["place"] = top["shingle"].to_numpy(), np.arange(len(top))[::-1]
    ranked = spark.sparkContext.broadcast(np.sort(places, order="shingle"))

    total = sets.agg(F.sum("size")).first()[0] or 0
    buckets = max(256, total * (100 - percent) // 100 // BUCKET)
    entries = written(
        texts.select("text").mapInArrow(_prefixes(width, percent, ranked, buckets), "bucket long, entries binary")
        .groupBy("bucket").applyInArrow(_shared(buckets), "shingle long, node long, size int, place int"),
        "ngram-prefixes")

    # First only pairs with one pivot for each n-gram: the set that has it earliest in its order,
    # which is the one with the fewest n-grams of its own.
    pivots = written(
        entries.groupBy("shingle")
        .agg(F.min(F.struct("place", "node", "size")).alias("pivot"), F.count("*").alias("n"))
        .where("n > 1"), "ngram-pivots")
    to_pivot = written(
        entries.join(pivots, "shingle").where("node != pivot.node")
        .selectExpr("pivot.node as a", "node as b", "pivot.size as size_a", "size as size_b",
                    "pivot.place as place_a", "place as place_b")
        .where(_fits(percent)).select("a", "b", "size_a", "size_b").distinct(), "ngram-pairs")
    of_a = entries.selectExpr("node as a", "shingle", "place as place_a")
    of_b = entries.selectExpr("node as b", "shingle", "place as place_b")
    likely = written(_reaching(to_pivot.join(of_a, "a").join(of_b, ["b", "shingle"]), percent), "ngram-pairs")

    keepers = sets.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))

    def fragments_of(pairs: DataFrame) -> DataFrame:
        nodes = pairs.selectExpr("a as node").union(pairs.selectExpr("b as node")).distinct()
        ids = written(keepers.join(nodes, "node").select("id"), "ngram-ids")  # broadcast if Spark finds it small
        return written(texts.join(ids, "id", "left_semi").select("text")
                       .mapInArrow(_fragments(width, ranked), "node long, fragment int, shingles array<long>")
                       .dropDuplicates(["node", "fragment"]), "ngram-fragments")

    links = written(_verified(likely, fragments_of(likely), percent), "ngram-links")
    roots = written(connected_components(links), "ngram-roots")

    # Then the pairs that share an n-gram and are still in different components.
    main = written(pivots.select("shingle", F.col("pivot.node").alias("node")).join(roots, "node", "left")
                   .select("shingle", F.coalesce("root", "node").alias("main")), "ngram-main")
    placed = written(entries.join(main, "shingle").join(roots, "node", "left")
                     .select("shingle", "node", "size", "place", "main", F.coalesce("root", "node").alias("root")),
                     "ngram-placed")
    judged = to_pivot.select("a", "b").union(to_pivot.select("b", "a"))
    unjudged = written(_meeting(placed, percent).join(judged, ["a", "b"], "left_anti"), "ngram-pairs")
    rest = written(_reaching(unjudged.join(of_a, "a").join(of_b, ["b", "shingle"]), percent), "ngram-pairs")
    if not rest.isEmpty():
        more = written(_verified(rest, fragments_of(rest), percent), "ngram-links")
        roots = written(connected_components(links.union(more)), "ngram-roots")

    members = (sets.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
               .join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root")))
    members = written(members, "ngram-members")
    first = written(members.groupBy("root").agg(F.min("id").alias("component_id")), "ngram-components")
    by_node = written(members.join(first, "root").select("node", "component_id"), "ngram-components")
    return (sets.join(by_node, "node", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))

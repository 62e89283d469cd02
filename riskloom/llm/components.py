"""Connected components of a link table, computed with joins and partial aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node of ``links``: root is its component's smallest node.

    Alternates two star contractions.  In the first every node hands its larger neighbours to
    the smallest one it knows; in the second its smaller neighbours.  A hub's links are
    aggregated map-side and never gathered in one task.  Each round is written to the shared
    folder, which keeps the plan short and lets lost executors be replaced.  An empty link
    table gives an empty result; links of a node to itself and repeated links are harmless.
    """
    edges = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "smallest")
        large = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        large = written(large.union(smallest.where("u != m")).distinct(), "links")
        low = written(large.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        small = (large.join(low, "u").where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = written(small.union(low).distinct(), "links")
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == state or not total[0]:
            break
        state = total
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root")).distinct()

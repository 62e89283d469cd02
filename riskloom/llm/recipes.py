"""Exact duplicates, found by comparing short lists of chunk identifiers instead of whole texts.

A text without its white space is cut into chunks where its content says so, so texts that share
a passage share its chunks, wherever it stands.  Every distinct chunk is moved once, to check that
no other chunk has its 64-bit code; from then on a text's ordered list of codes, about a hundredth
of its size, stands for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.groups import join_groups
from riskloom.llm.storage import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends at the first end of a sentence after 512 characters, at the latest after 4,096.
CHUNK = r"(?s).{512,4096}?(?<=[.!?])|.{4096}|.+"


def exact_duplicates(docs: DataFrame, code: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they are identical without ASCII white space; NULL counts as empty, and
    all empty texts are equal.  Of equal texts the longest one as given stays (most characters),
    then the one with the smallest ``doc_id``; rows without an id come last.  Rows that repeat the
    id and the length of the one that stays can't be told apart from it and stay as well.  Other
    columns are ignored, and an empty table gives an empty result.

    ``code`` gives a chunk's 64-bit code.  Where two different chunks have the same one, which
    happens to a few hundred of 10^11 chunks, the texts holding them are compared by these chunks
    themselves as well.
    """
    flat = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                       F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "").alias("flat"))
    chunks = flat.withColumn("chunks", F.regexp_extract_all("flat", F.lit(CHUNK), F.lit(0)))
    shared = _shared_codes(chunks.select(F.explode("chunks").alias("chunk")), code)
    recipes = written(chunks.select(
        "doc_id", "chars", F.sha2("flat", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: code(c)).alias("recipe"),
        F.filter("chunks", lambda c: code(c).isin(shared)).alias("spelt")), "recipes")
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    groups = written(recipes.groupBy("recipe", "spelt").agg(
        F.count("*").alias("group_size"), F.min_by(F.struct("doc_id", "chars"), order).alias("keep")), "groups")
    return join_groups(recipes, groups, ["recipe", "spelt"], "group_size").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("chars") == F.col("keep.chars"))).alias("kept"),
        "text_sha256")


def _shared_codes(chunks: DataFrame, code: Callable[[Column], Column]) -> list[int]:
    """The codes that more than one distinct chunk has."""
    distinct = chunks.select(code(F.col("chunk")).alias("code"), "chunk").distinct()
    return [r.code for r in distinct.groupBy("code").count().where("count > 1").select("code").collect()]

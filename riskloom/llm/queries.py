"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontaminate import find_leaks
from riskloom.llm.language import fit_language_model
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.ngram_join import ngram_components
from riskloom.llm.pages import extract_text
from riskloom.llm.pieces import encode_pieces
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.recipes import exact_duplicates
from riskloom.llm.token_counts import section_token_counts
from riskloom.llm.topk import top_k
from riskloom.llm.whitening import whiten
from riskloom.sources.tables import read_table


def _remainder(id_col: str, folds: int) -> Column:
    """The fold of an id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other?"""
    return ngram_components(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely is each document to be of good quality?  Fold 1 of 3 is never learned from."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = fit_quality_model(docs, labels.where(_remainder("doc_id", 3) != 1))
    return (docs.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which language is each document in?  Fold 2 of 4 is never learned from."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_language_model(docs.where(_remainder("doc_id", 4) != 2))
    return (docs.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), model.predict(F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"),
                    F.col("p.accepted").alias("accepted")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?  One row for each document and item."""
    docs, items = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    return docs.select("doc_id", F.explode(find_leaks(F.col("text"), items)).alias("leak")).select("doc_id", "leak.*")


def document_section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens does each line of each document take?"""
    return section_token_counts(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as SentencePiece ids with a tenth of the merges left out."""
    docs = read_table(spark, base_dir, "documents")
    pieces = encode_pieces(spark, F.col("text"), tokenizer_file("piece_bpe_32k.model"), dropout=0.1, owner=F.col("doc_id"))
    return docs.select("doc_id", pieces.alias("p")).select("doc_id", "p.ids", F.size("p.ids").alias("n_pieces"), "p.lossless")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licence notices and texts do the documents hold, and where?"""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors closest by inner product to every hundredth one."""
    return top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base_dir, "pages")
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies but for white space, and which of each group stays?"""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embedding vectors on the sixteen strongest components of their distinct values."""
    return whiten(read_table(spark, base_dir, "embeddings"))

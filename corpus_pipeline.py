"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on every document that the one
before kept and returns the documents to go on with, all columns included; the
last returns packed pieces.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import exact_dedup, language_id, packing, similarity_join, toxicity
from emporium.session import fresh_folder
from emporium.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the labelled examples most like them call toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxicity.not_toxic(docs, toxicity.fit_toxicity_model(docs, labels))


def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that are not clearly in any language named in ``lang``."""
    return language_id.in_known_language(docs, language_id.fit_language_model(docs))


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``rows`` on all columns of ``rows``; missing values match each other."""
    same = [docs[c].eqNullSafe(rows[c]) for c in rows.columns]
    return docs.join(rows, reduce(Column.__and__, same), how)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the largest ``doc_id`` of equal texts, once.

    An id may stand on several texts: each is judged by itself. Rows that repeat
    both, and equal texts without any id, are reduced to one.
    """
    path = fresh_folder(spark, "copies")
    found = exact_dedup.exact_duplicates(docs).groupBy("doc_id", F.col("text_sha256").alias("_text")).agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
    found.where("not kept or n > 1").write.parquet(path)
    found = spark.read.parquet(path)
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    keyed = docs.withColumn("_text", F.sha2(F.encode(lower, "UTF-8"), 256))
    repeated = _matching(keyed, found.where("kept").select("doc_id", "_text"), "left_semi").dropDuplicates(["doc_id", "_text"])
    return _matching(keyed, found.select("doc_id", "_text"), "left_anti").union(repeated).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of documents linked by 80 % of their 5-word shingles.

    Groups are told by ids alone, so an id that stands on several texts stays, and so do rows without one.
    """
    path = fresh_folder(spark, "near_copies")
    found = similarity_join.similar_documents(docs, words=5, percent=80).where("doc_id is not null")
    found = found.groupBy("doc_id").agg(F.max("component_id").alias("component_id"), F.count("*").alias("n"))
    found.where("n = 1 and doc_id != component_id").select("doc_id").write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens into sequences of 1,024."""
    return packing.packed(docs, window=1024)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder``'s documents, writing each one's result to the shared work folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    work = fresh_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs

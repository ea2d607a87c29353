"""The corpus operators as functions of ``(spark, folder)``.

``folder`` holds ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet``, ``benchmark.parquet`` and ``labels.parquet``. Each function applies one
operator to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import bpe, chunked_bpe, embedding_dedup, exact_dedup, language_id, lexical_search, packing, similarity_join, token_files, token_lengths, toxicity, url_filters
from emporium.llm.vector_codes import codebooks_digest, coded_vectors, with_group_total
from emporium.session import fresh_folder
from emporium.sources.tables import table_path


#: Sites and sections to allow or block.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by at least 85 %."""
    return similarity_join.similar_documents(_t(spark, folder, "documents"), words=4, percent=85)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level BPE ids and the bytes decoded from them, as digests."""
    return bpe.encoding_digests(_t(spark, folder, "documents"), bpe.vocabulary_path())


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that every context limit keeps."""
    return token_lengths.context_totals(token_lengths.length_histogram(_t(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, as pieces with a checksum."""
    return packing.packed(_t(spark, folder, "documents"), window=1024, ids=False)


def stored_token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ids written to ORC files and read back."""
    path = fresh_folder(spark, "token_files")
    token_files.write_token_files(_t(spark, folder, "documents"), path)
    return token_files.token_positions(spark, path)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact_dedup.exact_duplicates(_t(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rules and by its aliases."""
    return url_filters.judged_pages(_t(spark, folder, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9."""
    return embedding_dedup.near_duplicate_vectors(_t(spark, folder, "embeddings"), cosine=0.9)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model that never saw the held-out fifth."""
    docs = _t(spark, folder, "documents").select("doc_id", "text", "lang")
    aside = language_id.held_out(F.col("doc_id"), 5, 0)
    model = language_id.fit_language_model(docs.where(~aside))
    return language_id.predicted_languages(docs, model).select("doc_id", aside.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by examples outside the held-out quarter."""
    docs = _t(spark, folder, "documents").select("doc_id", "text")
    aside = language_id.held_out(F.col("doc_id"), 4, 2)
    model = toxicity.fit_toxicity_model(docs, _t(spark, folder, "labels").where(~aside))
    scored = toxicity.toxicity_scores(docs, model)
    return scored.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    path = fresh_folder(spark, "lexical_index")
    lexical_search.write_index(_t(spark, folder, "documents"), path)
    return lexical_search.search(spark.read.parquet(path), _t(spark, folder, "benchmark"), top=50)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of four bytes, with its error, that of all vectors of its label, and the codebooks' digest."""
    coded, books = coded_vectors(_t(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    path = fresh_folder(spark, "vector_codes")
    coded.write.parquet(path)
    totals = with_group_total(spark.read.parquet(path), "label", "error", "label_error")
    return totals.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def chunked_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids, with recurring passages encoded once, and the text decoded from them, as digests."""
    encoded = chunked_bpe.encoded_documents(_t(spark, folder, "documents"))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(joined).alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))

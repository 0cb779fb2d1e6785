"""The corpus operators applied to the tables of a data folder.  Each function
takes the session and the folder and reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination,
    language_model,
    mixing,
    neighbours,
    page_text,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    similar_texts,
    token_alignment,
    vector_codes,
    web_archive,
)
from marquee.llm.columns import text_of, word_count
from marquee.operators.joins import broadcast_if_small
from marquee.sources.storage import new_path, publish

LABELS_SENT = 1_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each
    document, with sources weighing 3, 1, 2 in turn."""
    docs = mixing.mix_sizes(table(spark, root, "documents"), word_count("text"))
    return docs.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal bytes: each document's shard and its slot."""
    docs = table(spark, root, "documents")
    slim = docs.select(
        "doc_id", (F.octet_length(text_of("text")) + 1).cast("long").alias("size"),
        F.crc32(text_of("text").cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        sharding.place_key(F.col("text"), "doc_id").alias("key"))
    slim = publish(slim, new_path(spark, "shard-documents"))
    out = sharding.shard_documents(slim, 8, F.col("size"), F.col("key"))
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and the verdict of rules and host."""
    docs = quality_rules.measured(table(spark, root, "documents")).withColumn("row", F.struct("row.doc_id"))
    docs = publish(docs, new_path(spark, "quality-measures"))
    out = quality_rules.judged(docs, quality_rules.host_verdicts(docs))
    return out.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "base_failed", "kept", "host", "host_rate", "host_failed")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item found."""
    return decontamination.contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of each document (0 toxic, 1 poor, 2 good), the chance
    that it is good, and whether it is kept for that."""
    docs = table(spark, root, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality").isNotNull(), 1 + F.col("quality"))
    ratings = table(spark, root, "labels").select("doc_id", grade.cast("int").alias("grade"))
    rated = quality_classifier.rate(docs, quality_classifier.train(docs, ratings, 3))
    return rated.withColumn("kept", F.col("p_top") >= 0.5)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document loses with passages of 35 words or more that
    stand elsewhere too, and a checksum of what it keeps."""
    return repeats.repeat_digest(table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word
    sequences, directly or through others."""
    return similar_texts.similar_documents(table(spark, root, "documents"), 3, 90)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages to web archives, each distinct large payload once, and
    describe what is read back."""
    path = new_path(spark, "archive")
    web_archive.write_archive(table(spark, root, "pages"), path)
    records = web_archive.read_archive(spark, path)

    def page(uri: str):
        return F.nullif(F.regexp_extract(uri, r"urn:page:(-?\d*)", 1), F.lit("")).cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page and its length in characters."""
    return page_text.page_texts(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is under a model of the corpus."""
    return language_model.score_documents(table(spark, root, "documents"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of each vector, what the code loses, and what codes lose
    over all vectors of the same label."""
    vectors = table(spark, root, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    coded = publish(vector_codes.encode(vectors, books), new_path(spark, "vector-codes"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("code_error").alias("label_error"))
    by_label, _ = broadcast_if_small(by_label, LABELS_SENT)
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), F.col("code_error").alias("error"), "label_error",
        F.lit(books.checksum()).alias("codebooks_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector id."""
    vectors = table(spark, root, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
    return found.select("query_id", "rank", "vec_id", "score")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies meet in each document, and how
    common its links are in the corpus."""
    linked = publish(token_alignment.linked_documents(table(spark, root, "documents")), new_path(spark, "token-links"))
    scored = token_alignment.score_links(linked, token_alignment.pair_counts(linked))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

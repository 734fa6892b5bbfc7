"""Corpus jobs of (spark, folder): each applies one operator to a whole stored table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import bpe, centroids, exact_dedup, filter_audit, fingerprints, mixing, near_dedup, ngram_lm, passage_dedup, quality_rules, sharding, url_filter, warc

# Score from which a document counts as good.
GOOD_SCORE = 0.3

URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, folds: int = 5) -> Column:
    """A stable fold number of a row, from its id."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% or more of their word shingles."""
    return near_dedup.near_duplicates(spark, _table(spark, folder, "documents"), percent=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that differ in white space only."""
    return exact_dedup.exact_duplicates(spark, _table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(spark, _table(spark, folder, "documents"))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_file(), with_ids=False)


def document_quality_rules(spark: SparkSession, folder: str, docs: DataFrame) -> quality_rules.RuleEnsemble:
    """Rules learnt from the labelled documents outside the held-out fold."""
    labels = _table(spark, folder, "labels").where(fold(F.col("doc_id")) != 0)
    return quality_rules.fit_rules(spark, quality_rules.labelled_sample(docs, labels, "quality"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with its fold and the decision."""
    docs = _table(spark, folder, "documents")
    scored = quality_rules.score_quality(docs, document_quality_rules(spark, folder, docs))
    return scored.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again.

    The remaining text has a replacement character where a passage cut a character.
    """
    left = passage_dedup.remove_repeated_passages(spark, _table(spark, folder, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_filter.filter_urls(spark, _table(spark, folder, "pages"), URL_RULES)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of four fifths of them."""
    docs = _table(spark, folder, "documents")
    model = ngram_lm.train_ngrams(spark, docs.where(fold(F.col("doc_id")) != 1))
    scored = ngram_lm.score_texts(docs, model)
    return scored.select(
        "doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its version with a replaced second half."""
    return fingerprints.fingerprint_edits(spark, _table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record says, after writing the archives and reading them back."""
    archives = warc.write_archives(spark, _table(spark, folder, "pages"))
    return warc.read_archives(*archives, with_payload=False).drop("url")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = sharding.shard_documents(spark, _table(spark, folder, "documents"), shards=16)
    # Loads decide too, so where a document goes with one more shard does not follow from its id.
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster around one of 40 centroids."""
    return centroids.cluster_vectors(spark, _table(spark, folder, "embeddings"), clusters=40, rounds=5)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each language, in every order of them."""
    return filter_audit.audit_filters(spark, f"{folder}/documents.parquet", _table(spark, folder, "labels"))

"""Turns a raw document table into token ids for training, in five stages.

Documents that the quality rules reject go, then exact copies, then all but one of
each group of near copies; what is left is mixed to the sources' target weights
and encoded. Each stage takes (spark, docs, folder) and its result is stored
before the next one starts.

Documents have doc_id, text and source; their other columns are passed on, whatever
their names. Null texts count as empty ones, rows without an id are never dropped as
copies, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import bpe, exact_dedup, jobs, mixing, near_dedup, quality_rules
from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir


def _packed(docs: DataFrame) -> DataFrame:
    """(id, row): whole documents in one column, so that no column's name can clash with a stage's own."""
    return docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of ``docs`` without those whose id was decided against.

    Rows without an id stay. Of rows that repeat an id, one of each text stays.
    """
    decided = decisions.groupBy(F.col("doc_id").alias("decided_id")).agg(F.max("kept").alias("any_kept"), F.count("*").alias("rows"))
    dropped = decided.where(~F.col("any_kept")).select("decided_id")
    repeated = decided.where("any_kept and rows > 1 and decided_id is not null").select("decided_id")
    same = F.col("id") == F.col("decided_id")
    kept = _packed(docs).join(dropped.hint("merge"), same, "left_anti")
    once = kept.join(repeated, same, "left_semi").withColumn("text", F.col("row.text")).dropDuplicates(["id", "text"]).drop("text")
    return kept.join(repeated, same, "left_anti").unionByName(once).select("row.*")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    rules = jobs.document_quality_rules(spark, folder, docs)
    packed = docs.select(F.struct("*").alias("row"), "text")
    scored = quality_rules.with_statistics(packed, "text", "row")
    return scored.where(rules.score(F.col("stats")) >= jobs.GOOD_SCORE).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that differs in white space only."""
    return _keep(docs, exact_dedup.exact_duplicates(spark, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% or more of its word shingles."""
    return _keep(docs, near_dedup.near_duplicates(spark, docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the weighted mix of the sources takes it."""
    taken = mixing.mix_sources(spark, docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    mixed = _packed(docs).join(taken, F.col("id").eqNullSafe(F.col("mixed_id"))).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return bpe.encode_documents(docs, jobs.tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop poor quality", drop_poor_quality),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_to_weights),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(spark, stage(spark, docs, folder), f"{path}/{number}")
    return docs

"""Shared inputs of the jobs: the two request feeds, the stored request table
and the stored corpus, all derived from one input folder.

The input folder holds one Parquet table per name (``requests_current``,
``requests_legacy``, ``label_map``, ``stop_terms``, ``lemma_pairs`` and so on).
The request table and the corpus are written once below the shared work folder
and reused while complete, so later jobs start from columnar, already cleaned
data instead of re-parsing the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import prepare as P
from ticketlens.sources.feeds import read_strings
from ticketlens.sources.store import materialize, write_by_year
from ticketlens.workspace import dataset_dir

FEEDS = ("requests_current", "requests_legacy")
# The corpus, and all that is learnt from it, also depends on these lists.
WORD_TABLES = ("label_map", "stop_terms", "lemma_pairs")


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def derived_dir(spark: SparkSession, source: str, *more: str) -> str:
    """Folder for what follows from the corpus and ``more`` tables."""
    return dataset_dir(spark, source, (*FEEDS, *WORD_TABLES, *more))


def feed_rows(spark: SparkSession, source: str) -> int:
    """Rows of both feeds (a metadata count)."""
    return sum(read_table(spark, source, n).count() for n in FEEDS)


def harmonized_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Both feeds as one typed request table, repeats kept."""
    current = P.normalize_columns(read_strings(spark, table_path(source, "requests_current")))
    legacy = P.normalize_columns(read_strings(spark, table_path(source, "requests_legacy")))
    return P.union_feeds(current, legacy)


def requests(spark: SparkSession, source: str) -> DataFrame:
    """The stored request table, partitioned by year; built when missing or short."""
    path = f"{dataset_dir(spark, source, FEEDS)}/requests"
    return materialize(
        spark,
        lambda: P.with_year(harmonized_feeds(spark, source)),
        path,
        min_rows=feed_rows(spark, source),
        required_cols=list(P.REQUEST_COLUMNS) + ["year"],
        write=write_by_year,
        schema=P.STORED_REQUEST_SCHEMA,
    )


def lookups(spark: SparkSession, source: str) -> tuple[dict, list, dict]:
    """Label spellings, stopwords (both lists) and lemmas."""
    mapping = P.label_mapping(read_table(spark, source, "label_map"))
    stops = P.stopword_list(read_table(spark, source, "stop_terms"))
    lemmas = P.lemma_mapping(read_table(spark, source, "lemma_pairs"))
    return mapping, stops, lemmas


def corpus(spark: SparkSession, source: str) -> DataFrame:
    """The stored corpus: canonical label and token list for every request."""
    path = f"{derived_dir(spark, source)}/corpus"

    def build() -> DataFrame:
        mapping, stops, lemmas = lookups(spark, source)
        return P.prepare_corpus(requests(spark, source), mapping, stops, lemmas)

    return materialize(
        spark, build, path, min_rows=feed_rows(spark, source), required_cols=list(P.CORPUS_COLUMNS)
    ).select(*P.CORPUS_COLUMNS)


def classifier_rows(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Corpus rows with at least one token whose label is among the k most frequent there."""
    usable = P.filter_usable(corpus(spark, source), 1)
    return P.keep_top_labels(usable, k)


def regression_rows(spark: SparkSession, source: str, k: int = 20, max_hours: float = 8760.0) -> DataFrame:
    """Training table of the resolution-time models.

    Labels are ranked over all corpus rows (before the token filter), then rows
    need one token and a valid duration.
    """
    base = corpus(spark, source)
    rows = P.filter_usable(P.keep_top_labels(base, k), 1)
    rows = P.temporal_features(P.resolution_hours(rows, max_hours))
    return rows.select(
        "unique_key",
        "created_date",
        "agency",
        "borough",
        "label_canonical",
        "tokens",
        "resolution_hours",
        "log_resolution_hours",
        "hour_of_day",
        "day_of_week",
    )


def area_rows(spark: SparkSession, source: str) -> DataFrame:
    return P.normalize_area(corpus(spark, source)).select(
        "unique_key", "area", "label_canonical", "tokens", "latitude", "longitude"
    )


def time_split(df: DataFrame, cutoff: str = "2024-01-01", time_col: str = "created_date") -> tuple[DataFrame, DataFrame]:
    """Out-of-time split: rows before ``cutoff`` train, rows from then on test."""
    cut = F.to_timestamp(F.lit(cutoff))
    return df.where(F.col(time_col) < cut), df.where(F.col(time_col) >= cut)

"""Harmonize feeds and prepare the request corpus.

The lookup tables (label spellings, stopwords, lemmas) are lists that people keep, so
they do not grow with the requests. They are read whole, and the same entries apply to
stored requests and to streams.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.dates import parse_double, parse_timestamp, whole_second_hours
from ticketlens.functions.text import canonical_expr, strip_ws, tokens_expr

REQUEST_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "problem",
    "problem_detail",
    "location_type",
    "incident_zip",
    "borough",
    "latitude",
    "longitude",
    "status",
    "resolution_description",
)

# Older feed names of request columns.
LEGACY_NAMES = {"complaint_type": "problem", "descriptor": "problem_detail"}

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("closed_date", T.TimestampType()),
        T.StructField("agency", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("problem_detail", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("incident_zip", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("resolution_description", T.StringType()),
    ]
)

STORED_REQUEST_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + [T.StructField("year", T.IntegerType())])

CORPUS_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "problem",
    "problem_detail",
    "incident_zip",
    "borough",
    "latitude",
    "longitude",
    "status",
    "label_canonical",
    "tokens",
)

# The five valid area names, in title case.
AREAS = ("Northbank", "Eastmoor", "Harborside", "Westfield", "Southpoint")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Typed 13-column request table from one all-string feed.

    Renames the older column names, pads missing columns with typed nulls and
    drops extra ones. Dates parse from either request layout and doubles from
    their text; anything unparseable becomes null. Strings are kept as they are.
    """
    for old, new in LEGACY_NAMES.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    cols = []
    for field in REQUEST_SCHEMA.fields:
        name = field.name
        src = F.col(name) if name in df.columns else F.lit(None).cast("string")
        if isinstance(field.dataType, T.TimestampType):
            expr = parse_timestamp(src)
        elif isinstance(field.dataType, T.DoubleType):
            expr = parse_double(src)
        else:
            expr = src.cast("string")
        cols.append(expr.alias(name))
    return df.select(*cols)


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; nothing is de-duplicated."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def with_year(df: DataFrame, time_col: str = "created_date") -> DataFrame:
    return df.withColumn("year", F.year(time_col).cast("int"))


def _lookup(table: DataFrame, key: str, value: str) -> dict[str, str]:
    """A lookup table as a dict, without null keys."""
    return {r[0]: r[1] for r in table.select(key, value).where(F.col(key).isNotNull()).collect()}


def label_mapping(label_map: DataFrame, raw_col: str = "raw_label", canonical_col: str = "canonical_label") -> dict[str, str]:
    """Lower-case spelling to canonical label."""
    return _lookup(label_map, raw_col, canonical_col)


def stopword_list(stop_terms: DataFrame, term_col: str = "term") -> list[str]:
    """Stopwords of every list, sorted."""
    return sorted(_lookup(stop_terms, term_col, term_col))


def lemma_mapping(lemma_pairs: DataFrame, token_col: str = "token", lemma_col: str = "lemma") -> dict[str, str]:
    """Token to lemma."""
    return _lookup(lemma_pairs, token_col, lemma_col)


def canonical_label(
    df: DataFrame, mapping: Mapping[str, str], in_col: str = "problem", out_col: str = "label_canonical"
) -> DataFrame:
    """Adds the canonical label: a known spelling maps to its target, others keep their stripped text."""
    return df.withColumn(out_col, canonical_expr(F.col(in_col), mapping))


def tokenize(
    df: DataFrame,
    stops: Sequence[str] = (),
    lemmas: Mapping[str, str] | None = None,
    input_col: str = "problem_detail",
    output_col: str = "tokens",
    min_len: int = 3,
) -> DataFrame:
    """Adds the cleaned, lemmatized token list of a text column."""
    return df.withColumn(output_col, tokens_expr(F.col(input_col), stops, lemmas, min_len))


def prepare_corpus(
    requests: DataFrame, mapping: Mapping[str, str], stops: Sequence[str], lemmas: Mapping[str, str]
) -> DataFrame:
    """The corpus: every request with its canonical label and token list."""
    df = canonical_label(requests, mapping)
    df = tokenize(df, stops, lemmas)
    return df.select(*CORPUS_COLUMNS)


def filter_usable(df: DataFrame, min_tokens: int = 1, tokens_col: str = "tokens") -> DataFrame:
    """Rows with at least ``min_tokens`` tokens."""
    return df.where(F.size(tokens_col) >= min_tokens)


def filter_text_length(df: DataFrame, min_chars: int = 3, text_col: str = "problem_detail") -> DataFrame:
    """Rows whose text, stripped of white space, has at least ``min_chars`` characters."""
    return df.where(F.length(strip_ws(F.col(text_col))) >= min_chars)


def top_labels(df: DataFrame, k: int, label_col: str = "label_canonical") -> DataFrame:
    """The k non-null labels with most rows (ties by label), a k-row table."""
    counts = df.where(F.col(label_col).isNotNull()).groupBy(label_col).count()
    return counts.orderBy(F.desc("count"), F.asc(label_col)).limit(k).select(label_col)


def keep_top_labels(df: DataFrame, k: int = 20, label_col: str = "label_canonical", rank_on: DataFrame | None = None) -> DataFrame:
    """Rows whose label is among the k most frequent of ``rank_on`` (default: ``df``).

    The k-row label table is broadcast: its size is bounded by k.
    """
    top = top_labels(rank_on if rank_on is not None else df, k, label_col)
    return df.join(F.broadcast(top), label_col, "left_semi")


def resolution_hours(df: DataFrame, max_hours: float = 8760.0) -> DataFrame:
    """Adds hours to close (whole seconds) and its log; keeps 0 < hours < max_hours."""
    hours = whole_second_hours(F.col("created_date"), F.col("closed_date"))
    out = df.withColumn("resolution_hours", hours.cast("double"))
    out = out.where(F.col("resolution_hours").isNotNull())
    out = out.where((F.col("resolution_hours") > 0) & (F.col("resolution_hours") < max_hours))
    return out.withColumn("log_resolution_hours", F.log1p("resolution_hours"))


def temporal_features(df: DataFrame, time_col: str = "created_date") -> DataFrame:
    """Adds hour of day (0-23) and day of week (1-7, Sunday 1) as doubles."""
    return df.withColumn("hour_of_day", F.hour(time_col).cast("double")).withColumn(
        "day_of_week", F.dayofweek(time_col).cast("double")
    )


def area_name(col: Column) -> Column:
    """Borough in title case (first letter of each space-separated word upper-case)."""
    return F.initcap(col)


def normalize_area(df: DataFrame, col: str = "borough", allowed: Sequence[str] = AREAS, out_col: str = "area") -> DataFrame:
    """Adds the title-cased area and keeps only the valid area names."""
    return df.withColumn(out_col, area_name(F.col(col))).where(F.col(out_col).isin(list(allowed)))


def suggest_lemmas(tokens: DataFrame, tokens_col: str = "tokens", known: DataFrame | None = None) -> DataFrame:
    """Plural-to-singular (token, lemma) pairs proposed from the data's own vocabulary.

    A token ending in ``ies`` proposes ``y``; one ending in ``ses``, ``xes``,
    ``zes``, ``ches`` or ``shes`` proposes the word without ``es``; any other
    token ending in ``s`` (not ``ss``) proposes the word without ``s``. A
    proposal is kept only if the stem itself occurs in the vocabulary, and
    tokens already listed in ``known`` (token, lemma) are left out. Each pair
    comes with the token's occurrences.
    """
    vocab = tokens.select(F.explode(tokens_col).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    t = F.col("token")
    stem = (
        F.when(t.rlike("^[a-z]{2,}ies$"), F.regexp_replace(t, "ies$", "y"))
        .when(t.rlike("^[a-z]{2,}(s|x|z|ch|sh)es$"), F.regexp_replace(t, "es$", ""))
        .when(t.rlike("^[a-z]{2,}[^s]s$"), F.regexp_replace(t, "s$", ""))
    )
    proposals = vocab.withColumn("lemma", stem).where(F.col("lemma").isNotNull())
    stems = vocab.select(F.col("token").alias("lemma"))
    kept = proposals.join(stems, "lemma", "left_semi")
    if known is not None:
        kept = kept.join(known.select("token"), "token", "left_anti")
    return kept.select("token", "lemma", "occurrences")

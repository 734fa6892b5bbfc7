"""Jobs over the request table and corpus: ingest, preparation, samples,
profiles, area fingerprints and trends. Each takes (spark, source folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import prepare as P
from ticketlens.operators import profile as R
from ticketlens.operators import quality as QA
from ticketlens.operators import sampling as S
from ticketlens.operators.terms import term_lift, term_spikes
from ticketlens.plans import tables as TB
from ticketlens.sources.feeds import load_pages as _load_pages
from ticketlens.sources.feeds import read_strings
from ticketlens.sources.reports import nest, report_json as _report_json
from ticketlens.sources.store import read_stored, write_table
from ticketlens.workspace import fresh_dir


def ingest_requests(spark: SparkSession, source: str) -> DataFrame:
    """Both feeds harmonized to the typed request table, stored by year and read back."""
    return TB.requests(spark, source)


def load_pages(spark: SparkSession, source: str) -> DataFrame:
    """First 5000 closed requests of the current feed in key order, four columns, all strings."""
    return _load_pages(
        spark,
        TB.table_path(source, "requests_current"),
        target_rows=5000,
        where=F.col("status") == "Closed",
        select=["unique_key", "created_date", "problem", "borough"],
    )


def prepare_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Every request with its canonical label and cleaned token list (stored)."""
    return TB.corpus(spark, source)


def tokenize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Long documents tokenized with the request tokenizer."""
    docs = TB.read_table(spark, source, "documents").select("doc_id", "lang", "text")
    _, stops, lemmas = TB.lookups(spark, source)
    out = P.tokenize(docs, stops, lemmas, input_col="text")
    return out.select("doc_id", "lang", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def document_term_lift(spark: SparkSession, source: str) -> DataFrame:
    """Words that set each language apart (floor 5, top 15 per language)."""
    return term_lift(tokenize_documents(spark, source), "lang", min_count=5, n=15, rank_name="rk")


def usable_rows(spark: SparkSession, source: str) -> DataFrame:
    """Corpus rows with at least two tokens (word vectors and topics)."""
    rows = P.filter_usable(TB.corpus(spark, source), 2)
    return rows.select("unique_key", "label_canonical", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def keep_top_labels(spark: SparkSession, source: str) -> DataFrame:
    """Classifier rows: one token or more, label among the 20 most frequent."""
    return TB.classifier_rows(spark, source).select("unique_key", "created_date", "label_canonical", "tokens")


def regression_input(spark: SparkSession, source: str) -> DataFrame:
    """Resolution-time training table."""
    return TB.regression_rows(spark, source)


def normalize_area(spark: SparkSession, source: str) -> DataFrame:
    """Corpus rows in one of the five valid areas, with the clean area name."""
    return TB.area_rows(spark, source)


def canonicalization_report(spark: SparkSession, source: str) -> DataFrame:
    """Raw against canonical top-15 labels and the distinct-label reduction."""
    return R.canonicalization_report(TB.corpus(spark, source))


def label_distribution(spark: SparkSession, source: str) -> DataFrame:
    """The 20 most frequent canonical labels."""
    return R.label_distribution(TB.corpus(spark, source))


def token_stats(spark: SparkSession, source: str) -> DataFrame:
    """Token-list length summary over the corpus."""
    return R.token_stats(TB.corpus(spark, source))


def top_tokens(spark: SparkSession, source: str) -> DataFrame:
    """The 30 most frequent tokens."""
    return R.top_tokens(TB.corpus(spark, source))


def area_volume(spark: SparkSession, source: str) -> DataFrame:
    """Requests per area with the busiest and quietest marked."""
    return R.area_volume(TB.area_rows(spark, source))


def area_top_labels(spark: SparkSession, source: str) -> DataFrame:
    """Top five labels per area."""
    return R.area_top_labels(TB.area_rows(spark, source))


def report_json(spark: SparkSession, source: str) -> DataFrame:
    """Area top labels published as nested JSON records and read back."""
    nested = nest(area_top_labels(spark, source), ["area"], "rnk", ["label_canonical", "requests"], "top_labels")
    return _report_json(spark, nested, fresh_dir(spark, "report-area-top-labels"))


def median_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Rows and median hours to close per label."""
    return R.median_resolution(TB.corpus(spark, source))


def latest_requests(spark: SparkSession, source: str) -> DataFrame:
    """The 25 newest requests."""
    return R.latest_requests(TB.requests(spark, source))


def trending_terms(spark: SparkSession, source: str) -> DataFrame:
    """Terms spiking in the last 30 days against their 30-day history."""
    return term_spikes(TB.corpus(spark, source), window_days=30, z_threshold=3.0, min_recent_count=50)


def stratified_sample(spark: SparkSession, source: str) -> DataFrame:
    """About 50,000 labeled corpus rows, every label at the same rate."""
    out = S.stratified_sample(TB.corpus(spark, source), 50000, seed=42)
    return out.select("unique_key", "label_canonical", "tokens")


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Classifier rows split 80/20 within each label."""
    train, test = S.stratified_split(TB.classifier_rows(spark, source), test_fraction=0.2, seed=42)
    cols = ["unique_key", "label_canonical", "tokens"]
    return train.select(*cols, F.lit("train").alias("split")).unionByName(
        test.select(*cols, F.lit("test").alias("split"))
    )


def random_split(spark: SparkSession, source: str) -> DataFrame:
    """Regression rows split 80/20 at random."""
    train, test = S.random_split(TB.regression_rows(spark, source), (0.8, 0.2), seed=42)
    cols = ["unique_key", "label_canonical", "resolution_hours"]
    return train.select(*cols, F.lit("train").alias("split")).unionByName(
        test.select(*cols, F.lit("test").alias("split"))
    )


def capped_sample(spark: SparkSession, source: str) -> DataFrame:
    """A uniform sample of at most 200,000 usable rows."""
    rows = P.filter_usable(TB.corpus(spark, source), 2)
    return S.capped_sample(rows, 200000, seed=42).select("unique_key", "label_canonical", "tokens")


def exact_stratified_sample(spark: SparkSession, source: str) -> DataFrame:
    """Exactly the planned number of rows per top-20 label with a usable text."""
    base = TB.corpus(spark, source)
    rows = P.filter_text_length(P.keep_top_labels(base, 20), 3)
    return S.exact_stratified_sample(rows, 100000, seed=42)


def duplicate_requests(spark: SparkSession, source: str) -> DataFrame:
    """Repeated rows and keys per feed, keys re-pulled with another status, keys shared by both feeds."""
    feeds = {
        "current": P.normalize_columns(TB.read_table(spark, source, "requests_current")),
        "legacy": P.normalize_columns(TB.read_table(spark, source, "requests_legacy")),
    }
    return QA.duplicate_report(feeds)


def label_drift(spark: SparkSession, source: str) -> DataFrame:
    """Monthly share of the ten most frequent labels and its month-on-month change."""
    return QA.label_drift(TB.corpus(spark, source), top=10)


def resolution_by_area(spark: SparkSession, source: str) -> DataFrame:
    """Requests and median hours to close per area and label."""
    rows = P.normalize_area(TB.corpus(spark, source)).where(F.col("label_canonical").isNotNull())
    return QA.resolution_by_group(rows, ["area", "label_canonical"])


def lemma_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Plural forms in the request texts whose singular also occurs, not yet in lemma_pairs.

    Tokens are taken before lemmatization (stopwords and short pieces removed),
    so the suggestions can extend the lemma table.
    """
    _, stops, _ = TB.lookups(spark, source)
    raw = P.tokenize(TB.requests(spark, source).select("problem_detail"), stops, None)
    return P.suggest_lemmas(raw, known=TB.read_table(spark, source, "lemma_pairs"))


def quarantine_requests(spark: SparkSession, source: str) -> DataFrame:
    """Rows of both feeds whose dates or coordinates can't be trusted, with the reasons.

    Accepted and quarantined rows are stored side by side, split by ``quarantined``.
    """
    feeds = [
        read_strings(spark, TB.table_path(source, f"requests_{feed}")).withColumn("feed", F.lit(feed)) for feed in ("current", "legacy")
    ]
    rows = feeds[0].unionByName(feeds[1], allowMissingColumns=True).withColumn("reasons", QA.distrust_reasons())
    rows = rows.withColumn("quarantined", F.size("reasons") > 0)
    path = fresh_dir(spark, "checked-requests")
    write_table(rows, path, ["quarantined"])
    return read_stored(spark, path, rows.schema).where("quarantined").select(
        "feed", "unique_key", "created_date", "closed_date", "latitude", "longitude", "reasons"
    )


def open_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Requests still open at the end of each month from 2011 to 2024, per agency."""
    return QA.open_backlog(TB.requests(spark, source))

import pytest

from ticketlens.plans import arrivals, models, profiling, spatial, vectors
from ticketlens.plans import reference_sql as Q

from .oracle_compare import assert_same

CASES = [
    ("ingest_requests", profiling.ingest_requests, Q.INGEST_REQUESTS_SQL),
    ("load_pages", profiling.load_pages, Q.LOAD_PAGES_SQL),
    ("read_districts", spatial.read_districts, Q.READ_DISTRICTS_SQL),
    ("prepare_corpus", profiling.prepare_corpus, Q.PREPARE_CORPUS_SQL),
    ("tokenize_documents", profiling.tokenize_documents, Q.TOKENIZE_DOCUMENTS_SQL),
    ("document_term_lift", profiling.document_term_lift, Q.DOCUMENT_TERM_LIFT_SQL),
    ("usable_rows", profiling.usable_rows, Q.USABLE_ROWS_SQL),
    ("keep_top_labels", profiling.keep_top_labels, Q.KEEP_TOP_LABELS_SQL),
    ("regression_input", profiling.regression_input, Q.REGRESSION_INPUT_SQL),
    ("normalize_area", profiling.normalize_area, Q.NORMALIZE_AREA_SQL),
    ("canonicalization_report", profiling.canonicalization_report, Q.CANONICALIZATION_REPORT_SQL),
    ("label_distribution", profiling.label_distribution, Q.LABEL_DISTRIBUTION_SQL),
    ("token_stats", profiling.token_stats, Q.TOKEN_STATS_SQL),
    ("top_tokens", profiling.top_tokens, Q.TOP_TOKENS_SQL),
    ("area_volume", profiling.area_volume, Q.AREA_VOLUME_SQL),
    ("area_top_labels", profiling.area_top_labels, Q.AREA_TOP_LABELS_SQL),
    ("report_json", profiling.report_json, Q.REPORT_JSON_SQL),
    ("median_resolution", profiling.median_resolution, Q.MEDIAN_RESOLUTION_SQL),
    ("latest_requests", profiling.latest_requests, Q.LATEST_REQUESTS_SQL),
    ("trending_terms", profiling.trending_terms, Q.TRENDING_TERMS_SQL),
    ("label_index", models.label_index, Q.LABEL_INDEX_SQL),
    ("keyword_baseline", models.keyword_baseline, Q.KEYWORD_BASELINE_SQL),
    ("majority_baseline", models.majority_baseline, Q.MAJORITY_BASELINE_SQL),
    ("classification_metrics", models.classification_metrics, Q.CLASSIFICATION_METRICS_SQL),
    ("per_class_metrics", models.per_class_metrics, Q.PER_CLASS_METRICS_SQL),
    ("confusion_matrix", models.confusion_matrix, Q.CONFUSION_MATRIX_SQL),
    ("top_mistakes", models.top_mistakes, Q.TOP_MISTAKES_SQL),
    ("median_baseline", models.median_baseline, Q.MEDIAN_BASELINE_SQL),
    ("regression_metrics", models.regression_metrics, Q.REGRESSION_METRICS_SQL),
    ("similar_requests", vectors.similar_requests, Q.SIMILAR_REQUESTS_SQL),
    ("bag_of_words", vectors.bag_of_words, Q.BAG_OF_WORDS_SQL),
    ("duplicate_requests", profiling.duplicate_requests, Q.DUPLICATE_REQUESTS_SQL),
    ("label_drift", profiling.label_drift, Q.LABEL_DRIFT_SQL),
    ("resolution_by_area", profiling.resolution_by_area, Q.RESOLUTION_BY_AREA_SQL),
    ("assign_districts", spatial.assign_districts, Q.ASSIGN_DISTRICTS_SQL),
    ("district_volume", spatial.district_volume, Q.DISTRICT_VOLUME_SQL),
    ("area_fingerprints", spatial.area_fingerprints, Q.AREA_FINGERPRINTS_SQL),
    ("lemma_suggestions", profiling.lemma_suggestions, Q.LEMMA_SUGGESTIONS_SQL),
    ("quarantine_requests", profiling.quarantine_requests, Q.QUARANTINE_REQUESTS_SQL),
    ("open_backlog", profiling.open_backlog, Q.OPEN_BACKLOG_SQL),
    ("refresh_corpus", arrivals.refresh_corpus, Q.REFRESH_CORPUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_job_matches_reference_sql_on_smallest_data(spark, sf0001, name, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)


@pytest.fixture(scope="session")
def odd_dir(data_root):
    import os

    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_district_volume_counts_every_placement(spark, sf001):
    from pyspark.sql import functions as F

    placed = spatial.assign_districts(spark, sf001)
    volume = {r.boro_cd: r.requests for r in spatial.district_volume(spark, sf001).collect()}
    assert sum(volume.values()) == placed.count()
    assert volume[None] == placed.where(F.col("boro_cd").isNull()).count()
    assert placed.select("unique_key").count() >= profiling.ingest_requests(spark, sf001).count()

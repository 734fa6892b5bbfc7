"""Physical-plan checks: no row-at-a-time Python, no pairwise products, pruned scans."""

import contextlib
import io

import pytest

from ticketlens.plans import models, profiling, spatial, vectors

JOBS = [
    profiling.prepare_corpus,
    profiling.document_term_lift,
    profiling.area_top_labels,
    profiling.canonicalization_report,
    profiling.trending_terms,
    profiling.stratified_split,
    profiling.median_resolution,
    spatial.assign_districts,
    models.keyword_baseline,
    models.confusion_matrix,
    models.classify_requests,
    vectors.similar_requests,
]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_pair_products(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_top_k_per_probe_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_text(vectors.similar_requests(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(profiling.top_tokens(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all(line.strip().endswith("struct<tokens:array<string>>") for line in schemas)

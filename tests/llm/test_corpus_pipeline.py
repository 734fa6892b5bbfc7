import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from tests.llm.texts import words

# Names that the stages use for columns of their own.
CLASHING = ("id", "row", "rows", "stats", "kept", "decided_id", "any_kept", "copies", "copy", "mixed_id", "label", "words", "lines")
FILTERS = [P.drop_poor_quality, P.drop_exact_copies, P.drop_near_copies, P.mix_to_weights]


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({name: F.lit("own") for name in CLASHING})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels for documents that the stages may learn from."""
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows_with_copies():
    rng = random.Random(6)
    texts = [" ".join(words(rng, 60, 5000)) if i % 2 else "#$ " * 30 for i in range(40)]
    base = texts[1].split()
    texts += [texts[1].replace(" ", "\n"), " ".join([*base[:-1], "edited"]), None, ""]
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    return rows + [rows[3], (3, "another text of a repeated id", "en", None), (None, texts[5], "en", "a"), (None, None, None, None)]


@pytest.mark.parametrize("stage", FILTERS, ids=lambda stage: stage.__name__)
def test_stages_pass_on_whole_rows_and_keep_empty_tables(spark, folder, stage):
    docs = table(spark, rows_with_copies())
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_decisions_take_effect(spark, folder):
    docs = table(spark, rows_with_copies())
    good = {r.doc_id for r in P.drop_poor_quality(spark, docs, folder).collect()}
    assert {i for i in range(1, 40, 2)} <= good and not good & {i for i in range(0, 40, 2)}
    exact = Counter(r.doc_id for r in P.drop_exact_copies(spark, docs, folder).collect())
    assert (exact[1] + exact[40], exact[41], exact[3], exact[None]) == (1, 1, 2, 2)
    near = Counter(r.doc_id for r in P.drop_near_copies(spark, docs, folder).collect())
    assert (near[1], near[40], near[41], near[7]) == (1, 0, 0, 1)


def test_last_stage_encodes_every_row(spark, folder):
    docs = table(spark, rows_with_copies())
    assert P.encode_texts(spark, docs, folder).count() == docs.count()

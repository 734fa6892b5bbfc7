import pytest

from tests.llm.texts import documents, varied_texts
from ticketlens.llm.jobs import document_quality
from ticketlens.llm.quality_rules import fit_rules, score_quality


def test_held_out_documents_are_ranked_and_decided(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    auc = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert auc > 0.95
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.93


def test_missing_labels_and_odd_texts(spark):
    docs = documents(spark, varied_texts(2))
    none = fit_rules(spark, docs.selectExpr("text", "cast(null as int) as label"))
    scores = [r.score for r in score_quality(docs, none).collect()]
    assert len(scores) == docs.count() and scores == pytest.approx([0.5] * len(scores))
    same = fit_rules(spark, docs.selectExpr("text", "1 as label"))
    assert all(0.9 < r.score < 1 for r in score_quality(docs, same).collect())

"""Jobs compared with plain-Python brute force over the same (small) tables."""

import math
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from ticketlens.plans import models, spatial, tables
from tests.test_geo import _in_ring, _on_ring


def test_assign_districts_on_real_polygons(spark, sf001):
    polys = {}
    for r in tables.read_table(spark, sf001, "districts").collect():
        polys[r.boro_cd] = [[[(p[0], p[1]) for p in ring] for ring in part] for part in r.coordinates]

    def expected(x, y):
        if x is None or y is None:
            return [None]
        hits = []
        for name, parts in polys.items():
            for rings in parts:
                outer, holes = rings[0], rings[1:]
                if _in_ring(x, y, outer) and not _on_ring(x, y, outer) and not any(
                    _in_ring(x, y, h) or _on_ring(x, y, h) for h in holes
                ):
                    hits.append(name)
                    break
        return sorted(hits) or [None]

    out = spatial.assign_districts(spark, sf001).collect()
    got = Counter((r.unique_key, r.latitude, r.longitude, r.boro_cd) for r in out)
    points = tables.requests(spark, sf001).select("unique_key", "latitude", "longitude").collect()
    want = Counter()
    for p in points:
        for d in expected(p.longitude, p.latitude):
            want[(p.unique_key, p.latitude, p.longitude, d)] += 1
    assert got == want
    assert sum(1 for k in want if k[3] is None) > 0


def test_idf_table_equals_mllib_idf(spark, sf001):
    rows = tables.classifier_rows(spark, sf001)
    weights = {r.bucket: (r.doc_freq, r.idf) for r in models.tf_idf_weights(spark, sf001).collect()}
    tf = HashingTF(numFeatures=16384, inputCol="tokens", outputCol="tf").transform(rows)
    idf = IDF(inputCol="tf", outputCol="x", minDocFreq=10).fit(tf).idf.toArray()
    n = rows.count()
    for b, (df, w) in weights.items():
        assert w == pytest.approx(idf[b], abs=1e-12)
        assert w == (math.log((n + 1) / (df + 1)) if df >= 10 else 0.0)
    assert all(idf[b] == 0.0 for b in range(16384) if b not in weights)


def test_published_labels_match_label_codes(spark, sf001):
    table = models.publish_model_tables(spark, sf001)
    labels = {r.label: int(r.feature) for r in table.where("model = 'classifier' AND kind = 'label'").collect()}
    train, _ = models.classifier_split(spark, sf001)
    counts = Counter(r.label_canonical for r in train.select("label_canonical").collect())
    order = sorted(counts, key=lambda lab: (-counts[lab], lab))
    assert labels == {lab: i for i, lab in enumerate(order)}
    kinds = {(r.model, r.kind) for r in table.select("model", "kind").distinct().collect()}
    assert ("regressor_v2", "median") in kinds and ("regressor_v1", "intercept") in kinds
    assert table.where((F.col("model") == "classifier") & (F.col("kind") == "coef") & (F.col("weight") == 0)).count() == 0


def test_metrics_equal_mllib_evaluators(spark, sf001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

    from ticketlens.functions.text import literal_map
    from ticketlens.operators import evaluate as E

    scored = models.classifier_training_run(spark, sf001)
    mine = E.classification_metrics(scored, "label_canonical", "predicted_category").first()
    labels = sorted({r[0] for r in scored.select("label_canonical").union(scored.select("predicted_category")).distinct().collect()})
    codes = literal_map({lab: str(i) for i, lab in enumerate(labels)})
    coded = scored.select(
        F.element_at(codes, F.col("label_canonical")).cast("double").alias("label"),
        F.element_at(codes, F.col("predicted_category")).cast("double").alias("prediction"),
    )
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert mine.accuracy == pytest.approx(ev.evaluate(coded, {ev.metricName: "accuracy"}), abs=1e-12)
    assert mine.weighted_f1 == pytest.approx(ev.evaluate(coded, {ev.metricName: "f1"}), abs=1e-12)

    reg = models.regressor_training_run(spark, sf001)
    r = E.regression_metrics(reg, "resolution_hours", "pred_v2").first()
    rev = RegressionEvaluator(labelCol="resolution_hours", predictionCol="pred_v2")
    assert r.mae == pytest.approx(rev.evaluate(reg, {rev.metricName: "mae"}), rel=1e-9)
    assert r.rmse == pytest.approx(rev.evaluate(reg, {rev.metricName: "rmse"}), rel=1e-9)
    assert r.r2 == pytest.approx(rev.evaluate(reg, {rev.metricName: "r2"}), rel=1e-9)
    majority = models.compare_classifiers(spark, sf001).where("system = 'majority'").first()
    assert mine.accuracy >= majority.accuracy

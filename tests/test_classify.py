import random
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from ticketlens.operators import classify as C

WORDS = {"A": ["rat", "mouse", "droppings"], "B": ["heat", "radiator", "cold"], "C": ["music", "loud", "party"]}


def train_rows(spark):
    rows = []
    for i in range(90):
        lab = "ABC"[i % 3]
        w = WORDS[lab]
        rows.append((f"k{i}", lab, [w[i % 3], w[(i + 1) % 3], "common"]))
    return spark.createDataFrame(rows, "unique_key string, label_canonical string, tokens array<string>")


@pytest.fixture(scope="module")
def model(spark):
    return C.train_classifier(train_rows(spark), num_features=64, min_doc_freq=1, reg_param=0.01, max_iter=30)


def test_weighted_fit_equals_a_fit_on_every_row(spark):
    rng = random.Random(3)
    texts = [(label, rng.sample(WORDS[label] + WORDS["A"] + ["common"], 3)) for label in "AABBBC" for _ in range(6)]
    rows = [t for t in texts for _ in range(rng.choice([1, 2, 3, 40]))]
    train = spark.createDataFrame(rows, "label_canonical string, tokens array<string>")
    found = C.train_classifier(train, num_features=64, min_doc_freq=3, reg_param=0.05, max_iter=300)
    order = {label: float(i) for i, label in enumerate(C.model_labels(found))}
    assert list(order) == sorted(order, key=lambda x: (-sum(label == x for label, _ in rows), x))
    coded = spark.createDataFrame([(order[label], words) for label, words in rows], "label double, tokens array<string>")
    plain = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=64), IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=3),
        LogisticRegression(featuresCol="_tfidf", labelCol="label", family="multinomial", regParam=0.05, elasticNetParam=0.0, maxIter=300),
    ]).fit(coded)
    assert found.stages[1].idf.toArray() == pytest.approx(plain.stages[1].idf.toArray())
    assert found.stages[2].coefficientMatrix.toArray() == pytest.approx(plain.stages[2].coefficientMatrix.toArray(), abs=1e-3)


def test_every_row_is_scored(spark, model):
    rows = [("u1", "Never Seen", "rat mouse"), ("u2", None, "radiator cold"), ("u3", "A", None)]
    df = spark.createDataFrame(rows, "unique_key string, problem string, problem_detail string")
    prepared = C.ensure_prepared(df, {}, [], {})
    out = C.classify(model, prepared).collect()
    assert len(out) == 3
    no_label = C.ensure_prepared(df.drop("problem"), None, [], {})
    assert C.classify(model, no_label).count() == 3
    pred = {r.unique_key: r for r in out}
    assert pred["u1"].predicted_category == "A" and pred["u2"].predicted_category == "B"
    for r in out:
        assert 1 / 3 - 1e-9 <= r.confidence <= 1.0


def test_score_from_tables_equals_model(spark, model):
    rows = train_rows(spark).union(
        spark.createDataFrame([("e", None, []), ("z", None, ["unknown", "rat"])], "unique_key string, label_canonical string, tokens array<string>")
    )
    weights = C.model_tables(spark, model)
    a = {r.unique_key: r for r in C.classify(model, rows).collect()}
    b = {r.unique_key: r for r in C.score_from_tables(rows, weights, 64).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].predicted_category == b[k].predicted_category
        assert a[k].confidence == pytest.approx(b[k].confidence, abs=1e-9)


def test_top_k_classes(spark, model):
    out = C.top_k_classes(model, train_rows(spark).limit(5), k=2).collect()
    by = {}
    for r in out:
        by.setdefault(r.unique_key, []).append(r)
    scored = {r.unique_key: r for r in C.classify(model, train_rows(spark).limit(5)).collect()}
    for key, ranks in by.items():
        assert [r.rnk for r in ranks] == [1, 2]
        assert ranks[0].probability >= ranks[1].probability
        assert ranks[0].label == scored[key].predicted_category
        assert ranks[0].probability == pytest.approx(scored[key].confidence)


def test_model_round_trip(spark, model):
    path = tempfile.mkdtemp(prefix="tl-model-") + "/m"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    rows = train_rows(spark)
    a = [tuple(r) for r in C.classify(model, rows).orderBy("unique_key").collect()]
    b = [tuple(r) for r in C.classify(again, rows).orderBy("unique_key").collect()]
    assert a == b


def test_label_codes_are_not_joined_for_the_fit(spark, monkeypatch):
    rows = [(lab, [word, "x"]) for lab, word in (("A", "rat"), ("B", "heat"), ("A", "mouse"), ("B", "cold"))] * 3
    train = spark.createDataFrame(rows, "label_canonical string, tokens array<string>")
    plans, fit = [], C.LogisticRegression.fit

    def watched(self, df, params=None):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return fit(self, df, params)

    monkeypatch.setattr(C.LogisticRegression, "fit", watched)
    model = C.train_classifier(train, num_features=32, min_doc_freq=1, max_iter=5)
    assert C.model_labels(model) == ["A", "B"]
    assert len(plans) == 1 and "Join" not in plans[0]

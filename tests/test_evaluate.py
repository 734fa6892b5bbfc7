import pytest
from pyspark.sql import functions as F

from ticketlens.operators import baselines as B
from ticketlens.operators import evaluate as E


def pairs(spark):
    rows = [("0", "0")] * 8 + [("1", "0"), ("1", "1")]
    return spark.createDataFrame(rows, "label_canonical string, predicted string")


def test_classification_metrics_example(spark):
    r = E.classification_metrics(pairs(spark)).first()
    assert r.rows == 10
    assert r.accuracy == pytest.approx(0.9)
    assert r.weighted_f1 == pytest.approx(0.886275, abs=1e-6)
    assert r.macro_f1 == pytest.approx(0.803922, abs=1e-6)


def test_per_class_and_flags(spark):
    out = {r.label: r for r in E.per_class_metrics(pairs(spark)).collect()}
    assert out["0"].precision == pytest.approx(0.889) and out["0"].recall == 1.0
    assert out["1"].recall == 0.5 and out["1"].flag == ""
    assert out["0"].flag == "STRONG" and out["1"].support == 2


def test_label_only_predicted_counts(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "a")], "label_canonical string, predicted string")
    out = {r.label: r for r in E.per_class_metrics(df).collect()}
    assert out["b"].precision == 0.0 and out["b"].support == 0 and out["b"].flag == "WEAK"
    assert E.classification_metrics(df).first().macro_f1 == pytest.approx((2 / 3) / 2)


def test_confusion_matrix_zero_filled(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "a")], "label_canonical string, predicted string")
    out = {(r.true_label, r.predicted_label): r for r in E.confusion_matrix(df).collect()}
    assert len(out) == 4
    assert out[("b", "a")].cnt == 0 and out[("b", "a")].share is None
    assert out[("a", "a")].share == 0.5


def test_top_mistakes(spark):
    rows = [("a", "b")] * 2 + [("c", "b")] * 2 + [("a", "a")] * 5 + [("b", "c")]
    df = spark.createDataFrame(rows, "label_canonical string, predicted string")
    out = [(r.true_label, r.predicted_label, r.cnt) for r in E.top_mistakes(df, 2).collect()]
    assert out == [("a", "b", 2), ("c", "b", 2)]


def test_regression_metrics_constant_target(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 7.0)], "resolution_hours double, predicted_hours double")
    r = E.regression_metrics(df).first()
    assert (r.rows, r.mae, r.r2) == (2, 1.5, 0.0)
    assert r.rmse == pytest.approx((5 / 2) ** 0.5)


def test_keyword_baseline_no_overlap_goes_to_frequent_class(spark):
    train = spark.createDataFrame(
        [("A", ["rat", "mouse"])] * 3 + [("B", ["heat", "cold"])] * 2, "label_canonical string, tokens array<string>"
    )
    test = spark.createDataFrame(
        [("k1", "B", ["zzz"]), ("k2", "B", ["cold", "heat"]), ("k3", "A", ["rat", "heat"]), ("k4", "A", [])],
        "unique_key string, label_canonical string, tokens array<string>",
    )
    out = {r.unique_key: r.predicted for r in B.keyword_predictions(train, test, 3).collect()}
    assert out == {"k1": "A", "k2": "B", "k3": "A", "k4": "A"}


def test_majority_baseline(spark):
    pool = spark.createDataFrame([("A",), ("B",), ("B",)], "label_canonical string")
    r = B.majority_baseline(pool, pool).first()
    assert (r.predicted_label, r.test_rows) == ("B", 3)
    assert r.accuracy == pytest.approx(2 / 3) and r.macro_f1 == pytest.approx(0.4)


def test_median_baseline_falls_back_to_global(spark):
    train = spark.createDataFrame([("A", float(h)) for h in (1, 2, 3, 4)] + [("B", 10.0)], "label_canonical string, resolution_hours double")
    test = spark.createDataFrame([("A", 1.0), ("C", 1.0)], "label_canonical string, resolution_hours double")
    out = {r.label_canonical: r.predicted_hours for r in B.median_predictions(train, test).collect()}
    assert out == {"A": 2.0, "C": 3.0}


def test_error_by_label(spark):
    rows = [("A", float(h), float(h) + 1, float(h) + 2) for h in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "label_canonical string, resolution_hours double, pred_v2 double, baseline double")
    r = B.error_by_label(df).first()
    assert (r.support, r.actual_median_hrs, r.mae_model_hrs, r.mae_baseline_hrs, r.lift_pct) == (4, 2.5, 1.0, 2.0, 50.0)


def test_keyword_join_path_equals_inline_path(spark):
    train = spark.createDataFrame(
        [("A", ["rat", "mouse"])] * 3 + [("B", ["heat", "cold"])] * 2 + [("C", ["rat", "cold", "zzz"])] * 2,
        "label_canonical string, tokens array<string>",
    )
    test = spark.createDataFrame(
        [(f"k{i}", "A", t) for i, t in enumerate([["zzz"], ["cold", "heat"], ["rat", "cold"], [], ["zzz", "rat", "cold"]])],
        "unique_key string, label_canonical string, tokens array<string>",
    )
    inline = {r.unique_key: r.predicted for r in B.keyword_predictions(train, test, 3).collect()}
    sizes = train.groupBy("label_canonical").agg(F.count(F.lit(1)).alias("_rows"))
    joined = B._keyword_predictions_by_join(sizes, B.class_keywords(train, 3), test, "label_canonical", "tokens")
    assert {r.unique_key: r.predicted for r in joined.collect()} == inline

"""Jobs on arrived requests and the exported regressor, over a whole small data folder."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.test_model_jobs import writable_copy
from ticketlens.operators.classify import classify
from ticketlens.operators.evaluate import classification_metrics, metrics_by_group
from ticketlens.operators.text_stage import RequestTokenizer
from ticketlens.plans import arrivals, models
from ticketlens.plans import tables as TB


def test_text_stage_keeps_its_word_lists(spark, tmp_path):
    RequestTokenizer(["the"], {"rats": "rat"}).write().save(str(tmp_path / "stage"))
    rows = spark.createDataFrame([("The rats!",), (None,)], "problem_detail string")
    assert [r.tokens for r in RequestTokenizer.load(str(tmp_path / "stage")).transform(rows).collect()] == [["rat"], []]


def test_raw_text_scores_equal_prepared_ones(spark, sf0001):
    found = arrivals.score_raw_text(spark, sf0001)
    _, stops, lemmas = TB.lookups(spark, sf0001)
    rows = RequestTokenizer(stops, lemmas).transform(TB.read_table(spark, sf0001, "request_stream"))
    wanted = classify(models.classifier_model(spark, sf0001), rows, keep_cols=found.columns[:4])
    assert found.count() > 0 and found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_saved_text_classifier_keeps_its_word_lists(spark, sf0001, tmp_path):
    def scores():
        return sorted(tuple(r) for r in arrivals.score_raw_text(spark, folder).collect())

    folder = writable_copy(sf0001, tmp_path)
    before = scores()
    for table in ("stop_terms", "lemma_pairs", "label_map"):
        TB.read_table(spark, sf0001, table).limit(0).write.mode("overwrite").parquet(TB.table_path(folder, table))
    assert scores() == before


def test_every_arrival_has_a_forecast(spark, sf0001):
    times = {(r.source_file, r.line_no): r.created_date for r in arrivals.arrived_requests(spark, sf0001).collect()}
    found = arrivals.forecast_hours(spark, sf0001).collect()
    assert len(found) == TB.read_table(spark, sf0001, "request_stream").count()
    for r in found:
        assert (r.predicted_hours is None) == (times[r.source_file, r.line_no] is None)
        assert r.predicted_category and (r.predicted_hours is None or r.predicted_hours >= 0.01)


def test_one_of_the_two_classifiers_is_kept(spark, sf0001):
    rows = {r.model: r for r in arrivals.retrain_on_arrivals(spark, sf0001).collect()}
    assert rows["current"].test_rows == rows["retrained"].test_rows > 0
    assert rows["retrained"].kept == (rows["retrained"].macro_f1 >= rows["current"].macro_f1) != rows["current"].kept


def test_plain_hours_are_right_on_average(spark, sf0001):
    rows = models.raw_hours_training_run(spark, sf0001)
    mean = rows.where("split = 'train'").agg(F.avg("predicted_hours").alias("p"), F.avg("resolution_hours").alias("h")).first()
    assert mean.p == pytest.approx(mean.h, rel=1e-3)
    train = sorted((r.problem, r.resolution_hours) for r in rows.where("split = 'train' and problem is not null").collect())
    counts = Counter(p for p, _ in train)
    for r in rows.where("problem is not null").limit(100).collect():
        if counts[r.problem]:
            hours = [h for p, h in train if p == r.problem]
            assert r.baseline_hours == hours[(len(hours) - 1) // 2]


def test_metrics_by_group_equal_those_of_each_group(spark):
    pairs = spark.createDataFrame(
        [("a", "x", "x"), ("a", "x", "y"), ("a", "z", "z"), ("b", "x", "y"), ("b", "y", "y")], "area string, t string, p string"
    )
    for r in metrics_by_group(pairs, "area", "t", "p").collect():
        alone = classification_metrics(pairs.where(F.col("area") == r.area), "t", "p").first()
        assert (r.requests, r.accuracy, r.macro_f1) == (alone.rows, pytest.approx(alone.accuracy), pytest.approx(alone.macro_f1))


def test_areas_cover_held_out_rows(spark, sf0001):
    rows = models.classifier_by_area(spark, sf0001).collect()
    _, test = models.classifier_split(spark, sf0001)
    assert sum(r.requests for r in rows) == models.P.normalize_area(test).count()

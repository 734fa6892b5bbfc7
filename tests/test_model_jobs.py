"""Jobs that fit or reuse models, run over a whole small data folder."""

import os
import re
import shutil
import threading
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.plans import models, vectors
from ticketlens.plans import tables as TB


def writable_copy(source, tmp_path):
    """The tables of a folder whose files may be read-only, in a folder that can be changed."""
    folder = tmp_path / "data"
    folder.mkdir()
    for table in os.listdir(source):
        if os.path.isfile(os.path.join(source, table)):
            shutil.copyfile(os.path.join(source, table), folder / table)
    return str(folder)


def test_weight_tables_score_like_the_classifier(spark, sf0001):
    def rows(df):
        return sorted((r.unique_key or "", r.predicted_category, round(r.confidence, 8)) for r in df.collect())

    assert rows(models.score_from_weights(spark, sf0001)) == rows(models.classify_requests(spark, sf0001))


def test_reloaded_models_score_every_row_alike(spark, sf0001):
    checks = models.model_roundtrip(spark, sf0001).collect()
    assert len(checks) == 6
    assert all(c.rows_compared > 0 and c.rows_compared == c.rows_equal for c in checks)


def test_regressors_are_compared_with_the_baseline(spark, sf0001):
    assert {r.variant for r in models.compare_regressors(spark, sf0001).collect()} == {"v1", "v2"}
    hours = [r.predicted_hours for r in models.predict_hours(spark, sf0001).collect()]
    assert len(hours) == TB.regression_rows(spark, sf0001).count() and all(np.isfinite(hours))


def test_regressors_share_one_stored_split(spark, sf0001):
    train, test = models.regressor_split(spark, sf0001)
    rows = TB.regression_rows(spark, sf0001)
    assert train.columns == rows.columns
    both = train.union(test)
    assert both.exceptAll(rows).isEmpty() and rows.exceptAll(both).isEmpty()
    again, _ = models.regressor_split(spark, sf0001)
    assert "regressor_rows" in again.inputFiles()[0] and again.inputFiles() == train.inputFiles()


def test_topic_mixtures_sum_to_one(spark, sf0001):
    model, terms = vectors.topic_model(spark, sf0001)
    rows = spark.createDataFrame([("a", [terms[0]]), ("b", ["notaterm"]), ("c", [])], "unique_key string, tokens array<string>")
    for row in vectors.TP.topic_mixtures(model, rows, terms).collect():
        assert len(row.topics) == 25 and sum(row.topics) == pytest.approx(1.0)


def test_every_text_with_letters_has_a_unit_vector(spark, sf0001):
    found = vectors.embed_texts(spark, sf0001)
    assert found.count() == vectors.P.filter_text_length(TB.corpus(spark, sf0001), 1).count()
    for r in found.collect():
        if r.embedding is None:
            assert not re.search("[a-z]", r.problem_detail.lower())
        else:
            assert np.linalg.norm(r.embedding) == pytest.approx(1.0, abs=1e-5)


def test_search_equals_brute_force(spark, sf0001):
    encode = vectors.text_encoder(spark, sf0001)

    def unit(text):
        vector = encode([text])[0]
        return vector / np.linalg.norm(vector)

    texts = {}
    for r in TB.corpus(spark, sf0001).collect():
        text = " ".join(re.findall("[a-z]+", (r.problem_detail or "").lower()))
        if text and encode([text]).any():
            texts.setdefault(text, []).append(r.label_canonical)
    found = {(r.probe_id, r.rnk): r for r in vectors.search_requests(spark, sf0001).collect()}
    for probe in TB.read_table(spark, sf0001, "probe_vectors").collect():
        asked = unit(probe.phrase)
        best = sorted((-round(float((unit(t) * asked).sum()), 6), t) for t in texts)[:3]
        for rank, (score, text) in enumerate(best, 1):
            r, labels = found[probe.probe_id, rank], Counter(x for x in texts[text] if x is not None)
            label = min(labels, key=lambda x: (-labels[x], x.encode()), default=None)
            assert (r.text, r.requests, r.label_canonical, r.score) == (text, len(texts[text]), label, pytest.approx(-score, abs=1e-6))


def test_new_input_is_not_answered_from_old_results(spark, sf0001, tmp_path):
    folder = writable_copy(sf0001, tmp_path)
    before = models.models_dir(spark, folder)
    assert models.models_dir(spark, folder) == before
    feed = TB.read_table(spark, sf0001, "requests_current").limit(5)
    feed.write.parquet(f"{folder}/unrelated.parquet")
    assert models.models_dir(spark, folder) == before
    feed.write.mode("overwrite").parquet(f"{folder}/requests_current.parquet")
    assert models.models_dir(spark, folder) != before


def test_stored_sentence_vectors_carry_the_label_of_their_own_text(spark, sf0001, tmp_path):
    folder = writable_copy(sf0001, tmp_path)
    feed = TB.read_table(spark, sf0001, "requests_current")
    row = feed.join(TB.read_table(spark, sf0001, "text_vectors").select("unique_key", "problem_detail"), ["unique_key", "problem_detail"]).first()
    # Made up: the same key again with another text and a label that sorts first.
    other = feed.where(feed.unique_key == row.unique_key).limit(1).withColumns({"problem_detail": F.lit("another text"), "problem": F.lit("AAA")})
    feed.unionByName(other).write.mode("overwrite").parquet(f"{folder}/requests_current.parquet")
    labels = vectors._label_per_text(spark, folder).where(F.col("unique_key") == row.unique_key).collect()
    assert {r.problem_detail: r.label_canonical for r in labels}["another text"] == "AAA"
    assert all(r.label_canonical != "AAA" for r in labels if r.problem_detail == row.problem_detail)


def test_missing_models_are_trained_side_by_side(monkeypatch):
    class AllStarted(Exception):
        pass

    together = threading.Barrier(5)

    def training(*_):
        together.wait(timeout=20)
        raise AllStarted

    for module, name in (
        (vectors, "sentence_clustering"), (vectors, "word_clustering"), (models, "classifier_model"), (models, "regressor_model")
    ):
        monkeypatch.setattr(module, name, training)
    with pytest.raises(AllStarted):
        models.model_roundtrip(None, "")

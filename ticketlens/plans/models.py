"""Jobs that train, score, evaluate and publish the category classifier and the
resolution-time regressors. Each takes (spark, source folder).

Fitted models are saved below the shared work folder and reloaded by later
jobs; training is deterministic (content-hash splits, fixed seeds), so a
reloaded model is the one a refit would give.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.partitioning import in_parallel
from ticketlens.operators import baselines as B
from ticketlens.operators import classify as C
from ticketlens.operators import evaluate as E
from ticketlens.operators import features as FT
from ticketlens.operators import prepare as P
from ticketlens.operators import regress as RG
from ticketlens.operators.profile import lower_median
from ticketlens.operators.sampling import random_split as _random_split
from ticketlens.operators.sampling import stratified_split as _stratified_split
from ticketlens.plans import tables as TB
from ticketlens.sources.reports import write_json
from ticketlens.sources.store import materialize, read_stored, stored, write_table
from ticketlens.workspace import build_lock, fresh_dir, path_exists

CLASSIFIER_FEATURES = 16384
REGRESSOR_FEATURES = 4096


def models_dir(spark: SparkSession, source: str) -> str:
    return f"{TB.derived_dir(spark, source)}/models"


def reports_dir(spark: SparkSession, source: str) -> str:
    return f"{TB.derived_dir(spark, source)}/reports"


def _saved(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/metadata/_SUCCESS")


# ---------------------------------------------------------------- classifier


def classifier_split(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Stratified 80/20 split of the classifier rows (test drawn within each label)."""
    return _stratified_split(TB.classifier_rows(spark, source), test_fraction=0.2, seed=42)


def fit_classifier(train: DataFrame) -> PipelineModel:
    return C.train_classifier(train, num_features=CLASSIFIER_FEATURES, min_doc_freq=10, reg_param=0.01, max_iter=20)


def classifier_model(spark: SparkSession, source: str, refit: bool = False) -> PipelineModel:
    """The saved classifier; trained on the train split when missing or to ``refit``."""
    path = f"{models_dir(spark, source)}/classifier"
    with build_lock(path):
        if refit or not _saved(spark, path):
            train, _ = classifier_split(spark, source)
            model = fit_classifier(train)
            model.write().overwrite().save(path)
        return PipelineModel.load(path)


def classifier_training_run(spark: SparkSession, source: str) -> DataFrame:
    """Split, fit and save the classifier, score the test rows and write its reports."""
    train, test = classifier_split(spark, source)
    model = classifier_model(spark, source, refit=True)
    scored = C.score(model, test).select("unique_key", "label_canonical", "predicted_category", "confidence")
    scored = stored(spark, scored, fresh_dir(spark, "classifier-test-scores"))
    reports = reports_dir(spark, source)
    pool = TB.classifier_rows(spark, source)
    outputs = [
        (E.per_class_metrics(scored, "label_canonical", "predicted_category"), f"{reports}/classifier_per_class"),
        (_classifier_comparison(scored, pool, train, test), f"{reports}/classifier_comparison"),
    ]
    in_parallel(lambda o: write_json(*o), outputs)
    return scored


def _classifier_comparison(scored: DataFrame, pool: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Model pairs next to the keyword baseline (keywords from train) and the
    majority baseline (most frequent label of the whole pool) on the same test rows."""
    keyword = B.keyword_predictions(train, test, 3)
    majority = B.majority_predictions(pool, test)
    return B.compare_classifiers(scored, keyword, majority, target=0.75)


def compare_classifiers(spark: SparkSession, source: str) -> DataFrame:
    """The classifier next to the keyword and majority baselines on the same split."""
    train, test = classifier_split(spark, source)
    scored = C.classify(classifier_model(spark, source), test, keep_cols=("unique_key", "label_canonical"))
    return _classifier_comparison(scored, TB.classifier_rows(spark, source), train, test)


def classify_requests(spark: SparkSession, source: str) -> DataFrame:
    """Predicted category and confidence for every stored request, labeled or not."""
    mapping, stops, lemmas = TB.lookups(spark, source)
    rows = C.ensure_prepared(TB.requests(spark, source), mapping, stops, lemmas)
    return C.classify(classifier_model(spark, source), rows)


def classifier_by_area(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy and macro F1 of the classifier's held-out predictions in each area."""
    _, test = classifier_split(spark, source)
    scored = C.classify(classifier_model(spark, source), P.normalize_area(test), keep_cols=("area", "label_canonical"))
    return E.metrics_by_group(scored, "area", "label_canonical", "predicted_category")


def top_k_classes(spark: SparkSession, source: str) -> DataFrame:
    """The three most probable categories of every corpus row."""
    return C.top_k_classes(classifier_model(spark, source), TB.corpus(spark, source), k=3)


def label_index(spark: SparkSession, source: str) -> DataFrame:
    """Label codes of the classifier rows by falling frequency."""
    return FT.label_index(TB.classifier_rows(spark, source))


def hashed_term_counts(spark: SparkSession, source: str) -> DataFrame:
    """Token counts per hash bucket (16384 buckets) of the classifier rows."""
    return FT.hashed_term_counts(TB.classifier_rows(spark, source), CLASSIFIER_FEATURES)


def tf_idf_weights(spark: SparkSession, source: str) -> DataFrame:
    """IDF per hash bucket over the classifier rows (buckets in under 10 rows get 0)."""
    rows = TB.classifier_rows(spark, source)
    return FT.tf_idf_weights(FT.hashed_term_counts(rows, CLASSIFIER_FEATURES), rows.count(), 10)


# ---------------------------------------------------------------- baselines on a time split


def _time_split_classifier_rows(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    pool = TB.classifier_rows(spark, source)
    train, test = TB.time_split(pool.where(F.col("created_date").isNotNull()))
    return pool, train, test


def majority_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Always predicting the most frequent label, scored on requests from 2024 on."""
    pool, _, _ = _time_split_classifier_rows(spark, source)
    test = pool.where(F.col("created_date") >= F.to_timestamp(F.lit("2024-01-01")))
    return B.majority_baseline(pool, test)


def keyword_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Keyword-overlap predictions for requests from 2024 on, keywords from earlier ones."""
    _, train, test = _time_split_classifier_rows(spark, source)
    return B.keyword_predictions(train, test, 3).select("unique_key", "label_canonical", "predicted")


def classification_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy, weighted F1 and macro F1 of the keyword baseline."""
    return E.classification_metrics(keyword_baseline(spark, source))


def per_class_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Per-label precision, recall and F1 of the keyword baseline."""
    return E.per_class_metrics(keyword_baseline(spark, source))


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Full confusion matrix of the keyword baseline."""
    return E.confusion_matrix(keyword_baseline(spark, source))


def top_mistakes(spark: SparkSession, source: str) -> DataFrame:
    """The five most frequent mistakes of the keyword baseline."""
    return E.top_mistakes(keyword_baseline(spark, source), 5)


def median_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Label-median predictions for 2024 on, medians from earlier requests."""
    rows = TB.regression_rows(spark, source)
    train, test = TB.time_split(rows)
    out = B.median_predictions(train, test)
    return out.select("unique_key", "label_canonical", "resolution_hours", "predicted_hours")


def regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    """MAE, RMSE and R squared of the median baseline."""
    return E.regression_metrics(median_baseline(spark, source))


# ---------------------------------------------------------------- regressors


def regressor_split(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of the regressors; split once and stored next to the models."""

    def build() -> DataFrame:
        train, test = _random_split(TB.regression_rows(spark, source), (0.8, 0.2), seed=42)
        return train.withColumn("held_out", F.lit(False)).unionByName(test.withColumn("held_out", F.lit(True)))

    rows = materialize(spark, build, f"{models_dir(spark, source)}/regressor_rows", 0, ["held_out"])
    return rows.where("not held_out").drop("held_out"), rows.where("held_out").drop("held_out")


def regressor_model(spark: SparkSession, source: str, version: str, refit: bool = False) -> PipelineModel:
    """Regressor v1 (no category) or v2 (with the one-hot category); fitted when missing or to ``refit``."""
    path = f"{models_dir(spark, source)}/regressor_{version}"
    with build_lock(path):
        if refit or not _saved(spark, path):
            train, _ = regressor_split(spark, source)
            model = RG.train_regressor(train, with_label=(version == "v2"), num_features=REGRESSOR_FEATURES)
            model.write().overwrite().save(path)
        return PipelineModel.load(path)


def regressor_training_run(spark: SparkSession, source: str) -> DataFrame:
    """Fit both regressors, score the test rows next to the median baseline, write the metrics."""
    out = _regressor_scores(spark, source, refit=True)
    write_json(B.compare_regressors(out), f"{reports_dir(spark, source)}/regressor_comparison")
    return out


def _regressor_scores(spark: SparkSession, source: str, refit: bool = False) -> DataFrame:
    """Test rows with both regressors' predictions and the median baseline."""
    train, test = regressor_split(spark, source)
    v1, v2 = in_parallel(lambda v: regressor_model(spark, source, v, refit), ["v1", "v2"])
    scored = RG.predict_hours(v1, test, "pred_v1")
    scored = RG.predict_hours(v2, scored, "pred_v2")
    scored = B.median_predictions(train, scored, out_col="baseline")
    out = scored.select("unique_key", "label_canonical", "resolution_hours", "pred_v1", "pred_v2", "baseline")
    return stored(spark, out, fresh_dir(spark, "regressor-test-scores"))


def predict_hours(spark: SparkSession, source: str) -> DataFrame:
    """Predicted hours to close of every regression row (model v2)."""
    rows = TB.regression_rows(spark, source)
    return RG.predict_hours(regressor_model(spark, source, "v2"), rows).select("unique_key", "predicted_hours")


def compare_regressors(spark: SparkSession, source: str) -> DataFrame:
    """Both regressors against the median baseline and the 10% target."""
    return B.compare_regressors(_regressor_scores(spark, source))


def error_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Regressor v2 and baseline error per label."""
    return B.error_by_label(_regressor_scores(spark, source))


def raw_hours_training_run(spark: SparkSession, source: str) -> DataFrame:
    """Fit and save a regressor on plain hours; every row beside the median of its reported category.

    The errors on the test rows are written as a report.
    """
    rows = P.temporal_features(P.resolution_hours(TB.corpus(spark, source), max_hours=17520.0)).select(
        "unique_key", "problem", "agency", "borough", "tokens", "hour_of_day", "day_of_week", "resolution_hours"
    )
    parts = [part.withColumn("split", F.lit(name)) for name, part in zip(("train", "test"), _random_split(rows, (0.8, 0.2), seed=42))]
    rows = stored(spark, parts[0].unionByName(parts[1]), fresh_dir(spark, "raw-hours-rows"))
    train = rows.where("split = 'train'")
    model = RG.train_regressor(train, target_col="resolution_hours", num_features=REGRESSOR_FEATURES)
    model.write().overwrite().save(f"{models_dir(spark, source)}/regressor_raw_hours")

    named = train.where("problem is not null")
    overall = lower_median(train.withColumn("every", F.lit(1)), ["every"], "resolution_hours").select("median").scalar()
    scored = model.transform(rows).withColumnRenamed("prediction", "predicted_hours")
    scored = scored.join(lower_median(named, ["problem"], "resolution_hours"), "problem", "left")
    out = scored.select(
        "unique_key", "problem", "split", "resolution_hours", "predicted_hours", F.coalesce("median", overall).alias("baseline_hours")
    )
    out = stored(spark, out, fresh_dir(spark, "raw-hours-scores"))
    errors = [
        E.regression_metrics(out.where("split = 'test'"), pred_col=column).withColumn("system", F.lit(name))
        for name, column in (("model", "predicted_hours"), ("category median", "baseline_hours"))
    ]
    write_json(errors[0].unionByName(errors[1]), f"{reports_dir(spark, source)}/raw_hours_comparison")
    return out


def assemble_features(spark: SparkSession, source: str) -> DataFrame:
    """Feature vectors of the regression rows (text, agency, area, category, hour, weekday)."""
    rows = TB.regression_rows(spark, source)
    out = RG.assemble_features(rows, categorical=("agency", "borough", "label_canonical"))
    return out.select("unique_key", F.size(vector_to_array("features")).alias("n_features"), "features")


# ---------------------------------------------------------------- published tables


def publish_model_tables(spark: SparkSession, source: str) -> DataFrame:
    """Classifier and regressor parameters as one long table, stored next to the models."""
    models = models_dir(spark, source)
    train, _ = regressor_split(spark, source)
    medians = lower_median(train, ["label_canonical"], "resolution_hours", "median")
    parts = [
        C.model_tables(spark, classifier_model(spark, source), "classifier"),
        RG.regressor_tables(spark, regressor_model(spark, source, "v1"), "regressor_v1", medians),
        RG.regressor_tables(spark, regressor_model(spark, source, "v2"), "regressor_v2", medians),
    ]
    names = ("classifier", "regressor_v1", "regressor_v2")
    in_parallel(lambda item: write_table(item[1], f"{models}/{item[0]}_tables"), list(zip(names, parts)))
    tables = [read_stored(spark, f"{models}/{n}_tables") for n in ("classifier", "regressor_v1", "regressor_v2")]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def publish_regressor_tables(spark: SparkSession, source: str) -> DataFrame:
    """Regressor v2 as one table of named weights, with the training medians, stored next to the models."""
    train, _ = regressor_split(spark, source)
    overall = lower_median(train.withColumn("every", F.lit("")), ["every"], "resolution_hours")
    medians = lower_median(train, ["label_canonical"], "resolution_hours")
    weights = RG.named_weights(spark, regressor_model(spark, source, "v2"))
    weights = weights.withColumn("kind", F.when(F.col("kind") == "label_canonical", "category").otherwise(F.col("kind")))
    out = weights.union(medians.select(F.lit("median"), "label_canonical", "median")).union(
        overall.select(F.lit("overall_median"), "every", "median")
    )
    return stored(spark, out, f"{models_dir(spark, source)}/regressor_weights")


def classifier_tables(spark: SparkSession, source: str) -> DataFrame:
    path = f"{models_dir(spark, source)}/classifier_tables"
    model = classifier_model(spark, source)
    with build_lock(path):
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write_table(C.model_tables(spark, model, "classifier"), path)
        return read_stored(spark, path)


def score_from_weights(spark: SparkSession, source: str) -> DataFrame:
    """Corpus rows scored from the published weight tables alone."""
    return C.score_from_tables(TB.corpus(spark, source), classifier_tables(spark, source), CLASSIFIER_FEATURES)


# ---------------------------------------------------------------- serving


def live_agreement(spark: SparkSession, source: str) -> DataFrame:
    """How often the classifier agrees with the canonical label of the 25 newest requests."""
    from ticketlens.operators.triage import live_agreement as _agree
    from ticketlens.operators.profile import latest_requests

    mapping, stops, lemmas = TB.lookups(spark, source)
    latest = latest_requests(TB.requests(spark, source), 25)
    return _agree(classifier_model(spark, source), latest, mapping, stops, lemmas)


def triage_lookups(spark: SparkSession, source: str) -> dict:
    """Label medians, area profiles and the overall median used by triage."""
    from ticketlens.operators.triage import triage_tables
    from ticketlens.plans import spatial

    tables = triage_tables(TB.corpus(spark, source), *spatial.area_profile_tables(spark, source))
    # stored once, so that every use (and every micro-batch of a stream) reads two small tables
    tables["medians"] = stored(spark, tables["medians"], fresh_dir(spark, "triage-label-medians"))
    tables["areas"] = stored(spark, tables["areas"], fresh_dir(spark, "triage-area-profiles"))
    return tables


def triage_requests(spark: SparkSession, source: str) -> DataFrame:
    """Triage of incoming requests: category, expected time, speed class, area profile."""
    from ticketlens.operators.triage import triage

    mapping, stops, lemmas = TB.lookups(spark, source)
    incoming = TB.read_table(spark, source, "request_stream")
    prepared = C.ensure_prepared(incoming, mapping, stops, lemmas)
    return triage(classifier_model(spark, source), prepared, triage_lookups(spark, source))


def model_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """Every trained model saved to a fresh folder, reloaded, and compared on its scored rows."""
    from ticketlens.operators.triage import roundtrip_rows
    from ticketlens.plans import vectors

    # Missing models are trained side by side, the slowest first: small fits leave most cores idle.
    trainings = (
        vectors.sentence_clustering,
        vectors.word_clustering,
        classifier_model,
        lambda *data: regressor_model(*data, "v1"),
        lambda *data: regressor_model(*data, "v2"),
    )
    in_parallel(lambda train: train(spark, source), trainings, workers=len(trainings))
    checks = []
    _, ctest = classifier_split(spark, source)
    checks.append(("classifier", classifier_model(spark, source), ctest))
    _, rtest = regressor_split(spark, source)
    checks.append(("regressor_v1", regressor_model(spark, source, "v1"), rtest))
    checks.append(("regressor_v2", regressor_model(spark, source, "v2"), rtest))
    checks += vectors.roundtrip_checks(spark, source)
    out = None
    for name, model, rows in checks:
        part = roundtrip_rows(spark, name, model, rows)
        out = part if out is None else out.unionByName(part)
    return out

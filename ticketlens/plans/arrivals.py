"""Jobs on requests that arrived in the watched folder: scoring, forecasts, and
taking them into the corpus and the classifier. Each takes (spark, source folder)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import classify as C
from ticketlens.operators import evaluate as E
from ticketlens.operators import prepare as P
from ticketlens.operators import regress as RG
from ticketlens.operators.sampling import stratified_split
from ticketlens.operators.text_stage import RequestTokenizer
from ticketlens.plans import models as M
from ticketlens.plans import tables as TB
from ticketlens.sources.store import materialize, stored
from ticketlens.streaming.requests import parse_request_rows
from ticketlens.workspace import build_lock, dataset_dir, fresh_dir, path_exists

LINE = ("source_file", "line_no", "unique_key")


def arrived_requests(spark: SparkSession, source: str) -> DataFrame:
    """Every line that arrived, with its date and coordinates parsed."""
    return parse_request_rows(TB.read_table(spark, source, "request_stream"))


def text_classifier(spark: SparkSession, source: str) -> PipelineModel:
    """The classifier with its text preparation as one saved model.

    It is tied to the request feeds alone: once saved, it keeps the word lists it was
    trained with, whatever becomes of their tables.
    """
    path = f"{dataset_dir(spark, source, TB.FEEDS)}/text_classifier"
    with build_lock(path):
        if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
            _, stops, lemmas = TB.lookups(spark, source)
            stages = [RequestTokenizer(stops, lemmas), *M.classifier_model(spark, source).stages]
            PipelineModel(stages).write().overwrite().save(path)
        return PipelineModel.load(path)


def score_raw_text(spark: SparkSession, source: str) -> DataFrame:
    """Category and confidence of every arrived request, from its raw text alone."""
    rows = TB.read_table(spark, source, "request_stream").select(*LINE, "problem_detail")
    return C.classify(text_classifier(spark, source), rows, keep_cols=(*LINE, "tokens"))


def forecast_hours(spark: SparkSession, source: str) -> DataFrame:
    """Predicted category of every arrived request, and the hours to close it that follow from it.

    The reported category is not used. Requests without a creation time get no hours.
    """
    _, stops, lemmas = TB.lookups(spark, source)
    rows = P.tokenize(arrived_requests(spark, source), stops, lemmas)
    needed = (*LINE, "created_date", "agency", "borough", "tokens")
    rows = C.classify(M.classifier_model(spark, source), rows, keep_cols=needed)
    rows = P.temporal_features(rows.withColumn("label_canonical", F.col("predicted_category")))
    timed = F.col("created_date").isNotNull()
    numbers = {name: F.coalesce(name, F.lit(0.0)) for name in ("hour_of_day", "day_of_week")}
    scored = RG.predict_hours(M.regressor_model(spark, source, "v2"), rows.withColumns(numbers))
    return scored.select(*LINE, "predicted_category", F.when(timed, F.col("predicted_hours")).alias("predicted_hours"))


def new_corpus_rows(spark: SparkSession, source: str) -> DataFrame:
    """One corpus row per arrived request that the corpus lacks, from the line sent first."""
    mapping, stops, lemmas = TB.lookups(spark, source)
    fresh = arrived_requests(spark, source).join(TB.corpus(spark, source).select("unique_key"), "unique_key", "left_anti")
    first = fresh.groupBy("unique_key").agg(F.min_by(F.struct(*fresh.columns), F.struct("source_file", "line_no")).alias("line"))
    rows = first.select("line.*").withColumns(
        {"closed_date": F.lit(None).cast("timestamp"), "incident_zip": F.lit(None).cast("string"), "status": F.lit(None).cast("string")}
    )
    return P.prepare_corpus(rows, mapping, stops, lemmas)


def refresh_corpus(spark: SparkSession, source: str) -> DataFrame:
    """The corpus with every arrived request that it lacked, stored beside the original."""
    corpus = TB.corpus(spark, source)
    return materialize(
        spark, lambda: corpus.unionByName(new_corpus_rows(spark, source)), f"{TB.derived_dir(spark, source, 'request_stream')}/grown_corpus",
        min_rows=corpus.count(), required_cols=P.CORPUS_COLUMNS,
    )


def retrain_on_arrivals(spark: SparkSession, source: str, test_from: str = "2025-01-16") -> DataFrame:
    """The classifier against one that also learnt from arrived requests, on the latest of them.

    Requests created from ``test_from`` on are the test. The new model is kept if its
    macro F1 there is at least the current model's; the kept one is saved on its own.
    """
    arrived = stored(spark, new_corpus_rows(spark, source), fresh_dir(spark, "arrived-corpus-rows"))
    late = F.coalesce(F.col("created_date") >= F.to_timestamp(F.lit(test_from)), F.lit(False))
    test = P.filter_usable(arrived.where(late & F.col("label_canonical").isNotNull()), 1)
    grown = P.keep_top_labels(P.filter_usable(TB.corpus(spark, source).unionByName(arrived.where(~late)), 1), 20)
    train, _ = stratified_split(grown, test_fraction=0.2, seed=42)
    found = {"current": M.classifier_model(spark, source), "retrained": M.fit_classifier(train)}
    rows = []
    for name, model in found.items():
        scored = C.classify(model, test, keep_cols=("label_canonical",))
        metrics = E.classification_metrics(scored, "label_canonical", "predicted_category").first()
        rows.append((name, metrics["rows"] or 0, metrics["accuracy"], metrics["macro_f1"]))
    better = (rows[1][3] or 0.0) >= (rows[0][3] or 0.0)
    kept = "retrained" if better else "current"
    found[kept].write().overwrite().save(f"{M.models_dir(spark, source)}/classifier_kept")
    return spark.createDataFrame(
        [(*row, row[0] == kept) for row in rows], "model string, test_rows bigint, accuracy double, macro_f1 double, kept boolean"
    )

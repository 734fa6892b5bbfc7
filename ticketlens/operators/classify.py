"""Category classifier: hashed TF-IDF features and multinomial logistic regression.

The label coding is part of the model's output stage, not of its input, so a
request with an unseen, null or missing label is scored like any other: one
row in, one row out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.text import canonical_expr, tokens_expr
from ticketlens.operators.features import with_bucket_counts

# Every partition returns a whole gradient per iteration, which small ones are not worth.
ROWS_PER_PARTITION = 10_000


def train_classifier(
    train: DataFrame,
    label_col: str = "label_canonical",
    tokens_col: str = "tokens",
    num_features: int = 16384,
    min_doc_freq: int = 10,
    reg_param: float = 0.01,
    max_iter: int = 20,
) -> PipelineModel:
    """Fits hashing TF, IDF and L2 multinomial logistic regression.

    Labels are coded by falling frequency over the training rows; the fitted
    model ends with a stage turning the predicted code back into its label.
    Request texts repeat a lot, so the iterations pass over the distinct rows, each
    weighing as much as its copies together.
    """
    distinct = train.where(F.col(label_col).isNotNull()).groupBy(label_col, tokens_col).agg(F.count("*").alias("_copies")).persist()
    try:
        counts = distinct.groupBy(label_col).agg(F.sum("_copies").alias("n"), F.count("*").alias("rows")).orderBy(F.desc("n"), label_col).collect()
        labels = [r[0] for r in counts]
        # Not a join: each of the partitions merged below would hold its own copy of the codes.
        codes = StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol="_label_idx")
        term_counts = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_features)
        hashed = term_counts.transform(codes.transform(distinct))
        # Document frequencies count every copy.
        single = hashed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        idf = IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=min_doc_freq).fit(single)
        regression = LogisticRegression(
            featuresCol="_tfidf", labelCol="_label_idx", weightCol="_copies", family="multinomial",
            regParam=reg_param * _variance_ratio(distinct), elasticNetParam=0.0, maxIter=max_iter,
        ).fit(idf.transform(hashed).coalesce(sum(r["rows"] for r in counts) // ROWS_PER_PARTITION + 1))
    finally:
        distinct.unpersist()
    names = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return PipelineModel([term_counts, idf, regression, names])


def _variance_ratio(distinct: DataFrame) -> float:
    """Variance of the single rows' features over that which the weighted rows report.

    The penalty applies to features scaled by their deviation. For weights w it divides
    by sum(w) - sum(w^2) / sum(w), for single rows by their number less one.
    """
    rows, squares = distinct.agg(F.sum("_copies"), F.sum(F.col("_copies").cast("double") ** 2)).first()
    return (rows - squares / rows) / (rows - 1) if rows and rows > 1 and squares < rows * rows else 1.0


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def ensure_prepared(
    df: DataFrame, mapping: Mapping[str, str] | None = None, stops: Sequence[str] = (), lemmas: Mapping[str, str] | None = None
) -> DataFrame:
    """Adds the canonical label and tokens when the columns are absent."""
    if "label_canonical" not in df.columns and "problem" in df.columns and mapping is not None:
        df = df.withColumn("label_canonical", canonical_expr(F.col("problem"), mapping))
    if "tokens" not in df.columns:
        df = df.withColumn("tokens", tokens_expr(F.col("problem_detail"), stops, lemmas))
    return df


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Model output with probabilities as an array and the confidence of the top label."""
    out = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    return out.withColumn("probabilities", probs).withColumn("confidence", F.array_max("probabilities"))


def classify(model: PipelineModel, df: DataFrame, keep_cols: Sequence[str] = ("unique_key",)) -> DataFrame:
    """Predicted category and confidence for every row."""
    return score(model, df).select(*keep_cols, "predicted_category", "confidence")


def top_k_classes(model: PipelineModel, df: DataFrame, k: int = 3, keep_cols: Sequence[str] = ("unique_key",)) -> DataFrame:
    """The k most probable labels per row, descending, ties to the lower label code."""
    labels = F.array(*[F.lit(x) for x in model_labels(model)])
    scored = score(model, df)
    ranked = F.slice(
        F.sort_array(
            F.transform("probabilities", lambda p, i: F.struct((-p).alias("neg"), i.alias("idx"), p.alias("p")))
        ),
        1,
        k,
    )
    exploded = scored.select(*keep_cols, F.posexplode(ranked).alias("_pos", "_s"))
    return exploded.select(
        *keep_cols,
        (F.col("_pos") + 1).cast("int").alias("rnk"),
        F.element_at(labels, F.col("_s.idx") + 1).alias("label"),
        F.col("_s.p").alias("probability"),
    )


def model_tables(spark: SparkSession, model: PipelineModel, name: str = "classifier") -> DataFrame:
    """The classifier's parameters as one long table (model, kind, label, feature, weight).

    kind is 'idf' per bucket, 'coef' per (label, bucket) with a non-zero
    coefficient, 'intercept' and 'label' (feature = the label's code) per label.
    Each parameter vector leaves the driver as one row and is exploded on the
    executors.
    """
    labels = model_labels(model)
    lr = model.stages[2]
    coef = lr.coefficientMatrix.toArray()
    inter = lr.interceptVector.toArray()
    vectors = [("idf", None, [float(v) for v in model.stages[1].idf.toArray()])]
    vectors += [("coef", lab, [float(v) for v in coef[i]]) for i, lab in enumerate(labels)]
    wide = spark.createDataFrame(vectors, "kind string, label string, w array<double>")
    long = wide.select("kind", "label", F.posexplode("w").alias("_b", "weight")).where(
        (F.col("kind") == "idf") | (F.col("weight") != 0.0)
    )
    long = long.select(F.lit(name).alias("model"), "kind", "label", F.col("_b").cast("string").alias("feature"), "weight")
    small = [(name, "intercept", lab, None, float(inter[i])) for i, lab in enumerate(labels)]
    small += [(name, "label", lab, str(i), float(i)) for i, lab in enumerate(labels)]
    return long.unionByName(spark.createDataFrame(small, schema=WEIGHT_SCHEMA))


WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


def score_from_tables(
    df: DataFrame, weights: DataFrame, num_features: int = 16384, model: str = "classifier",
    tokens_col: str = "tokens", keep_cols: Sequence[str] = ("unique_key",),
) -> DataFrame:
    """Scores rows from weight tables alone: softmax of intercept + coef . (tf * idf).

    Every distinct token list is scored once: its (bucket, tf) pairs meet one array of
    label weights per bucket, and the scores are joined back to the rows. A missing
    weight counts as 0; ties go to the earlier label in the list.
    """
    w = weights.where(F.col("model") == model)
    codes = w.where("kind = 'label'").select("label", F.col("feature").cast("int").alias("idx"))
    labels = [r["label"] for r in codes.orderBy("idx").collect()]
    inter = {r["label"]: r["weight"] for r in w.where("kind = 'intercept'").collect()}
    bucket = F.col("feature").cast("int").alias("bucket")
    idf = w.where("kind = 'idf'").select(bucket, F.col("weight").alias("idf"))
    coef = w.where("kind = 'coef'").join(codes, "label").groupBy(bucket).agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "weight"))).alias("by_label")
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(len(labels) - 1)), lambda i: F.coalesce(F.try_element_at("by_label", i), F.lit(0.0)) * F.col("idf"))
    per_bucket = coef.join(idf, "bucket").select("bucket", dense.alias("w"))

    words = F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))
    lists = with_bucket_counts(df.select(words.alias("_list")).distinct(), num_features, "_list")
    terms = lists.select("_list", F.inline_outer("buckets")).join(per_bucket, "bucket", "left")
    added = F.array_sort(F.collect_list(F.when(F.col("w").isNotNull(), F.struct("bucket", "tf", "w"))))
    start = F.array(*[F.lit(float(inter.get(lab, 0.0))) for lab in labels])
    scores = F.aggregate("_added", start, lambda total, t: F.zip_with(total, t["w"], lambda a, v: a + t["tf"] * v))
    scored = terms.groupBy("_list").agg(added.alias("_added")).select("_list", scores.alias("_scores"))
    top = F.array_max("_scores")
    total = F.aggregate("_scores", F.lit(0.0), lambda a, s: a + F.exp(s - top))
    names = F.array(*[F.lit(x) for x in labels])
    scored = scored.select(
        "_list",
        F.element_at(names, F.array_position("_scores", top).cast("int")).alias("predicted_category"),
        (1.0 / total).alias("confidence"),
    )
    return df.select(*keep_cols, words.alias("_list")).join(scored, "_list").select(*keep_cols, "predicted_category", "confidence")

"""Model quality from (true, predicted) pairs.

Every classification metric comes from one grouped count of (true, predicted)
pairs, a table of at most K x K rows for K labels, so the scored rows are read
once whatever the number of metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_counts(pairs: DataFrame, true_col: str, pred_col: str) -> DataFrame:
    return pairs.groupBy(F.col(true_col).alias("t"), F.col(pred_col).alias("p")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def _per_label(counts: DataFrame) -> DataFrame:
    """Per label in the union of true and predicted values: tp, true count, predicted count."""
    as_true = counts.groupBy(F.col("t").alias("label")).agg(
        F.sum("cnt").alias("n_true"), F.sum(F.when(F.col("t") == F.col("p"), F.col("cnt")).otherwise(0)).alias("tp")
    )
    as_pred = counts.groupBy(F.col("p").alias("label")).agg(F.sum("cnt").alias("n_pred"))
    joined = as_true.join(as_pred, as_true["label"].eqNullSafe(as_pred["label"]), "full_outer").select(
        F.coalesce(as_true["label"], as_pred["label"]).alias("label"),
        F.coalesce("n_true", F.lit(0)).cast("bigint").alias("n_true"),
        F.coalesce("n_pred", F.lit(0)).cast("bigint").alias("n_pred"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
    )
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true")).otherwise(0.0)
    out = joined.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    return out.withColumn("f1", f1.cast("double"))


def classification_metrics(pairs: DataFrame, true_col: str = "label_canonical", pred_col: str = "predicted") -> DataFrame:
    """One row: pair count, accuracy, support-weighted F1 and macro F1."""
    labels = _per_label(pair_counts(pairs, true_col, pred_col))
    agg = labels.agg(
        F.sum("n_true").alias("rows"),
        F.sum("tp").alias("_tp"),
        F.sum(F.col("f1") * F.col("n_true")).alias("_wf1"),
        F.avg("f1").alias("macro_f1"),
    )
    return agg.select(
        F.col("rows").cast("bigint"),
        (F.col("_tp") / F.col("rows")).cast("double").alias("accuracy"),
        (F.col("_wf1") / F.col("rows")).cast("double").alias("weighted_f1"),
        F.col("macro_f1").cast("double"),
    )


def metrics_by_group(pairs: DataFrame, group_col: str, true_col: str = "label_canonical", pred_col: str = "predicted") -> DataFrame:
    """Per group: rows, accuracy and macro F1 over the labels that occur in the group."""
    counts = pairs.groupBy(group_col, F.col(true_col).alias("t"), F.col(pred_col).alias("p")).agg(F.count("*").alias("n"))
    sides = F.expr(
        "array(named_struct('label', t, 'n_true', n, 'n_pred', 0L, 'tp', if(t = p, n, 0L)),"
        " named_struct('label', p, 'n_true', 0L, 'n_pred', n, 'tp', 0L))"
    )
    labels = counts.select(group_col, F.inline(sides)).groupBy(group_col, "label").agg(
        F.sum("n_true").alias("n_true"), F.sum("n_pred").alias("n_pred"), F.sum("tp").alias("tp")
    )
    return labels.groupBy(group_col).agg(
        F.sum("n_true").alias("requests"),
        (F.sum("tp") / F.sum("n_true")).alias("accuracy"),
        F.avg(2 * F.col("tp") / (F.col("n_true") + F.col("n_pred"))).alias("macro_f1"),
    )


def per_class_metrics(pairs: DataFrame, true_col: str = "label_canonical", pred_col: str = "predicted") -> DataFrame:
    """Precision, recall and F1 (3 decimals, half to even), support and a WEAK/STRONG flag per label."""
    labels = _per_label(pair_counts(pairs, true_col, pred_col))
    f1 = F.bround("f1", 3)
    flag = F.when(f1 < 0.5, "WEAK").when(f1 >= 0.85, "STRONG").otherwise("")
    return labels.select(
        "label",
        F.bround("precision", 3).alias("precision"),
        F.bround("recall", 3).alias("recall"),
        f1.alias("f1"),
        F.col("n_true").alias("support"),
        flag.alias("flag"),
    )


def confusion_matrix(pairs: DataFrame, true_col: str = "label_canonical", pred_col: str = "predicted") -> DataFrame:
    """Counts of every (true, predicted) label pair, zeros included, with shares per true label.

    The label grid is generated by exploding the (bounded) label list on each
    label row, not by joining the label table with itself.
    """
    counts = pair_counts(pairs, true_col, pred_col)
    labels = counts.select(F.col("t").alias("label")).union(counts.select(F.col("p").alias("label"))).distinct()
    all_labels = labels.agg(F.sort_array(F.collect_list("label")).alias("_all")).scalar()
    grid = labels.select(F.col("label").alias("true_label"), F.explode(all_labels).alias("predicted_label"))
    full = grid.join(
        counts,
        grid["true_label"].eqNullSafe(counts["t"]) & grid["predicted_label"].eqNullSafe(counts["p"]),
        "left",
    ).select("true_label", "predicted_label", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))
    row_total = F.sum("cnt").over(Window.partitionBy("true_label"))
    return full.withColumn("share", F.when(row_total > 0, F.col("cnt") / row_total).cast("double"))


def top_mistakes(pairs: DataFrame, n: int = 5, true_col: str = "label_canonical", pred_col: str = "predicted") -> DataFrame:
    """The n most frequent wrong (true, predicted) pairs."""
    counts = pair_counts(pairs.where(~F.col(true_col).eqNullSafe(F.col(pred_col))), true_col, pred_col)
    head = counts.orderBy(F.desc("cnt"), F.asc("t"), F.asc("p")).limit(n)
    w = Window.orderBy(F.desc("cnt"), F.asc("t"), F.asc("p"))
    return head.select(
        F.row_number().over(w).cast("int").alias("rnk"),
        F.col("t").alias("true_label"),
        F.col("p").alias("predicted_label"),
        F.col("cnt").cast("bigint"),
    )


def regression_metrics(scored: DataFrame, actual_col: str = "resolution_hours", pred_col: str = "predicted_hours") -> DataFrame:
    """One row: pair count, MAE, RMSE and R squared (0 when the actual values are all equal)."""
    err = F.col(actual_col) - F.col(pred_col)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual_col) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).otherwise(0.0)
    return agg.select(
        F.col("rows").cast("bigint"),
        F.col("mae").cast("double"),
        F.sqrt("_mse").alias("rmse"),
        r2.cast("double").alias("r2"),
    )

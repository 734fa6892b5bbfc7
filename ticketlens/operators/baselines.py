"""Model-free baselines and the comparisons that put models next to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.ranking import top_n_per_group
from ticketlens.operators.evaluate import classification_metrics, regression_metrics
from ticketlens.operators.profile import interpolated_median, lower_median

# Largest number of labels whose keyword sets are inlined into the plan.
MAX_KEYWORD_LABELS = 10_000


def most_frequent_label(pool: DataFrame, label_col: str = "label_canonical"):
    """Scalar column: the pool's most frequent non-null label (ties by label)."""
    counts = pool.where(F.col(label_col).isNotNull()).groupBy(label_col).count()
    return counts.orderBy(F.desc("count"), F.asc(label_col)).limit(1).select(label_col).scalar()


def majority_baseline(pool: DataFrame, test: DataFrame, label_col: str = "label_canonical") -> DataFrame:
    """Predicts the pool's most frequent label for every test row; accuracy and macro F1."""
    top = most_frequent_label(pool, label_col)
    pairs = test.select(label_col, top.alias("predicted"))
    metrics = classification_metrics(pairs, label_col, "predicted")
    return metrics.select(
        top.alias("predicted_label"), F.col("rows").alias("test_rows"), "accuracy", "macro_f1"
    )


def majority_predictions(pool: DataFrame, test: DataFrame, label_col: str = "label_canonical") -> DataFrame:
    return test.withColumn("predicted", most_frequent_label(pool, label_col))


def class_keywords(train: DataFrame, n: int = 3, label_col: str = "label_canonical", tokens_col: str = "tokens") -> DataFrame:
    """Each training label's n most frequent tokens (ties by token)."""
    occ = train.where(F.col(label_col).isNotNull()).select(label_col, F.explode(tokens_col).alias("token"))
    counts = occ.groupBy(label_col, "token").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_n_per_group(counts, [label_col], [F.desc("occurrences"), F.asc("token")], n)


def keyword_predictions(
    train: DataFrame, test: DataFrame, n: int = 3, label_col: str = "label_canonical", tokens_col: str = "tokens"
) -> DataFrame:
    """Adds ``predicted``: the label whose keywords overlap the row's distinct tokens most.

    Ties, and rows with no overlap, go to the label with more training rows,
    then the label in binary order. The keyword sets (K labels x n words) are
    inlined as one array literal, so scoring is a map-only pass over the test
    rows with no join and no shuffle.
    """
    sizes = train.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("_rows"))
    keywords = class_keywords(train, n, label_col, tokens_col)
    kw = keywords.groupBy(label_col).agg(F.collect_list("token").alias("_kw"))
    table = sizes.join(kw, label_col, "left").orderBy(F.desc("_rows"), F.asc(label_col))
    entries = table.limit(MAX_KEYWORD_LABELS + 1).collect()
    if len(entries) > MAX_KEYWORD_LABELS:
        return _keyword_predictions_by_join(sizes, keywords, test, label_col, tokens_col)
    structs = [
        F.struct(
            F.lit(-i).alias("prio"),
            F.array(*[F.lit(w) for w in (r["_kw"] or [])]).cast("array<string>").alias("kw"),
            F.lit(r[label_col]).alias("label"),
        )
        for i, r in enumerate(entries)
    ]
    classes = F.array(*structs)
    row_tokens = F.array_distinct(F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
    scored = F.transform(
        classes,
        lambda c: F.struct(
            F.size(F.array_intersect(row_tokens, c["kw"])).alias("overlap"), c["prio"].alias("prio"), c["label"].alias("label")
        ),
    )
    return test.withColumn("predicted", F.array_max(scored)["label"])


def _keyword_predictions_by_join(
    sizes: DataFrame, keywords: DataFrame, test: DataFrame, label_col: str, tokens_col: str
) -> DataFrame:
    """The same predictions when there are too many labels to inline: each test row's
    distinct tokens are joined to the (label, keyword) table, overlaps counted per
    (row, label), and the best label per row taken by (overlap, label priority)."""
    prio = sizes.withColumn("_prio", F.row_number().over(Window.orderBy(F.desc("_rows"), F.asc(label_col))))
    default = prio.where(F.col("_prio") == 1).select(label_col).scalar()
    rows = test.withColumn("_rid", F.monotonically_increasing_id())
    toks = rows.select("_rid", F.explode(F.array_distinct(F.col(tokens_col))).alias("token"))
    overlap = toks.join(keywords.select(label_col, "token"), "token").groupBy("_rid", label_col).agg(
        F.count(F.lit(1)).alias("_overlap")
    )
    best = overlap.join(prio.select(label_col, "_prio"), label_col).groupBy("_rid").agg(
        F.max(F.struct("_overlap", (-F.col("_prio")).alias("_neg"), F.col(label_col).alias("_label"))).alias("_best")
    )
    out = rows.join(best, "_rid", "left")
    return out.withColumn("predicted", F.coalesce(F.col("_best._label"), default)).drop("_rid", "_best")


def median_predictions(
    train: DataFrame, test: DataFrame, label_col: str = "label_canonical", value_col: str = "resolution_hours",
    out_col: str = "predicted_hours",
) -> DataFrame:
    """Adds the label's training lower median, or the median of all train rows for unseen labels."""
    per_label = lower_median(train, [label_col], value_col, "_m")
    overall = lower_median(train.withColumn("_g", F.lit(1)), ["_g"], value_col, "_all").select("_all").scalar()
    joined = test.join(per_label, test[label_col].eqNullSafe(per_label[label_col]), "left").drop(per_label[label_col])
    return joined.withColumn(out_col, F.coalesce(F.col("_m"), overall).cast("double")).drop("_m")


def compare_classifiers(
    model_pairs: DataFrame, keyword_pairs: DataFrame, majority_pairs: DataFrame, label_col: str = "label_canonical",
    target: float = 0.75,
) -> DataFrame:
    """Model against both baselines: accuracy, weighted and macro F1, lift in macro F1, target met."""
    rows = []
    for name, pairs, pred in (
        ("model", model_pairs, "predicted_category"),
        ("keyword", keyword_pairs, "predicted"),
        ("majority", majority_pairs, "predicted"),
    ):
        rows.append(classification_metrics(pairs, label_col, pred).select(F.lit(name).alias("system"), "*"))
    allm = rows[0].unionByName(rows[1]).unionByName(rows[2])
    model_f1 = rows[0].select("macro_f1").scalar()
    return allm.select(
        "system",
        "accuracy",
        "weighted_f1",
        "macro_f1",
        (model_f1 - F.col("macro_f1")).alias("lift_macro_f1"),
        (F.col("macro_f1") >= target).alias("meets_target"),
    )


def compare_regressors(
    scored: DataFrame, variants: Sequence[str] = ("v1", "v2"), actual_col: str = "resolution_hours",
    baseline_col: str = "baseline", target_pct: float = 10.0,
) -> DataFrame:
    """Each variant's MAE, RMSE and R squared against the baseline's MAE, gain and target."""
    base = regression_metrics(scored, actual_col, baseline_col).select("mae").scalar()
    parts = [
        regression_metrics(scored, actual_col, f"pred_{v}").select(F.lit(v).alias("variant"), "mae", "rmse", "r2")
        for v in variants
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    gain = F.lit(100.0) * (base - F.col("mae")) / base
    return out.select(
        "variant", "mae", "rmse", "r2", base.alias("baseline_mae"), gain.alias("gain_pct"),
        (gain >= target_pct).alias("target_met"),
    )


def error_by_label(
    scored: DataFrame, label_col: str = "label_canonical", actual_col: str = "resolution_hours",
    model_col: str = "pred_v2", baseline_col: str = "baseline",
) -> DataFrame:
    """Per label: support, median actual hours, model and baseline MAE (2 decimals) and lift (1 decimal)."""
    agg = scored.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("support"),
        F.bround(F.avg(F.abs(F.col(actual_col) - F.col(model_col))), 2).alias("mae_model_hrs"),
        F.bround(F.avg(F.abs(F.col(actual_col) - F.col(baseline_col))), 2).alias("mae_baseline_hrs"),
    )
    med = interpolated_median(scored, [label_col], actual_col, "actual_median_hrs")
    out = agg.join(med, agg[label_col].eqNullSafe(med[label_col]), "left").drop(med[label_col])
    lift = F.when(
        F.col("mae_baseline_hrs") != 0,
        F.bround(F.lit(100.0) * (F.col("mae_baseline_hrs") - F.col("mae_model_hrs")) / F.col("mae_baseline_hrs"), 1),
    )
    return out.select(
        label_col, F.col("support").cast("bigint"), F.col("actual_median_hrs").cast("double"),
        "mae_model_hrs", "mae_baseline_hrs", lift.cast("double").alias("lift_pct"),
    )

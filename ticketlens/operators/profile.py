"""Descriptive aggregates of the corpus: label counts, token statistics, areas,
typical resolution times and the newest requests.

All are partial-then-final aggregates; rankings run on the small aggregated
result and always have a total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.dates import whole_second_hours
from ticketlens.functions.ranking import top_n, top_n_per_group


def label_distribution(df: DataFrame, col: str = "label_canonical", n: int = 20) -> DataFrame:
    """The n most frequent values of ``col`` (null is a group) with their row counts."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_n(counts, [F.desc("requests"), F.col(col).asc_nulls_last()], n)
    return ranked.select(F.col("rnk").cast("int"), col, "requests")


def _ranked_values(df: DataFrame, col: str, n: int, value_name: str, count_name: str) -> DataFrame:
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    ranked = top_n(counts, [F.desc(count_name), F.col(col).asc_nulls_last()], n)
    return ranked.select(F.col("rnk").cast("int"), F.col(col).alias(value_name), count_name)


def canonicalization_report(
    df: DataFrame, raw_col: str = "problem", canonical_col: str = "label_canonical", n: int = 15
) -> DataFrame:
    """Raw and canonical top-n labels side by side, with distinct counts and their difference.

    Null counts as a value both in the rankings and in the distinct counts.
    """
    raw = _ranked_values(df, raw_col, n, "raw_label", "raw_count")
    canon = _ranked_values(df, canonical_col, n, "canonical_label", "canonical_count")
    # Distinct values with null as a value of its own: distinct non-null values plus one if any is null.
    def n_distinct(col: str):
        return (F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))).cast("bigint")

    d_raw = df.select(n_distinct(raw_col)).scalar()
    d_canon = df.select(n_distinct(canonical_col)).scalar()
    side = raw.join(canon, "rnk", "full_outer")
    return side.select(
        F.col("rnk").cast("int"),
        "raw_label",
        "raw_count",
        "canonical_label",
        "canonical_count",
        d_raw.alias("distinct_raw"),
        d_canon.alias("distinct_canonical"),
        (d_raw - d_canon).alias("reduction"),
    ).orderBy("rnk")


def token_stats(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Rows, empty-token rows and their percentage; mean, sample stddev, min and max tokens per row."""
    n = F.size(tokens_col)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(n == 0).alias("empty_rows"),
        F.avg(n.cast("double")).alias("mean_tokens"),
        F.stddev_samp(n.cast("double")).alias("stddev_tokens"),
        F.min(n).cast("int").alias("min_tokens"),
        F.max(n).cast("int").alias("max_tokens"),
    ).select(
        "rows",
        "empty_rows",
        (F.lit(100.0) * F.col("empty_rows") / F.col("rows")).alias("empty_pct"),
        "mean_tokens",
        "stddev_tokens",
        "min_tokens",
        "max_tokens",
    )


def token_counts(df: DataFrame, group_cols: Sequence[str] = (), tokens_col: str = "tokens", term_col: str = "term") -> DataFrame:
    """Occurrences of every token (per group); each occurrence counts."""
    exploded = df.select(*group_cols, F.explode(tokens_col).alias(term_col))
    return exploded.groupBy(*group_cols, term_col).agg(F.count(F.lit(1)).alias("occurrences"))


def top_tokens(df: DataFrame, n: int = 30, tokens_col: str = "tokens") -> DataFrame:
    """The n most frequent tokens by occurrences."""
    counts = token_counts(df, (), tokens_col, "token")
    ranked = top_n(counts, [F.desc("occurrences"), F.asc("token")], n)
    return ranked.select(F.col("rnk").cast("int"), "token", "occurrences")


def area_volume(df: DataFrame, area_col: str = "area") -> DataFrame:
    """Requests per area, the total, and flags for the busiest and quietest area."""
    counts = df.groupBy(area_col).agg(F.count(F.lit(1)).alias("requests"))
    w_all = Window.partitionBy()
    hi = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc(area_col)))
    lo = F.row_number().over(Window.orderBy(F.asc("requests"), F.asc(area_col)))
    return counts.select(
        area_col,
        "requests",
        F.sum("requests").over(w_all).cast("bigint").alias("total"),
        (hi == 1).alias("is_highest"),
        (lo == 1).alias("is_lowest"),
    )


def area_top_labels(df: DataFrame, area_col: str = "area", label_col: str = "label_canonical", n: int = 5) -> DataFrame:
    """The n most frequent labels of each area."""
    counts = df.where(F.col(label_col).isNotNull()).groupBy(area_col, label_col).agg(
        F.count(F.lit(1)).alias("requests")
    )
    ranked = top_n_per_group(counts, [area_col], [F.desc("requests"), F.asc(label_col)], n)
    return ranked.select(area_col, F.col("rnk").cast("int"), label_col, "requests")


# Order-preserving bins of doubles: 64 per power of two, negatives below zero.
_BINS_PER_OCTAVE = 64


def _value_bin(v: Column) -> Column:
    octave = F.floor(F.log2(F.abs(v)) * _BINS_PER_OCTAVE)
    return (
        F.when(v > 0, octave)
        .when(v == 0, F.lit(-(10**9)))
        .otherwise(F.lit(-2 * 10**9) - octave)
        .cast("long")
    )


def _values_at_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str, positions: dict[str, Column]
) -> DataFrame:
    """For each group and each named position (1-based, from the group's total
    ``_tot``), the value at that position in ascending order.

    Exact and two-level: rows are counted per (group, value bin) map-side, the
    bin holding each position is found from running sums over the bins (a small
    table), and only that bin's distinct values are ranked. A hot group never
    sorts more than one bin's distinct values in one task.
    """
    rows = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    rows = rows.withColumn("_bin", _value_bin(F.col("_v")))
    bins = rows.groupBy(*group_cols, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.select(
        *group_cols, "_bin", "_n",
        F.sum("_n").over(run).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias("_tot"),
    )
    targets = None
    for name, pos in positions.items():
        hit = bins.withColumn("_pos", pos).where(
            (F.col("_cum") - F.col("_n") < F.col("_pos")) & (F.col("_cum") >= F.col("_pos"))
        )
        hit = hit.select(
            *group_cols, "_bin", (F.col("_pos") - (F.col("_cum") - F.col("_n"))).alias("_local"),
            F.lit(name).alias("_which"),
        )
        targets = hit if targets is None else targets.unionByName(hit)
    keys = [*group_cols, "_bin"]
    wanted = targets.select(*keys).distinct()
    values = _join_null_safe(rows, wanted, keys, "left_semi")
    counts = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    within = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_vcum", F.sum("_c").over(within))
    picked = _join_null_safe(counts, targets, keys, "inner").where(
        (F.col("_vcum") - F.col("_c") < F.col("_local")) & (F.col("_vcum") >= F.col("_local"))
    )
    return picked.groupBy(*group_cols).pivot("_which", list(positions)).agg(F.first("_v"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (null is a group of its own)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        part = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{c}" for c in keys])


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact lower median per group: the smallest value h with at least half the values <= h."""
    picked = _values_at_positions(df, group_cols, value_col, {"lo": F.ceil(F.col("_tot") / 2)})
    return picked.select(*group_cols, F.col("lo").alias(out_col))


def interpolated_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median per group; the mean of the two middle values for an even count."""
    picked = _values_at_positions(
        df, group_cols, value_col,
        {"lo": F.floor((F.col("_tot") + 1) / 2), "hi": F.floor(F.col("_tot") / 2) + 1},
    )
    return picked.select(*group_cols, ((F.col("lo") + F.col("hi")) / 2.0).alias(out_col))


def positive_hours(df: DataFrame) -> DataFrame:
    """Rows with a positive duration to close, in hours from whole seconds (no upper cap)."""
    h = whole_second_hours(F.col("created_date"), F.col("closed_date"))
    return df.withColumn("hours", h.cast("double")).where(F.col("hours") > 0)


def median_resolution(df: DataFrame, label_col: str = "label_canonical") -> DataFrame:
    """Per label: row count and the lower median of positive durations, in hours and days."""
    labeled = df.where(F.col(label_col).isNotNull())
    counts = labeled.groupBy(label_col).agg(F.count(F.lit(1)).alias("requests"))
    med = lower_median(positive_hours(labeled), [label_col], "hours", "median_hours")
    out = counts.join(med, label_col, "left")
    return out.select(label_col, "requests", "median_hours", (F.col("median_hours") / 24.0).alias("median_days"))


def global_median_hours(df: DataFrame) -> DataFrame:
    """One-row table: the lower median of all positive durations."""
    return lower_median(positive_hours(df).withColumn("_g", F.lit(1)), ["_g"], "hours", "median_hours").select(
        "median_hours"
    )


def latest_requests(
    df: DataFrame,
    n: int = 25,
    cols: Sequence[str] = ("unique_key", "created_date", "problem", "problem_detail", "borough"),
) -> DataFrame:
    """The n newest requests (ties by key descending, then the other columns)."""
    rows = df.where(F.col("created_date").isNotNull()).select(*cols)
    order = [F.desc("created_date"), F.desc("unique_key")] + [
        F.col(c).asc_nulls_first() for c in cols if c not in ("created_date", "unique_key")
    ]
    ranked = top_n(rows, order, n)
    return ranked.select(F.col("rnk").cast("int"), *cols)

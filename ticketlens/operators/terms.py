"""Term statistics: which words set a group apart, and which are trending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.ranking import top_n_per_group


def term_lift(
    df: DataFrame,
    group_col: str,
    min_count: int,
    n: int,
    tokens_col: str = "tokens",
    grp_name: str = "grp",
    rank_name: str = "rnk",
) -> DataFrame:
    """Top-n terms per group by lift = (c(g,t) / c(g)) / (c(t) / C).

    One grouped count of (group, term) feeds everything: the group, term and
    grand totals are sums over that (much smaller) result. The count floor is
    applied only after the totals, so rare terms still count in them. Ties break
    on lift rounded to 6 decimals, then the count, then the term.
    """
    pairs = df.select(F.col(group_col).alias(grp_name), F.explode(tokens_col).alias("term"))
    counts = pairs.groupBy(grp_name, "term").agg(F.count(F.lit(1)).alias("tf"))
    by_group = counts.groupBy(grp_name).agg(F.sum("tf").alias("c_g")).withColumnRenamed(grp_name, "_g")
    by_term = counts.groupBy("term").agg(F.sum("tf").alias("c_t"))
    total = counts.select(F.sum("tf")).scalar()
    kept = counts.where(F.col("tf") >= min_count)
    # a null group is a group of its own, so the group join is null-safe
    joined = (
        kept.join(by_group, kept[grp_name].eqNullSafe(by_group["_g"]), "inner")
        .drop("_g")
        .join(by_term, "term", "inner")
    )
    lift = (F.col("tf") / F.col("c_g")) / (F.col("c_t") / total)
    scored = joined.withColumn("lift", lift.cast("double"))
    order = [F.desc(F.round("lift", 6)), F.desc("tf"), F.asc("term")]
    ranked = top_n_per_group(scored, [grp_name], order, n, rank_name)
    return ranked.select(grp_name, "term", F.col("tf").cast("bigint"), "lift", F.col(rank_name).cast("int"))


def term_spikes(
    df: DataFrame,
    window_days: int = 30,
    z_threshold: float = 3.0,
    min_recent_count: int = 50,
    top: int = 50,
    tokens_col: str = "tokens",
    time_col: str = "created_date",
) -> DataFrame:
    """Terms whose recent count jumps above their history.

    The recent period is the last ``window_days`` before the newest timestamp.
    History is the term's counts in epoch-aligned buckets of the same length,
    only where it occurs (the recent period included); a single bucket's null
    standard deviation is taken as 1 and a zero one drops the term.
    """
    rows = df.where(F.col(time_col).isNotNull())
    newest = rows.select(F.max(time_col)).scalar()
    since = newest - F.make_dt_interval(F.lit(window_days))
    width = window_days * 86400
    occ = rows.select(
        F.explode(tokens_col).alias("term"),
        F.floor(F.unix_timestamp(time_col) / width).alias("bucket"),
        (F.col(time_col) >= since).alias("recent"),
    )
    per_bucket = occ.groupBy("term", "bucket").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if("recent").alias("recent_cnt")
    )
    stats = per_bucket.groupBy("term").agg(
        F.sum("recent_cnt").cast("bigint").alias("recent_count"),
        F.avg(F.col("cnt").cast("double")).alias("hist_mean"),
        F.coalesce(F.stddev_samp(F.col("cnt").cast("double")), F.lit(1.0)).alias("hist_std"),
    )
    z = F.try_divide(F.col("recent_count") - F.col("hist_mean"), F.col("hist_std"))
    scored = stats.withColumn("z", z).where(F.col("hist_std") != 0)
    kept = scored.where((F.col("recent_count") >= min_recent_count) & (F.col("z") > z_threshold))
    return kept.orderBy(F.desc("z"), F.asc("term")).limit(top).select(
        "term", "recent_count", "hist_mean", "hist_std", "z"
    )


def group_share(counts: DataFrame, group_col: str, count_col: str, out_col: str = "share") -> DataFrame:
    """Adds each row's share of its group's total."""
    return counts.withColumn(out_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy(group_col)))

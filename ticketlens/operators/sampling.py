"""Samples and splits.

Every draw is a hash of the row's content, its number among equal rows and a seed
(see ``ticketlens.functions.sampling``), so a split is the same on every run and
when a lost task is recomputed, and exact copies of a row are drawn independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.sampling import uniform


# Most row hashes sent to every task to tell repeated rows from the others.
MAX_REPEATED = 4_000_000


def _draw(df: DataFrame, seed: int | str) -> DataFrame:
    """Adds a draw ``_u`` to every row. Equal rows are counted, then numbered, so
    that a row repeated many times is never gathered in one task.

    Only rows whose hash occurs again are grouped; the others are drawn where they are
    read, which needs neither their exchange nor memory for them.
    """
    cols = [F.col(c) for c in df.columns]
    hashed = df.withColumn("_row", F.xxhash64(*cols))
    repeated = hashed.groupBy("_row").agg(F.count("*").alias("_n")).where("_n > 1").select("_row")
    single, again = None, df
    if repeated.limit(MAX_REPEATED + 1).count() <= MAX_REPEATED:
        side = F.broadcast(repeated)
        single = hashed.join(side, "_row", "left_anti").drop("_row").withColumn("_u", uniform(seed, *cols, F.lit(1).cast("long")))
        again = hashed.join(side, "_row", "left_semi").drop("_row")
    counted = again.groupBy(*cols).agg(F.count("*").alias("_copies"))
    each = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    each = each.withColumn("_u", uniform(seed, *cols, F.col("_copy"))).drop("_copies", "_copy")
    return each if single is None else single.unionByName(each)


def stratified_sample(df: DataFrame, target_size: int, label_col: str = "label_canonical", seed: int = 42) -> DataFrame:
    """Each labeled row kept with probability min(1, target / all rows); null labels never.

    The rate is the same in every class, so class shares are preserved.
    """
    total = df.count()
    fraction = min(1.0, target_size / total) if total else 0.0
    drawn = _draw(df, f"sample:{seed}")
    return drawn.where(F.col(label_col).isNotNull() & (F.col("_u") < fraction)).drop("_u")


def stratified_split(
    df: DataFrame, test_fraction: float = 0.2, label_col: str = "label_canonical", key: str = "unique_key", seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(train, test): test draws labeled rows at ``test_fraction``; train is every row
    whose key is not in test.

    The test keys are de-duplicated map-side before the anti join, and the join
    is a plain equi join that adaptive execution may broadcast or split for skew.
    """
    drawn = _draw(df, f"split:{seed}")
    test = drawn.where(F.col(label_col).isNotNull() & (F.col("_u") < test_fraction)).drop("_u")
    test_keys = test.select(key).distinct()
    train = df.join(test_keys, key, "left_anti")
    return train, test


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> tuple[DataFrame, ...]:
    """Disjoint, complete split with the given weights, independent of labels."""
    total = float(sum(weights))
    edges = [0.0]
    for w in weights:
        edges.append(edges[-1] + w / total)
    edges[-1] = 1.0 + 1e-12
    drawn = _draw(df, f"random:{seed}")
    return tuple(
        drawn.where((F.col("_u") >= lo) & (F.col("_u") < hi)).drop("_u") for lo, hi in zip(edges[:-1], edges[1:])
    )


def capped_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """A uniform sample of at most n rows; all rows when there are at most n.

    Rows are drawn at a rate a little above n / N, then the n smallest draws
    are kept; an ordered limit keeps only n rows per partition before merging.
    """
    total = df.count()
    if total <= n:
        return df
    p = n / total
    rate = min(1.0, p + 5.0 * (p * (1 - p) / total) ** 0.5 + 10.0 / total)
    drawn = _draw(df, f"capped:{seed}")
    return drawn.where(F.col("_u") < rate).orderBy("_u").limit(n).drop("_u")


def exact_stratified_sample(
    df: DataFrame, target: int, label_col: str = "label_canonical", seed: int = 42, count_col: str = "label_rows"
) -> DataFrame:
    """Exactly round_half_even(fraction * n) rows of each label with n rows.

    fraction = min(1, target / N). Each label first keeps the rows whose draw
    lies under a threshold a little above its quota, which leaves about
    ``target`` candidate rows in all; a label short of its quota (rare) is
    retried with every row. Only candidates are then ranked within their label,
    so no label ever sorts more than about its quota.
    """
    total = df.count()
    fraction = min(1.0, target / total) if total else 0.0
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias(count_col))
    quota = sizes.withColumn("_q", F.bround(F.col(count_col) * F.lit(fraction), 0).cast("bigint"))
    margin = F.col("_q") + F.lit(6.0) * F.sqrt(F.col("_q")) + F.lit(10.0)
    quota = quota.withColumn("_t", F.least(F.lit(1.0), margin / F.col(count_col)))
    small = quota.limit(100_001).count() <= 100_000
    drawn = _draw(df.where(F.col(label_col).isNotNull()), f"exact:{seed}")
    for _ in range(2):
        side = F.broadcast(quota) if small else quota
        cand = drawn.join(side, label_col, "inner").where(F.col("_u") < F.col("_t"))
        have = cand.groupBy(label_col).agg(F.count(F.lit(1)).alias("_c"))
        short = quota.join(have, label_col, "left").where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_q"))
        if short.limit(1).count() == 0:
            break
        retry = short.select(label_col, F.lit(True).alias("_all"))
        quota = quota.join(retry, label_col, "left").withColumn(
            "_t", F.when(F.col("_all"), F.lit(1.01)).otherwise(F.col("_t"))
        ).drop("_all")
    w = Window.partitionBy(label_col).orderBy("_u", *[F.col(c) for c in df.columns])
    ranked = cand.withColumn("_pos", F.row_number().over(w))
    out = ranked.where(F.col("_pos") <= F.col("_q"))
    return out.select("unique_key", label_col, "problem_detail", count_col)

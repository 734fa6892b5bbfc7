"""Partitioning helpers for iterative training."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def spread_for_training(df: DataFrame, per_core: int = 2) -> DataFrame:
    """``df`` with at least ``per_core`` partitions per core of the cluster.

    Iterative learners pass over their (cached) input once per iteration, so an
    input held in fewer partitions than cores leaves cores idle on every pass.
    Large inputs already have enough partitions and are returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism * per_core
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def in_parallel(fn, items, workers: int = 4) -> list:
    """Runs ``fn`` on each item from a few driver threads, so that the Spark jobs of
    independent fits (restarts, cluster counts, model variants) share the cluster;
    results keep the order of ``items``."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))

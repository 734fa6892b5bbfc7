"""Top-n helpers with a total order.

Per-group top-n filters directly on ``row_number``; Spark then plans a
``WindowGroupLimit`` that keeps only n rows per group and partition before the
shuffle, so a hot group does not move all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """The first n rows of each group under ``order``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rnk") -> DataFrame:
    """The first n rows overall, numbered from 1 (a bounded, small result)."""
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))

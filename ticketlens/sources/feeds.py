"""Reading request feeds as all-string tables.

Open-data extracts are read with every column as a string, so that ZIP codes
and keys keep leading zeros and dirty values survive until they are parsed on
purpose. Parquet parts and CSV pages (with a header) are both accepted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_strings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One feed with every column cast to string; CSV is read without inference."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def scan_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet scan of some columns; Spark prunes the rest at the reader."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def load_pages(
    spark: SparkSession,
    path: str,
    target_rows: int,
    where: Column | None = None,
    select: Sequence[str] = (),
    key: str = "unique_key",
    fmt: str = "parquet",
) -> DataFrame:
    """The first ``target_rows`` rows in key order of a filtered, projected feed.

    The key orders as a whole number, then the other projected columns in
    binary string order with nulls first, so the cut is deterministic. Spark
    plans the ordered limit as a per-partition top-k followed by a merge, so
    only ``target_rows`` rows per partition move.
    """
    df = read_strings(spark, path, fmt)
    if where is not None:
        df = df.where(where)
    cols = list(select) or df.columns
    df = df.select(*cols)
    order = [F.col(key).try_cast("decimal(38,0)").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in cols if c != key] + [F.col(key).asc_nulls_first()]
    return df.orderBy(*order).limit(target_rows)

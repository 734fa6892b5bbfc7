"""Stored tables: write once, reuse while they are complete.

A build is reused when its write committed, it has every required column and
at least the required number of rows; otherwise it is rebuilt, written and read
back. Reading the stored copy back also cuts the lineage of what follows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.workspace import build_lock, is_committed

# Timestamps before 1900 must round-trip unchanged (proleptic calendar).
_WRITE_OPTIONS = {"datetimeRebaseMode": "CORRECTED", "int96RebaseMode": "CORRECTED"}


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.options(**_WRITE_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_by_year(df: DataFrame, path: str, time_col: str = "created_date") -> None:
    """Replace the table at ``path``, partitioned by the calendar year of ``time_col``."""
    if "year" not in df.columns:
        df = df.withColumn("year", F.year(time_col).cast("int"))
    write_table(df, path, ["year"])


def materialize(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    path: str,
    min_rows: int,
    required_cols: Sequence[str],
    write: Callable[[DataFrame, str], None] = write_table,
    schema: T.StructType | None = None,
) -> DataFrame:
    """The stored table at ``path`` if it is complete, else a fresh build of it."""
    with build_lock(path):
        if is_committed(spark, path):
            existing = read_stored(spark, path)
            if set(required_cols) <= set(existing.columns) and existing.count() >= min_rows:
                return read_stored(spark, path, schema) if schema is not None else existing
        write(build(), path)
        return read_stored(spark, path, schema)


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` (replacing it) and returns the table read back.

    Used when one result feeds several outputs (reports and the returned rows):
    it is computed once, and what follows starts from the stored copy.
    """
    write_table(df, path)
    return read_stored(spark, path)

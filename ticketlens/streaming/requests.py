"""Structured Streaming over a watched folder of request CSV files.

Files land in the folder one per arrival, either directly (the file name is
the ``source_file``) or each under ``source_file=<name>/``, with a header and
a ``line_no`` column.
The stream declares its schema (no inference), takes a fixed number of files
(or bytes) per micro-batch, and applies the same column expressions as the batch jobs, so
a stream's rows equal the batch result on the same files. Sinks append through
a checkpoint kept outside the output folder, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketlens.functions.dates import ISO_MILLIS, parse_double, parse_timestamp
from ticketlens.functions.text import canonical_expr, tokens_expr
from ticketlens.workspace import on_local_disk

# Columns of a request file as written (all text), plus the partition column
# naming the file.
FILE_COLUMNS = (
    "line_no",
    "unique_key",
    "created_date",
    "agency",
    "problem",
    "problem_detail",
    "borough",
    "latitude",
    "longitude",
)

FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FILE_COLUMNS] + [T.StructField("source_file", T.StringType())]
)

# CSV dialect of the request files: RFC 4180 quoting, values kept exactly, and
# null written as \N so that it stays distinct from an empty text.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_request_rows(raw: DataFrame) -> DataFrame:
    """Typed stream rows: ISO timestamps and decimal coordinates parsed, other text kept."""
    return raw.select(
        "source_file",
        F.col("line_no").try_cast("int").alias("line_no"),
        "unique_key",
        parse_timestamp(F.col("created_date"), (ISO_MILLIS,)).alias("created_date"),
        "agency",
        "problem",
        "problem_detail",
        "borough",
        parse_double(F.col("latitude")).alias("latitude"),
        parse_double(F.col("longitude")).alias("longitude"),
    )


FLAT_SCHEMA = T.StructType([f for f in FILE_SCHEMA.fields if f.name != "source_file"])


def _with_file_name(raw: DataFrame, layout: str) -> DataFrame:
    if layout == "flat":
        return raw.select(*FLAT_SCHEMA.fieldNames(), F.col("_metadata.file_name").alias("source_file"))
    return raw


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Within, and in streams started within, two tasks per core list a folder's files.

    By default every file or subfolder gets a task of its own, which takes far longer to
    start than to run. A number that the session names is left alone.
    """
    if spark.conf.get(LISTING_TASKS, None):
        yield
        return
    spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS)


def stream_requests(
    spark: SparkSession, folder: str, max_files: int = 1, layout: str = "partitioned", max_bytes: int | None = None
) -> DataFrame:
    """A streaming DataFrame of the request files in ``folder``, ``max_files`` per micro-batch.

    With ``max_bytes`` a micro-batch takes as many files as fit that size (at least one)
    instead, so that many small files need few batches.

    ``layout='partitioned'`` reads files under ``source_file=<name>/`` folders;
    ``'flat'`` reads files placed directly in ``folder`` and takes
    ``source_file`` from each file's name.
    """
    schema = FILE_SCHEMA if layout == "partitioned" else FLAT_SCHEMA
    batch = {"maxFilesPerTrigger": max_files} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    with shared_listing(spark):
        raw = spark.readStream.schema(schema).options(**CSV_OPTIONS, **batch).csv(folder)
    return parse_request_rows(_with_file_name(raw, layout))


def read_requests(spark: SparkSession, folder: str, layout: str = "partitioned") -> DataFrame:
    """The same files read as a batch (for comparisons with the stream)."""
    schema = FILE_SCHEMA if layout == "partitioned" else FLAT_SCHEMA
    return parse_request_rows(_with_file_name(spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder), layout))


def _scored(model, df: DataFrame, stops: Sequence[str], lemmas: Mapping[str, str] | None) -> DataFrame:
    rows = df.withColumn("tokens", tokens_expr(F.col("problem_detail"), stops, lemmas))
    return model.transform(rows)


def stream_classify(
    stream: DataFrame,
    model,
    mapping: Mapping[str, str],
    stops: Sequence[str] = (),
    lemmas: Mapping[str, str] | None = None,
) -> DataFrame:
    """Predicted category and confidence of every streamed request, with the batch time."""
    rows = stream.withColumn("label_canonical", canonical_expr(F.col("problem"), mapping))
    out = _scored(model, rows, stops, lemmas)
    return out.select(
        "unique_key",
        F.col("problem_detail").alias("original_text"),
        "predicted_category",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "created_date",
        F.current_timestamp().alias("processed_at"),
    )


def stream_score_unlabeled(
    stream: DataFrame, model, stops: Sequence[str] = (), lemmas: Mapping[str, str] | None = None
) -> DataFrame:
    """Scores requests without a category; place fields, predicted code and all class probabilities."""
    rows = stream.drop("problem")
    out = _scored(model, rows, stops, lemmas)
    return out.select(
        "unique_key",
        "created_date",
        "agency",
        "borough",
        "latitude",
        "longitude",
        F.col("prediction").cast("double").alias("prediction"),
        vector_to_array("probability").alias("probability"),
    )


def stream_triage(
    stream: DataFrame,
    model,
    lookups: dict,
    mapping: Mapping[str, str],
    stops: Sequence[str] = (),
    lemmas: Mapping[str, str] | None = None,
) -> DataFrame:
    """Triage of every streamed request (see ``ticketlens.operators.triage.triage``),
    with the batch time; the lookup tables are static and joined to each micro-batch."""
    from ticketlens.operators.triage import triage

    rows = stream.withColumn("label_canonical", canonical_expr(F.col("problem"), mapping))
    rows = rows.withColumn("tokens", tokens_expr(F.col("problem_detail"), stops, lemmas))
    return triage(model, rows, lookups).withColumn("processed_at", F.current_timestamp())


CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"


@contextmanager
def light_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams that run within write a checkpoint on a local disk without a process per file.

    Without Hadoop's native library Spark's usual writer runs a shell command whenever it
    renames a file, which takes half the time of a small micro-batch. The files are the
    same. Other file systems and a writer that the session names are left alone.
    """
    if spark.conf.get(CHECKPOINT_WRITER, None) or not on_local_disk(spark, checkpoint):
        yield
        return
    spark.conf.set(CHECKPOINT_WRITER, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_WRITER)


def stream_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "availableNow",
    interval: str = "10 seconds",
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Appends a stream to a table through ``checkpoint``.

    With ``trigger='availableNow'`` it drains every file present and stops
    (the call waits for that); with ``'interval'`` it runs every ``interval``
    until stopped.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    drain = trigger == "availableNow"
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=interval)
    with light_checkpoints(df.sparkSession, checkpoint), shared_listing(df.sparkSession):
        query = writer.start(path)
        if drain:
            query.awaitTermination()
    return query

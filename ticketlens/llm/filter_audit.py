"""What each of a corpus's filters removes, in every order in which they may be applied.

One filter drops texts that a smaller id holds too, so what a document fails depends on
all others. The table's files are read as a stream: a keyed state holds each text's
smallest id, and when a smaller one arrives, the earlier row is taken back from the
counts and counted as a copy. Files added later only cost their own reading.

Counts are kept per part and set of failed filters. Every figure of every order follows
from them, so the texts are read once.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticketlens.sources.store import materialize, read_stored
from ticketlens.streaming.requests import stream_append
from ticketlens.workspace import fresh_dir

# Short texts, repetitive texts, capitals, symbols, copies of a smaller id's text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ALL = (1 << len(FILTERS)) - 1
# Labels share the number that holds the failed filters.
GOOD, TOXIC = ALL + 1, 2 * (ALL + 1)
TEXTS_PER_GROUP = 256

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = re.compile(rb"[#$%&*|]")
# About a megabyte at a time, up to the end of a word.
_PIECE = re.compile(rb"[\s\S]{1,1048576}\S*")

_NO_ID = (1 << 63) - 1
_ENTRY = "text binary, id long, part string, flags int, rows long"
_ENTRY_TYPES = [pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
_STATE = "texts array<binary>, ids array<long>, parts array<string>, flags array<int>, rows array<long>"

Known = dict[bytes, tuple[int, Counter]]


def failed_filters(text: bytes) -> int:
    """One bit per filter A to D that the UTF-8 text fails."""
    words, distinct = 0, set()
    for piece in _PIECE.finditer(text):
        found = piece.group().split()
        words += len(found)
        distinct.update(found)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    points = len(text.translate(None, _CONTINUED))
    failed = (words < 100, 100 * len(distinct) < 80 * words, 100 * capitals > 10 * points, _SYMBOLS.search(text) is not None)
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def count_row(known: Known, changes: Counter, text: bytes, key: int, kind: tuple[str, int], rows: int) -> None:
    """Counts rows of a text and id; ``known`` has each text's smallest id and its rows by kind.

    A smaller id than the known one takes its place: the rows counted before are
    retracted and counted again as copies.
    """
    smallest, held = known.get(text, (None, None))
    if smallest is None or key < smallest:
        for (part, flags), n in (held or {}).items():
            changes[part, flags] -= n
            changes[part, flags | COPY] += n
        known[text] = key, Counter({kind: rows})
        changes[kind] += rows
    elif key == smallest:
        held[kind] += rows
        changes[kind] += rows
    else:
        changes[kind[0], kind[1] | COPY] += rows


def check_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text digest, id, part, failed filters, 1) of every (id, part, text)."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
        digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
        yield pa.record_batch(
            [pa.array(digests, pa.binary()), batch.column(0), batch.column(1), pa.array(map(failed_filters, texts), pa.int32()), pa.array([1] * len(texts), pa.int64())],
            names=["text", "id", "part", "flags", "rows"],
        )


def combine(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Per batch, the rows of each text's smallest id, and counts of the copies (without a text).

    So a text of very many copies reaches its state as a few rows.
    """
    spread = TaskContext.get().partitionId()
    for batch in batches:
        known, copies = {}, Counter()
        for text, key, part, flags, rows in zip(*(c.to_pylist() for c in batch.columns)):
            count_row(known, copies, text, key, (part, flags), rows)
        out = []
        for text, (key, held) in known.items():
            copies.subtract(held)
            out += [(int.from_bytes(text[:8]) % groups, text, key, *kind, n) for kind, n in held.items()]
        out += [(spread % groups, None, None, *kind, n) for kind, n in copies.items() if n]
        spread += 1
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), *_ENTRY_TYPES])], names=["group", "text", "id", "part", "flags", "rows"])


def update_group(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts that the arrived rows make, given the texts known to the group."""
    known: Known = {}
    if state.exists:
        for text, smallest, part, flags, rows in zip(*state.get):
            known.setdefault(bytes(text), (smallest, Counter()))[1][part, flags] += rows
    changes = Counter()
    for frame in arrived:
        for text, smallest, part, flags, rows in frame[["text", "id", "part", "flags", "rows"]].itertuples(index=False):
            if text is None:
                changes[part, flags] += rows
            else:
                count_row(known, changes, bytes(text), int(smallest), (part, int(flags)), int(rows))
    held = [(text, smallest, part, flags, n) for text, (smallest, kinds) in known.items() for (part, flags), n in kinds.items()]
    state.update(tuple(list(c) for c in zip(*held)) if held else ([], [], [], [], []))
    rows = [(part, int(flags), int(n)) for (part, flags), n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "flags", "rows"])


def _stateful_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state on disk, within a bounded memory."""
    session = spark.newSession()
    store = "spark.sql.streaming.stateStore"
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    session.conf.set(f"{store}.rocksdb.boundedMemoryUsage", "true")
    session.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")
    # Otherwise every part of the state takes some megabytes of disk in advance.
    session.conf.set(f"{store}.rocksdb.allowFAllocate", "false")
    return session


def count_failures(
    spark: SparkSession, source: str, labels: DataFrame, id_col: str, text_col: str, part_col: str, batches: int, path: str
) -> DataFrame:
    """(part, flags, rows) of all files of ``source``; goes on from what ``path`` has counted."""
    table = spark.read.parquet(source)
    groups = materialize(
        spark, lambda: spark.createDataFrame([(table.count() // TEXTS_PER_GROUP + 1,)], "groups long"), f"{path}/groups", 1, ["groups"]
    ).first()[0]
    files = -(-len(table.inputFiles()) // batches)
    # As a pattern, the path may also name a single file, which streams refuse otherwise.
    named = source.rstrip("/")
    stream = _stateful_session(spark).readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(f"{named[:-1]}[{named[-1]}]")
    rows = stream.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.col(text_col).alias("text"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("marked")).agg(
        (F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")) * GOOD + F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")) * TOXIC).alias("marks")
    )
    checked = rows.mapInArrow(check_texts, _ENTRY).join(marks, F.col("id") == F.col("marked"), "left")
    marked = checked.select("text", "id", "part", (F.col("flags") + F.coalesce("marks", F.lit(0))).cast("int").alias("flags"), "rows")
    changes = marked.mapInArrow(lambda b: combine(b, groups), f"group long, {_ENTRY}").groupBy("group").applyInPandasWithState(
        update_group, "part string, flags int, rows long", _STATE, "append", GroupStateTimeout.NoTimeout
    )
    stream_append(changes, f"{path}/changes", f"{path}/progress")
    return read_stored(spark, f"{path}/changes").groupBy("part", "flags").agg(F.sum("rows").alias("rows")).where("rows <> 0")


def _passing(chosen: Column) -> Column:
    """Rows that pass every filter of a set, for all sets (the set's number is the index)."""
    rows = F.when(chosen, F.col("rows")).otherwise(F.lit(0))
    return F.array(*(F.sum(F.when(F.col("flags").bitwiseAND(F.lit(s)) == 0, rows).otherwise(F.lit(0))) for s in range(ALL + 1)))


def order_report(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from (part, flags, rows)."""
    parts = counts.groupBy("part").agg(
        _passing(F.lit(True)).alias("passing"),
        _passing(F.col("flags").bitwiseAND(F.lit(GOOD)) > 0).alias("good"),
        _passing(F.col("flags").bitwiseAND(F.lit(TOXIC)) > 0).alias("toxic"),
    )

    def lost(rows: str, before: Column, own: Column) -> Column:
        return F.col(rows)[before] - F.col(rows)[before.bitwiseOR(own)]

    def over_all_orders(own: int) -> Column:
        # A set of filters comes right before this one in |set|! * |others|! orders.
        sets = [s for s in range(ALL + 1) if not s & own]
        ways = [factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) for s in sets]
        return sum((lost("passing", F.lit(s), F.lit(own)) * w for s, w in zip(sets, ways)), F.lit(0))

    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = (
        parts.withColumn("shapleys", F.array(*(over_all_orders(1 << i) for i in range(len(FILTERS)))))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    )
    earlier = sum((F.when(F.instr("filter_order", f) < F.col("step"), F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(FILTERS)), F.lit(0))
    number = F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1)))
    placed = steps.withColumns({"before": earlier, "number": number}).withColumn("own", F.pow(F.lit(2), F.col("number") - 1).cast("int"))
    before, own = F.col("before"), F.col("own")
    removed = lost("passing", before, own)
    return placed.select(
        "part", "filter_order", "step", F.col("passing")[before.bitwiseOR(own)].alias("kept"), removed.alias("removed"),
        (lost("passing", F.lit(0), own) - removed).alias("redundant"), lost("passing", F.lit(ALL) - own, own).alias("unique_fails"),
        lost("good", before, own).alias("good_lost"), lost("toxic", before, own).alias("toxic_lost"), F.col("shapleys")[F.col("number") - 1].alias("shapley"),
    )


def audit_filters(
    spark: SparkSession,
    source: str,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
    batches: int = 4,
    path: str | None = None,
) -> DataFrame:
    """What each filter removes from each part of the Parquet table at ``source``, in every order.

    The filters drop texts with under 100 words (A), with under 80% distinct words (B),
    with over 10% capitals A-Z (C), with any of ``#$%&*|`` (D), and texts identical to
    one of a smaller id (E; compared by 128-bit digests). Returns per part, filter_order
    and step: rows kept after it, removed by it, redundant (failing it, but removed
    before), unique_fails (failing nothing else), good_lost and toxic_lost (removed rows
    labelled quality or toxic 1) and shapley (removed by it, summed over all orders).

    The table's files are read in about ``batches`` steps. With the ``path`` of an
    earlier audit only files added since are read. Null texts are empty, null parts are
    the part ``''``, and a missing id is larger than all others. Rows that repeat an id
    and text count each; repeated labels count once. An empty table gives no rows.
    """
    counts = count_failures(spark, source, labels, id_col, text_col, part_col, batches, path or fresh_dir(spark, "filter-audit"))
    return order_report(counts)

"""Exact duplicates of texts by an exchange of Golomb-coded fingerprints.

Only small rows decide which texts need a closer look. Every part of the table
(a sender) sends the sorted, distinct fingerprints of its texts to the owners of
their hash ranges as Golomb-coded gaps, and gets back a bitmap of those that
occur again. Only texts behind a set bit are shuffled and compared byte by byte.
A text that fills a third of the table is one fingerprint per sender.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir

# Fingerprints are 40 bits: a chance match only costs one more comparison.
FINGERPRINT_BITS = 40
ROWS_PER_OWNER = 500_000
LEAST_OWNERS = 64

_MESSAGE = "owner long, sender long, shift long, size long, gaps binary, low binary, again binary"
_REPLY = "sender long, owner long, bitmap binary"


def normalized(text: Column) -> Column:
    """The text without white space (0x20, 0x09-0x0D); null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def golomb_encode(values: np.ndarray, shift: int) -> tuple[bytes, bytes]:
    """Gaps of sorted values: quotients by 2**shift in unary, remainders in ``shift`` bits."""
    gaps = np.diff(values, prepend=0)
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(shift)) & 1
    return np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(unary: bytes, low: bytes, shift: int, size: int) -> np.ndarray:
    """The ``size`` values that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:size]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[: size * shift].reshape(size, shift)
    return np.cumsum((quotients << shift) + bits.astype(np.int64) @ (1 << np.arange(shift)))


def _by_owner(table: pa.Table, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct fingerprints, how often each occurs, each row's place, and each owner's bounds."""
    prints = table.column("print").to_numpy()
    distinct, place, counts = np.unique(prints, return_inverse=True, return_counts=True)
    width = -(-(1 << FINGERPRINT_BITS) // owners)
    return distinct, counts, place, np.searchsorted(distinct, np.arange(owners + 1) * width)


def _send(owners: int):
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def send(table: pa.Table) -> pa.Table:
        distinct, counts, _, bounds = _by_owner(table, owners)
        sender, rows = table.column("sender")[0].as_py(), []
        for owner in np.flatnonzero(np.diff(bounds)).tolist():
            part = slice(bounds[owner], bounds[owner + 1])
            own = distinct[part] - owner * width
            shift = max(0, int(width // len(own)).bit_length() - 1)
            again = np.packbits(counts[part] > 1).tobytes()
            rows.append((owner, sender, shift, len(own), *golomb_encode(own, shift), again))
        names = ["owner", "sender", "shift", "size", "gaps", "low", "again"]
        types = [pa.int64()] * 4 + [pa.binary()] * 3
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return send


def _answer(table: pa.Table) -> pa.Table:
    """For each sender, which of its fingerprints this owner saw more than once."""
    rows = table.to_pylist()
    sent = [golomb_decode(r["gaps"], r["low"], r["shift"], r["size"]) for r in rows]
    _, place, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    elsewhere = np.split(counts[place] > 1, np.cumsum([len(s) for s in sent])[:-1])
    inside = [np.unpackbits(np.frombuffer(r["again"], np.uint8))[: r["size"]].astype(bool) for r in rows]
    maps = [np.packbits(a | b).tobytes() for a, b in zip(elsewhere, inside)]
    return pa.table(
        {"sender": pa.array([r["sender"] for r in rows], pa.int64()), "owner": pa.array([r["owner"] for r in rows], pa.int64()), "bitmap": pa.array(maps, pa.binary())}
    )


def _mark(owners: int):
    def mark(prints: pa.Table, replies: pa.Table) -> pa.Table:
        distinct, _, place, bounds = _by_owner(prints, owners)
        repeated = np.zeros(len(distinct), dtype=bool)
        for r in replies.to_pylist():
            a, b = bounds[r["owner"]], bounds[r["owner"] + 1]
            repeated[a:b] = np.unpackbits(np.frombuffer(r["bitmap"], np.uint8))[: b - a]
        return pa.table({"row": prints.column("row"), "digest": prints.column("digest")}).filter(pa.array(repeated[place]))

    return mark


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups texts that are identical once white space is deleted.

    Returns one row per input row: id, keep_id, group_size, kept and text_sha256
    (of the text without white space). The row with the most code points stays,
    then the smallest id (null last), then one of the equal rows, so that exactly
    one row per group is kept. Null texts are empty texts. Other columns are ignored.
    """
    path = fresh_dir(spark, "exact-duplicates")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bare = source.select("id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), normalized(F.col("text")).alias("bare"))
    prints = stored(
        spark,
        bare.select(
            "id", "chars", F.unhex(F.sha2("bare", 256)).alias("digest"),
            F.shiftrightunsigned(F.xxhash64("bare"), 64 - FINGERPRINT_BITS).alias("print"),
            F.spark_partition_id().cast("long").alias("sender"), F.monotonically_increasing_id().alias("row"),
        ),
        f"{path}/prints",
    )
    owners = max(LEAST_OWNERS, prints.count() // ROWS_PER_OWNER)
    sent = prints.select("sender", "print", "row", "digest")
    messages = sent.groupBy("sender").applyInArrow(_send(owners), _MESSAGE)
    replies = messages.groupBy("owner").applyInArrow(_answer, _REPLY)
    suspects = stored(
        spark,
        sent.groupBy("sender").cogroup(replies.groupBy("sender")).applyInArrow(_mark(owners), "row long, digest binary"),
        f"{path}/suspects",
    )
    wanted = suspects.select("digest").distinct()
    texts = bare.select("bare", F.unhex(F.sha2("bare", 256)).alias("digest")).join(wanted.hint("merge"), "digest", "left_semi")
    equal = texts.groupBy("bare", "digest").agg(F.count("*").alias("group_size")).drop("bare")
    first = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("unnamed"), "id", "row"))
    best = prints.join(suspects.select("row"), "row", "left_semi").groupBy("digest").agg(first.alias("best"))
    groups = best.join(equal.where("group_size > 1"), "digest")
    return prints.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

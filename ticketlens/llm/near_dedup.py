"""Near-duplicate documents by min-max hashing, with links confirmed on full sets.

A document is the set of its distinct word shingles. Every permutation of the
hash space gives two signature values, the smallest and the largest permuted
shingle, so half the permutations fill a signature. Bands of the signature are
bucket keys; documents that share a bucket are candidates, and a link needs the
exact resemblance of the two full sets.

Buckets are never expanded into all pairs. Equal sets are one candidate, and each
bucket first links its members to one leader. Buckets that then still span several
components compare members of different ones: directly in a small bucket, and in a
large one only where the rarest shingles of two sets leave a link possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ticketlens.llm.components import connected_components
from ticketlens.llm.text_blocks import mix64, shingle_hashes, utf8_column, word_hashes
from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir

SHINGLE_WORDS = 5
# 20 bands of 6 of the 120 values: a pair at resemblance 0.85 meets with 99.99%.
BANDS = 20
BAND_VALUES = 6
# Members of a bucket that are compared directly.
SMALL_BUCKET = 32
# Shingles permuted at a time, so that work arrays stay in the CPU's cache.
_BLOCK = 1 << 16

_U64 = np.uint64


def distinct_sets(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts each row's shingles and drops repeats; new arrays and offsets."""
    shingles = shingles.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            shingles[a:b].sort()
    keep = np.ones(len(shingles), dtype=bool)
    keep[1:] = shingles[1:] != shingles[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return shingles[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def band_keys(sets: np.ndarray, bounds: np.ndarray, bands: int, values: int) -> np.ndarray:
    """Bucket keys per row (rows x bands) from min-max signatures of non-empty sets."""
    perms = -(-bands * values // 2)
    rng = np.random.default_rng(7)
    times = rng.integers(1, 2**63, perms, dtype=np.uint64) * _U64(2) + _U64(1)
    flips = rng.integers(0, 2**63, perms, dtype=np.uint64)
    n = len(bounds) - 1
    signature = np.empty((2 * perms, n), dtype=_U64)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _BLOCK, side="right")) - 1)
        block, starts = sets[bounds[row] : bounds[stop]], bounds[row:stop] - bounds[row]
        for p in range(perms):
            permuted = (block ^ flips[p]) * times[p]
            signature[2 * p, row:stop] = np.minimum.reduceat(permuted, starts)
            signature[2 * p + 1, row:stop] = np.maximum.reduceat(permuted, starts)
        row = stop
    keys = np.empty((n, bands), dtype=_U64)
    for band in range(bands):
        key = np.full(n, band + 1, dtype=_U64)
        for value in signature[band * values : (band + 1) * values]:
            key = mix64(key ^ value) + _U64(band)
        keys[:, band] = key
    return keys


def _shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = word_hashes(*utf8_column(batch.column(1)))
    return distinct_sets(*shingle_hashes(words, bounds, width))


def _sketcher(width: int, bands: int, values: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, bounds = _shingle_sets(batch, width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            sums = np.concatenate(([_U64(0)], np.cumsum(mix64(sets), dtype=_U64)))
            content = sums[bounds[1:]] - sums[bounds[:-1]]
            keys = np.zeros((0, bands), _U64)
            if len(full):
                keys = band_keys(sets, np.concatenate((bounds[full], bounds[-1:])), bands, values)
            ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(content.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                ],
                names=["id", "n", "content", "keys"],
            )

    return sketch


def _set_writer(width: int):
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, bounds = _shingle_sets(batch, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))],
                names=["id", "shingles"],
            )

    return full_sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap in ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb")).cast("long")
    union = F.size("sa") + F.size("sb") - F.col("shared")
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", "sa", "sb", shared.alias("shared"))
        .where(100 * F.col("shared") >= percent * union)
        .select("a", "b")
    )


def _rare_shingles(sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set that can be the first it shares with a similar one in another component.

    In any common order, sets with the wanted overlap meet within these. Shingles of
    few components come first: what one component alone holds is shared with no other.
    """
    each = sets.join(parts, "id").select("id", "part", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = each.select("shingle", "part").distinct().groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    rare = W.partitionBy("id").orderBy(F.coalesce("held", F.lit(1)), "shingle")
    placed = each.join(held, "shingle", "left").withColumn("place", F.row_number().over(rare))
    return placed.where(F.expr(f"place <= n - ceil({percent} * n / 100) + 1")).where("held > 1").drop("held")


def _open_to(rare: DataFrame, percent: int) -> DataFrame:
    """Each row of ``rare`` with the sizes m of sets it may be linked to over its shingle.

    What a set holds before the shingle is not shared, which leaves it too little in
    common with some sizes, often with all. Sizes are those that the shingle occurs in.
    """
    sizes = rare.select("shingle", F.col("n").alias("m")).distinct()
    overlap = f"ceil({percent} * (n + m) / {100 + percent})"
    possible = f"1 + n - place >= {overlap} and least(n, m) >= {overlap}"
    return rare.join(sizes, "shingle").where(possible).select("shingle", "n", "m", "part", "id")


def _possible_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in different components whose first shared shingle allows a link.

    Only sets that are open to each other's size meet. Components meet first, so members
    of one component never do, however many share a shingle.
    """
    one = _open_to(rare, percent)
    two = one.select("shingle", F.col("m").alias("n"), F.col("n").alias("m"), F.col("part").alias("other"), F.col("id").alias("b"))
    sides = ["shingle", "n", "m"]
    meet = one.select(*sides, "part").distinct().join(two.select(*sides, "other").distinct(), sides).where("part < other")
    met = one.withColumnRenamed("id", "a").join(meet, [*sides, "part"]).join(two, [*sides, "other"])
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    width: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_values: int = BAND_VALUES,
) -> DataFrame:
    """Groups documents whose shingle sets resemble each other in ``percent`` or more.

    Returns one row per input row: id, n_shingles, component_id (smallest id
    reachable over links) and kept (the row with that id). Null and blank texts
    have no shingles and stay alone. Rows without an id are kept, with a null
    component. Rows that repeat an id count as one document if their sets are
    equal; else they share a component. Other columns are ignored.
    """
    path = fresh_dir(spark, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        spark,
        source.mapInArrow(_sketcher(width, bands, band_values), "id long, n long, content long, keys array<long>"),
        f"{path}/sketches",
    )
    known = sketches.where("id is not null and n > 0")
    heads = stored(
        spark,
        known.groupBy("content", "n").agg(F.min("id").alias("head"), F.any_value("keys").alias("keys")),
        f"{path}/heads",
    )
    members = heads.select(F.col("head").alias("id"), "n", F.explode("keys").alias("key"))
    leaders = (
        members.groupBy("key").agg(F.min(F.struct("id", "n")).alias("lead"), F.max("id").alias("last"))
        .where("lead.id <> last").select("key", "lead")
    )
    shared = stored(spark, members.join(leaders, "key"), f"{path}/buckets")
    similar_size = F.expr(f"100 * least(n, m) >= {int(percent)} * greatest(n, m)")
    first = shared.where("id <> lead.id").select(F.col("lead.id").alias("a"), F.col("id").alias("b"), "n", F.col("lead.n").alias("m"))
    first = stored(spark, first.where(similar_size).select("a", "b").distinct(), f"{path}/first")

    candidates = shared.select("id").distinct()
    sets = stored(
        spark,
        source.join(candidates.hint("merge"), "id", "left_semi").mapInArrow(_set_writer(width), "id long, shingles array<long>")
        .dropDuplicates(["id"]),
        f"{path}/sets",
    )
    links = stored(spark, _confirmed(first, sets, percent), f"{path}/links")
    stars = connected_components(spark, links, f"{path}/stars")

    placed = shared.join(stars.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("part")
    )
    spans = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("members"))
    split = stored(spark, placed.join(spans.where("low <> high").select("key", "members"), "key"), f"{path}/split")
    small, large = split.where(f"members <= {SMALL_BUCKET}"), split.where(f"members > {SMALL_BUCKET}")
    other = small.select("key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("part").alias("other"))
    direct = small.withColumnRenamed("id", "a").join(other, "key").where("a < b and part <> other").where(similar_size)
    rare = stored(spark, _rare_shingles(sets, large.select("id", "part").distinct(), percent), f"{path}/rare")
    rest = direct.select("a", "b").union(_possible_pairs(rare, percent)).distinct().join(first, ["a", "b"], "left_anti")
    again = _confirmed(rest, sets, percent)
    repeats = known.groupBy("content", "n").agg(F.min("id").alias("a"))
    copies = known.join(repeats, ["content", "n"]).where("a <> id").select("a", F.col("id").alias("b"))
    joined = connected_components(
        spark, stars.select(F.col("component").alias("a"), F.col("node").alias("b")).union(again), f"{path}/joined"
    )
    groups = copies.join(joined.withColumnRenamed("node", "a"), "a", "left").select(
        F.col("b").alias("id"), F.coalesce("component", "a").alias("component")
    )
    groups = joined.select(F.col("node").alias("id"), "component").union(groups)
    groups = groups.groupBy("id").agg(F.min("component").alias("component"))
    return sketches.join(groups, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        (F.col("id").isNull() | (F.coalesce("component", "id") == F.col("id"))).alias("kept"),
    )

"""Shards of nearly equal size: a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring. A text's hash gives its place on the
ring, and the next point clockwise its shard; a text that finds the shard full goes on
clockwise to the next shard with room. So no shard exceeds its share by more than the
slack, equal texts mostly stay together, and another shard moves few documents.

The ring has a fixed number of slices. Only their loads are dealt to shards, so the
work of dealing does not grow with the table. A slice that holds more than its share,
such as one with a text of very many copies, is cut into parts by document id.
DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir

SLICES = 1 << 16
# A slice's part holds at most about this share of all bytes (or one document).
PART_SHARE = 1 / (1 << 14)
# Documents of a shard are numbered within so many groups.
NUMBER_GROUPS = 1 << 12


def ring_owners(spark: SparkSession, shards: Iterable[int], points: int) -> DataFrame:
    """(slice, shard): the shard at the first point at or after each slice, clockwise."""
    names = spark.createDataFrame([(s,) for s in shards], "shard int").coalesce(1)
    place = F.xxhash64("shard", "point")
    stands = names.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points)))).select(
        F.pmod(place, F.lit(SLICES)).cast("int").alias("slice"), place.alias("place"), "shard"
    )
    slices = spark.range(SLICES).select(F.col("id").cast("int").alias("slice"), F.lit(None).cast("long").alias("place"), F.lit(None).cast("int").alias("shard"))
    # Read against the clock, the latest point passed is the next one clockwise.
    back = W.orderBy(F.desc("slice"), F.col("place").desc_nulls_last(), "shard")
    passed = F.last("shard", ignorenulls=True).over(back.rowsBetween(W.unboundedPreceding, W.currentRow))
    around = F.last("shard", ignorenulls=True).over(back.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    found = slices.union(stands).withColumn("owner", F.coalesce(passed, around))
    return found.where("place is null").select("slice", F.col("owner").alias("shard"))


def deal_loads(spark: SparkSession, loads: DataFrame, shards: int, slack: float, points: int, path: str) -> DataFrame:
    """Gives every (slice, part, load) a shard whose load was below its bound until then.

    Larger loads find their place first. Each step fills at least one more shard or
    ends, so there are at most as many steps as shards.
    """
    total = loads.agg(F.sum("load")).first()[0] or 0
    bound = total * (1 + slack) / shards
    used = dict.fromkeys(range(shards), 0)
    waiting, dealt, step = loads, None, 0
    while True:
        room = F.create_map(*(F.lit(x) for s, n in used.items() if n < bound or not total for x in (s, n)))
        owners = ring_owners(spark, [s for s, n in used.items() if n < bound or not total], points)
        before = W.partitionBy("shard").orderBy(F.desc("load"), "slice", "part").rowsBetween(W.unboundedPreceding, -1)
        reached = F.element_at(room, F.col("shard")) + F.coalesce(F.sum("load").over(before), F.lit(0))
        asked = stored(spark, waiting.join(owners, "slice").withColumn("fits", reached < bound), f"{path}/{step}")
        placed = asked.where("fits").drop("fits")
        dealt = placed if dealt is None else dealt.union(placed)
        for shard, load in placed.groupBy("shard").agg(F.sum("load")).collect():
            used[shard] += load
        waiting, step = asked.where("not fits").drop("fits", "shard"), step + 1
        if waiting.isEmpty():
            return dealt


def shard_documents(
    spark: SparkSession,
    docs: DataFrame,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    slack: float = 0.0002,
    points: int = 256,
) -> DataFrame:
    """The shard of every document and its place (slot, from 0 without gaps) in it.

    A document's size is the bytes of its text plus 1. No shard takes documents beyond
    (1 + slack) of an equal share of all sizes, but for the last one it took; a larger
    slack moves fewer documents when shards are added. Equal texts share a shard unless
    it fills up among them or they are too many for one part of a slice.

    Returns one row per input row: id, size, text_crc32, shard and slot. A null text
    counts as empty; repeated rows and ids each get a slot of their own; an empty table
    gives no rows. Other columns are ignored. Reruns agree.
    """
    path = fresh_dir(spark, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        spark,
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("crc"),
            F.pmod(F.xxhash64(text), F.lit(SLICES)).cast("int").alias("slice"), F.xxhash64(F.col(id_col).cast("string"), F.lit("part")).alias("draw"),
        ),
        f"{path}/sizes",
    )
    slices = stored(spark, rows.groupBy("slice").agg(F.sum("size").alias("load")), f"{path}/slices")
    total = slices.agg(F.sum("load")).first()[0] or 0
    parts = slices.select("slice", F.ceil(F.col("load") / F.lit(max(1.0, total * PART_SHARE))).cast("int").alias("parts"))
    # The tables joined here hold a bounded number of rows: slices, parts of slices, number groups.
    cut = rows.join(F.broadcast(parts), "slice").withColumn("part", F.pmod("draw", F.col("parts")).cast("int"))
    loads = stored(spark, cut.groupBy("slice", "part").agg(F.sum("size").alias("load")), f"{path}/loads")
    dealt = deal_loads(spark, loads, shards, slack, points, f"{path}/dealt").select("slice", "part", "shard")
    group = F.pmod(F.xxhash64("draw"), F.lit(NUMBER_GROUPS)).cast("int")
    placed = cut.join(F.broadcast(dealt), ["slice", "part"]).select("id", "size", "crc", "shard", group.alias("group"))
    earlier = W.partitionBy("shard").orderBy("group").rowsBetween(W.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "group").agg(F.count("*").alias("n")).select(
        "shard", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    within = W.partitionBy("shard", "group").orderBy("id", "crc", "size")
    return placed.join(F.broadcast(starts), ["shard", "group"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("start") + F.row_number().over(within) - 1).cast("long").alias("slot"),
    )

"""Mixing sources to target weights: capped water-filling and seeded repetitions.

Every source may be repeated up to ``max_epochs`` times. Its target is its weight's
share of the total, clamped at that cap; what clamped sources leave is dealt to the
others by weight until none is above its cap. A source's documents are then taken
a whole number of times, and a seeded draw of them once more for the fraction.

DataFrame functions only. Running sums within a source go over the sums of hash
buckets first, so a source with most of the rows is never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir

_BLANK = r"[\x20\x09-\x0D]"
DRAW_BUCKETS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between white space (0x20, 0x09-0x0D); 0 for null."""
    edges = text.rlike(f"^{_BLANK}").cast("long") + text.rlike(f"{_BLANK}\\z").cast("long")
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(F.size(F.split(text, f"{_BLANK}+")) - edges).cast("long")


def water_fill(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Adds ``target`` to sources of (source_size, weight); targets sum to all sizes.

    In order of cap per weight, a source is clamped while the level of those not yet
    clamped is above its own; the first that is not gives the level for the rest.
    """
    cap = F.col("source_size") * max_epochs
    rising = W.orderBy(cap / F.col("weight"), "rank")
    before, after = rising.rowsBetween(W.unboundedPreceding, -1), rising.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = sources.withColumn("level", left / F.sum("weight").over(after)).withColumn("place", F.row_number().over(rising))
    open_place = F.when(F.col("level") * F.col("weight") <= cap, F.struct("place", "level"))
    level = F.min(open_place).over(W.partitionBy())["level"]
    return levels.withColumn("target", F.least(cap.cast("double"), level * F.col("weight"))).drop("level", "place")


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 11,
) -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order (null is a source of its own, the last) get
    ``weights`` in turn. Returns one row per input row: id, size (words),
    source_size, target (words of its source in the mix), copies and taken
    (copies * size). The draw hashes id and seed, so reruns agree. Documents
    without words are taken like the others but weigh nothing; a source without
    words is taken once. Other columns are ignored.
    """
    path = fresh_dir(spark, "mixing")
    draw = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    sizes = stored(
        spark,
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), draw.alias("draw"))
        .withColumn("bucket", F.pmod("draw", F.lit(DRAW_BUCKETS)).cast("int")),
        f"{path}/sizes",
    )
    buckets = stored(spark, sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words")), f"{path}/buckets")
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    ranked = sources.withColumn("rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    filled = water_fill(ranked.withColumn("weight", weight), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    plan = filled.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    running = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, W.currentRow)
    sums = buckets.withColumn("end", F.sum("words").over(running))
    named = plan.select(F.col("source").alias("name"), "source_size", "target", "whole", "rest")
    same = F.col("source").eqNullSafe(F.col("name"))
    # The bucket in which a source's running sum reaches the words still wanted.
    edge = (
        sums.join(named, same).where("end >= rest and rest > 0")
        .groupBy("name").agg(F.min("bucket").alias("edge"))
    )
    starts = (
        sums.join(edge, same).where("bucket = edge")
        .select(F.col("name").alias("at"), "edge", (F.col("end") - F.col("words")).alias("edge_start"))
    )
    plan = stored(spark, named.join(starts, F.col("name").eqNullSafe(F.col("at")), "left").drop("at"), f"{path}/plan")

    placed = sizes.join(plan, same)
    inside = F.col("bucket") == F.col("edge")
    drawn = W.partitionBy("source").orderBy("draw", "id", "size").rowsBetween(W.unboundedPreceding, -1)
    reached = F.col("edge_start") + F.coalesce(F.sum("size").over(drawn), F.lit(0))
    closer = reached + F.col("size") / 2 <= F.col("rest")
    out = ["id", "size", "source_size", "target", "whole"]
    border = placed.where(inside).select(*out, closer.cast("int").alias("more"))
    others = placed.where(F.coalesce(~inside, F.lit(True))).select(*out, F.coalesce((F.col("bucket") < F.col("edge")).cast("int"), F.lit(0)).alias("more"))
    copies = F.col("whole") + F.col("more")
    return border.union(others).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )

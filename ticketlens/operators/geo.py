"""Point-in-polygon assignment of requests to districts.

Polygons are indexed by grid cell. A cell lists, for each ring that reaches it, only
the edges near the cell; everything further right is summed up in the few heights at
which a ray to the right starts or stops meeting the ring. A cell wholly inside a ring
has no edges and one such height, so no cell carries a whole polygon. A request looks
up its own cell (an equi join, broadcast while the index is small) and applies the
even-odd rule in exact decimal arithmetic. A point on an edge or vertex of a part is
outside that part; a point in a hole is outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Exact arithmetic for the edge tests: coordinates are compared with 7 decimals,
# and every product of two differences fits without rounding.
_DEC = "decimal(14,7)"
# A height above every point.
_TOP = f"CAST(9999999 AS {_DEC})"
# Largest index (its edges and heights, below 100 bytes each) broadcast to the request scan.
MAX_BROADCAST_ENTRIES = 1_000_000

_ODD = """
(size(filter(r.heights, h -> h > py)) + size(filter(r.edges, e ->
    (e.y1 > py) != (e.y2 > py)
    AND ((px - e.x1) * (e.y2 - e.y1) - (e.x2 - e.x1) * (py - e.y1)) * sign(e.y2 - e.y1) < 0))) % 2 = 1
"""
_ON = """
exists(r.edges, e ->
    (e.x2 - e.x1) * (py - e.y1) - (e.y2 - e.y1) * (px - e.x1) = 0
    AND px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
    AND py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
"""
_INSIDE = f"""
exists(c.rings, r -> r.ring = 0 AND {_ODD} AND NOT {_ON})
AND NOT exists(c.rings, r -> r.ring > 0 AND ({_ODD} OR {_ON}))
"""


def _cell(coordinate: Column, cell_size: float) -> Column:
    """Grid number of a decimal coordinate; it never falls as the coordinate rises."""
    return F.floor(coordinate.cast("double") / cell_size)


def _ring_edges(vertices: DataFrame, cell_size: float, id_col: str) -> DataFrame:
    """One row per edge: its ends, their rows in the grid and its first and last column."""
    ends = vertices.select(
        F.col(id_col).alias("id"), "part", "ring", "vertex", F.col("lon").cast(_DEC).alias("x1"), F.col("lat").cast(_DEC).alias("y1")
    )
    along = W.partitionBy("id", "part", "ring").orderBy("vertex", "x1", "y1")
    edges = ends.withColumn("x2", F.lead("x1").over(along)).withColumn("y2", F.lead("y1").over(along)).where("x2 is not null")
    return edges.select(
        "id", "part", "ring", "x1", "y1", "x2", "y2",
        _cell(F.col("y1"), cell_size).alias("cy1"), _cell(F.col("y2"), cell_size).alias("cy2"),
        _cell(F.least("x1", "x2"), cell_size).alias("first"), _cell(F.greatest("x1", "x2"), cell_size).alias("last"),
    )


def _heights(edges: DataFrame) -> DataFrame:
    """Per ring and cell, the heights whose number above a point tells how often a ray meets the edges right of the cell.

    An edge is met by rays between the heights of its two ends. Where edges follow each
    other, the shared end counts twice and is left out, so few heights remain.
    """
    ring = ["id", "part", "ring"]
    low, high = F.least("cy1", "cy2"), F.greatest("cy1", "cy2")
    spanned = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
    ends = F.array(F.struct(F.col("cy1").alias("cy"), F.col("y1").alias("height")), F.struct(F.col("cy2").alias("cy"), F.col("y2").alias("height")))
    beyond = F.transform(spanned, lambda cy: F.struct(cy.alias("cy"), F.expr(_TOP).alias("height")))
    odd = F.count(F.lit(1)) % 2 == 1
    changes = edges.select(*ring, "first", F.inline(F.concat(ends, beyond))).groupBy(*ring, "first", "cy", "height").agg(odd.alias("odd"))
    starts = edges.groupBy(*ring).agg(F.min("first").alias("start"))
    left = changes.where("odd").join(starts, ring).where("start < first")
    spread = left.select(*ring, "cy", "height", F.explode(F.sequence(F.col("start"), F.col("first") - 1)).alias("cx"))
    return spread.groupBy(*ring, "cx", "cy", "height").agg(odd.alias("odd")).where("odd").drop("odd")


def cell_index(vertices: DataFrame, cell_size: float, id_col: str = "boro_cd") -> DataFrame:
    """(cx, cy) -> the polygon parts that reach the cell, with what decides there, and the number of entries."""
    edges = _ring_edges(vertices, cell_size, id_col)
    near = edges.select(
        "*", F.explode(F.sequence("first", "last")).alias("cx")
    ).select(
        "id", "part", "ring", "cx", F.explode(F.sequence(F.least("cy1", "cy2"), F.greatest("cy1", "cy2"))).alias("cy"),
        F.struct("x1", "y1", "x2", "y2").alias("edge"),
    )
    entries = near.unionByName(_heights(edges), allowMissingColumns=True)
    rings = entries.groupBy("cx", "cy", "id", "part", "ring").agg(
        F.collect_list("edge").alias("edges"), F.collect_list("height").alias("heights")
    )
    parts = rings.groupBy("cx", "cy", "id", "part").agg(
        F.collect_list(F.struct("ring", "edges", "heights")).alias("rings"),
        F.sum(F.size("edges") + F.size("heights")).alias("entries"),
    )
    return parts.groupBy("cx", "cy").agg(F.collect_list(F.struct("id", "rings")).alias("cands"), F.sum("entries").alias("entries"))


def assign_districts(
    points: DataFrame,
    vertices: DataFrame,
    id_col: str = "boro_cd",
    lon_col: str = "longitude",
    lat_col: str = "latitude",
    cell_size: float = 0.01,
) -> DataFrame:
    """Each point row with every district containing it, or one row with a null district.

    Rows keep all their columns; a point inside two overlapping districts gives
    two rows; null coordinates, gaps, holes and boundaries give a null district.
    """
    index = cell_index(vertices, cell_size, id_col)
    small = (index.agg(F.sum("entries")).first()[0] or 0) <= MAX_BROADCAST_ENTRIES
    index = index.drop("entries")
    keyed = points.withColumn("px", F.expr(f"try_cast(`{lon_col}` AS {_DEC})")).withColumn("py", F.expr(f"try_cast(`{lat_col}` AS {_DEC})"))
    keyed = keyed.withColumn("cx", _cell(F.col("px"), cell_size)).withColumn("cy", _cell(F.col("py"), cell_size))
    joined = keyed.join(F.broadcast(index) if small else index, ["cx", "cy"], "left")
    inside = F.expr(f"array_distinct(transform(filter(cands, c -> {_INSIDE}), c -> c.id))")
    return joined.withColumn("_ids", inside).select(*points.columns, F.explode_outer("_ids").alias(id_col))

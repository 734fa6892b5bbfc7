"""District polygons.

Polygons arrive as GeoJSON coordinates (parts, then rings, then [lon, lat]
points; the first ring of a part is its outer ring, later rings are holes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def district_vertices(districts: DataFrame, id_col: str = "boro_cd") -> DataFrame:
    """One row per vertex: (id, part, ring, vertex, lon, lat), stored order kept.

    A ``Polygon`` is part 0; a ``MultiPolygon`` numbers its parts from 0. Ring 0
    is the outer ring, holes follow; the closing vertex is kept.
    """
    parts = districts.select(F.col(id_col), F.posexplode("coordinates").alias("part", "rings"))
    rings = parts.select(id_col, "part", F.posexplode("rings").alias("ring", "points"))
    points = rings.select(id_col, "part", "ring", F.posexplode("points").alias("vertex", "pt"))
    return points.select(
        F.col(id_col),
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("vertex").cast("int"),
        F.col("pt")[0].cast("double").alias("lon"),
        F.col("pt")[1].cast("double").alias("lat"),
    )


# GeoJSON features with the coordinates kept as raw JSON text, so that polygons
# and multipolygons (different nesting depths) share one declared schema.
_FEATURES_SCHEMA = (
    "features array<struct<properties: map<string,string>, geometry: struct<type: string, coordinates: string>>>"
)


def read_geojson_districts(spark: SparkSession, path: str, id_prop: str = "boro_cd") -> DataFrame:
    """District table (id, geometry_type, coordinates) from a GeoJSON feature collection.

    Polygons are lifted to one-part MultiPolygons so that every row has the
    same nesting depth.
    """
    raw = spark.read.schema(_FEATURES_SCHEMA).option("multiLine", True).json(path)
    feats = raw.select(F.explode("features").alias("f"))
    typ = F.col("f.geometry.type")
    text = F.col("f.geometry.coordinates")
    poly = F.from_json(text, "array<array<array<double>>>")
    multi = F.from_json(text, "array<array<array<array<double>>>>")
    return feats.select(
        F.col("f.properties").getItem(id_prop).alias(id_prop),
        typ.alias("geometry_type"),
        F.when(typ == "Polygon", F.array(poly)).otherwise(multi).alias("coordinates"),
    )

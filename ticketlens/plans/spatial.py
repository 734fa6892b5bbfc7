"""Jobs placing requests in districts and profiling each area's vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import prepare as P
from ticketlens.operators import profile as R
from ticketlens.operators.geo import assign_districts as _assign
from ticketlens.operators.terms import term_lift
from ticketlens.plans import tables as TB
from ticketlens.sources.districts import district_vertices
from ticketlens.sources.reports import write_json
from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir


def read_districts(spark: SparkSession, source: str) -> DataFrame:
    """District polygons as one row per vertex of every ring of every part."""
    return district_vertices(TB.read_table(spark, source, "districts"))


def assign_districts(spark: SparkSession, source: str) -> DataFrame:
    """Every stored request with the district containing its point (null when unplaced)."""
    points = TB.requests(spark, source).select("unique_key", "latitude", "longitude")
    return _assign(points, read_districts(spark, source))


def fingerprints(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """(area level, district level) lift tables over rows with at least one token."""
    areas = P.filter_usable(TB.area_rows(spark, source), 1)
    by_area = term_lift(areas, "area", min_count=100, n=15)
    placed = _assign(P.filter_usable(TB.corpus(spark, source), 1), read_districts(spark, source))
    placed = placed.where(F.col("boro_cd").isNotNull())
    by_district = term_lift(placed, "boro_cd", min_count=50, n=10)
    return by_area, by_district


def area_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Terms most over-represented in each area (floor 100, top 15) and district (floor 50, top 10)."""
    by_area, by_district = fingerprints(spark, source)
    out = by_area.select(F.lit("area").alias("level"), "*").unionByName(
        by_district.select(F.lit("district").alias("level"), "*")
    )
    out = stored(spark, out.select("level", "grp", "rnk", "term", "tf", "lift"), fresh_dir(spark, "fingerprints"))
    reports = f"{TB.derived_dir(spark, source, 'districts')}/reports"
    write_json(out.where(F.col("level") == "area"), f"{reports}/area_fingerprints")
    write_json(out.where(F.col("level") == "district"), f"{reports}/district_fingerprints")
    return out


def area_profile_tables(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(area lift terms, area volume, area top labels) for triage."""
    areas = TB.area_rows(spark, source)
    terms = term_lift(P.filter_usable(areas, 1), "area", min_count=100, n=15).select(
        F.col("grp").alias("area"), "rnk", "term"
    )
    return terms, R.area_volume(areas), R.area_top_labels(areas)


def district_volume(spark: SparkSession, source: str) -> DataFrame:
    """Requests per district (a request in two overlapping districts counts in both);
    the row with a null district counts the requests placed in none."""
    placed = assign_districts(spark, source)
    return placed.groupBy("boro_cd").agg(F.count(F.lit(1)).alias("requests"))

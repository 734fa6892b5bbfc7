import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlens.operators.geo import assign_districts, cell_index
from ticketlens.sources.districts import district_vertices

SQUARE = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]
HOLED = [
    [[10.0, 0.0], [14.0, 0.0], [14.0, 4.0], [10.0, 4.0], [10.0, 0.0]],
    [[11.0, 1.0], [13.0, 1.0], [13.0, 3.0], [11.0, 3.0], [11.0, 1.0]],
]
TRIANGLE = [[[2.0, 2.0], [6.0, 2.0], [2.0, 6.0], [2.0, 2.0]]]
POLYS = {"sq": [SQUARE], "holed": [HOLED], "tri": [TRIANGLE]}


def districts(spark):
    rows = [(k, "Polygon", v) for k, v in POLYS.items()]
    return spark.createDataFrame(rows, "boro_cd string, geometry_type string, coordinates array<array<array<array<double>>>>")


def _in_ring(x, y, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _on_ring(x, y, ring):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def plain_assign(x, y):
    if x is None or y is None:
        return [None]
    hits = []
    for name, parts in POLYS.items():
        for rings in parts:
            outer, holes = rings[0], rings[1:]
            if _in_ring(x, y, outer) and not _on_ring(x, y, outer) and not any(
                _in_ring(x, y, h) or _on_ring(x, y, h) for h in holes
            ):
                hits.append(name)
                break
    return sorted(hits) or [None]


def run(spark, pts):
    df = spark.createDataFrame([(str(i), y, x) for i, (x, y) in enumerate(pts)], "unique_key string, latitude double, longitude double")
    out = assign_districts(df, district_vertices(districts(spark)), cell_size=1.0).collect()
    got = {}
    for r in out:
        got.setdefault(int(r.unique_key), []).append(r.boro_cd)
    return [sorted(got[i], key=lambda v: (v is None, v)) for i in range(len(pts))]


def test_edge_hole_null_and_overlap(spark):
    pts = [(4.0, 2.0), (12.0, 2.0), (None, 1.0), (3.0, 3.0), (1.0, 1.0), (20.0, 20.0), (2.0, 2.0), (11.0, 2.0)]
    assert run(spark, pts) == [[None], [None], [None], ["sq", "tri"], ["sq"], [None], ["sq"], [None]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-2, 30), st.integers(-2, 14)), min_size=1, max_size=30))
def test_matches_plain_definition(spark, grid):
    pts = [(x / 2.0, y / 2.0) for x, y in grid]
    assert run(spark, pts) == [plain_assign(x, y) for x, y in pts]


def test_vertices_flatten_multipolygon(spark):
    rows = [("m", "MultiPolygon", [SQUARE, TRIANGLE])]
    df = spark.createDataFrame(rows, "boro_cd string, geometry_type string, coordinates array<array<array<array<double>>>>")
    out = district_vertices(df).collect()
    assert len(out) == 9 and {r.part for r in out} == {0, 1}
    assert out[-1].vertex == 3 and (out[-1].lon, out[-1].lat) == (2.0, 2.0)


def jagged_ring(points, inner, outer):
    """A closed star-like ring around (0, 0) whose corners lie on a grid of 0.001."""
    rng = random.Random(points)
    ring = []
    for i in range(points):
        far, turn = rng.uniform(inner, outer), 2 * math.pi * i / points
        ring.append((round(far * math.cos(turn), 3), round(far * math.sin(turn), 3)))
    return ring + ring[:1]


def vertex_table(spark, rings):
    rows = [("star", 0, r, v, x, y) for r, ring in enumerate(rings) for v, (x, y) in enumerate(ring)]
    return spark.createDataFrame(rows, "boro_cd string, part int, ring int, vertex int, lon double, lat double")


def test_jagged_polygon_with_hole_matches_plain_definition(spark):
    rings = [jagged_ring(90, 2.0, 6.0), jagged_ring(40, 0.5, 1.9)]
    rng = random.Random(5)
    pts = [(round(rng.uniform(-7, 7), 3), round(rng.uniform(-7, 7), 3)) for _ in range(3000)] + rings[0] + rings[1]
    # Heights of corners, where a ray just meets or misses an edge.
    pts += [(round(rng.uniform(-7, 7), 3), y) for _, y in rings[0] + rings[1] for _ in range(5)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "i int, longitude double, latitude double")
    got = {r.i for r in assign_districts(df, vertex_table(spark, rings), cell_size=0.7).where("boro_cd is not null").collect()}
    outer, hole = rings
    want = {
        i for i, (x, y) in enumerate(pts)
        if _in_ring(x, y, outer) and not _on_ring(x, y, outer) and not _in_ring(x, y, hole) and not _on_ring(x, y, hole)
    }
    assert got == want and len(want) > 500


def test_cells_do_not_copy_whole_rings(spark):
    index = cell_index(vertex_table(spark, [jagged_ring(10_000, 5.9, 6.0)]), cell_size=0.5)
    cells, entries = index.agg(F.count("*"), F.sum("entries")).first()
    assert cells > 400 and entries < 3 * 10_000


def test_points_that_are_no_numbers_are_unplaced(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (1.0, float("inf")), (1e12, 1.0), (1.0, 1.0)], "longitude double, latitude double")
    out = assign_districts(df, district_vertices(districts(spark)), cell_size=1.0)
    assert sorted(r.boro_cd or "" for r in out.collect()) == ["", "", "", "sq"]

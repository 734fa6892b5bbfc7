import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ticketlens.llm import centroids as C

SCHEMA = "vec_id long, embedding array<float>, cluster string, block string"


def brute_force(rows, clusters, rounds, dims, scale, seed):
    """Plain rounds over all vectors with whole numbers; (id, cluster, distance, digest) per vector."""
    kept = [(i, [int(np.floor(float(np.float32(x)) * scale)) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centers = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centers)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return [(i, j, d, digests[j]) for i, v in kept for d, j in [nearest(v)]]


def compare(spark, rows, **options):
    docs = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    found = C.cluster_vectors(spark, docs.repartition(3), **options).collect()
    expected = brute_force(rows, **options)
    assert Counter((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == Counter(expected)
    total, per = sum(d for _, _, d, _ in expected), Counter()
    for _, j, d, _ in expected:
        per[j] += d
    assert all((r.inertia, r.cluster_inertia) == (total, per[r.cluster]) for r in found)


def test_equals_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_ROWS", 37)
    rng = random.Random(5)
    middles = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i, [m + rng.gauss(0, 0.3) for m in rng.choice(middles)]) for i in range(400)]
    # A third of the rows are one vector; grid points give ties; the rest can't be measured.
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + [(2000 + i, [float(rng.randrange(2)) for _ in range(8)]) for i in range(60)]
    rows += [(3000, None), (3001, []), (3002, [1.0] * 7), (3003, [None] * 8), (3004, [float("nan")] * 8), (3005, [float("inf")] * 8), (None, [0.5] * 8)]
    compare(spark, rows, clusters=12, rounds=5, dims=8, scale=256, seed=2)


def test_small_tables_and_large_components(spark):
    options = dict(clusters=5, rounds=2, dims=2, scale=256, seed=2)
    compare(spark, [(1, [0.25, -0.5]), (1, [0.25, -0.5]), (2, [3e5, -3e5])], **options)
    compare(spark, [(7, [1.0, 2.0])], **options)
    assert C.cluster_vectors(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_later_rounds_rescan_fewer_vectors(spark):
    rng = np.random.default_rng(1)
    middles = rng.integers(-1000, 1000, (6, 8))
    points = np.repeat(middles, 50, 0) + rng.integers(-20, 20, (300, 8))
    heaps, moved = C.Heaps(6, None, None, None), np.zeros((6, 9), np.int64)
    assert C.rescan(heaps, points, middles, np.zeros(6), True, moved) == 300
    sizes, expiries, members = heaps.columns()
    again = C.Heaps(6, sizes, expiries, members)
    assert C.rescan(again, points, middles + 1, np.full(6, 6.0), False, moved) == 0
    assert C.rescan(again, points, middles, np.full(6, 1e9), False, moved) == 300
    assert moved[:, -1].sum() == 300 and (moved[:, :-1].sum(0) == points.sum(0)).all()


def test_distances_are_exact_beyond_doubles():
    a, b = np.array([[2**27, -(2**27) + 1]]), np.array([[-(2**27), 2**27]])
    assert C.squared_distances(a, b)[0, 0] == (2**28) ** 2 + (2**28 - 1) ** 2


def test_scaling_rounds_down(spark):
    row = spark.createDataFrame([([-0.001, 0.999],)], "v array<float>").select(C.scaled(F.col("v"), 2, 256)).first()
    assert row[0] == [-1, 255]

import numpy as np
import pytest
from ticketlens.operators import similarity
from ticketlens.operators.similarity import similar_requests


def test_similar_requests_ranks_with_ties(spark):
    rows = [("b", "t1", [1.0, 0.0]), ("a", "t2", [1.0, 0.0]), ("c", "t3", [0.0, 1.0]), ("a", "t0", [1.0, 0.0])]
    vecs = spark.createDataFrame(rows, "unique_key string, problem_detail string, embedding array<float>")
    probes = spark.createDataFrame([(7, [1.0, 0.0])], "probe_id bigint, embedding array<float>")
    out = similar_requests(vecs, probes, 3).collect()
    assert [(r.rnk, r.unique_key, r.problem_detail) for r in out] == [(1, "a", "t0"), (2, "a", "t2"), (3, "b", "t1")]
    assert dict(similar_requests(vecs, probes, 3).dtypes)["probe_id"] == "bigint"


def test_probes_beyond_one_block_find_the_best_rows(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PROBE_BLOCK", 3)
    monkeypatch.setattr(similarity, "ROW_BLOCK", 16)
    rng = np.random.default_rng(2)
    stored, asked = rng.integers(-3, 4, (150, 4)), rng.integers(-3, 4, (8, 4))
    rows = [(f"k{i % 70}" if i % 9 else None, f"t{i % 5}", v.tolist()) for i, v in enumerate(stored)]
    odd = [("k", "null vector", None), ("k", "short", [1]), ("k", "null value", [1, None, 1, 1])]
    vecs = spark.createDataFrame(rows + odd, "unique_key string, problem_detail string, embedding array<int>").repartition(3)
    probes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(asked)], "probe_id int, embedding array<int>")
    found = sorted((r.probe_id, r.rnk, r.unique_key or "", r.problem_detail, r.score) for r in similar_requests(vecs, probes, 5).collect())
    expected = []
    for i, probe in enumerate(asked):
        best = sorted((-float(np.dot(probe, v)), k or "", t) for k, t, v in rows)[:5]
        expected += [(i, rank, k, t, -score) for rank, (score, k, t) in enumerate(best, 1)]
    assert found == expected
    assert similar_requests(vecs, probes.limit(0), 5).count() == 0

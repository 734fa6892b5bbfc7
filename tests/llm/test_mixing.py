import random
import re

import pytest

from tests.llm.texts import documents, varied_texts
from ticketlens.llm.mixing import mix_sources


def fill(sizes, weights, epochs):
    """Reshares by weight until no source is above its cap."""
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > epochs * sizes[s]}
        if not over:
            return target | {s: level * weights[s] for s in free}
        for s in over:
            target[s] = epochs * sizes[s]
            left -= target[s]
        free -= over
    return target


def mixed(spark, rows):
    return mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, size string")).collect()


def test_targets_and_draws(spark):
    rng = random.Random(4)
    lengths = {"b": 300, "a": 40, "é": 3, None: 25, "Z": 1, "c": 120}
    rows = [(i, " ".join(["w"] * rng.randrange(1, 40)), s, "x") for i, s in enumerate(s for s, n in lengths.items() for _ in range(n))]
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    order = sorted(lengths, key=lambda s: (s is None, (s or "").encode()))
    expected = fill(sizes, {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}, 3)
    found = {r.doc_id: r for r in mixed(spark, rows)}
    taken = dict.fromkeys(sizes, 0)
    for i, text, source, _ in rows:
        r = found[i]
        assert (r["size"], r.source_size) == (len(text.split()), sizes[source])
        assert r.target == pytest.approx(expected[source])
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r["size"]
        taken[source] += r.taken
    assert sum(expected.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - expected[s]) <= 20 for s in sizes)
    assert {r.doc_id: r.copies for r in mixed(spark, list(reversed(rows)))} == {i: r.copies for i, r in found.items()}


def test_word_counts_and_odd_tables(spark):
    texts = [*varied_texts(6), " a", "a ", " a\nb\n", "\n", "a\x0bb\x0cc"]
    found = {r.doc_id: r["size"] for r in mix_sources(spark, documents(spark, texts)).collect()}
    assert found == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert [r.taken for r in mix_sources(spark, documents(spark, [None, ""])).collect()] == [0, 0]
    assert mix_sources(spark, documents(spark, [])).count() == 0

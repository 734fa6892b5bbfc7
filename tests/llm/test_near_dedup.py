import random
import re

import numpy as np
import pyarrow as pa

from tests.llm.texts import documents, varied_texts
from ticketlens.llm import text_blocks
from ticketlens.llm.near_dedup import _open_to, _possible_pairs, near_duplicates


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_components(texts, percent):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                group[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_components_equal_brute_force(spark):
    texts = varied_texts()
    found = near_duplicates(spark, documents(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_chain_of_edits_is_one_group(spark):
    base = [f"t{i}" for i in range(100)]
    texts = [" ".join(["new"] * 2 * k + base[2 * k :]) for k in range(12)]
    found = near_duplicates(spark, documents(spark, texts), percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: c for i, (_, c) in brute_components(texts, 85).items()}


def test_large_bucket_of_unlike_edits(spark):
    rng = random.Random(3)
    base, texts = [f"t{i}" for i in range(120)], []
    for i in range(150):
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(60)}"
        texts.append(" ".join(copy))
    found = near_duplicates(spark, documents(spark, texts), percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: c for i, (_, c) in brute_components(texts, 85).items()}


def test_members_of_one_component_are_not_compared(spark):
    # 5,000 sets of one component and an outsider share two shingles; all pairs would be 25 million each.
    members = spark.range(1, 5001).selectExpr("id", "1L as part")
    rows = members.union(spark.createDataFrame([(0, 0)], "id long, part long"))
    rare = rows.selectExpr("id", "part", "2L as n", "explode(array(7L, 8L)) as shingle").selectExpr("*", "int(shingle - 6) as place")
    pairs = _possible_pairs(rare, 80).distinct()
    assert pairs.where("a = 0").count() == pairs.count() == 5000


def test_sets_too_different_for_a_link_never_meet(spark):
    # 3,000 sets of 100 shingles in as many components; 12 of each come before the shared one, so 88 are left and 92 are needed.
    apart = spark.range(3000).selectExpr("id", "id as part", "100L as n", "7L as shingle", "13 as place")
    assert _open_to(apart, 85).count() == 0
    # Smaller sets need less in common, but only from a set that leaves them enough.
    small = spark.createDataFrame([(5000, 5000, 90, 7, 1), (5001, 5001, 91, 7, 1)], apart.schema)
    assert {(r.id, r.m) for r in _open_to(apart.union(small), 85).collect()} == {(i, m) for i in (5000, 5001) for m in (90, 91, 100)} | {
        (i, m) for i in range(3000) for m in (90, 91)
    }
    assert _possible_pairs(apart.union(small), 85).count() == 6001


def test_empty_table_repeated_ids_and_clashing_columns(spark):
    assert near_duplicates(spark, documents(spark, [])).count() == 0
    rows = [(1, "a b c d e f", "k"), (1, "a b c d e f", "k"), (None, "a b c d e f", None), (2, "A b c d e f", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(spark, docs).collect())
    assert found == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_word_hashes_do_not_depend_on_the_piece_size(monkeypatch):
    texts = pa.array(varied_texts(3))
    whole = text_blocks.word_hashes(*text_blocks.utf8_column(texts))
    monkeypatch.setattr(text_blocks, "PIECE_BYTES", 64)
    pieces = text_blocks.word_hashes(*text_blocks.utf8_column(texts))
    assert np.array_equal(whole[0], pieces[0]) and np.array_equal(whole[1], pieces[1])
    counts = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts.to_pylist()]
    assert np.diff(whole[1]).tolist() == counts

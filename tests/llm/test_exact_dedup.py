import hashlib
import re

import numpy as np

from tests.llm.texts import documents, varied_texts
from ticketlens.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode


def test_groups_equal_brute_force(spark):
    texts = [*varied_texts(5), "a b c", "abc", " a\tbc ", "ab c"]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    found = exact_duplicates(spark, documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_one_of_several_equal_rows_stays(spark):
    rows = [(1, "x y", 9), (1, "x y", 9), (None, "x y", 9), (None, None, 9), (3, "", 9)]
    found = exact_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, digest int"))
    assert sorted((r.keep_id, r.group_size, r.kept) for r in found.collect()) == [(1, 3, False), (1, 3, False), (1, 3, True), (3, 2, False), (3, 2, True)]
    assert exact_duplicates(spark, documents(spark, [])).count() == 0


def test_golomb_code_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 2, 1000):
        values = np.unique(rng.integers(0, 1 << 30, n))
        for shift in (10, 20, 30):
            assert np.array_equal(golomb_decode(*golomb_encode(values, shift), shift, len(values)), values)
    assert np.array_equal(golomb_decode(*golomb_encode(np.array([0, 1, 5]), 0), 0, 3), [0, 1, 5])

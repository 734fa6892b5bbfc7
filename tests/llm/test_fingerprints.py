import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.test_near_dedup import shingles
from tests.llm.texts import documents, varied_texts, words
from ticketlens.llm import fingerprints as FP


@pytest.mark.parametrize("rows_per_range, ranges", [(3, 1000), (3, 2), (4096, 1000)])
def test_edited_texts_follow_the_order_of_ids(spark, monkeypatch, rows_per_range, ranges):
    monkeypatch.setattr(FP, "ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(FP, "MAX_RANGES", ranges)
    texts = varied_texts(12, 20)
    found = {r.doc_id: r for r in FP.fingerprint_edits(spark, documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, found[i].near_edited), (following, found[i].near_next)):
            a, b = shingles(text), shingles(other)
            if len(a | b) < FP.SKETCH_SIZE:
                assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert FP.fingerprint_edits(spark, documents(spark, [])).count() == 0
    assert FP.fingerprint_edits(spark, documents(spark, ["a b"])).first().near_next == 1


def test_large_ids_keep_their_next_text(spark, monkeypatch):
    monkeypatch.setattr(FP, "ROWS_PER_RANGE", 3)
    ids = [*((1 << 60) + 1 + 37 * i for i in range(20)), *((1 << 62) + 12345 * i for i in range(1, 20)), None]
    texts = [f"text {i} of many" for i in range(len(ids))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = {r.doc_id: r.edited_sha256 for r in FP.fingerprint_edits(spark, docs).collect()}
    for i, (key, text) in enumerate(zip(ids, texts)):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert found[key] == hashlib.sha256(edited.encode()).hexdigest()


def test_estimates_and_merged_parts(spark):
    rng = random.Random(5)
    whole = words(rng, 3000, 10**6)
    rows = [(1, " ".join(whole)), (1, " ".join(whole[:1500])), (2, " ".join(whole[:1500]))]
    table = spark.createDataFrame(rows, "part int, text string").withColumn("s", FP.sketch(F.col("text")))
    merged = FP.merge_parts(table, "part", "s").withColumnRenamed("s", "a")
    a, b = merged.where("part = 1").select("a"), merged.where("part = 2").select(F.col("a").alias("b"))
    r = a.join(b, F.lit(True)).select(
        FP.resemblance(F.col("a"), F.col("b")), FP.containment(F.col("b"), F.col("a")), FP.distinct_shingles(F.col("a")),
    ).first()
    assert r[0] == pytest.approx(0.5, abs=0.15) and r[1] == pytest.approx(1, abs=0.2) and r[2] == pytest.approx(2996, rel=0.3)

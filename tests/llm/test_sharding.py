import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.texts import documents, varied_texts, words
from ticketlens.llm.sharding import ring_owners, shard_documents


def check_rows(found, texts, shards):
    """Sizes and checksums are those of the texts; slots have no gaps. Returns bytes per shard."""
    slots, load = defaultdict(list), Counter()
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        load[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return load


def test_shards_are_even_although_one_text_holds_a_third_of_the_rows(spark):
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(2000)] + ["the same text again and again"] * 1000
    docs = documents(spark, texts)
    found = shard_documents(spark, docs, shards=5).collect()
    load = check_rows(found, texts, 5)
    assert len(found) == len(texts)
    assert max(load.values()) - min(load.values()) < 0.02 * sum(load.values()) / 5
    again = shard_documents(spark, docs.repartition(7), shards=5).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in found}
    # Another shard takes its share; few documents move between the old ones.
    more = {r.doc_id: r.shard for r in shard_documents(spark, docs, shards=6).collect()}
    moved = [r.doc_id for r in found if more[r.doc_id] != r.shard]
    assert sum(more[d] != 5 for d in moved) < 0.2 * len(texts) and len(moved) < 0.45 * len(texts)


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(4)
    texts = [t for _ in range(300) for t in [" ".join(words(rng, 30))] * rng.randrange(1, 4)]
    shards = defaultdict(set)
    for r in shard_documents(spark, documents(spark, texts), shards=4, slack=0.5).collect():
        shards[texts[r.doc_id]].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 0.02 * len(shards)


def test_odd_tables(spark):
    texts = varied_texts(8, 10)
    clash = documents(spark, texts).withColumns({c: F.lit("x") for c in ("shard", "slice", "part", "load", "id", "size", "slot", "group")})
    check_rows(shard_documents(spark, clash, shards=3).collect(), texts, 3)
    assert shard_documents(spark, documents(spark, [])).count() == 0
    repeated = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, None), (1, "b")], "doc_id long, text string")
    rows = shard_documents(spark, repeated, shards=2).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in rows) == [(0, 2), (0, 2), (1, 1), (1, 1), (1, 2)]
    assert len({(r.shard, r.slot) for r in rows}) == 5


def test_each_slice_belongs_to_the_next_point_clockwise(spark):
    points = sorted(
        (r.slice, r.place, r.shard)
        for r in spark.createDataFrame([(s, p) for s in (0, 2) for p in range(1, 6)], "shard int, point int")
        .select(F.pmod(F.xxhash64("shard", "point"), F.lit(1 << 16)).alias("slice"), F.xxhash64("shard", "point").alias("place"), "shard").collect()
    )
    for r in ring_owners(spark, [0, 2], 5).collect():
        assert r.shard == next((shard for at, _, shard in points if at >= r.slice), points[0][2])

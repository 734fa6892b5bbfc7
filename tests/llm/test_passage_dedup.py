import hashlib
import random
from collections import Counter

import pytest

from tests.llm.texts import documents
from ticketlens.llm import passage_dedup
from ticketlens.llm.passage_dedup import remove_repeated_passages


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for row, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[row] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length,span", [(40, 1 << 19), (21, 100)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, length, span):
    monkeypatch.setattr(passage_dedup, "_SPAN", span)
    rng = random.Random(length)

    def noise(n):
        return "".join(rng.choices("abcdé \n", k=n))

    shared = [noise(n) for n in (length - 1, length, length + 1, 3 * length, 8 * length)]
    texts = [None, "", "short", "ab" * 200, "x" * 300, noise(length), shared[3], shared[3]]
    for _ in range(60):
        texts.append("".join(noise(rng.randrange(80)) + rng.choice(shared)[rng.randrange(9) :] for _ in range(rng.randrange(4))))
    found = remove_repeated_passages(spark, documents(spark, texts), length=length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == brute(texts, length)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found)


def test_short_periodic_texts_repeat_inside_themselves(spark):
    length, rng = 40, random.Random(4)
    texts = []
    # Every text has its own characters, so that it repeats nothing but itself.
    for n in range(length, length + length // 2 + 1):
        for period in (1, 2, 7, 16):
            unit = "".join(chr(0x4E00 + 100 * len(texts) + i) for i in range(period))
            texts.append(rng.choice(["", "é"]) + (unit * n)[: n // 3 + 1])
    texts += [c * n for c, n in zip("-=*#_~+.", range(length - 1, length + 30, 4))]
    found = remove_repeated_passages(spark, documents(spark, texts), length=length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == brute(texts, length)
    assert sum(r.n_removed > 0 for r in found) > 20


def test_empty_table(spark):
    assert remove_repeated_passages(spark, documents(spark, [])).count() == 0
    assert remove_repeated_passages(spark, documents(spark, ["short", None])).count() == 2

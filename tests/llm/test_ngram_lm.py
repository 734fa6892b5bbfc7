import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, varied_texts
from ticketlens.llm.ngram_lm import discounts, score_texts, tokens, train_ngrams
from ticketlens.llm.text_blocks import utf8_column


def split(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), "</s>"]


def grams(text, k):
    words = [*["<s>"] * (k - 1), *split(text)]
    return [tuple(words[i : i + k]) for i in range(len(words) - k + 1)]


def brute(train, texts, order):
    raw = {k: Counter(g for t in train for g in grams(t, k)) for k in range(1, order + 1)}
    counts = {order: raw[order]}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter()
        for g, n in raw[k + 1].items():
            counts[k][g[1:]] += n if g[1] == "<s>" else 1
    d, follow = {}, {}
    for k in counts:
        own = [n for g, n in counts[k].items() if k < 3 or g[1] != "<s>"]
        d[k] = discounts([own.count(i) for i in (1, 2, 3, 4)])
        for g, n in counts[k].items():
            follow.setdefault((k, g[:-1]), []).append(n)
    words, size = raw[1], sum(raw[1].values())
    out = []
    for t in texts:
        score = base = 0
        for g in grams(t, order):
            p = 1 / (len(words) + 1)
            for k in range(1, order + 1):
                part = g[-k:]
                seen = follow.get((k, part[:-1]))
                if seen and (k < 3 or part[1] != "<s>"):
                    n = counts[k][part]
                    p = (n - d[k][min(n, 3)] + sum(d[k][min(m, 3)] for m in seen) * p) / sum(seen)
            score += math.log10(p)
            base += math.log10((words[g[-1:]] + 0.5) / (size + 0.5 * (len(words) + 1)))
        out.append((len(split(t)), sum((w,) in words for w in split(t)), base, score))
    return out


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_direct_formula(spark, order):
    texts = varied_texts(15, 60)
    docs = documents(spark, texts)
    model = train_ngrams(spark, docs.where("doc_id % 3 > 0"), order=order)
    found = {r.doc_id: r for r in score_texts(docs, model).collect()}
    for i, (n, known, base, score) in enumerate(brute([t for i, t in enumerate(texts) if i % 3], texts, order)):
        r = found[i]
        assert (r.n_tokens, r.n_known) == (n, known)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)
        assert r.perplexity == pytest.approx(10 ** (-score / n))


def test_common_pairs_in_an_unknown_order_are_less_likely(spark):
    texts = ["a b c", "d b e"] * 50
    model = train_ngrams(spark, documents(spark, texts))
    good, bad = (r.score for r in score_texts(documents(spark, ["a b c", "a b e"]), model).orderBy("doc_id").collect())
    assert good > bad + 1


def test_known_order_is_likelier_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    chain = [f"c{i}" for i in range(30)]
    texts = [" ".join(chain[i : i + 8]) for i in (rng.randrange(22) for _ in range(300))]
    model = train_ngrams(spark, documents(spark, texts))
    good, bad = (r.score for r in score_texts(documents(spark, ["c3 c4 c5 c6", "c6 c3 c5 c4"]), model).orderBy("doc_id").collect())
    assert good > bad + 3
    (*_, word), _ = tokens(*utf8_column(pa.array([" ".join(chain[:29]) + " never-seen"])))
    chances, _ = model.probabilities([np.full(len(word), word[2]), np.full(len(word), word[3]), word])
    assert chances.sum() == pytest.approx(1)


def test_empty_training_table(spark):
    model = train_ngrams(spark, documents(spark, []))
    rows = score_texts(documents(spark, ["a b", None]), model).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in rows)
    assert score_texts(documents(spark, []), model).count() == 0

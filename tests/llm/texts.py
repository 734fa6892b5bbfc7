"""Made-up documents for the tests of this folder."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, source="web"):
    rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def varied_texts(seed=1, n=40):
    """Random texts, exact and edited copies, and odd ones (null, blank, short, one long word)."""
    rng = random.Random(seed)
    out = [None, "", " \t\n", "one", "One two", "two\x0bwords", "x" * 5000, "é ß 漢字   nbsp"]
    for _ in range(n):
        base = words(rng, rng.randrange(6, 120))
        out.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edited"
            out.append(rng.choice([" ", "\n", "  "]).join(copy))
    return out

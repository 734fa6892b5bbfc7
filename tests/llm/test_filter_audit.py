import random
import re
from itertools import permutations

import pandas as pd
import pytest

from tests.llm.texts import varied_texts, words
from ticketlens.llm.filter_audit import FILTERS, audit_filters, failed_filters

SCHEMA = "doc_id long, text string, lang string, flags string, rows string"


def failures(rows):
    """The letters of the filters that each (id, text, part) fails."""
    out = []
    for key, text, part in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any((t or "") == text and k is not None and (key is None or k < key) for k, t, _ in rows)
        tests = (len(found) < 100, 100 * len(set(found)) < 80 * len(found), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search("[#$%&*|]", text)), copy)
        out.append({f for f, fails in zip(FILTERS, tests) if fails})
    return out


def expected(rows, good, toxic):
    failed, report, removed_by = failures(rows), {}, {}
    for part in {p or "" for _, _, p in rows}:
        own = [(k, f) for (k, _, p), f in zip(rows, failed) if (p or "") == part]
        for order in map("".join, permutations(FILTERS)):
            left = own
            for step, name in enumerate(order, 1):
                removed = [k for k, f in left if name in f]
                left = [(k, f) for k, f in left if name not in f]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(removed)
                report[part, order, step] = (
                    len(left), len(removed), sum(name in f for _, f in own) - len(removed), sum(f == {name} for _, f in own),
                    sum(k in good for k in removed), sum(k in toxic for k in removed),
                )
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in report.items()}


def as_dict(report):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in report.collect()}


def made_up_rows(seed):
    rng = random.Random(seed)
    texts = [*varied_texts(seed, 25), "A# b", " ".join(words(rng, 150, 10**6)), "Up " * 120, "déjà " * 30 + "$", "ÄÖÜ ÉÈ"]
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts * 3)]
    rng.shuffle(rows)
    return rows + [(None, "one", "en"), (None, "no id", "en"), (None, "no id", "fr"), rows[0], rows[0]]


def test_report_equals_brute_force_also_when_smaller_ids_arrive_later(spark, tmp_path):
    rows = made_up_rows(2)
    good, toxic = set(range(0, 60, 2)), set(range(0, 60, 5))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in [*range(60), 0]] + [(None, 1, 1), (61, None, None)], "doc_id long, quality int, toxic int")
    source, state = str(tmp_path / "docs"), str(tmp_path / "audit")
    one_file = str(tmp_path / "one.parquet")
    pd.DataFrame({"doc_id": [1, 2], "text": ["a", "a"], "lang": ["en", "en"]}).to_parquet(one_file)
    assert as_dict(audit_filters(spark, one_file, labels)) == expected([(1, "a", "en"), (2, "a", "en")], good, toxic)
    third = len(rows) // 3
    for first, last, step in ((third, 2 * third, 3), (0, third, 1), (2 * third, len(rows), 2)):
        part = spark.createDataFrame([(*r, "x", "y") for r in rows[first:last]], SCHEMA)
        part.repartition(step).write.mode("append").parquet(source)
        grown = audit_filters(spark, source, labels, path=state)
        if step == 3:
            assert as_dict(grown) == expected(rows[first:last], good, toxic)
    result = expected(rows, good, toxic)
    assert as_dict(grown) == result
    assert as_dict(audit_filters(spark, source, labels, batches=100)) == result


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none"))
    assert audit_filters(spark, str(tmp_path / "none"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("text", ["word " * 300_000, "x" * 3_000_000, " " * 2_000_000 + "a b", "é\x0b" * 700_000])
def test_long_texts_are_counted_whole(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    assert failed_filters(text.encode()) & 3 == (len(found) < 100) + 2 * (100 * len(set(found)) < 80 * len(found))

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlens.functions import text
from ticketlens.functions.text import canonical_expr, strip_ws, tokens_expr

STOPS = ["the", "and", "don", "near"]
LEMMAS = {"streets": "street", "leaks": "leak"}


def plain_tokens(text, stops=STOPS, lemmas=LEMMAS, min_len=3):
    if text is None:
        return []
    pieces = re.split("[^a-z]+", text.lower())
    kept = [p for p in pieces if len(p) >= min_len and p not in stops]
    return [lemmas.get(p, p) for p in kept]


def tokens_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", tokens_expr(F.col("t"), STOPS, LEMMAS).alias("tok")).orderBy("i").collect()
    return [r["tok"] for r in rows]


def test_tokenizer_edge_cases(spark):
    got = tokens_of(spark, [None, "don't 3rd café", "Leaks on the STREETS", "", "a\tbc defg"])
    assert got == [[], ["caf"], ["leak", "street"], [], ["defg"]]


def test_tokenizer_keeps_order_and_repeats(spark):
    assert tokens_of(spark, ["pipe pipe leak pipe"]) == [["pipe", "pipe", "leak", "pipe"]]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + " '\t-é3ü", max_size=40), min_size=1, max_size=8))
def test_tokenizer_matches_plain_definition(spark, texts):
    assert tokens_of(spark, texts) == [plain_tokens(t) for t in texts]


def test_canonical_label(spark):
    mapping = {"no heat": "No Heat", "rodent": "Vermin Sighting"}
    rows = [(0, "\tNO HEAT\t"), (1, "  Unlisted Thing "), (2, None), (3, " rodent ")]
    df = spark.createDataFrame(rows, "i int, p string")
    got = [r[0] for r in df.select(canonical_expr(F.col("p"), mapping)).orderBy(df.i).collect()]
    assert got == ["No Heat", "Unlisted Thing", None, "Vermin Sighting"]


def test_strip_keeps_inner_space(spark):
    df = spark.createDataFrame([(" \ta b\n ",)], "s string")
    assert df.select(strip_ws(F.col("s"))).first()[0] == "a b"


def test_lookups_of_any_size_give_the_same_tokens(spark):
    rows = spark.createDataFrame([("The leaks and pipes", " Water "), (None, None), ("", "Other")], "text string, label string")
    stops, lemmas, labels = ["the", "and"], {"leaks": "leak", "pipes": "pipe"}, {"water": "Water Leak"}
    more = {f"unused{i}": "x" for i in range(text.MAX_INLINE_ENTRIES)}

    def cleaned(stops, lemmas, labels):
        return rows.select(text.tokens_expr(F.col("text"), stops, lemmas), text.canonical_expr(F.col("label"), labels)).collect()

    small = cleaned(stops, lemmas, labels)
    assert small[0][0] == ["leak", "pipe"] and small[0][1] == "Water Leak"
    assert [tuple(r) for r in cleaned(stops, lemmas | more, labels | more)] == [tuple(r) for r in small]

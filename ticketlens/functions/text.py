"""Column expressions for labels and short request texts.

All of these are native Spark expressions (no Python per row), so they run
inside whole-stage code generation or as interpreted array lambdas in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup tables up to this many entries become plan literals. Larger ones are sent to
# Python tasks, where a lookup does not scan the whole table; the results are the same.
MAX_INLINE_ENTRIES = 50_000

# Unicode white space at either end (spaces, tabs, no-break and other spaces),
# the same set Python's str.strip() removes from labels.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Pieces of text are separated by every run of characters other than ASCII a-z,
# so accented and non-Latin letters split words.
TOKEN_SPLIT = "[^a-z]+"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space from both ends; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def literal_map(pairs: Mapping[str, str]) -> Column:
    """A map literal built from a small, bounded dictionary."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    items = sorted(pairs.items())
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k, _ in items]), F.array(*[F.lit(v) for _, v in items])
    )


def _looked_up(keys: Column, pairs: Mapping[str, str]) -> Column:
    """The value of each key, null where there is none."""
    if len(pairs) <= MAX_INLINE_ENTRIES:
        return F.try_element_at(literal_map(pairs), keys)
    table = dict(pairs)

    @F.pandas_udf("string")
    def find(values: pd.Series) -> pd.Series:
        return values.map(table.get)

    return find(keys)


def _without_stops(words: Column, stops: Sequence[str], lemmas: Mapping[str, str]) -> Column:
    """Drops stopwords and replaces lemmas of large lookup tables."""
    stop_set, table = frozenset(stops), {k: v for k, v in lemmas.items() if v is not None}

    @F.pandas_udf("array<string>")
    def clean(lists: pd.Series) -> pd.Series:
        return lists.map(lambda row: [table.get(w, w) for w in row if w not in stop_set])

    return clean(words)


def canonical_expr(col: Column, mapping: Mapping[str, str]) -> Column:
    """Canonical label: look up the stripped, lower-cased label, else keep it stripped."""
    stripped = strip_ws(col)
    return F.coalesce(_looked_up(F.lower(stripped), mapping), stripped)


def tokens_expr(
    col: Column,
    stops: Sequence[str] = (),
    lemmas: Mapping[str, str] | None = None,
    min_len: int = 3,
) -> Column:
    """Ordered token list of a text.

    Lower-case, split on runs of non a-z characters, drop pieces shorter than
    ``min_len`` and stopwords, then replace each piece by its lemma. Repeats
    and order are kept; null text gives an empty list.
    """
    pieces = F.split(F.lower(F.coalesce(col, F.lit(""))), TOKEN_SPLIT)
    stop_list = sorted(set(stops))
    if max(len(stop_list), len(lemmas or {})) > MAX_INLINE_ENTRIES:
        return _without_stops(F.filter(pieces, lambda t: F.length(t) >= min_len), stop_list, lemmas or {})
    if stop_list:
        kept = F.filter(pieces, lambda t: (F.length(t) >= min_len) & ~t.isin(stop_list))
    else:
        kept = F.filter(pieces, lambda t: F.length(t) >= min_len)
    if lemmas:
        table = literal_map(lemmas)
        kept = F.transform(kept, lambda t: F.coalesce(F.try_element_at(table, t), t))
    return kept


def count_terms(tokens: Column) -> Column:
    """Array of (term, cnt) structs: each distinct token of a row with its count."""
    return F.transform(
        F.array_distinct(tokens),
        lambda t: F.struct(
            t.alias("term"),
            F.size(F.filter(tokens, lambda x: x == t)).cast("double").alias("cnt"),
        ),
    )

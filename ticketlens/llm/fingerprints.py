"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the k smallest distinct hashes of a text's shingles. Sketches of parts
merge into the sketch of the whole, and two sketches estimate how far their texts
resemble or contain each other and how many distinct shingles a text has. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
# Rows per range of ids in which documents are put in order.
ROWS_PER_RANGE = 4096
# Ranges whose borders the driver holds; beyond it ranges grow, and their rows spill to disk.
MAX_RANGES = 1 << 16
_LAST = (1 << 63) - 1


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The k smallest distinct shingle hashes, ascending; empty for null and blank texts.

    A text with fewer than ``width`` words has one shingle, all its words.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))

    # Binding the words to a lambda variable splits the text once.
    found = F.element_at(F.transform(F.array(words), hashes), 1)
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), F.slice(F.sort_array(F.array_distinct(found)), 1, k)).otherwise(
        F.array().cast("array<bigint>")
    )


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated shared part of all distinct shingles of both; 1 for two empty sketches."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def merge_parts(sketches: DataFrame, group_col: str, sketch_col: str, k: int = SKETCH_SIZE) -> DataFrame:
    """(group, sketch) of all parts of each group; only k hashes per group are gathered."""
    hashes = sketches.select(F.col(group_col), F.explode(sketch_col).alias("hash")).distinct()
    least = hashes.withColumn("place", F.row_number().over(W.partitionBy(group_col).orderBy("hash"))).where(F.col("place") <= k)
    return least.groupBy(group_col).agg(F.sort_array(F.collect_list("hash")).alias(sketch_col))


def as_text(a: Column) -> Column:
    """A sketch as a string of hexadecimal hashes."""
    return F.array_join(F.transform(a, F.hex), " ")


def _ranges(ids: DataFrame) -> list[int]:
    """The smallest ids of ranges of about ROWS_PER_RANGE rows, MAX_RANGES at most."""
    rows, least = ids.agg(F.count("*"), F.min("order")).first()
    parts = min(rows // ROWS_PER_RANGE + 1, MAX_RANGES)
    cuts = ids.approxQuantile("order", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    if not cuts:
        return [least] if rows else []
    # Cuts are doubles, which miss most ids beyond 2**53: each range starts at the first id it has.
    cuts = sorted({least, *(min(int(c), _LAST) for c in cuts)})
    return sorted(r[1] for r in ids.groupBy(_range_of(cuts)).agg(F.min("order")).collect())


def _range_of(starts: list[int]) -> Column:
    """The number (from 1) of the range an id is in, by binary search."""
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    table = F.array(*map(F.lit, starts)) if len(starts) < 256 else F.from_json(F.lit(str(starts)), "array<bigint>")

    def search(at: Column, step: Column) -> Column:
        return F.when((at + step <= len(starts)) & (F.try_element_at(table, at + step) <= F.col("order")), at + step).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), search)


def fingerprint_edits(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SKETCH_SIZE
) -> DataFrame:
    """Fingerprints every text, and the text whose second half the next document replaces.

    The next document is the one with the next id (after the last, the first); rows
    without an id come last. The last floor(n/2) code points give way to as many from
    the start of the next text, or all it has. Returns one row per input row: id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (resemblance to the edited and to the next text). Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("order", F.coalesce("id", F.lit(_LAST)))
    starts = _ranges(rows.select("order"))
    ranged = rows.withColumn("range", _range_of(starts) if starts else F.lit(1))
    # The row that starts a range also follows the last row of the range before it.
    heads = F.array(*map(F.lit, starts)) if len(starts) < 256 else F.from_json(F.lit(str(starts)), "array<bigint>")
    first = F.try_element_at(heads, F.greatest(F.col("range"), F.lit(1))) == F.col("order")
    before = F.when(F.col("range") > 1, F.col("range") - 1).otherwise(F.lit(max(1, len(starts))))
    own = F.struct(F.col("range"), F.lit(0).alias("guest"))
    guest = F.struct(before.alias("range"), F.when(F.col("range") > 1, F.lit(1)).otherwise(F.lit(2)).alias("guest"))
    places = F.when(first, F.array(own, guest)).otherwise(F.array(own))
    placed = ranged.withColumn("place", F.explode(places)).select("id", "text", "order", "place.*")
    follows = W.partitionBy("range").orderBy("guest", "order", F.xxhash64("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    paired = placed.withColumn("next_text", F.coalesce(F.lead("text").over(follows), F.lit("")))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    sketched = paired.select(
        "id", "order", "range", "guest", F.xxhash64("text").alias("tie"), F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"), sketch(F.col("text"), k).alias("own"), sketch(edited, k).alias("edited"),
    )
    again = W.partitionBy("range").orderBy("guest", "order", "tie")
    return sketched.withColumn("next", F.lead("own").over(again)).where("guest = 0").select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("edited"), k).alias("near_edited"), resemblance(F.col("own"), F.col("next"), k).alias("near_next"),
    )

"""Word n-gram model with interpolated modified Kneser-Ney smoothing.

Tasks count the n-grams of their texts as sorted arrays and send each shard its
part; a shard owns the contexts whose hash starts with its bits, so a frequent
context arrives as one sorted array per task. Each merged shard passes its n-grams,
less their first word, on to the shards of the next shorter ones, down to single
words. The finished model is tables of sorted hash arrays in the shared folder
(n-grams and contexts of each length, and words), memory-mapped by the scoring
tasks. Its size follows the corpus; nothing of it is held on the driver but the
names of its files and a few totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.hash_tables import HashTable, mounted_path, write_shard
from ticketlens.llm.text_blocks import by_bytes, mix64, utf8_column, word_hashes
from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir

# Words in the longest n-grams.
ORDER = 3
# Bytes of training text per shard, and the least number of leading hash bits.
SHARD_BYTES = 32 << 20
LEAST_BITS = 4

_U64 = np.uint64
# Hashes that stand for the start and the end of a text.
_START, _END = _U64(0x5354415254), _U64(0x454E44)


def tokens(data: np.ndarray, bounds: np.ndarray, order: int = ORDER) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-gram that ends at each token, as one array of word hashes per place, and the row offsets.

    An end token follows each row; start tokens stand for the words before it.
    """
    words, at = word_hashes(data, bounds)
    out_bounds = at + np.arange(len(at))
    out = np.empty(int(out_bounds[-1]), dtype=_U64)
    ends = out_bounds[1:] - 1
    inner = np.ones(len(out), dtype=bool)
    inner[ends] = False
    out[inner], out[ends] = words, _END
    grams = [out]
    for _ in range(order - 1):
        before = np.concatenate(([_START], grams[0][:-1]))
        before[out_bounds[:-1]] = _START
        grams.insert(0, before)
    return grams, out_bounds


def context_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """A hash per sequence of words; that of a single word is its own."""
    key = words[-1]
    for word in reversed(words[:-1]):
        key = mix64(key * _U64(3) ^ mix64(word))
    return key


def gram_keys(grams: Sequence[np.ndarray]) -> np.ndarray:
    """A hash per n-gram that starts with the bits of its context, so both share a shard."""
    if len(grams) == 1:
        return grams[0]
    before = context_keys(grams[:-1])
    return (before & _U64(0xFFFF << 48)) | (mix64(before * _U64(3) ^ mix64(grams[-1])) >> _U64(16))


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys and the sums of the values over them."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return (keys[starts], *(np.add.reduceat(v[order], starts) for v in values))


def _sum_grams(grams: Sequence[np.ndarray], *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Sorted keys of the distinct n-grams, their words and the sums of the values over them."""
    keys = gram_keys(grams)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], [g[order[starts]] for g in grams], [np.add.reduceat(v[order], starts) for v in values]


def _pack(values: np.ndarray, kind: type) -> bytes:
    """All lowest bytes, then all second ones and so on: the high ones, mostly 0, compress well."""
    return values.astype(kind).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


_PARTS = "target long, vocabulary binary, places binary, counts binary, uses binary"


def _parts(grams: Sequence[np.ndarray], counts: np.ndarray, uses: np.ndarray, bits: int) -> dict[str, pa.Array]:
    """One row per shard: its n-grams as places in a vocabulary of their words, and two sums for each."""
    keys, grams, (counts, uses) = _sum_grams(grams, counts, uses)
    targets, starts = np.unique(keys >> _U64(64 - bits), return_index=True)
    rows = []
    for target, a, b in zip(targets.tolist(), starts, [*starts[1:], len(keys)]):
        vocabulary, places = np.unique(np.concatenate([g[a:b] for g in grams]), return_inverse=True)
        rows.append((target, vocabulary.tobytes(), _pack(places, np.uint32), _pack(counts[a:b], np.int64), _pack(uses[a:b], np.int64)))
    names = ["target", "vocabulary", "places", "counts", "uses"]
    return {name: pa.array(column, pa.binary() if i else pa.int64()) for i, (name, column) in enumerate(zip(names, zip(*rows)))}


def _merged(table: pa.Table, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """A shard's distinct n-grams from the parts that tasks have sent."""
    column = lambda name: (b.as_py() for b in table.column(name))
    parts = [np.frombuffer(v, np.uint64)[_unpack(p, np.uint32)].reshape(order, -1) for v, p in zip(column("vocabulary"), column("places"))]
    values = [np.concatenate([_unpack(b, np.int64) for b in column(name)]) for name in ("counts", "uses")]
    return _sum_grams(list(np.concatenate(parts, axis=1)), *values)


def _count_grams(order: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 0, 12 << 20):
            grams, _ = tokens(*utf8_column(batch.column(0)), order)
            once = np.ones(len(grams[0]), np.int64)
            yield pa.RecordBatch.from_pydict(_parts(grams, once, once, bits))

    return count


def _counts_of_counts(n: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


def _write_grams(folder: str, order: int, bits: int):
    """Writes a shard's n-grams and contexts; returns what they add to the next shorter ones."""

    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("target")[0].as_py()
        keys, grams, (n, uses) = _merged(table, order)
        name = write_shard(f"{folder}/grams{order}", shard, [keys, _narrow(n)])
        sums = _sum_by(context_keys(grams[:-1]), n, (n == 1) * 1, (n == 2) * 1, (n > 2) * 1)
        contexts = write_shard(f"{folder}/contexts{order}", shard, [sums[0], *map(_narrow, sums[1:])])
        # Shorter n-grams count the different words before them; before a text's start there are none.
        start = grams[1] == _START
        parts = _parts(grams[1:], np.where(start, uses, 1), uses, bits)
        rows = len(parts["target"])
        seen = pa.array([_counts_of_counts(n[~start])] * rows, pa.list_(pa.int64()))
        return pa.table({"shard": [shard] * rows, "grams": [name] * rows, "contexts": [contexts] * rows, "seen": seen} | parts)

    return merge


def _write_words(folder: str):
    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("target")[0].as_py()
        word, _, (before, n) = _merged(table, 1)
        name = write_shard(f"{folder}/words", shard, [word, _narrow(n), _narrow(before)])
        return pa.table(
            {"shard": [shard], "name": [name], "words": [len(word)], "tokens": [int(n.sum())], "pairs": [int(before.sum())],
             "seen": pa.array([_counts_of_counts(before)], pa.list_(pa.int64()))}
        )

    return merge


def discounts(seen: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from n1 to n4."""
    n1, n2, n3, n4 = seen
    if not (n1 and n2 and n3):  # too few counts to estimate from
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.05, 0.1, 0.15], [0.95, 1.9, 2.85])])


@dataclass
class Level:
    """Mapped tables of all n-grams of one length."""

    grams: HashTable
    contexts: HashTable
    discounts: np.ndarray


@dataclass
class NgramModel:
    """Mapped tables and totals of a trained model; ``levels`` start with word pairs."""

    levels: list[Level]
    words: HashTable
    word_discounts: np.ndarray
    rare_words: list[int]
    tokens: int
    vocabulary: int
    distinct_pairs: int

    @property
    def order(self) -> int:
        return len(self.levels) + 1

    def probabilities(self, grams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each n-gram's last word after the others, and that word's training count."""
        _, count, contexts_of = self.words.lookup(grams[-1])
        once, twice, more = self.rare_words
        left = self.word_discounts @ np.array([0, once, twice, more])
        rest = left / self.distinct_pairs if self.distinct_pairs else 1.0
        chance = (contexts_of - self.word_discounts[np.minimum(contexts_of, 3)]) / max(1, self.distinct_pairs) + rest / (self.vocabulary + 1)
        for size, level in enumerate(self.levels, 2):
            part, d = grams[-size:], level.discounts
            known, total, n1, n2, n3 = level.contexts.lookup(context_keys(part[:-1]))
            n = level.grams.lookup(gram_keys(part))[1]
            total = np.maximum(total, 1)
            longer = (n - d[np.minimum(n, 3)]) / total + (d[1] * n1 + d[2] * n2 + d[3] * n3) / total * chance
            # A second start token tells nothing that the first did not.
            chance = np.where(known & (part[1] != _START), longer, chance)
        return chance, count


def train_ngrams(spark: SparkSession, texts: DataFrame, text_col: str = "text", order: int = ORDER) -> NgramModel:
    """Counts every text of the table in n-grams of up to ``order`` (2 or more) words; null counts as an empty text."""
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    path = fresh_dir(spark, "ngrams")
    folder = mounted_path(path)
    texts = texts.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(16, max(LEAST_BITS, (size // SHARD_BYTES).bit_length()))
    total = lambda rows, i: sum(r["seen"][i] for r in rows)
    parts, levels = texts.mapInArrow(_count_grams(order, bits), _PARTS), []
    for n in range(order, 1, -1):
        schema = f"shard long, grams string, contexts string, seen array<long>, {_PARTS}"
        merged = stored(spark, parts.groupBy("target").applyInArrow(_write_grams(folder, n, bits), schema), f"{path}/merged{n}")
        files = merged.select("shard", "grams", "contexts", "seen").distinct().collect()
        tables = [HashTable(f"{folder}/{kind}{n}", [(r["shard"], r[kind]) for r in files], bits, columns) for kind, columns in (("grams", 2), ("contexts", 5))]
        levels.insert(0, Level(*tables, discounts([total(files, i) for i in range(4)])))
        parts = merged.select("target", "vocabulary", "places", "counts", "uses")
    schema = "shard long, name string, words long, tokens long, pairs long, seen array<long>"
    words = stored(spark, parts.groupBy("target").applyInArrow(_write_words(folder), schema), f"{path}/vocabulary").collect()
    once, twice = total(words, 0), total(words, 1)
    vocabulary = sum(r["words"] for r in words)
    return NgramModel(
        levels=levels,
        words=HashTable(f"{folder}/words", [(r["shard"], r["name"]) for r in words], bits, 3),
        word_discounts=discounts([total(words, i) for i in range(4)]),
        rare_words=[once, twice, vocabulary - once - twice],
        tokens=sum(r["tokens"] for r in words),
        vocabulary=vocabulary,
        distinct_pairs=sum(r["pairs"] for r in words),
    )


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    Returns one row per input row: id, n_tokens (words and one end), n_known (those
    seen in training), base_score (smoothed single-word frequencies), score (the
    model's) and perplexity (per token). Null texts are empty: one end token.
    Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1):
            grams, bounds = tokens(*utf8_column(batch.column(1)), model.order)
            chance, count = model.probabilities(grams)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            sums = [np.add.reduceat(x, bounds[:-1]) for x in ((count > 0) * 1, base, np.log10(chance))]
            n = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n, *sums, 10 ** np.minimum(-sums[2] / n, 300)))],
                names=["id", "n_tokens", "n_known", "base_score", "score", "perplexity"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)

"""Removes long passages that occur more than once, by bucket-pointer refinement.

Two positions start the same passage of ``length`` bytes if they share the bucket of
their first q bytes (q is half the length) and the bucket of the q bytes that end the
passage. Refining every position would sort the whole corpus, so the initial
buckets come first for anchors only: the passage's q-gram with the smallest hash,
which equal passages share. Only where an anchor occurs in different surroundings
are single positions refined by the bucket at their later offset.

Buckets are named by 64-bit hashes of their bytes. What repeats is looked up in
memory-mapped arrays, so texts are scanned three times but never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.hash_tables import store_keys
from ticketlens.llm.text_blocks import by_bytes, mix64, powers, utf8_column
from ticketlens.workspace import fresh_dir

PASSAGE_BYTES = 400
# Positions worked on at a time; each needs about 150 bytes of work arrays.
_SPAN = 1 << 19

_U64 = np.uint64
_SAME, _MIXED = 1, 2


class Runs(NamedTuple):
    """Consecutive passage starts of one row that share an anchor."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    passages: np.ndarray
    offset: int
    recurs: np.ndarray | None


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window, from running minima of blocks of its width."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(_U64).max, dtype=_U64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _recurring(grams: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, width: int) -> np.ndarray:
    """Whether each run's anchor stands at more than one position of its passages."""
    again = last - first >= width  # one position is in ``width`` passages at most
    short = np.flatnonzero(~again)
    if len(short):
        sizes = last[short] - first[short] + width
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(first[short] - starts, sizes)
        again[short] = np.add.reduceat(grams[at] == np.repeat(anchor[short], sizes), starts, dtype=np.int64) > 1
    return again


def passage_runs(data: np.ndarray, bounds: np.ndarray, length: int, with_recurs: bool = False) -> Iterator[Runs]:
    """All passages of ``length`` bytes inside the rows, as runs with a common anchor.

    ``with_recurs`` also tells which runs hold their anchor more than once.
    """
    q = length - length // 2
    values = np.random.default_rng(21).integers(1, 2**63, 256, dtype=np.uint64)
    up, down = powers(min(len(data), _SPAN + length) + 1)
    for at in range(0, len(data) - length + 1, _SPAN):
        part = data[at : at + _SPAN + length - 1]
        sums = np.zeros(len(part) + 1, dtype=_U64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        grams = mix64((sums[q:] - sums[:-q]) * down[: len(part) - q + 1])
        n = len(part) - length + 1
        anchors = _sliding_min(grams, length - q + 1)
        passages = mix64(grams[:n] + _U64(1)) ^ grams[length - q : length - q + n]
        row = np.searchsorted(bounds, np.arange(at, at + n), side="right")
        inside = bounds[np.minimum(row, len(bounds) - 1)] - np.arange(at, at + n) >= length
        edge = np.ones(n + 1, dtype=bool)
        edge[1:-1] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
        cuts = np.flatnonzero(edge)
        first, last = cuts[:-1], cuts[1:] - 1
        real = inside[first]
        first, last = first[real], last[real]
        content = mix64((sums[last + length] - sums[first]) * down[first]) + (last - first).astype(_U64)
        recurs = _recurring(grams, first, last, anchors[first], length - q + 1) if with_recurs else None
        # Anchors are small hashes; mixed again they spread over all shards.
        yield Runs(first, last, mix64(anchors[first]), content, passages, at, recurs)


def _anchor_rows(length: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 0):
            for runs in passage_runs(*utf8_column(batch.column(0)), length, with_recurs=True):
                # An anchor that recurs within a run may repeat passages inside it.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.anchor.view(np.int64)), pa.array(runs.content.view(np.int64)), pa.array(runs.recurs)], names=["key", "content", "recurs"]
                )

    return anchors


def _positions(runs: Runs, chosen: np.ndarray) -> np.ndarray:
    """Starts of the passages in the chosen runs."""
    first, sizes = runs.first[chosen], (runs.last - runs.first + 1)[chosen]
    return np.arange(sizes.sum()) + np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) if len(first) else first


def _passage_rows(length: int, anchors):
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 0):
            for runs in passage_runs(*utf8_column(batch.column(0)), length):
                mixed = anchors.lookup(runs.anchor)[1] == _MIXED
                found, counts = np.unique(runs.passages[_positions(runs, mixed)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], names=["key", "n"])

    return passages


def _remover(length: int, anchors, repeated, with_kept: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1):
            data, bounds = utf8_column(batch.column(1))
            change = np.zeros(len(data) + 1, dtype=np.int32)
            for runs in passage_runs(data, bounds, length):
                state = anchors.lookup(runs.anchor)[1]
                same = state == _SAME
                np.add.at(change, runs.first[same] + runs.offset, 1)
                np.add.at(change, runs.last[same] + runs.offset + length, -1)
                starts = _positions(runs, state == _MIXED)
                starts = starts[repeated.lookup(runs.passages[starts])[0]] + runs.offset
                change[starts] += 1
                change[starts + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = bounds[:-1][np.diff(bounds) > 0]
            begins[heads] = gone[heads]
            removed, spans = (np.concatenate(([0], np.cumsum(x)))[bounds] for x in (gone, begins))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            columns = {
                "id": batch.column(0),
                "n_bytes": pa.array(np.diff(bounds)),
                "n_removed": pa.array(np.diff(removed)),
                "n_spans": pa.array(np.diff(spans)),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
            }
            if with_kept:
                columns["kept"] = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return remove


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    length: int = PASSAGE_BYTES, with_kept: bool = True,
) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts elsewhere.

    All occurrences go, the first one too, also within one text. Returns one row per
    input row: id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256
    and, unless ``with_kept`` is off, kept (the remaining bytes, which may cut a
    character). Null texts are empty;
    shorter texts stay whole. Other columns are ignored.
    """
    path = fresh_dir(spark, "passages")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.select("text").mapInArrow(_anchor_rows(length), "key long, content long, recurs boolean")
    groups = found.groupBy("key").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("recurs").alias("recurs"))
    state = F.when(F.col("recurs") | (F.col("low") != F.col("high")), _MIXED).otherwise(_SAME).cast("long")
    anchors = store_keys(spark, groups.where("n > 1 or recurs").select("key", state.alias("value")), f"{path}/anchors")
    passages = rows.select("text").mapInArrow(_passage_rows(length, anchors), "key long, n long")
    repeated = store_keys(spark, passages.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key"), f"{path}/repeated")
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_kept else "")
    return rows.mapInArrow(_remover(length, anchors, repeated, with_kept), schema).withColumnRenamed("id", id_col)

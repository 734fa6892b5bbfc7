"""Sorted hash arrays in the shared folder, memory-mapped by the tasks that read them.

A table is dealt to shards by the leading bits of its 64-bit keys. Each shard is
one file of sorted keys and one file per value column, so a lookup is a binary
search in mapped pages that all tasks of a machine share; the table never passes
through the driver and need not fit in a task's memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources.store import stored

SHARD_ROWS = 2_000_000
LEAST_SHARD_BITS = 4


def mounted_path(uri: str) -> str:
    """The path under which every machine sees a shared folder."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{uri}: memory-mapped tables need a shared folder that is mounted on every machine")
    return unquote(parts.path)


def shard_bits(rows: int) -> int:
    """Leading key bits that give shards of about SHARD_ROWS rows."""
    return max(LEAST_SHARD_BITS, (rows // SHARD_ROWS).bit_length())


def write_shard(folder: str, shard: int, columns: Sequence[np.ndarray]) -> str:
    """Writes key and value arrays, sorted by key; the name tells this attempt from others."""
    os.makedirs(folder, exist_ok=True)
    name = f"{shard:08d}-{uuid.uuid4().hex}"
    for number, column in enumerate(columns):
        np.save(os.path.join(folder, f"{name}.{number}.npy"), column)
    return name


class HashTable:
    """Reads the shards that a finished write has listed."""

    def __init__(self, folder: str, names: Sequence[tuple[int, str]], bits: int, columns: int):
        self.folder, self.names, self.bits, self.columns = folder, dict(names), bits, columns
        self.open: dict[int, list[np.ndarray]] = {}

    def __getstate__(self):
        return self.__dict__ | {"open": {}}

    def _shard(self, shard: int) -> list[np.ndarray]:
        if shard not in self.open:
            self.open[shard] = [np.load(os.path.join(self.folder, f"{self.names[shard]}.{c}.npy"), mmap_mode="r") for c in range(self.columns)]
        return self.open[shard]

    def lookup(self, keys: np.ndarray) -> list[np.ndarray]:
        """For each key whether it is there, then its value columns (0 where it is not)."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        out = [np.zeros(len(keys), dtype=bool)] + [np.zeros(len(keys), dtype=np.int64) for _ in range(self.columns - 1)]
        shards, starts = np.unique(sorted_keys >> np.uint64(64 - self.bits), return_index=True)
        for shard, a, b in zip(shards.tolist(), starts, [*starts[1:], len(keys)]):
            if shard not in self.names:
                continue
            table, *values = self._shard(shard)
            asked = sorted_keys[a:b]
            spot = np.minimum(np.searchsorted(table, asked), len(table) - 1)
            there = table[spot] == asked
            where = order[a:b][there]
            out[0][where] = True
            for column, value in zip(out[1:], values):
                column[where] = value[spot[there]]
        return out


def build_table(spark: SparkSession, shards: DataFrame, write: Callable[[pa.Table], pa.Table], path: str, bits: int, columns: int) -> HashTable:
    """Runs ``write`` on each group of equal ``shard`` and opens what it lists as (shard, name)."""
    written = stored(spark, shards.groupBy("shard").applyInArrow(write, "shard long, name string"), f"{path}/written")
    return HashTable(mounted_path(path), [(r["shard"], r["name"]) for r in written.collect()], bits, columns)


def store_keys(spark: SparkSession, rows: DataFrame, path: str) -> HashTable:
    """A table of the distinct longs in ``key`` and, if there is one, the long column ``value``."""
    rows = stored(spark, rows, f"{path}/rows")
    bits, folder, columns = shard_bits(rows.count()), mounted_path(path), [c for c in rows.columns if c in ("key", "value")]

    def write(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        arrays = [keys[order]] + [table.column(c).to_numpy()[order] for c in columns[1:]]
        shard = table.column("shard")[0].as_py()
        return pa.table({"shard": [shard], "name": [write_shard(folder, shard, arrays)]})

    dealt = rows.select(F.shiftrightunsigned("key", 64 - bits).alias("shard"), *columns)
    return build_table(spark, dealt, write, path, bits, len(columns))

"""Deterministic per-row random numbers.

A row's draw is a hash of its content and a seed, so it does not depend on how
the data is partitioned and is the same when a lost task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = 0x7FFFFFFFFFFFFFFF
_SCALE = float(2**63)


def uniform(seed: int | str, *cols: Column | str) -> Column:
    """A value in [0, 1) from the row's columns and a seed."""
    h = F.xxhash64(F.lit(str(seed)), *cols)
    return h.bitwiseAND(F.lit(_MASK)) / F.lit(_SCALE)

"""Vector similarity search: the stored rows closest to each probe vector."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ticketlens.functions.ranking import top_n_per_group

# Probes compared with the rows in one pass; more take further passes.
PROBE_BLOCK = 4_096
# Rows scored at once against a block of probes.
ROW_BLOCK = 1_024


def _in_order(values: tuple) -> tuple:
    """Sort key of column values: ascending, nulls first."""
    return tuple((v is not None, v) for v in values)


class NearestRows:
    """The k best rows per probe among those seen, by falling score, then by their columns."""

    def __init__(self, probes: np.ndarray, k: int, decimals: int | None):
        self.probes, self.k, self.decimals = probes, k, decimals
        self.best: list[list[tuple[float, tuple]]] = [[] for _ in probes]

    def add(self, vectors: np.ndarray, columns: list[list]) -> None:
        rough = self.probes @ vectors.T
        for probe, scores, best in zip(self.probes, rough, self.best):
            least = np.partition(scores, -self.k)[-self.k] if len(scores) > self.k else -np.inf
            if len(best) == self.k:
                least = max(least, best[-1][0])
            # Products of whole blocks round differently by position; near ties are scored again.
            near = 1e-9 * (1 + abs(least)) + (10.0**-self.decimals if self.decimals is not None else 0) if np.isfinite(least) else 0
            chosen = np.flatnonzero(scores >= least - near)
            exact = (vectors[chosen] * probe).sum(axis=1)
            if self.decimals is not None:
                exact = exact.round(self.decimals)
            best += [(score, tuple(c[i] for c in columns)) for score, i in zip(exact.tolist(), chosen.tolist())]
            best.sort(key=lambda entry: (-entry[0], _in_order(entry[1])))
            del best[self.k :]


def similar_requests(
    rows: DataFrame,
    probes: DataFrame,
    k: int = 3,
    vec_col: str = "embedding",
    probe_id: str = "probe_id",
    probe_vec: str = "embedding",
    keep_cols: Sequence[str] = ("unique_key", "problem_detail"),
    decimals: int | None = None,
) -> DataFrame:
    """For each probe, the k rows with the highest dot product (double precision).

    Each task multiplies its rows with a block of probes and keeps k rows per probe;
    only those are shuffled and ranked. Ties go by ``keep_cols``; with ``decimals``,
    scores are rounded before they are ranked. Rows without a vector of the probes'
    length are left out.
    """
    kept = rows.select(*keep_cols).schema
    id_type, id_kind = probes.schema[probe_id].dataType.simpleString(), to_arrow_type(probes.schema[probe_id].dataType)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    schema = f"`{probe_id}` {id_type}, {kinds}, score double"
    vectors = rows.select(*keep_cols, F.col(vec_col).cast("array<double>").alias("_vector"))

    def nearest(ids: list, matrix: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, types = NearestRows(matrix, k, decimals), None
        for batch in batches:
            types = [c.type for c in batch.columns[:-1]]
            for at in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(at, ROW_BLOCK)
                values = part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
                found.add(values.reshape(part.num_rows, -1), [c.to_pylist() for c in part.columns[:-1]])
        out = [(i, *values, score) for i, best in zip(ids, found.best) for score, values in best]
        if out:
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*out), [id_kind, *types, pa.float64()])]
            yield pa.record_batch(arrays, names=[probe_id, *keep_cols, "score"])

    parts = []
    asked = probes.where(F.col(probe_vec).isNotNull()).select(probe_id, F.col(probe_vec).cast("array<double>"))
    for block in batched(asked.toLocalIterator(), PROBE_BLOCK):
        ids, matrix = [r[0] for r in block], np.array([r[1] for r in block])
        sized = vectors.where((F.size("_vector") == matrix.shape[1]) & F.forall("_vector", lambda x: x.isNotNull()))
        parts.append(sized.mapInArrow(lambda batches, ids=ids, matrix=matrix: nearest(ids, matrix, batches), schema))
    if not parts:
        return rows.sparkSession.createDataFrame([], f"`{probe_id}` {id_type}, rnk int, {kinds}, score double")
    order = [F.desc("score")] + [F.asc(c) for c in keep_cols]
    ranked = top_n_per_group(reduce(DataFrame.union, parts), [probe_id], order, k)
    return ranked.select(probe_id, F.col("rnk").cast("int"), *keep_cols, "score")

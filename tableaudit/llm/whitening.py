"""Whitening of embeddings: leading components with variance one and no correlation.

The covariance is summed from whole numbers around a whole centre, so the sums
are exact and the same whatever the order of tasks.  The driver holds one matrix as
wide as a vector, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableaudit.llm.eigen import leading_components
from tableaudit.sources import materialize, read_table

#: Entries are kept to a 64th, and moved so that usual ones are positive.
STEPS, ORIGIN = 64, 1_000_000
#: Greater entries, in steps, count as this; it keeps sums within whole numbers.
LARGEST = 1 << 50
#: Vectors that a task multiplies at a time.
ROWS = 1024


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` distinct vectors; ``components`` are columns of unit length."""

    n: int
    sums: tuple[int, ...]
    trace: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The mean, to the nearest whole number."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def offsets(self) -> list[int]:
        """``n`` times what the centre lacks of the mean."""
        return [s - self.n * int(c) for s, c in zip(self.sums, self.centre)]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        away = (x - self.centre) - np.array(self.offsets, np.float64) / self.n
        return away @ (self.components / np.sqrt(self.variances))

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of ``n x`` from the sums, exact; None where a long can't hold it."""
        away, offsets = x - self.centre, self.offsets
        rough = ((away.astype(np.float64) * self.n - np.array(offsets, np.float64)) ** 2).sum(axis=1)
        safe = rough < 2.0**62
        exact = ((np.where(safe[:, None], away, 0) * self.n - np.array(offsets, object).astype(np.int64)) ** 2).sum(axis=1) if safe.any() else rough
        slow = lambda row: sum((self.n * int(a) - o) ** 2 for a, o in zip(row, offsets))
        values = [int(e) if ok else slow(row) for e, ok, row in zip(exact, safe, away)]
        return [v if v < 2**63 else None for v in values]


def steps(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, the vector in whole steps; rows without a vector of finite numbers are left out."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = lambda c: F.greatest(F.least(F.floor(c.cast("double") * STEPS), F.lit(LARGEST)), F.lit(-LARGEST)) + ORIGIN
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).withColumn("x", F.transform(vector, whole))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, ROWS) for batch in batches for first in range(0, batch.num_rows, ROWS))


def _summed(vectors: DataFrame, entries: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``vectors(x)`` of a few numbers that ``entries`` gives for a block of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(entries(_matrix(batch.column(0))) for batch in _batches(batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["part"])

    parts = vectors.select("x").mapInArrow(partial, "part array<double>")
    rows = parts.select(F.posexplode("part").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, rows))])


def _exact_sums(vectors: DataFrame) -> tuple[int, ...]:
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(_matrix(batch.column(0)).sum(axis=0).astype(object) for batch in _batches(batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([[Decimal(v) for v in total]], pa.list_(pa.decimal128(28, 0)))], ["part"])

    parts = vectors.select("x").mapInArrow(partial, "part array<decimal(28,0)>")
    rows = parts.select(F.posexplode("part").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).collect()
    return tuple(int(value) for _, value in sorted(map(tuple, rows)))


def fit(vectors: DataFrame, count: int) -> tuple[Whitening | None, float]:
    """What ``vectors(x)`` teach, each row once, and how far their whitened covariance is from the identity."""
    n = vectors.count()
    if not n:
        return None, 0.0
    sums = _exact_sums(vectors)
    width = len(sums)
    plain = Whitening(n, sums, 0.0, np.ones(0), np.empty((width, 0)))
    centre, upper = plain.centre, np.triu_indices(width)
    products = _summed(vectors, lambda x: ((away := (x - centre).astype(np.float64)).T @ away)[upper])
    left = np.array(plain.offsets, np.float64) / n
    covariance = np.zeros((width, width))
    covariance[upper] = products / n - np.outer(left, left)[upper]
    covariance = covariance + np.triu(covariance, 1).T
    variances, components = leading_components(covariance, count)
    model = Whitening(n, sums, float(np.trace(covariance)), variances, components)
    k = len(variances)
    if not k:
        return model, 0.0
    moments = _summed(vectors, lambda x: np.concatenate([(w := model.whiten(x)).sum(axis=0), (w.T @ w).ravel()])) / n
    error = np.abs(moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k]) - np.eye(k)).max()
    return model, float(error)


def whiten(vectors: DataFrame, vector: str = "embedding", count: int = 16) -> tuple[DataFrame, Whitening | None, float]:
    """``vectors`` with ``whitened``, up to ``count`` numbers a row, and ``deviation``; the model; its error.

    The model learns from each distinct vector once, so repeated ones weigh
    no more.  Left out are rows whose vector is NULL, empty, or has NULL or
    non-finite entries, and rows whose length is not the one with most distinct
    vectors.  Components without variance are left out, so equal vectors, or a
    single one, have none.  An empty table gives no rows.  Columns named ``x``,
    ``whitened`` and ``deviation`` are replaced.
    """
    usable = steps(vectors.drop("x", "whitened", "deviation"), vector)
    distinct = materialize(usable.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    model, error = fit(distinct.where(F.size("x") == width), count)
    kept = usable.where(F.size("x") == width)
    schema = StructType.fromDDL("whitened array<double>, deviation long")
    columns = to_arrow_schema(StructType([*kept.drop("x").schema, *schema]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            x = _matrix(batch.column("x"))
            new = [pa.array(model.whiten(x).tolist(), pa.list_(pa.float64())), pa.array(model.deviation(x), pa.int64())]
            old = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "x"]
            yield pa.RecordBatch.from_arrays([*old, *new], columns.names)

    return kept.mapInArrow(apply, StructType([*kept.drop("x").schema, *schema])), model, error


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to sixteen whitened components of every embedding, a row each."""
    rows, model, error = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    shares = F.array(*(F.lit(float(v / model.trace)) for v in model.variances)) if model and len(model.variances) else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

"""Per-key selection and concatenation."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.operators.analyzers import column_ref


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Every row whose ``order_by`` equals its key's greatest; ties all stay.

    Planned as ``dense_rank() = 1``, which Spark turns into a window group
    limit: each partition keeps only its newest rows per key *before* the
    shuffle, so a key holding a large share of the rows sends only its tied
    newest rows across the network.
    """
    window = Window.partitionBy(*[column_ref(k) for k in keys]).orderBy(
        column_ref(order_by).desc()
    )
    return (
        df.withColumn("_rank", F.dense_rank().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate tables by column position, keeping duplicates."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one table")
    return functools.reduce(DataFrame.union, frames)

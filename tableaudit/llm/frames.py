"""Python over documents in small portions, so that a task never holds many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows that a function gets at a time.
ROWS = 256
#: Ids of a list that goes to every executor (up to 64 bytes each); to longer ones the texts are moved.
SENT_IDS = 2_000_000


def map_frames(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Like ``df.mapInPandas(function, schema)``, with at most ``ROWS`` rows a frame and exact integers beside NULLs."""
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (batch.slice(first, ROWS).to_pandas(integer_object_nulls=True) for batch in batches for first in range(0, batch.num_rows, ROWS))
        for frame in function(frames):
            yield pa.RecordBatch.from_pandas(frame, schema=columns, preserve_index=False)

    return df.mapInArrow(run, schema)


def among(ids: pd.Series, known: np.ndarray) -> np.ndarray:
    """Which ids are in the sorted array ``known``; NULL never is."""
    values = ids.fillna(0).to_numpy(np.int64)
    found = np.zeros(len(ids), bool)
    if len(known):
        found = known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
    return found & ids.notna().to_numpy()


def marked(docs: DataFrame, ids: DataFrame, name: str, key: str = "doc_id") -> DataFrame:
    """``docs`` with a boolean column ``name``: whether ``key``, a whole number, is in ``ids``, which has each once.

    Joining two large tables moves all texts to the ids, so up to ``SENT_IDS`` of them go to the texts.
    """
    listed = ids.select(F.col(key).cast("long").alias("_listed")).dropna()
    if ids.count() <= SENT_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, F.col(key).cast("long") == F.col("_listed"), "left").withColumn(name, F.col("_listed").isNotNull()).drop("_listed")


def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One row per n-gram from tables of n-grams and counts."""
    grams, *counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], *(np.add.reduceat(column[order], first) for column in counts)

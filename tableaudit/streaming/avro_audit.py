"""The Avro file audit as a Structured Streaming query.

An Avro file without rows gives a stream of rows nothing to show for it.  So the
stream is one of file names: Spark's file source hands out each new file once and
remembers it in the query's checkpoint, and every micro-batch then reads the files
that it names.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableaudit.plans.file_audit import batch_records, count_files
from tableaudit.plans.ledger import load_ledger, now_utc

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_avro_audit(
    spark: SparkSession,
    source: str,
    columns: Sequence[str],
    ledger_path: str,
    checkpoint_path: str,
    unreadable_path: str | None = None,
    amount_column: str = "salary",
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start the audit stream over the Avro files below ``source``; it stops once all present files are audited.

    Each micro-batch appends one ledger row under its id; an id that the ledger
    already has is skipped, so a replay adds nothing.  Zero-byte files are not
    named.  Files that can't be read are left out of the row and stored as
    ``(path, reason)`` under ``unreadable_path``, if that is given.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.avro", "maxFilesPerTrigger": str(max_files_per_trigger)}
    # Contents are never selected, so only the listing is read here.
    named = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(**options).load(source).where("length > 0").select("path")
    base = re.sub("^file:/*", "/", source.rstrip("/"))

    def audit_micro_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if not load_ledger(session, ledger_path).where(F.col("checkpoint") == batch_id).isEmpty():
            return
        paths = sorted(re.sub("^file:/*", "/", row["path"]).removeprefix(base + "/") for row in batch.collect())
        if not paths:
            return
        files = session.createDataFrame([(path, source, batch_id + 1, "avro") for path in paths], "path string, location string, seq int, datatype string")
        counted, unreadable = count_files(session, source, files, columns, amount_column, {"avro": paths})
        if unreadable_path and not unreadable.isEmpty():
            unreadable.write.mode("append").parquet(unreadable_path)
        row = batch_records(counted.where("problem is null"), columns, amount_column, now_utc())
        row.coalesce(1).write.mode("append").parquet(ledger_path)

    return named.writeStream.foreachBatch(audit_micro_batch).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()

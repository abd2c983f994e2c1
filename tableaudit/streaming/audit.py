"""The CSV file audit as a Structured Streaming query.

Instead of numbered batches, the stream audits whatever files are new since
the last micro-batch.  Spark's file source remembers which files it has
handed out (in the query's checkpoint), so after a stop the next start picks
up exactly the files not yet seen; ``foreachBatch`` then profiles and
verifies the micro-batch and appends one row to a streaming ledger.

Details that make every file count exactly once:

* The source is read without a header and with every column declared as
  text, so each non-empty file yields at least its header line.  That line
  names the file even when it holds no rows (a header-only file), and gives
  the file's own column order: values are then placed under their own names
  even where a sender swapped columns.  Zero-byte files yield nothing and are
  never named.
* Values are cast to the declared user schema after that re-ordering.
* ``foreachBatch`` may run a micro-batch again after a failure; a batch id
  already present in the ledger is skipped, so a replay adds no row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableaudit.operators.checks import default_checks, verify
from tableaudit.operators.metrics import profile_analyzers
from tableaudit.plans.ledger import load_ledger
from tableaudit.sources.formats import CSV_READ_OPTIONS


def raw_schema(schema: T.StructType) -> T.StructType:
    """The declared source schema: every user column as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def align_by_header(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into per-file headers and typed rows under their names.

    ``raw`` holds the text columns and ``_file``, the file each line came from.

    Returns ``(files, rows)``: one row per file with its header, and the data
    rows with values moved to the column their own file's header names and
    cast to ``schema``.
    """
    names = [f.name for f in schema.fields]
    values = F.array(*[F.col(f"`{n}`") for n in names])
    # A file is read from its first line on, so its least line number is its header's.
    tagged = raw.select(
        "_file",
        values.alias("_values"),
        F.monotonically_increasing_id().alias("_line"),
    )
    files = tagged.groupBy("_file").agg(
        F.min_by("_values", "_line").alias("_header"), F.min("_line").alias("_first")
    )
    rows = tagged.join(files, on="_file").where(F.col("_line") > F.col("_first"))
    files = files.drop("_first")
    typed = rows.select(
        "_file",
        *[
            F.try_element_at(
                F.col("_values"),
                F.nullif(
                    F.array_position(F.col("_header"), F.lit(f.name)).cast("int"), F.lit(0)
                ),
            )
            .try_cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ],
    )
    return files, typed


def relative_path(path_col, root: str):
    """A file URI from the source metadata as a path relative to ``root``."""
    base = re.sub(r"^file:/*", "/", root.rstrip("/"))
    decoded = F.regexp_replace(F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B"))), "^file:/*", "/")
    return F.regexp_replace(decoded, "^" + re.escape(base) + "/", "")


def stream_audit(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    ledger_path: str,
    checkpoint_path: str,
    amount_column: str = "salary",
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start the audit stream over CSV files below ``source``.

    Runs with ``availableNow``: it audits every file present, at most
    ``max_files_per_trigger`` files per micro-batch (which bounds the file
    list a ledger row carries), then stops.  Call it again later (same
    checkpoint) to audit files that arrived since.
    """
    options = {
        k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "inferSchema")
    }
    reader = (
        spark.readStream.format("csv")
        .schema(raw_schema(schema))
        .options(**options)
        .option("header", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(source).select("*", F.col("_metadata.file_path").alias("_file"))
    columns = [f.name for f in schema.fields]

    def audit_micro_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ledger = load_ledger(session, ledger_path)
        if not ledger.where(F.col("checkpoint") == batch_id).isEmpty():
            return
        batch = batch.persist()
        try:
            _record(session, batch, batch_id)
        finally:
            batch.unpersist()

    def _record(session: SparkSession, batch: DataFrame, batch_id: int) -> None:
        files, rows = align_by_header(batch, schema)
        paths = sorted(
            r[0] for r in files.select(relative_path(F.col("_file"), source)).collect()
        )
        if not paths:
            return
        data = rows.drop("_file")
        analyzers = profile_analyzers(columns)
        result = verify(data, default_checks(columns, amount_column), extra=analyzers)
        row = result.frame.select(
            F.lit(source).alias("location"),
            F.lit(batch_id).cast("int").alias("checkpoint"),
            F.lit("csv").alias("datatype"),
            F.current_timestamp().alias("run_timestamp"),
            F.lit("default").alias("validation_type"),
            F.lit(batch_id + 1).cast("int").alias("new_checkpoint"),
            F.array(*[F.lit(p) for p in paths]).cast("array<string>").alias("input_files"),
            F.lit(len(paths)).cast("int").alias("input_num"),
            result.result.metric_array(analyzers).alias("metrics"),
            result.validation_array().alias("validation"),
        )
        row.coalesce(1).write.mode("append").parquet(ledger_path)

    return (
        raw.writeStream.foreachBatch(audit_micro_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def audited_files(ledger: DataFrame) -> DataFrame:
    """How many streaming-ledger rows name each file."""
    return (
        ledger.select(F.explode("input_files").alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("times_audited"))
    )

"""Incremental audit of numbered file batches, recorded in a Parquet ledger.

Files land under *locations* (folders such as ``landing/emea/csv``) and carry
a batch number at the end of their name (``userdata7.csv`` is batch 7 of its
location).  The ledger is an append-only Parquet table with one row per
location per audit run; it is also the checkpoint store: a location's next
batch is one past the highest ``new_checkpoint`` it has recorded.

One run (``run_audit``):

1. load the ledger and seed every location of the file listing that has no
   history yet (checkpoint 0);
2. plan each location's next batch and find its files in the listing
   (non-empty files whose number equals the batch number exactly, so 11 never
   matches 1);
3. read each batch once and compute its profile (Size, then Completeness of
   every column) and the stock verification in a single shared aggregate;
4. append one ledger row per audited location, all in one write.

A location whose next file is missing (a gap, or only zero-byte files still
being written) writes nothing and waits; failing checks still advance the
checkpoint, since the ledger records outcomes rather than gating them.  Only
the small work list (one row per location: its batch number and file paths)
is collected to the driver; rows never are.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators.checks import VALIDATION_TYPE, Check, default_checks, verify
from tableaudit.operators.metrics import METRIC_TYPE, profile_analyzers
from tableaudit.operators.relational import latest_per_key, union_all
from tableaudit.sources.formats import read_avro, read_csv
from tableaudit.sources.scratch import materialize

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("checkpoint", T.IntegerType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("validation_type", T.StringType()),
        T.StructField("new_checkpoint", T.IntegerType()),
        T.StructField("input_files", T.ArrayType(T.StringType())),
        T.StructField("input_num", T.IntegerType()),
        T.StructField("metrics", T.ArrayType(METRIC_TYPE)),
        T.StructField("validation", T.ArrayType(VALIDATION_TYPE)),
    ]
)

# Suites selectable through a ledger row's ``validation_type``.
SUITES: dict[str, Callable[[Sequence[str]], Sequence[Check]]] = {
    "default": default_checks,
}


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def load_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, or an empty one if nothing was written yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_ledger(spark)
        raise


def location_datatype(location: Column) -> Column:
    """The last path segment of a location: its format (``csv``/``avro``)."""
    return F.element_at(F.split(F.regexp_replace(location, "/+$", ""), "/"), -1)


def bootstrap_ledger(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Every ledger row, plus a seed row for each listed location without one.

    Seeds have checkpoints 0, the epoch as run time, the default suite and
    empty lists.  Locations compare exactly.
    """
    ledger = ledger.select(*LEDGER_SCHEMA.names)
    seeds = (
        listing.select("location")
        .distinct()
        .join(ledger.select("location").distinct(), on="location", how="left_anti")
        .select(
            "location",
            F.lit(0).alias("checkpoint"),
            location_datatype(F.col("location")).alias("datatype"),
            F.lit(EPOCH).cast("timestamp").alias("run_timestamp"),
            F.lit("default").alias("validation_type"),
            F.lit(0).alias("new_checkpoint"),
            F.array().cast("array<string>").alias("input_files"),
            F.lit(0).alias("input_num"),
            F.array().cast(T.ArrayType(METRIC_TYPE)).alias("metrics"),
            F.array().cast(T.ArrayType(VALIDATION_TYPE)).alias("validation"),
        )
    )
    return ledger.unionByName(seeds)


def latest_entries(ledger: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``location`` and ``columns`` of each location's greatest row by ``order`` (ties: any one).

    Aggregation is partial, so a location with a long history contributes one
    row per partition, and only the named columns are read.
    """
    rest = list(columns)
    best = F.max_by(
        F.struct(*[F.col(c) for c in rest]),
        F.struct(*[F.col(c) for c in order]),
    )
    return ledger.groupBy("location").agg(best.alias("_latest")).select(
        "location", *[F.col(f"_latest.{c}").alias(c) for c in rest]
    )


def plan_next(
    ledger: DataFrame,
    run_timestamp: dt.datetime,
    order: Sequence[str] = ("run_timestamp", "new_checkpoint"),
) -> DataFrame:
    """Next audit step per location from its latest ledger row.

    ``checkpoint`` becomes the latest ``new_checkpoint`` and ``new_checkpoint``
    one more; the whole run shares ``run_timestamp``.
    """
    latest = latest_entries(ledger, order, ("datatype", "validation_type", "new_checkpoint"))
    return latest.select(
        "location",
        "datatype",
        "validation_type",
        F.col("new_checkpoint").alias("checkpoint"),
        (F.col("new_checkpoint") + 1).alias("new_checkpoint"),
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
    )


def batch_number(path: Column) -> Column:
    """The whole number at the end of a file name (``userdata11.csv`` -> 11)."""
    return F.regexp_extract(path, r"(\d+)(\.[^./]*)?$", 1).try_cast("int")


def discover_batches(plan: DataFrame, listing: DataFrame) -> DataFrame:
    """Each planned location's non-empty files for its next batch.

    One row per location that has at least one such file, with the sorted
    paths, their count and, per file, the CSV header line when the listing
    knows it.  Locations without a file give no row.
    """
    files = listing.where(F.col("size_bytes") > 0).select(
        F.col("location").alias("_location"),
        F.col("seq").alias("_seq"),
        "path",
        (F.col("header") if "header" in listing.columns else F.lit(None).cast("string")).alias("header"),
        "size_bytes",
    )
    joined = plan.join(
        files,
        on=(F.col("location") == F.col("_location"))
        & (F.col("new_checkpoint") == F.col("_seq")),
        how="inner",
    )
    keys = [c for c in plan.columns]
    return joined.groupBy(*keys).agg(
        F.sort_array(F.collect_list("path")).alias("input_files"),
        F.count(F.lit(1)).cast("int").alias("input_num"),
        F.sort_array(
            F.collect_list(F.struct("path", "header", "size_bytes"))
        ).alias("files"),
    )


def discover_backlog(plan: DataFrame, listing: DataFrame, max_runs: int) -> DataFrame:
    """Each planned location's consecutive pending batches, numbered by run.

    Batch ``new_checkpoint + k`` is audited in run ``k`` if every batch
    before it (from ``new_checkpoint`` on) has a non-empty file; the first
    missing number stops the location.  At most ``max_runs`` runs ahead.
    Columns as ``discover_batches``, plus ``run_index``.
    """
    files = listing.where(F.col("size_bytes") > 0).select(
        F.col("location").alias("_location"),
        F.col("seq").alias("_seq"),
        "path",
        (F.col("header") if "header" in listing.columns else F.lit(None).cast("string")).alias("header"),
        "size_bytes",
    )
    pending = plan.join(
        files,
        on=(F.col("location") == F.col("_location"))
        & (F.col("_seq") >= F.col("new_checkpoint"))
        & (F.col("_seq") < F.col("new_checkpoint") + max_runs),
        how="inner",
    )
    batches = pending.groupBy(*plan.columns, "_seq").agg(
        F.sort_array(F.collect_list("path")).alias("input_files"),
        F.count(F.lit(1)).cast("int").alias("input_num"),
        F.sort_array(F.collect_list(F.struct("path", "header", "size_bytes"))).alias("files"),
    )
    order = Window.partitionBy("location").orderBy("_seq")
    numbered = batches.withColumn("run_index", F.row_number().over(order) - 1)
    return numbered.where(
        F.col("_seq") == F.col("new_checkpoint") + F.col("run_index")
    ).select(
        "location",
        "datatype",
        "validation_type",
        (F.col("_seq") - 1).cast("int").alias("checkpoint"),
        F.col("_seq").cast("int").alias("new_checkpoint"),
        "run_timestamp",
        "input_files",
        "input_num",
        "files",
        "run_index",
    )


def _common_type(types: list[T.DataType]) -> T.DataType:
    """One type for a column inferred separately per file group.

    Whole numbers are widened to ``bigint`` so that batches inferred apart
    share one schema; mixed numbers become ``double``, anything else text.
    """
    small = (T.IntegerType, T.ShortType, T.ByteType)
    types = [T.LongType() if isinstance(t, small) else t for t in types]
    first = types[0]
    if all(t == first for t in types):
        return first
    if all(isinstance(t, T.NumericType) for t in types):
        return T.DoubleType()
    return T.StringType()


def read_csv_batch(
    spark: SparkSession,
    files: Sequence[tuple[str, str | None, int]],
    columns: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one batch of CSV files so that values count under their own names.

    Files are grouped by header line (``(path, header, size)`` triples; an
    unknown header makes its own group) and each group is one read.  Without
    ``schema`` each group infers its types; with it, the declared types are
    laid out in the group's own header order, so the batch is read in a
    single pass.  The groups are then aligned by column name and
    concatenated.  Every file is read, whatever size the listing gives; a
    group of files that hold only a header has no say in the column types.
    """
    groups: dict[object, list[str]] = {}
    for path, header, _ in files:
        key = header if header is not None else ("unknown", path)
        groups.setdefault(key, []).append(path)

    def read_group(header: object, paths: list[str]) -> DataFrame:
        if schema is None:
            return read_csv(spark, paths, widen=False, enforceSchema="false")
        if isinstance(header, str):
            names = header.split(",")
            laid_out = T.StructType(
                [
                    schema[n] if n in schema.names else T.StructField(n, T.StringType())
                    for n in names
                ]
            )
            return read_csv(spark, paths, schema=laid_out)
        return read_csv(spark, paths, schema=schema, enforceSchema="false")

    frames = [read_group(h, paths) for h, paths in groups.items()]
    names = list(columns) if columns is not None else list(frames[0].columns)

    def without_rows(frame: DataFrame) -> bool:
        # Inference makes every column of such a group text, so only those are looked into.
        return all(f.dataType == T.StringType() for f in frame.schema) and frame.isEmpty()

    telling = frames
    if schema is None and len(frames) > 1:
        telling = [f for f in frames if not without_rows(f)] or frames
    types = {}
    for n in names:
        found = [f.schema[n].dataType for f in telling if n in f.columns]
        types[n] = _common_type(found) if found else T.StringType()
    aligned = [
        f.select(
            *[
                (F.col(f"`{n}`") if n in f.columns else F.lit(None))
                .cast(types[n])
                .alias(n)
                for n in names
            ]
        )
        for f in frames
    ]
    return union_all(aligned)


def read_batch(
    spark: SparkSession,
    datatype: str,
    files: Sequence[tuple[str, str | None, int]],
    columns: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a batch with the reader its location's data type selects.

    ``schema`` (CSV only) declares the column types instead of inferring
    them per batch.
    """
    if datatype == "csv":
        return read_csv_batch(spark, files, columns, schema)
    if datatype == "avro":
        df = read_avro(spark, [p for p, _, _ in files])
        if columns is None:
            return df
        return df.select(
            *[
                F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c)
                for c in columns
            ]
        )
    raise ValueError(f"unknown data type {datatype!r}")


def _join_path(root: str | None, path: str) -> str:
    return path if not root else f"{root.rstrip('/')}/{path.lstrip('/')}"


def audit_batch(
    spark: SparkSession,
    work: Row,
    root: str | None,
    columns: Sequence[str] | None = None,
    amount_column: str = "salary",
    schema: T.StructType | None = None,
    run_timestamp: dt.datetime | None = None,
) -> DataFrame:
    """One ledger row for one planned batch (lazy, one aggregate scan).

    The profile and the suite share one aggregation over the batch.
    ``run_timestamp`` replaces the planned run time when given.
    """
    files = [(_join_path(root, f["path"]), f["header"], f["size_bytes"]) for f in work["files"]]
    batch = read_batch(spark, work["datatype"], files, columns, schema)
    suite = SUITES[work["validation_type"]]
    analyzers = profile_analyzers(batch.columns)
    result = verify(batch, suite(batch.columns, amount_column), extra=analyzers)
    return result.frame.select(
        F.lit(work["location"]).alias("location"),
        F.lit(work["checkpoint"]).cast("int").alias("checkpoint"),
        F.lit(work["datatype"]).alias("datatype"),
        F.lit(run_timestamp or work["run_timestamp"]).cast("timestamp").alias("run_timestamp"),
        F.lit(work["validation_type"]).alias("validation_type"),
        F.lit(work["new_checkpoint"]).cast("int").alias("new_checkpoint"),
        F.array(*[F.lit(p) for p in work["input_files"]])
        .cast("array<string>")
        .alias("input_files"),
        F.lit(work["input_num"]).cast("int").alias("input_num"),
        result.result.metric_array(analyzers).alias("metrics"),
        result.validation_array().alias("validation"),
    )


def _next_run_time(
    ledger: DataFrame, requested: dt.datetime | None, after: dt.datetime | None = None
) -> dt.datetime:
    """A run time later than every recorded one (wall clock when possible).

    ``after`` is the latest run time already known to the caller; only when
    it is missing is the ledger asked for its latest run time.
    """
    if requested is not None:
        return requested
    ts = now_utc()
    last = after
    if last is None:
        last = ledger.agg(F.max("run_timestamp")).first()[0]
        if last is not None and last.tzinfo is None:
            last = last.astimezone().astimezone(dt.timezone.utc)
    if last is not None:
        ts = max(ts, last + dt.timedelta(microseconds=1))
    return ts


def _append_run(
    spark: SparkSession,
    ledger_path: str,
    work: Sequence[Row],
    root: str | None,
    columns: Sequence[str] | None,
    amount_column: str,
    max_parallel: int,
    schema: T.StructType | None,
) -> None:
    """Audit the planned batches of one run and append their rows at once."""
    # Building a batch's plan runs its schema inference; batches are
    # independent, so their plans are built concurrently.
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(work)))) as pool:
        batches = list(
            pool.map(
                lambda w: audit_batch(spark, w, root, columns, amount_column, schema),
                work,
            )
        )
    union_all(batches).coalesce(1).write.mode("append").parquet(ledger_path)


def _audit_once(
    spark: SparkSession,
    ledger_path: str,
    listing: DataFrame,
    root: str | None,
    datatypes: Iterable[str] | None,
    run_timestamp: dt.datetime | None,
    columns: Sequence[str] | None,
    amount_column: str,
    max_parallel: int,
    schema: T.StructType | None = None,
) -> tuple[dt.datetime, int]:
    """One run; returns its run time and the number of ledger rows appended."""
    ledger = load_ledger(spark, ledger_path)
    ts = _next_run_time(ledger, run_timestamp)
    plan = plan_next(
        bootstrap_ledger(ledger, listing), ts, order=("new_checkpoint", "run_timestamp")
    )
    if datatypes is not None:
        plan = plan.where(F.col("datatype").isin(list(datatypes)))
    work = discover_batches(plan, listing).orderBy("location").collect()
    if not work:
        return ts, 0
    _append_run(
        spark, ledger_path, work, root, columns, amount_column, max_parallel, schema
    )
    return ts, len(work)


def run_audit(
    spark: SparkSession,
    ledger_path: str,
    listing: DataFrame,
    root: str | None = None,
    datatypes: Iterable[str] | None = None,
    run_timestamp: dt.datetime | None = None,
    columns: Sequence[str] | None = None,
    amount_column: str = "salary",
    max_parallel: int = 8,
    schema: T.StructType | None = None,
) -> DataFrame:
    """One audit run over every location of ``listing``; returns the new rows.

    ``listing`` is the file manifest (``location``, ``path`` relative to
    ``root``, ``seq``, ``size_bytes`` and, for CSV, ``header``); see
    ``list_landing_files`` to build one from storage.  ``datatypes`` limits
    the run to locations of those formats.  CSV types are inferred per batch
    unless ``schema`` declares them.  The appended rows are returned as read
    back from the ledger.
    """
    ts, appended = _audit_once(
        spark, ledger_path, listing, root, datatypes, run_timestamp,
        columns, amount_column, max_parallel, schema=schema,
    )
    if not appended:
        return empty_ledger(spark)
    return load_ledger(spark, ledger_path).where(
        F.col("run_timestamp") == F.lit(ts).cast("timestamp")
    )


def _audited_together(
    spark: SparkSession, backlog: Sequence[Row], root: str, columns: Sequence[str], amount_column: str
) -> tuple[DataFrame | None, set[tuple[str, int]]]:
    """Ledger rows, with ``run_index``, of the batches that one scan can audit, and which they are.

    None if a file can't be read: audited one by one, the batches before it are recorded.
    None too if the session names no shared scratch folder.
    """
    from tableaudit.plans.file_audit import records_together  # that module builds on this one

    def usual(w: Row) -> bool:
        named = w["datatype"] in ("csv", "avro") and all(p.endswith(f".{w['datatype']}") for p in w["input_files"])
        return named and w["validation_type"] == "default"

    work = [w for w in backlog if usual(w)]
    if not work:
        return None, set()
    runs = spark.createDataFrame(
        [(w["location"], w["new_checkpoint"], w["run_index"]) for w in work],
        "location string, new_checkpoint int, run_index int",
    )
    try:
        rows = records_together(spark, root, work, columns, amount_column)
        rows = rows.join(runs, ["location", "new_checkpoint"]).select(*LEDGER_SCHEMA.names, "run_index")
        rows = materialize(rows.orderBy("run_index"), "pending-audits")
        return rows, {(r["location"], r["new_checkpoint"]) for r in rows.select("location", "new_checkpoint").collect()}
    except (PySparkException, ValueError):
        return None, set()


def catch_up(
    spark: SparkSession,
    ledger_path: str,
    listing: DataFrame,
    root: str | None = None,
    datatypes: Iterable[str] | None = None,
    columns: Sequence[str] | None = None,
    amount_column: str = "salary",
    max_parallel: int = 8,
    max_runs: int | None = None,
    schema: T.StructType | None = None,
    runs_per_plan: int = 64,
) -> DataFrame:
    """Repeat audit runs until a run appends nothing; returns all new rows.

    Each run advances every location by at most one batch and is appended
    before the next run starts, so a stop at any point resumes cleanly.  The
    ledger has one writer, so the consecutive pending batches of every
    location are planned together (up to ``runs_per_plan`` runs ahead) and
    the runs are then executed in order; planning repeats until it finds
    nothing, which also picks up files that arrived during the catch-up.
    """
    ledger = load_ledger(spark, ledger_path)
    first = ledger.agg(F.max("run_timestamp")).first()[0]
    if first is not None and first.tzinfo is None:
        first = first.astimezone().astimezone(dt.timezone.utc)
    last, runs = first, 0
    while max_runs is None or runs < max_runs:
        ahead = runs_per_plan if max_runs is None else min(runs_per_plan, max_runs - runs)
        plan = plan_next(
            bootstrap_ledger(load_ledger(spark, ledger_path), listing),
            now_utc(),
            order=("new_checkpoint", "run_timestamp"),
        )
        if datatypes is not None:
            plan = plan.where(F.col("datatype").isin(list(datatypes)))
        backlog = discover_backlog(plan, listing, ahead).orderBy("run_index", "location").collect()
        if not backlog:
            break
        by_run: dict[int, list[Row]] = {}
        for batch in backlog:
            by_run.setdefault(batch["run_index"], []).append(batch)
        together, known = None, set()
        if root and columns and amount_column in columns and schema is None:
            together, known = _audited_together(spark, backlog, root, columns, amount_column)
        for index in sorted(by_run):
            # The files of other batches are opened only once all earlier runs are recorded.
            alone = [w for w in by_run[index] if (w["location"], w["new_checkpoint"]) not in known]
            with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(alone)))) as pool:
                frames = list(
                    pool.map(
                        lambda w: audit_batch(spark, w, root, columns, amount_column, schema),
                        alone,
                    )
                )
            if len(alone) < len(by_run[index]):
                frames.append(together.where(F.col("run_index") == index).drop("run_index"))
            ts = _next_run_time(ledger, None, after=last)
            stamped = [f.withColumn("run_timestamp", F.lit(ts).cast("timestamp")) for f in frames]
            union_all(stamped).coalesce(1).write.mode("append").parquet(ledger_path)
            last, runs = ts, runs + 1
    after = load_ledger(spark, ledger_path)
    if first is None:
        return after
    return after.where(F.col("run_timestamp") > F.lit(first).cast("timestamp"))


def list_landing_files(
    spark: SparkSession, root: str, formats: Sequence[str] = ("csv", "avro")
) -> DataFrame:
    """A file manifest built from storage with Spark's file listing.

    File contents are not read (only path, length and modification time are
    selected).  ``path`` is relative to ``root``; the location is the folder
    up to the format folder and the batch number the whole number ending the
    file name.  The binary-file source leaves zero-byte files out, which the
    audit treats as not yet arrived either way.  The CSV header is left
    unknown, so each such file is read on its own.
    """
    pattern = "*.{" + ",".join(formats) + "}"
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    base = re.sub(r"^file:/*", "/", root.rstrip("/"))
    rel = F.regexp_extract(F.col("path"), "^(?:file:)?/*" + re.escape(base.lstrip("/")) + "/(.*)$", 1)
    return listed.select(
        F.xxhash64(rel).alias("file_id"),
        F.regexp_extract(rel, r"^(.*/(?:" + "|".join(formats) + "))/", 1).alias("location"),
        rel.alias("path"),
        batch_number(rel).alias("seq"),
        F.regexp_extract(rel, r"\.([^./]+)$", 1).alias("format"),
        F.col("length").alias("size_bytes"),
        F.lit(None).cast("string").alias("header"),
        F.col("modificationTime").alias("arrived_at"),
    )


# ------------------------------------------------------------ ledger reports


def without_constraint_metric(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose validation entries leave out ``constraint_metric``."""
    return ledger.withColumn(
        "validation",
        F.transform("validation", lambda v: v.dropFields("constraint_metric")),
    )


def metric_history(ledger: DataFrame) -> DataFrame:
    """One row per distinct ledger row and metric it recorded."""
    return ledger.distinct().select(
        "location",
        "new_checkpoint",
        "run_timestamp",
        F.inline("metrics"),
    ).drop("entity")


def failures(ledger: DataFrame) -> DataFrame:
    """Every failed constraint of every distinct ledger row."""
    return (
        ledger.distinct()
        .select("location", "new_checkpoint", F.inline("validation"))
        .where(~F.col("constraint_success"))
        .select(
            "location",
            "new_checkpoint",
            "check_name",
            "constraint_name",
            "constraint_message",
        )
    )


def latest_state(ledger: DataFrame) -> DataFrame:
    """Each location's newest ledger rows by run time, ties included."""
    return latest_per_key(ledger, ["location"], "run_timestamp")

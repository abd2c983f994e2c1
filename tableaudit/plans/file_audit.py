"""Audits of many landing files at once, from the files alone.

Every format is read once, whatever the number of locations, batches and header
lines: values are counted by their place in the file, and each file's own header
then says which column a place is.  Only these counts, a row per file, are grouped
into batches.  A file that can't be read is named and holds back its own batch.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators.analyzers import Completeness, NonNegative, Size, quoted
from tableaudit.operators.checks import Verification, default_checks
from tableaudit.operators.metrics import AnalysisResult, profile_analyzers
from tableaudit.plans import ledger as L
from tableaudit.sources import materialize, read_avro
from tableaudit.sources.formats import CSV_READ_OPTIONS
from tableaudit.streaming.audit import relative_path

#: Columns that a CSV file may have beyond those asked for; a file with more is reported as unreadable.
SPARE_COLUMNS = 8

_NUMBER = r"^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"
_FAILED_FILE = re.compile(r"(?:reading file|read file:?) (file:\S+?|\S+?://\S+?)\.?\s+SQLSTATE", re.S)


def _no_violation(value: str) -> str:
    """Whether text is missing or a finite number of at least 0; most other text is told apart by its first character."""
    number = f"ltrim({value}) between '+' and ':' and {value} rlike '{_NUMBER}' and try_cast({value} as double) between 0 and 1.7976931348623157e308"
    return f"({value} is null or ({number}))"


def _below_zero(value: str) -> str:
    """Whether text is a finite number below 0."""
    return f"(startswith(ltrim({value}), '-') and {value} rlike '{_NUMBER}' and try_cast({value} as double) < 0 and try_cast({value} as double) >= -1.7976931348623157e308)"


def csv_counts(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], amount_column: str) -> DataFrame:
    """``(file, header, order, rows, present, fine, plain, problem)`` for each CSV file with a header, one scan in all.

    ``present`` has the number of values of each of ``columns``, ``fine`` the
    rows whose amount is missing or a number of at least 0.  ``plain`` says that
    no amount is anything but a number.  ``header`` is a
    hash of the header line, ``order`` the place of each column in it, 0 if absent.
    """
    places = [f"c{i}" for i in range(len(columns) + SPARE_COLUMNS + 1)]
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "inferSchema")}
    reader = spark.read.schema(", ".join(f"{p} string" for p in places)).options(header="false", recursiveFileLookup="true", pathGlobFilter="*.csv", **options)
    # A file is read by one task from its first line on, so its least line number is its header's.
    lines = reader.csv(paths).select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    names = "array(" + ", ".join("'" + c.replace("\\", "\\\\").replace("'", "\\'") + "'" for c in columns) + ")"
    longest = max(len(c.encode()) for c in columns)
    name = lambda p: f"if(octet_length({p}) <= {longest}, int(array_position({names}, {p})), 0)"
    # Numbers only, so that rows are counted in hash tables and never sorted.
    counted = lines.groupBy("file").agg(
        F.expr(f"min_by(xxhash64({', '.join(places)}), line) as header"),
        F.expr("count(1) - 1 as rows"),
        F.expr(f"array({', '.join(f'coalesce(min_by({name(p)}, line), 0)' for p in places)}) as names"),
        F.expr(f"array({', '.join(f'count({p})' for p in places)}) as filled"),
        F.expr(f"array({', '.join(f'count_if({_no_violation(p)})' for p in places)}) as fine"),
        F.expr(f"array({', '.join(f'count_if({_below_zero(p)})' for p in places)}) as below"),
        F.expr(f"min_by({places[-1]} is not null, line) as too_wide"),
    )
    place = lambda c: F.array_position("names", columns.index(c) + 1).cast("int")
    # The header line itself counts once as a value, and its name is no number.
    present = [F.when(place(c) > 0, F.get("filled", place(c) - 1) - 1).otherwise(0) for c in columns]
    fine = F.when(place(amount_column) > 0, F.get("fine", place(amount_column) - 1)).otherwise(F.col("rows")) if amount_column in columns else F.col("rows")
    below = F.when(place(amount_column) > 0, F.get("below", place(amount_column) - 1)).otherwise(0) if amount_column in columns else F.lit(0)
    return counted.select(
        "file", "header", F.array(*map(place, columns)).alias("order"), "rows", F.array(*present).alias("present"), fine.alias("fine"),
        (fine + below == F.col("rows")).alias("plain"),
        F.when(F.col("too_wide"), f"more than {len(places) - 1} columns").alias("problem"),
    )


def avro_counts(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], amount_column: str, schema: T.StructType | None = None) -> DataFrame:
    """The same for Avro files with rows; columns that no file has are empty."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.avro"}
    try:
        schema = schema or read_avro(spark, paths, ignoreCorruptFiles="true", **options).schema
    except Exception:  # no file tells its schema; reading them then names each
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = read_avro(spark, paths, schema=schema, **options)
    fine = f"count_if({NonNegative(amount_column).predicate_sql(rows)})" if amount_column in rows.columns else "count(1)"
    present = [f"count({quoted(c)})" if c in rows.columns else "0L" for c in columns]
    return rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.lit(0).cast("long").alias("header"), F.lit(None).cast("array<int>").alias("order"), F.count("*").alias("rows"),
        F.expr(f"array({', '.join(present)}) as present"), F.expr(f"{fine} as fine"), F.lit(True).alias("plain"), F.lit(None).cast("string").alias("problem"),
    )


def stored_counts(counts: Callable[[], DataFrame], name: str) -> tuple[DataFrame, dict[str, str]]:
    """``counts()`` computed and stored, without the files that can't be read, and those with the reason.

    Spark stops at a file that it can't read and names it; the others are then
    counted again.  So each unreadable file costs one more pass.
    """
    unreadable: dict[str, str] = {}
    while True:
        wanted = counts()
        try:
            return materialize(wanted.where(~F.col("file").isin(list(unreadable))) if unreadable else wanted, name), unreadable
        except Exception as error:
            failed = _FAILED_FILE.search(str(error))
            if failed is None or (path := re.sub("^file:/+", "file:/", failed[1])) in unreadable:
                raise
            cause = re.findall(r"Caused by: ([^\n]+)", str(error))
            unreadable[path] = cause[-1] if cause else str(error).splitlines()[0]


@dataclass(frozen=True)
class FileAudit:
    """Ledger rows appended by an audit, and ``(path, reason)`` of the files that it couldn't read."""

    rows: DataFrame
    unreadable: DataFrame


def count_files(spark: SparkSession, root: str, files: DataFrame, columns: Sequence[str], amount_column: str, paths: dict[str, Sequence[str]] | None = None) -> tuple[DataFrame, DataFrame]:
    """``files`` with what was counted in each, 0 if it has no rows, and the unreadable ones.

    ``files`` needs ``path`` and ``datatype``.  ``paths`` has the files to read
    of each format; all below ``root`` are read without it.
    """
    found, problems = [], []
    for datatype, counts in (("csv", csv_counts), ("avro", avro_counts)):
        chosen = root if paths is None else [f"{root.rstrip('/')}/{p}" for p in paths.get(datatype, ())]
        if not chosen:
            continue
        stored, unreadable = stored_counts(lambda: counts(spark, chosen, columns, amount_column), f"{datatype}-counts")
        found.append(stored)
        problems += list(unreadable.items())
    told = spark.createDataFrame(problems, "file string, reason string")
    if not found:
        nothing = "header long, `order` array<int>, rows long, present array<long>, fine long, plain boolean, problem string"
        found = [spark.createDataFrame([], f"file string, {nothing}")]
    counted = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    told = told.union(counted.where("problem is not null").select("file", "problem"))
    told = told.select(relative_path(F.col("file"), root).alias("path"), "reason")
    counted = counted.where("problem is null").withColumn("path", relative_path(F.col("file"), root)).drop("file", "problem")
    return files.join(counted, "path", "left").join(told.withColumnRenamed("reason", "problem"), "path", "left"), told


def batch_records(counted: DataFrame, columns: Sequence[str], amount_column: str, run_timestamp: dt.datetime | Column) -> DataFrame:
    """A ledger row for each ``(location, seq)`` of files with their counts, by the stock suite.

    A batch without rows has Size 0 and failed completeness metrics.  A batch
    with an unreadable file gives no row.
    """
    analyzers = [*profile_analyzers(columns), NonNegative(amount_column)]
    total = lambda state: f"coalesce(sum({state}), 0)"
    values = {Size(): f"double({total('rows')})", NonNegative(amount_column): f"double(try_divide({total('fine')}, {total('rows')}))"}
    values |= {Completeness(c): f"double(try_divide({total(f'present[{i}]')}, {total('rows')}))" for i, c in enumerate(columns)}
    batches = counted.groupBy("location", "seq", "datatype").agg(
        F.sort_array(F.collect_list("path")).alias("input_files"),
        F.count("*").cast("int").alias("input_num"),
        F.count("problem").alias("problems"),
        *(F.expr(f"{values[a]} as _v{i}") for i, a in enumerate(analyzers)),
    )
    result = AnalysisResult(batches.where("problems = 0"), tuple(analyzers), tuple(a.undefined_reason() for a in analyzers), ("location", "seq"))
    verification = Verification(default_checks(columns, amount_column), result)
    return verification.frame.select(
        "location",
        (F.col("seq") - 1).cast("int").alias("checkpoint"),
        "datatype",
        (run_timestamp if isinstance(run_timestamp, Column) else F.lit(run_timestamp)).cast("timestamp").alias("run_timestamp"),
        F.lit("default").alias("validation_type"),
        F.col("seq").cast("int").alias("new_checkpoint"),
        "input_files",
        "input_num",
        result.metric_array(analyzers[:-1]).alias("metrics"),
        verification.validation_array().alias("validation"),
    )


def records_together(spark: SparkSession, root: str, work: Sequence[Row], columns: Sequence[str], amount_column: str) -> DataFrame:
    """Ledger rows for planned batches, from one scan of all CSV files and one for each schema of Avro files.

    Left out are batches for which the inferred type of the amounts matters:
    those with an amount that is no number.
    """
    root = root.rstrip("/")
    # A file may be listed twice; it then counts twice but is read once.
    paths = [sorted({f"{root}/{f['path']}" for f in w["files"]}) for w in work]
    groups: dict[str, tuple[T.StructType | None, set[str]]] = {}
    avro = [i for i, w in enumerate(work) if w["datatype"] == "avro"]
    with ThreadPoolExecutor(max_workers=8) as pool:
        schemas = dict(zip(avro, pool.map(lambda i: read_avro(spark, paths[i]).schema, avro)))
    for i, chosen in enumerate(paths):
        schema = schemas.get(i)
        groups.setdefault(schema.json() if schema else "csv", (schema, set()))[1].update(chosen)
    counts = [
        avro_counts(spark, sorted(chosen), columns, amount_column, schema) if schema else csv_counts(spark, sorted(chosen), columns, amount_column)
        for schema, chosen in groups.values()
    ]
    counted = L.union_all(counts).withColumn("path", relative_path(F.col("file"), root)).drop("file")
    listed = [(w["location"], w["new_checkpoint"], w["datatype"], f["path"]) for w in work for f in w["files"]]
    files = spark.createDataFrame(listed, "location string, seq int, datatype string, path string").join(counted, "path", "left")
    unclear = F.when(~F.col("plain"), "an amount that is no number")
    return batch_records(files.withColumn("problem", F.coalesce("problem", unclear)), columns, amount_column, L.EPOCH)


def _append(spark: SparkSession, ledger_path: str, rows: DataFrame) -> DataFrame:
    """Compute ledger rows once, append them in one write and return them."""
    stored = materialize(rows, "audit-rows")
    stored.write.mode("append").parquet(ledger_path)
    return stored


def audit_folder(spark: SparkSession, root: str, ledger_path: str, columns: Sequence[str], amount_column: str = "salary") -> FileAudit:
    """Audit every batch below ``root``, gaps or not, and append a ledger row for each.

    Files are ``<location>/<sender>/<name><batch>.<datatype>``, the batch being
    the whole number before the suffix; others are left alone, as are zero-byte
    files.  Nothing but the folder is needed: names and sizes come from its
    listing, headers from the files.
    """
    listed = L.list_landing_files(spark, root).where("seq is not null")
    files = listed.select("path", F.regexp_extract("path", r"^(.*)/[^/]+/[^/]+$", 1).alias("location"), "seq", F.col("format").alias("datatype"))
    counted, unreadable = count_files(spark, root, files, columns, amount_column)
    return FileAudit(_append(spark, ledger_path, batch_records(counted, columns, amount_column, L.now_utc())), unreadable)


def paths_to_read(files: DataFrame) -> dict[str, list[str]]:
    """The names of the files to read by format; Spark needs them on the driver to read chosen files."""
    chosen: dict[str, list[str]] = {}
    for row in files.select("datatype", "path").collect():
        chosen.setdefault(row["datatype"], []).append(row["path"])
    return chosen


def _listed(listing: DataFrame) -> DataFrame:
    """The non-empty files of a listing, with their location's format."""
    return listing.where("size_bytes > 0").select("location", "seq", "path", "size_bytes", L.location_datatype(F.col("location")).alias("datatype"))


def audit_next_batches(spark: SparkSession, ledger_path: str, listing: DataFrame, root: str, columns: Sequence[str], datatypes: Sequence[str] = ("csv",), amount_column: str = "salary") -> FileAudit:
    """One audit run: the next numbered batch of every location, without guessing types.

    CSV values are counted as written, so the order of a file's columns, or how a
    batch is split into files, changes nothing.  A location without its next
    file waits; failed checks don't hold it back.
    """
    ledger = L.load_ledger(spark, ledger_path)
    now = L._next_run_time(ledger, None)
    plan = L.plan_next(L.bootstrap_ledger(ledger, listing), now, order=("new_checkpoint", "run_timestamp"))
    plan = plan.where(F.col("datatype").isin(list(datatypes))).select("location", F.col("new_checkpoint").alias("seq"))
    files = materialize(_listed(listing).join(plan, ["location", "seq"]), "next-files")
    counted, unreadable = count_files(spark, root, files, columns, amount_column, paths_to_read(files))
    return FileAudit(_append(spark, ledger_path, batch_records(counted, columns, amount_column, now)), unreadable)


def audit_until_drift(spark: SparkSession, ledger_path: str, quarantine_path: str, listing: DataFrame, root: str, columns: Sequence[str], amount_column: str = "salary") -> FileAudit:
    """Audit all consecutive pending batches, but stop a location at a batch whose headers disagree.

    Such a batch is recorded under ``quarantine_path`` with the column order of
    each file, and its location waits there, while others go on.  It is looked
    at again only once its files change in name or size, so a second call on
    the same files reads and writes nothing.
    """
    held = _quarantined(spark, quarantine_path)
    files = _listed(listing)
    batches = files.groupBy("location", "seq").agg(F.sort_array(F.collect_list(F.struct("path", "size_bytes"))).alias("files"))
    last = L.load_ledger(spark, ledger_path).groupBy("location").agg(F.max("new_checkpoint").alias("last"))
    pending = batches.join(last, "location", "left").where("seq > coalesce(last, 0)")
    waiting = pending.join(held.select("location", "seq", "files"), ["location", "seq", "files"], "left_semi")
    stops = waiting.groupBy("location").agg(F.min("seq").alias("stop"))
    order = Window.partitionBy("location").orderBy("seq")
    following = pending.withColumn("due", F.coalesce("last", F.lit(0)) + F.row_number().over(order)).where("seq = due")
    due = following.join(stops, "location", "left").where("stop is null or seq < stop").select("location", "seq", "files")
    due = materialize(due, "due-batches")
    wanted = files.join(due.select("location", "seq"), ["location", "seq"])
    paths = paths_to_read(wanted)
    if not paths:
        return FileAudit(L.empty_ledger(spark), spark.createDataFrame([], "path string, reason string"))

    counted, unreadable = count_files(spark, root, wanted, columns, amount_column, paths)
    counted = materialize(counted, "counted-files")
    state = counted.groupBy("location", "seq").agg(F.count_distinct("header").alias("headers"), F.count("problem").alias("problems"))
    first = state.where("headers > 1 or problems > 0").groupBy("location").agg(F.min("seq").alias("stop"))
    clear = counted.join(first, "location", "left").where("stop is null or seq < stop").drop("stop")
    start = L._next_run_time(L.load_ledger(spark, ledger_path), None)
    rows = _append(spark, ledger_path, batch_records(clear, columns, amount_column, start))
    names = F.array(*map(F.lit, columns))
    own = F.transform(F.array_sort(F.arrays_zip("order", names.alias("name"))), lambda p: p["name"])
    drifted = counted.join(first, "location").where("seq = stop and problem is null").groupBy("location", "seq").agg(
        F.sort_array(F.collect_list(F.struct("path", F.array_join(own, ",").alias("header")))).alias("headers")
    )
    new = drifted.join(state.where("headers > 1").select("location", "seq"), ["location", "seq"]).join(due, ["location", "seq"])
    new.select("location", "seq", "files", "headers", F.lit(start).cast("timestamp").alias("found_at")).write.mode("append").parquet(quarantine_path)
    return FileAudit(rows, unreadable)


QUARANTINE_SCHEMA = (
    "location string, seq int, files array<struct<path: string, size_bytes: bigint>>, headers array<struct<path: string, header: string>>, found_at timestamp"
)


def _quarantined(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    except PySparkException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], QUARANTINE_SCHEMA)


def progress(spark: SparkSession, ledger_path: str, quarantine_path: str) -> DataFrame:
    """A row per batch reached: audited ones with their size and number of failed constraints, and those that wait."""
    ledger = L.load_ledger(spark, ledger_path)
    size = F.get(F.filter("metrics", lambda m: m["name"] == "Size"), F.lit(0))["value"].cast("long")
    failed = F.size(F.filter("validation", lambda v: ~v["constraint_success"]))
    audited = ledger.select("location", F.col("new_checkpoint").alias("seq"), F.lit("audited").alias("state"), "input_files", size.alias("size"), failed.alias("failed"))
    held = _quarantined(spark, quarantine_path).join(audited, ["location", "seq"], "left_anti")
    held = held.groupBy("location", "seq").agg(F.max_by("files", "found_at").alias("files"))
    waiting = held.select("location", "seq", F.lit("waiting").alias("state"), F.col("files.path").alias("input_files"), F.lit(None).cast("long").alias("size"), F.lit(None).cast("int").alias("failed"))
    return audited.union(waiting)

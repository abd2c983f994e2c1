"""File formats: one place that knows the reader and writer options.

All reads go through ``spark.read`` and all writes through ``df.write``; this
module only fixes the options an audit depends on:

* CSV is read with a header line, inferred types, RFC 4180 quoting (a quote
  inside a quoted field is doubled) and ``multiLine`` so that quoted line
  breaks stay inside their field.  Whole-number columns are widened to
  ``bigint`` so that batches inferred separately share one schema.
* Avro is addressed by its short name when the deployment registers it and
  by the file-format class otherwise (the class ships inside Spark, the short
  name needs the external module to be registered).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.sources.scratch import scratch_path

AVRO = "avro"
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}

# So many CSV files at most have their types inferred from the files themselves.
FILES_INFERRED_DIRECTLY = 32

# Text formats keep timestamps to the microsecond (the writers' default
# pattern stops at milliseconds).
MICROSECOND_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Surrounding spaces are data: the writer's default would trim them.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **MICROSECOND_TIMESTAMPS,
}


def _paths(paths: str | Iterable[str]) -> list[str]:
    if isinstance(paths, str):
        return [paths]
    return list(paths)


def _missing_source(err: AnalysisException) -> bool:
    text = str(err)
    return "Failed to find data source" in text or "DATA_SOURCE_NOT_FOUND" in text


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast ``int``/``smallint``/``tinyint`` columns to ``bigint``.

    Type inference gives ``int`` or ``bigint`` depending on the values of one
    read; widening makes separately inferred batches union cleanly.
    """
    small = (T.IntegerType, T.ShortType, T.ByteType)
    if not any(isinstance(f.dataType, small) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("bigint").alias(f.name)
            if isinstance(f.dataType, small)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def read(
    spark: SparkSession,
    fmt: str,
    paths: str | Iterable[str],
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read ``paths`` (a file, a folder or a list of either) in ``fmt``."""
    fmt = fmt.lower()
    if fmt == "csv":
        return read_csv(spark, paths, schema=schema, **options)
    if fmt == "avro":
        return read_avro(spark, paths, schema=schema, **options)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(_paths(paths))


def _infer_from_many(spark: SparkSession, paths: list[str]) -> T.StructType:
    """The schema that Spark infers for ``paths``, without a task for each file.

    Spark infers the types of files with line breaks in their values file by
    file, which takes far longer than reading them.  Reading packs many files
    into a task, so all values are first stored as text in a few files.
    """
    names = spark.read.options(**(CSV_READ_OPTIONS | {"inferSchema": "false"})).csv(paths).schema
    stored = scratch_path(spark, "csv-values")
    write(spark.read.options(**CSV_READ_OPTIONS).schema(names).csv(paths), "csv", stored)
    inferred = spark.read.options(**CSV_READ_OPTIONS).csv(stored).schema
    return T.StructType([T.StructField(n.name, t.dataType) for n, t in zip(names, inferred)])


def read_csv(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: T.StructType | str | None = None,
    widen: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header line; types are inferred unless given."""
    opts = dict(CSV_READ_OPTIONS)
    opts.update(options)
    reader = spark.read.options(**opts)
    paths = _paths(paths)
    if schema is not None:
        reader = reader.schema(schema)
    elif not options and len(paths) > FILES_INFERRED_DIRECTLY:
        reader = reader.schema(_infer_from_many(spark, paths))
    df = reader.csv(paths)
    return widen_integers(df) if widen and schema is None else df


def read_avro(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read Avro files with the schema stored in them."""
    for name in (AVRO, AVRO_CLASS):
        reader = spark.read.format(name).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.load(_paths(paths))
        except AnalysisException as err:
            if name == AVRO_CLASS or not _missing_source(err):
                raise
    raise AssertionError("unreachable")


def read_json(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read JSON lines; the schema is inferred from the values unless given."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(_paths(paths))


def write(
    df: DataFrame,
    fmt: str,
    path: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` to ``path`` in ``fmt`` with the save ``mode``."""
    fmt = fmt.lower()
    defaults = {"csv": CSV_WRITE_OPTIONS, "json": MICROSECOND_TIMESTAMPS}
    opts = dict(defaults.get(fmt, {}))
    opts.update(options)
    names = (AVRO, AVRO_CLASS) if fmt == "avro" else (fmt,)
    for name in names:
        writer = df.write.format(name).mode(mode).options(**opts)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.save(path)
            return
        except AnalysisException as err:
            if name == names[-1] or not _missing_source(err):
                raise


def iso_timestamp(column: str | Column) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds, e.g.
    ``2024-02-17T10:36:53.000000Z``, whatever the session time zone."""
    col = F.col(column) if isinstance(column, str) else column
    utc = F.to_utc_timestamp(col, F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

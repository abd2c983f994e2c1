"""Round trips through Parquet, Avro and JSON folders.

Each job writes below a fresh scratch folder of the session's shared
checkpoint folder, using the save mode it demonstrates, and returns the
folder read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators.metrics import profile
from tableaudit.sources.formats import read, write
from tableaudit.sources.scratch import scratch_path
from tableaudit.sources.tables import read_table


def without_constraint_metric(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose validation entries leave out ``constraint_metric``."""
    return ledger.withColumn(
        "validation",
        F.transform("validation", lambda v: v.dropFields("constraint_metric")),
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit ledger with its stored nested schema."""
    return without_constraint_metric(read_table(spark, data_dir, "audit_ledger"))


def append_twice(df: DataFrame, fmt: str, target: str) -> DataFrame:
    """Append ``df`` to ``target`` twice and read the folder back."""
    for _ in range(2):
        write(df, fmt, target, mode="append")
    return read(df.sparkSession, fmt, target)


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations written over a Parquet folder twice leave one copy."""
    reg = read_table(spark, data_dir, "registrations")
    target = scratch_path(spark, "registrations")
    for _ in range(2):
        write(reg, "parquet", target, mode="overwrite")
    return spark.read.parquet(target)


def sink_parquet_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows appended twice to a Parquet folder, nested fields intact."""
    ledger = read_table(spark, data_dir, "audit_ledger")
    back = append_twice(ledger, "parquet", scratch_path(spark, "ledger-parquet"))
    return without_constraint_metric(back)


def sink_avro_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows appended twice as Avro, nested fields intact."""
    ledger = read_table(spark, data_dir, "audit_ledger")
    back = append_twice(ledger, "avro", scratch_path(spark, "ledger-avro"))
    return without_constraint_metric(back).select(*ledger.columns)


def sink_json_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """A movie profile report appended twice as JSON lines, read back."""
    movies = read_table(spark, data_dir, "movies")
    report = profile(movies).drop("success")
    back = append_twice(report, "json", scratch_path(spark, "report-json"))
    return back.select("entity", "name", "instance", F.col("value").cast("double"))


# ------------------------------------------------------- reference SQL
# Plain SQL over the same tables stating what the queries above return.

REGISTRATIONS_ONCE_SQL = "SELECT * FROM registrations"

_MOVIE_COLUMNS = (
    "Creative_Type", "Director", "Distributor", "IMDB_Rating", "IMDB_Votes",
    "MPAA_Rating", "Major_Genre", "Production_Budget", "Release_Date",
    "Rotten_Tomatoes_Rating", "Running_Time_min", "Source", "Title",
    "US_DVD_Sales", "US_Gross", "Worldwide_Gross",
)

_MOVIE_REPORT = (
    "SELECT 'Dataset' AS entity, 'Size' AS name, '*' AS instance, "
    "CAST(COUNT(*) AS DOUBLE) AS value FROM movies\n"
    + "\n".join(
        f"UNION ALL SELECT 'Column', 'Completeness', '{c}', COUNT({c}) / COUNT(*) FROM movies"
        for c in _MOVIE_COLUMNS
    )
)

MOVIE_REPORT_TWICE_SQL = f"{_MOVIE_REPORT}\nUNION ALL\n{_MOVIE_REPORT}"

# Ledger rows with validation entries lacking constraint_metric.
LEDGER_WITHOUT_METRIC_SQL = """
SELECT location, checkpoint, datatype, run_timestamp, validation_type, new_checkpoint,
       input_files, input_num, metrics,
       list_transform(validation, lambda v: struct_pack(
           check_name := v.check_name, check_level := v.check_level,
           check_success := v.check_success, constraint_name := v.constraint_name,
           constraint_success := v.constraint_success,
           constraint_message := v.constraint_message)) AS validation
FROM audit_ledger
"""

LEDGER_TWICE_SQL = f"{LEDGER_WITHOUT_METRIC_SQL}\nUNION ALL\n{LEDGER_WITHOUT_METRIC_SQL}"

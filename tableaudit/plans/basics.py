"""Everyday relational steps on the landing listing, registrations and reviews.

Projections, filters, derived columns, sorts, limits, de-duplication and
SQL over named views.  Each is a plain DataFrame or SQL plan; filters and
projections reach the Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.names import key_value_line
from tableaudit.sources.scratch import scratch_path
from tableaudit.sources.tables import read_table

log = logging.getLogger(__name__)


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def records(landing: DataFrame) -> DataFrame:
    """Typed key-value records: ``key`` the file id, ``value`` ``val_<key>``."""
    return landing.select(
        F.col("file_id").alias("key"),
        F.concat(F.lit("val_"), F.col("file_id").cast("string")).alias("value"),
    )


def records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A key-value record per landing file."""
    return records(_landing(spark, data_dir))


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing listing as a named view, queried with SQL text."""
    _landing(spark, data_dir).createOrReplaceTempView("landing_files")
    return spark.sql("SELECT file_id, path FROM landing_files WHERE seq < 10")


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing file row stamped with the one time of this run.

    ``current_timestamp()`` is fixed once per query by the optimizer, so all
    rows share it.
    """
    return _landing(spark, data_dir).select(
        "file_id", "path", F.current_timestamp().alias("run_timestamp")
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, replace and drop columns; later columns use earlier ones."""
    return (
        _landing(spark, data_dir)
        .withColumn("next_seq", F.col("seq") + 1)
        .drop("seq")
        .withColumn("empty", F.col("size_bytes") == 0)
        .withColumn("waiting", F.col("empty") & (F.col("next_seq") > 1))
        .drop("size_bytes", "header")
    )


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each early landing file (sequence below 10) as one line of text."""
    landing = _landing(spark, data_dir).where(F.col("seq") < 10)
    return landing.select(key_value_line("file_id", "path").alias("line"))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing file paths in arrival order (path breaks ties)."""
    return _landing(spark, data_dir).orderBy("arrived_at", "path").select("path")


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """All registration columns plus renamed copies of id and email."""
    return _registrations(spark, data_dir).select(
        "*", F.col("id").alias("user_id"), F.col("email").alias("contact_email")
    )


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews rated below three stars (NULL ratings excluded)."""
    return (
        _reviews(spark, data_dir)
        .where(F.col("star_rating") < 3)
        .select("review_id", "product_id", "star_rating")
    )


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Preview: the first ``n`` reviews in review id order.

    Planned as a top-k (each partition keeps its first ``n`` rows), so the
    preview never sorts the whole table.
    """
    return (
        _reviews(spark, data_dir)
        .select("review_id", "product_id", "star_rating")
        .orderBy("review_id")
        .limit(n)
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration rows without exact repeats (NULL equals NULL)."""
    return _registrations(spark, data_dir).distinct()


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations of all CSV landing files as one table, duplicates kept.

    The rows already lie in one table, so the files' tables need no
    concatenation: one semi join with the listing picks them.
    """
    files = _landing(spark, data_dir).where(F.col("format") == "csv").select("file_id")
    reg = _registrations(spark, data_dir)
    return reg.join(files, on="file_id", how="left_semi").select(reg.columns)


def sql_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value records through SQL, the DataFrame language and Parquet.

    The records are registered as a view, counted and queried in SQL and in
    the DataFrame language, then written over a Parquet folder (twice, to
    show that overwrite leaves one copy) and read back as a view.
    """
    recs = records(_landing(spark, data_dir))
    recs.createOrReplaceTempView("records")
    count = spark.sql("SELECT COUNT(*) AS n FROM records").first()["n"]
    early = spark.sql(
        "SELECT key, value FROM records WHERE key < 10 ORDER BY key"
    ).select(key_value_line("key", "value").alias("line"))
    first = recs.where(F.col("key") == 1).select("key")
    log.info(
        "records: %d, early: %s, key 1 present: %s",
        count,
        [r["line"] for r in early.collect()],
        first.count() > 0,
    )
    target = scratch_path(spark, "records")
    for _ in range(2):
        recs.write.mode("overwrite").parquet(target)
    spark.read.parquet(target).createOrReplaceTempView("records_parquet")
    return spark.sql("SELECT key, value FROM records_parquet")


# ------------------------------------------------------- reference SQL
# Plain SQL over the same tables stating what the queries above return.

FILE_RECORDS_SQL = (
    "SELECT file_id AS key, 'val_' || CAST(file_id AS VARCHAR) AS value FROM landing_files"
)

EARLY_FILES_SQL = "SELECT file_id, path FROM landing_files WHERE seq < 10"

DERIVED_FILE_COLUMNS_SQL = """
SELECT file_id, location, path, format, arrived_at, seq + 1 AS next_seq,
       size_bytes = 0 AS empty, (size_bytes = 0 AND seq + 1 > 1) AS waiting
FROM landing_files
"""

EARLY_FILE_LINES_SQL = (
    "SELECT 'Key: ' || CAST(file_id AS VARCHAR) || ', Value: ' || path AS line "
    "FROM landing_files WHERE seq < 10"
)

PATHS_BY_ARRIVAL_SQL = "SELECT path FROM landing_files ORDER BY arrived_at, path"

REGISTRATIONS_WITH_ALIASES_SQL = (
    "SELECT *, id AS user_id, email AS contact_email FROM registrations"
)

LOW_RATED_REVIEWS_SQL = (
    "SELECT review_id, product_id, star_rating FROM reviews WHERE star_rating < 3"
)

FIRST_TWENTY_REVIEWS_SQL = (
    "SELECT review_id, product_id, star_rating FROM reviews ORDER BY review_id LIMIT 20"
)

DISTINCT_REGISTRATIONS_SQL = "SELECT DISTINCT * FROM registrations"

CSV_REGISTRATIONS_SQL = """
SELECT r.* FROM registrations r
WHERE r.file_id IN (SELECT file_id FROM landing_files WHERE format = 'csv')
"""

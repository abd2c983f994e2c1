"""Reports on what was delivered: files sent twice, and keys that lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators.relational import union_all
from tableaudit.plans.landing import row_fingerprint
from tableaudit.plans.quality import USER_COLUMNS
from tableaudit.sources import materialize, read_table

#: Keys that refer to another table: table, column, table referred to, its column.
REFERENCES = (
    ("reviews", "customer_id", "registrations", "id"),
    ("user_profiles", "user_id", "registrations", "id"),
    ("registrations", "file_id", "landing_files", "file_id"),
)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File versions whose rows repeat those of an earlier one, in any order, with both paths.

    A file's content shrinks to its row count and two sums of row hashes before
    anything is compared, so neither a large file nor a file sent thousands of
    times gathers in one task.
    """
    row = row_fingerprint(USER_COLUMNS)
    total = lambda part: F.sum(row[part].cast("decimal(20,0)")).alias(part)
    content = read_table(spark, data_dir, "version_rows").groupBy("version_id").agg(F.count("*").alias("rows"), total("h1"), total("h2"))
    versions = read_table(spark, data_dir, "file_versions").select("version_id", "path", "modified_at").join(content, "version_id")
    same = ["rows", "h1", "h2"]
    first = versions.groupBy(*same).agg(F.min(F.struct("modified_at", "version_id", "path")).alias("original"))
    return versions.join(first, same).where("version_id <> original.version_id").select(
        "version_id",
        "path",
        F.col("original.version_id").alias("original_version_id"),
        F.col("original.path").alias("original_path"),
        "rows",
    )


def dangling_rows(rows: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """The rows whose key does not occur in ``known``, those with a NULL key included."""
    return rows.join(known.select(F.col(known_key).alias(key)).distinct(), key, "left_anti").select(rows.columns)


def reference_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the keys by which the tables refer to each other exist, a row per reference.

    The rows without a match are stored, a table for each reference, below the
    session's checkpoint folder.  A NULL key makes a missing row, but no
    missing key.
    """
    reports = []
    for table, key, other, other_key in REFERENCES:
        rows = read_table(spark, data_dir, table)
        missing = materialize(dangling_rows(rows, key, read_table(spark, data_dir, other), other_key), f"dangling-{table}-{key}")
        every = rows.agg(F.count("*").alias("rows"), F.lit(0).alias("missing_rows"), F.lit(0).alias("missing_keys"))
        lost = missing.agg(F.lit(0).alias("rows"), F.count("*").alias("missing_rows"), F.count_distinct(key).alias("missing_keys"))
        report = every.union(lost).agg(*(F.sum(c).alias(c) for c in every.columns))
        report = report.withColumn("value", (F.col("rows") - F.col("missing_rows")) / F.nullif("rows", F.lit(0)))
        name = F.lit(f"{table}.{key} -> {other}.{other_key}").alias("reference")
        reports.append(report.select(name, "rows", "missing_rows", "missing_keys", "value", F.coalesce(F.col("value") == 1, F.lit(False)).alias("success")))
    return union_all(reports)


RESENT_FILES_SQL = f"""
WITH content AS (
  SELECT version_id, COUNT(*) AS rows, LIST(r ORDER BY r) AS body
  FROM (SELECT version_id, CAST(json_array({", ".join(USER_COLUMNS)}) AS VARCHAR) AS r FROM version_rows)
  GROUP BY version_id
), ranked AS (
  SELECT version_id, path, rows,
    FIRST_VALUE(version_id) OVER same AS original_version_id, FIRST_VALUE(path) OVER same AS original_path
  FROM content JOIN file_versions USING (version_id)
  WINDOW same AS (PARTITION BY body ORDER BY modified_at, version_id)
)
SELECT version_id, path, original_version_id, original_path, rows
FROM ranked WHERE version_id <> original_version_id
"""

REFERENCE_INTEGRITY_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}.{key} -> {other}.{other_key}' AS reference, COUNT(*) AS rows,
  COUNT(*) FILTER (NOT found) AS missing_rows, COUNT(DISTINCT {key}) FILTER (NOT found) AS missing_keys,
  AVG(CAST(found AS INT)) AS value, BOOL_AND(found) AS success
FROM (SELECT {key}, EXISTS (SELECT 1 FROM {other} o WHERE o.{other_key} = t.{key}) AS found FROM {table} t)
"""
    for table, key, other, other_key in REFERENCES
)

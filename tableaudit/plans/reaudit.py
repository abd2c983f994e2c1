"""Batches audited again whenever one of their files is written anew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.plans.quality import USER_COLUMNS
from tableaudit.sources import materialize, read_table, scratch_path

BATCH = ["location", "new_checkpoint"]
LEDGER = (
    "location string, new_checkpoint int, run_timestamp timestamp, input_files array<string>, input_num int, "
    "metrics array<struct<entity:string,name:string,instance:string,success:boolean,value:double>>, failed int"
)


def audits(ledger: str, spark: SparkSession) -> DataFrame:
    """All recorded audits; none while ``ledger`` does not exist."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], LEDGER)


def reaudit_changed(versions: DataFrame, rows: DataFrame, ledger: str, columns: Sequence[str] = USER_COLUMNS, amount: str = "salary") -> DataFrame:
    """Audit what each batch held at every time it was written to since its last audit; returns the rows added to ``ledger``.

    A batch is a location's files of one number.  At any time it holds the
    newest version of each path, empty files left out.  The rows of a version
    are counted once, however many audits it takes part in, and versions that
    no new audit needs are not read.  A second call on the same files adds nothing.
    """
    named = versions.select("version_id", "path", "size_bytes", "modified_at", "location", F.col("seq").cast("int").alias("new_checkpoint"))
    last = audits(ledger, versions.sparkSession).groupBy(*BATCH).agg(F.max("run_timestamp").alias("last"))
    written = named.select(*BATCH, F.col("modified_at").cast("timestamp").alias("run_timestamp")).distinct()
    times = written.join(last, BATCH, "left").where("last is null or run_timestamp > last").drop("last")
    # A version counts from the time it was written until the next one of its path was.
    newer = F.lead("modified_at").over(Window.partitionBy(*BATCH, "path").orderBy("modified_at", "version_id"))
    spans = named.withColumn("until", newer).where("size_bytes > 0 and (until is null or until > modified_at)")
    held = materialize(
        times.join(spans, BATCH).where("run_timestamp >= modified_at and (until is null or run_timestamp < until)").select(*BATCH, "run_timestamp", "path", "version_id"),
        "batch-contents",
    )
    needed = rows.join(held.select("version_id").distinct(), "version_id", "left_semi")
    counts = needed.groupBy("version_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col(amount) < 0).alias("negative"), *(F.count(c).alias(f"f{i}") for i, c in enumerate(columns))
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    summed = held.join(counts, "version_id", "left").groupBy(*BATCH, "run_timestamp").agg(
        F.array_sort(F.collect_list("path")).alias("input_files"), *(total(c) for c in counts.columns if c != "version_id")
    )
    some = F.col("rows") > 0
    metric = lambda entity, name, instance, success, value: F.struct(
        F.lit(entity).alias("entity"), F.lit(name).alias("name"), F.lit(instance).alias("instance"), success.alias("success"), value.cast("double").alias("value")
    )
    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("rows")), F.lit(0.0))
    metrics = [metric("Dataset", "Size", "*", F.lit(True), F.col("rows"))]
    metrics += [metric("Column", "Completeness", c, some, share(f"f{i}")) for i, c in enumerate(columns)]
    faults = (F.col("negative") > 0).cast("int")
    for i in range(len(columns)):
        faults += (F.col(f"f{i}") < F.col("rows")).cast("int")
    # Without rows nothing holds: not the size, not the amounts, not one column.
    failed = F.when(some, faults).otherwise(len(columns) + 2)
    result = summed.select(*BATCH, "run_timestamp", "input_files", F.size("input_files").alias("input_num"), F.array(*metrics).alias("metrics"), failed.alias("failed"))
    new = materialize(result, "new-audits")
    if new.head(1):
        new.write.mode("append").parquet(ledger)
    return new


def reaudit_changed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch of the intake area as it stood each time one of its files was written."""
    return reaudit_changed(read_table(spark, data_dir, "file_versions"), read_table(spark, data_dir, "version_rows"), scratch_path(spark, "intake-ledger"))


# ------------------------------------------------------- reference SQL

REAUDITED_BATCHES_SQL = f"""
WITH times AS (SELECT DISTINCT location, seq, modified_at AS t FROM file_versions),
held AS (
  SELECT t.location, t.seq, t, path, version_id, size_bytes FROM times t JOIN file_versions v ON v.location = t.location AND v.seq = t.seq AND modified_at <= t
  QUALIFY ROW_NUMBER() OVER (PARTITION BY t.location, t.seq, t, path ORDER BY modified_at DESC, version_id DESC) = 1
), files AS (SELECT location, seq, t, LIST(path ORDER BY path) AS paths FROM held WHERE size_bytes > 0 GROUP BY ALL),
sums AS (
  SELECT location, seq, t, COUNT(r.version_id) AS n, COUNT(*) FILTER (salary < 0) AS negative, {", ".join(f"COUNT(r.{c}) AS {c}" for c in USER_COLUMNS)}
  FROM held LEFT JOIN version_rows r USING (version_id) WHERE size_bytes > 0 GROUP BY location, seq, t
)
SELECT location, seq AS new_checkpoint, t AS run_timestamp, paths AS input_files, CAST(LEN(paths) AS INT) AS input_num, [
    {{'entity': 'Dataset', 'name': 'Size', 'instance': '*', 'success': TRUE, 'value': CAST(n AS DOUBLE)}},
    {", ".join(f"{{'entity': 'Column', 'name': 'Completeness', 'instance': '{c}', 'success': n > 0, 'value': COALESCE({c} / NULLIF(n, 0), 0)}}" for c in USER_COLUMNS)}
  ] AS metrics,
  CASE WHEN n = 0 THEN 15 ELSE CAST(negative > 0 AS INT) + {" + ".join(f"CAST({c} < n AS INT)" for c in USER_COLUMNS)} END AS failed
FROM sums JOIN files USING (location, seq, t)
"""

"""A profile of everything landed so far, brought up to date batch by batch."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.plans.quality import USER_COLUMNS
from tableaudit.sources import read_table, scratch_path

BATCHES = "location string, seq int, rows long, filled array<long>, amounts long, amount double, run string"
KEYS = "location string, seq int, key long, n long, run string"


def _state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def add_batches(rows: DataFrame, files: DataFrame, state: str, columns: Sequence[str] = USER_COLUMNS, key: str = "id", amount: str = "salary") -> None:
    """Store below ``state`` what later profiles need of each batch of ``files(file_id, location, seq)`` that isn't there yet.

    That is its counts, and how often each key occurs in it.  Only rows of new
    batches are read.  Counts are written last and name their run, so keys left
    by a run that broke off are ignored.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    known = _state(spark, f"{state}/batches", BATCHES).select("location", "seq")
    new = files.join(known, ["location", "seq"], "left_anti").select("file_id", "location", "seq")
    if new.isEmpty():
        return
    wanted = dict.fromkeys((*columns, key, amount))
    landed = rows.select("file_id", *wanted).withColumn("_row", F.lit(1))
    own = new.join(landed, "file_id")
    own.groupBy("location", "seq", F.col(key).cast("long").alias("key")).agg(F.count("*").alias("n"), F.lit(run).alias("run")).write.mode("append").parquet(f"{state}/keys")
    # Counted per file first, so that a file of any size joins the listing as one row.
    number = F.col(amount).cast("double")
    per_file = landed.join(new.select("file_id"), "file_id", "left_semi").groupBy("file_id").agg(
        F.count("_row").alias("rows"), *(F.count(c).alias(f"f{i}") for i, c in enumerate(columns)), F.count(number).alias("amounts"), F.sum(number).alias("amount")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    counts = new.join(per_file, "file_id", "left").groupBy("location", "seq").agg(
        total("rows").alias("rows"), F.array(*(total(f"f{i}") for i in range(len(columns)))).alias("filled"), total("amounts").alias("amounts"), total("amount").alias("amount"), F.lit(run).alias("run")
    )
    counts.write.mode("append").parquet(f"{state}/batches")


def running_profile(spark: SparkSession, state: str, columns: Sequence[str] = USER_COLUMNS, key: str = "id", amount: str = "salary") -> DataFrame:
    """For each stored batch the metrics of all rows up to it at its location, from the stored counts alone.

    A key is unique from the batch that brings it until the one that brings it
    again; so each key changes the number of unique ones twice at most.
    """
    batches = _state(spark, f"{state}/batches", BATCHES)
    seen = _state(spark, f"{state}/keys", KEYS).where("key is not null").join(batches.select("run").distinct(), "run", "left_semi")
    order = Window.partitionBy("location", "key").orderBy("seq")
    first_two = seen.withColumn("time", F.row_number().over(order)).where("time <= 2").groupBy("location", "key").agg(F.min(F.struct("seq", "n")).alias("first"), F.max("seq").alias("last"))
    once = first_two.where("first.n = 1")
    steps = once.select("location", F.col("first.seq").alias("seq"), F.lit(1).alias("step")).union(once.where("last > first.seq").select("location", "last", F.lit(-1)))
    changes = steps.groupBy("location", "seq").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("location").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    sums = batches.join(changes, ["location", "seq"], "left").select(
        "location", "seq",
        *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("rows", "amounts", "amount", "step")),
        *(F.sum(F.col("filled")[i]).over(so_far).alias(f"f{i}") for i in range(len(columns))),
    )
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole)).cast("double")
    metrics = [("Dataset", "Size", "*", F.col("rows").cast("double"))]
    metrics += [("Column", "Completeness", c, share(f"f{i}", "rows")) for i, c in enumerate(columns)]
    metrics += [("Column", "Mean", amount, share("amount", "amounts")), ("Column", "Uniqueness", key, share("step", "rows"))]
    records = F.array(*(
        F.struct(*(F.lit(text).alias(n) for text, n in zip(m, ("entity", "name", "instance"))), m[3].isNotNull().alias("success"), F.coalesce(m[3], F.lit(0.0)).alias("value"))
        for m in metrics
    ))
    return sums.select("location", F.col("seq").alias("new_checkpoint"), F.inline(records))


def running_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running profile of every landing location, a row per batch and metric."""
    state = scratch_path(spark, "running-profile")
    add_batches(read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "landing_files").where("size_bytes > 0"), state)
    return running_profile(spark, state)


# ------------------------------------------------------- reference SQL

RUNNING_PROFILE_SQL = f"""
WITH batches AS (SELECT DISTINCT location, seq FROM landing_files WHERE size_bytes > 0),
landed AS (SELECT location, seq AS own, r.* FROM landing_files JOIN registrations r USING (file_id) WHERE size_bytes > 0),
ids AS (
  SELECT b.location, b.seq, id, COUNT(*) AS n FROM batches b JOIN landed l ON l.location = b.location AND own <= seq GROUP BY ALL
), singles AS (SELECT location, seq, COUNT(*) FILTER (n = 1) AS once FROM ids GROUP BY ALL),
sums AS (
  SELECT b.location, b.seq, COUNT(own) AS n, AVG(salary) AS mean, {", ".join(f"COUNT({c}) AS {c}" for c in USER_COLUMNS)}
  FROM batches b LEFT JOIN landed l ON l.location = b.location AND own <= seq GROUP BY ALL
), measured AS (
  SELECT location, seq, UNNEST([
    {{'entity': 'Dataset', 'name': 'Size', 'instance': '*', 'value': CAST(n AS DOUBLE)}},
    {", ".join(f"{{'entity': 'Column', 'name': 'Completeness', 'instance': '{c}', 'value': {c} / NULLIF(n, 0)}}" for c in USER_COLUMNS)},
    {{'entity': 'Column', 'name': 'Mean', 'instance': 'salary', 'value': mean}},
    {{'entity': 'Column', 'name': 'Uniqueness', 'instance': 'id', 'value': once / NULLIF(n, 0)}}
  ]) AS m FROM sums LEFT JOIN singles USING (location, seq)
)
SELECT location, seq AS new_checkpoint, m.entity AS entity, m.name AS name, m.instance AS instance, m.value IS NOT NULL AS success, COALESCE(m.value, 0) AS value
FROM measured
"""

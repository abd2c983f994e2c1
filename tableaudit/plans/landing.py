"""Reports over the landing listing, the landed registrations and the ledger.

These jobs never re-read landing files: they combine the file listing with
the registrations already loaded from those files (``file_id`` links them).
Per-file partial aggregates are computed first and only those are joined to
the listing, so a file holding a large share of the rows is pre-aggregated
before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.operators.analyzers import NonNegative
from tableaudit.operators.checks import Verification, default_checks
from tableaudit.operators.metrics import profile_analyzers, run_rollup
from tableaudit.plans import ledger as L
from tableaudit.plans.quality import USER_COLUMNS
from tableaudit.sources.tables import read_table


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_ledger")


# ----------------------------------------------------------- ledger steps


def ledger_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger plus a seed row for every landing location without history."""
    boot = L.bootstrap_ledger(_ledger(spark, data_dir), _landing(spark, data_dir))
    return L.without_constraint_metric(boot)


def checkpoint_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next audit step of every location, from its latest ledger row."""
    boot = L.bootstrap_ledger(_ledger(spark, data_dir), _landing(spark, data_dir))
    return L.plan_next(boot, L.now_utc()).select(
        "location",
        "datatype",
        "validation_type",
        "checkpoint",
        "new_checkpoint",
        "run_timestamp",
    )


def discover_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's non-empty files for its next checkpoint."""
    landing = _landing(spark, data_dir)
    boot = L.bootstrap_ledger(_ledger(spark, data_dir), landing)
    plan = L.plan_next(boot, L.now_utc())
    return L.discover_batches(plan, landing).select(
        "location", "checkpoint", "new_checkpoint", "input_files", "input_num"
    )


def ledger_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location's metric history, one row per run and metric."""
    return L.metric_history(_ledger(spark, data_dir))


def ledger_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed constraint in the audit history."""
    return L.failures(_ledger(spark, data_dir))


def ledger_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's newest ledger rows, ties included."""
    return L.without_constraint_metric(L.latest_state(_ledger(spark, data_dir)))


# ------------------------------------------------ batches from loaded rows


def batch_records(
    registrations: DataFrame,
    landing: DataFrame,
    columns=USER_COLUMNS,
    amount_column: str = "salary",
    run_timestamp=None,
) -> DataFrame:
    """A ledger-shaped record for every landed batch, from loaded rows.

    Batches are (location, seq) with at least one non-empty file.  Per-file
    profile states are aggregated from the rows first, joined to the
    listing and rolled up per batch; the stock suite is evaluated on the
    rolled-up states.  A batch without rows has Size 0 and failed
    completeness metrics.
    """
    ts = run_timestamp or L.now_utc()
    analyzers = profile_analyzers(columns)
    checks = default_checks(columns, amount_column)
    extra_analyzers = [NonNegative(amount_column)]
    files = landing.where(F.col("size_bytes") > 0).select(
        "file_id", "location", "seq", "format", "path"
    )

    def attach(per_file: DataFrame) -> DataFrame:
        return files.join(per_file, on="file_id", how="left")

    result = run_rollup(
        registrations.select("file_id", *columns),
        [*analyzers, *extra_analyzers],
        inner_keys=["file_id"],
        attach=attach,
        keys=["location", "seq"],
        extra={
            "datatype": F.first("format"),
            "input_files": F.sort_array(F.collect_list("path")),
            "input_num": F.count(F.lit(1)).cast("int"),
        },
    )
    verification = Verification(checks, result)
    return verification.frame.select(
        "location",
        (F.col("seq") - 1).cast("int").alias("checkpoint"),
        "datatype",
        F.lit(ts).cast("timestamp").alias("run_timestamp"),
        F.lit("default").alias("validation_type"),
        F.col("seq").cast("int").alias("new_checkpoint"),
        "input_files",
        "input_num",
        result.metric_array(analyzers).alias("metrics"),
        verification.validation_array(with_metric=False).alias("validation"),
    )


def audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed batch packed into one ledger-shaped row."""
    return batch_records(_registrations(spark, data_dir), _landing(spark, data_dir))


def _rows_per_file(registrations: DataFrame) -> DataFrame:
    return registrations.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))


def file_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: file counts, empty and row-less files, bytes, seq gaps."""
    landing = _landing(spark, data_dir)
    per_file = _rows_per_file(_registrations(spark, data_dir))
    files = landing.join(per_file, on="file_id", how="left")
    return files.groupBy("location").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.count_if((F.col("size_bytes") > 0) & F.col("rows").isNull()).alias(
            "no_row_files"
        ),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (
            F.max("seq") - F.min("seq") + 1 - F.count_distinct("seq")
        ).cast("bigint").alias("missing_seqs"),
    )


def profile_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every user column per landing location."""
    landing = _landing(spark, data_dir).select("file_id", "location")
    analyzers = profile_analyzers(USER_COLUMNS)
    result = run_rollup(
        _registrations(spark, data_dir).select("file_id", *USER_COLUMNS),
        analyzers,
        inner_keys=["file_id"],
        attach=lambda per_file: per_file.join(landing, on="file_id", how="inner"),
        keys=["location"],
    )
    size = result.value(analyzers[0])
    items = [
        F.struct(F.lit(a.instance).alias("instance"), result.value(a).alias("value"))
        for a in analyzers[1:]
    ]
    return (
        result.frame.where(size > 0)
        .select("location", size.cast("bigint").alias("rows"), F.inline(F.array(*items)))
        .select("location", "instance", "rows", "value")
    )


def row_fingerprint(columns) -> F.Column:
    """A 128-bit fingerprint of whole rows: equal rows, equal fingerprints.

    Two 64-bit hashes over the values in opposite orders, each with the row's
    NULL pattern, so rows that differ only in where a NULL sits differ too.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    nulls = F.array(*[c.isNull() for c in cols])
    return F.struct(
        F.xxhash64(nulls, *cols).alias("h1"),
        F.xxhash64(*reversed(cols), nulls).alias("h2"),
    )


def sender_of(path: F.Column) -> F.Column:
    """The sender folder of a landing path ``<location>/<sender>/<file>``."""
    return F.element_at(F.split(path, "/"), -2)


def profile_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every user column per landing location and sender.

    The sender is the folder above each file.  Per-file states are rolled up
    per (location, sender), so the rows are scanned once.
    """
    landing = _landing(spark, data_dir).select(
        "file_id", "location", sender_of(F.col("path")).alias("sender")
    )
    analyzers = profile_analyzers(USER_COLUMNS)
    result = run_rollup(
        _registrations(spark, data_dir).select("file_id", *USER_COLUMNS),
        analyzers,
        inner_keys=["file_id"],
        attach=lambda per_file: per_file.join(landing, on="file_id", how="inner"),
        keys=["location", "sender"],
    )
    size = result.value(analyzers[0])
    items = [
        F.struct(F.lit(a.instance).alias("instance"), result.value(a).alias("value"))
        for a in analyzers[1:]
    ]
    return (
        result.frame.where(size > 0)
        .select("location", "sender", size.cast("bigint").alias("rows"), F.inline(F.array(*items)))
        .select("location", "sender", "instance", "rows", "value")
    )


def uniqueness_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration ids held by more than one row, with rows and versions.

    Rows are reduced to (id, fingerprint of the whole row) before any
    shuffle, so long text columns never cross the network.  Both steps
    aggregate partially first, which keeps an id holding a large share of
    the rows to one record per partition.
    """
    reg = _registrations(spark, data_dir)
    versions = reg.groupBy("id", row_fingerprint(reg.columns).alias("_row")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        )
        .where(F.col("rows") > 1)
    )


def duplicate_rows_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing location: rows, distinct rows and the share of exact repeats.

    Rows shrink to (file, row fingerprint) counts before any shuffle, the
    counts meet the listing per file, and distinct rows are counted per
    (location, fingerprint), so long text never crosses the network and a
    row repeated a million times is one record per partition.
    """
    reg = _registrations(spark, data_dir)
    user = list(USER_COLUMNS)
    per_file = reg.groupBy("file_id", row_fingerprint(user).alias("_row")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    located = per_file.join(
        _landing(spark, data_dir).select("file_id", "location"), "file_id"
    )
    per_row = located.groupBy("location", "_row").agg(F.sum("_n").alias("_n"))
    return per_row.groupBy("location").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.try_divide(F.sum("_n") - F.count(F.lit(1)), F.sum("_n"))
        .cast("double")
        .alias("repeated_share"),
    )


def header_drift(
    landing: DataFrame,
    registrations: DataFrame,
    expected_header: str = ",".join(USER_COLUMNS),
) -> DataFrame:
    """CSV batches whose files disagree in header order, to quarantine.

    One row per CSV batch (location, seq) of non-empty files: the number of
    files, of distinct header lines, the files whose header differs from the
    expected column order, the rows those files hold, and ``quarantined``
    when the batch's files disagree among themselves.
    """
    per_file = _rows_per_file(registrations)
    files = (
        landing.where((F.col("format") == "csv") & (F.col("size_bytes") > 0))
        .join(per_file, on="file_id", how="left")
    )
    drifted = F.col("header") != F.lit(expected_header)
    return files.groupBy("location", "seq").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("header").alias("header_variants"),
        F.sort_array(F.collect_list(F.when(drifted, F.col("path")))).alias(
            "drifted_files"
        ),
        F.coalesce(F.sum(F.when(drifted, F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("drifted_rows"),
        (F.count_distinct("header") > 1).alias("quarantined"),
    )


def without_quarantined(
    landing: DataFrame,
    registrations: DataFrame,
    expected_header: str = ",".join(USER_COLUMNS),
) -> DataFrame:
    """The file listing minus the files of CSV batches whose headers disagree.

    Hand the result to ``run_audit`` to hold such batches back; the location
    then waits at that batch until the files are fixed or re-listed.
    """
    held = (
        header_drift(landing, registrations, expected_header)
        .where("quarantined")
        .select("location", "seq")
    )
    return landing.join(held, ["location", "seq"], "left_anti")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV batches with header-order drift, flagged for quarantine."""
    return header_drift(_landing(spark, data_dir), _registrations(spark, data_dir))


def ledger_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every metric from a location's previous audited batch.

    One row per distinct ledger row and successfully computed metric, with
    the value of the same metric in the location's previous run (by
    checkpoint, then run time) and the difference; NULL for a first run.
    A sharp drop in completeness or compliance between batches shows up as
    a large negative change.
    """
    history = L.metric_history(_ledger(spark, data_dir)).where("success")
    previous = Window.partitionBy("location", "name", "instance").orderBy(
        "new_checkpoint", "run_timestamp"
    )
    return history.select(
        "location",
        "new_checkpoint",
        "run_timestamp",
        "name",
        "instance",
        "value",
        F.lag("value").over(previous).alias("previous_value"),
    ).withColumn("change", F.col("value") - F.col("previous_value"))


def batch_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's newest audited batch against the mean of its earlier ones.

    One row per location and successfully computed metric of its newest run
    (highest checkpoint, then latest run time): the value, the mean of the
    same metric over the location's earlier runs (NULL without history) and
    their difference.  Distinct ledger rows only.
    """
    history = L.metric_history(_ledger(spark, data_dir)).where("success")
    ordered = Window.partitionBy("location").orderBy(
        F.desc("new_checkpoint"), F.desc("run_timestamp")
    )
    runs = (
        history.select("location", "new_checkpoint", "run_timestamp")
        .distinct()
        .withColumn("_newest", F.dense_rank().over(ordered) == 1)
    )
    tagged = history.join(runs, ["location", "new_checkpoint", "run_timestamp"])
    newest = tagged.where("_newest").select(
        "location", "new_checkpoint", "name", "instance", "value"
    )
    earlier = (
        tagged.where(~F.col("_newest"))
        .groupBy("location", "name", "instance")
        .agg(F.avg("value").alias("earlier_mean"))
    )
    return newest.join(earlier, ["location", "name", "instance"], "left").select(
        "location",
        "new_checkpoint",
        "name",
        "instance",
        "value",
        "earlier_mean",
        (F.col("value") - F.col("earlier_mean")).alias("difference"),
    )


def _utc_day(column: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column)) / 86400).cast("int"))


def late_registrations(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Per location: rows registered more than ``days`` before their file arrived.

    One pass: each row meets its file's arrival time through a join with the
    file listing (one row per file, which Spark broadcasts when it is
    small), then rows are counted per location with partial aggregation.
    ``max_delay_days`` is the longest gap in UTC calendar days between a
    registration and its file's arrival.
    """
    rows = _registrations(spark, data_dir).select("file_id", "registration_dttm").join(
        _landing(spark, data_dir).select("file_id", "location", "arrived_at"), "file_id"
    )
    late = F.col("registration_dttm") < F.col("arrived_at") - F.expr(
        f"INTERVAL {int(days) * 24} HOURS"
    )
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.try_divide(F.count_if(late), F.count(F.lit(1))).cast("double").alias("late_share"),
        F.max(F.datediff(_utc_day("arrived_at"), _utc_day("registration_dttm"))).alias(
            "max_delay_days"
        ),
    )


# ------------------------------------------------------- reference SQL
# Plain SQL over the same tables stating what the queries above return.

NEXT_BATCH_FILES_SQL = """
WITH ranked AS (
  SELECT location, new_checkpoint,
         ROW_NUMBER() OVER (PARTITION BY location
                            ORDER BY run_timestamp DESC, new_checkpoint DESC) AS rn
  FROM audit_ledger
), latest AS (
  SELECT location, new_checkpoint AS cp FROM ranked WHERE rn = 1
  UNION ALL
  SELECT DISTINCT location, 0 FROM landing_files
  WHERE location NOT IN (SELECT location FROM audit_ledger)
)
SELECT l.location, l.cp AS checkpoint, l.cp + 1 AS new_checkpoint,
       list_sort(list(f.path)) AS input_files, CAST(COUNT(*) AS INTEGER) AS input_num
FROM latest l
JOIN landing_files f ON f.location = l.location AND f.seq = l.cp + 1 AND f.size_bytes > 0
GROUP BY l.location, l.cp
"""

METRIC_HISTORY_SQL = """
WITH runs AS (SELECT DISTINCT * FROM audit_ledger),
     items AS (SELECT location, new_checkpoint, run_timestamp, UNNEST(metrics) AS m FROM runs)
SELECT location, new_checkpoint, run_timestamp,
       m.name AS name, m.instance AS instance, m.success AS success, m.value AS value
FROM items
"""

FAILED_CONSTRAINTS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM audit_ledger),
     items AS (SELECT location, new_checkpoint, UNNEST(validation) AS v FROM runs)
SELECT location, new_checkpoint, v.check_name AS check_name,
       v.constraint_name AS constraint_name, v.constraint_message AS constraint_message
FROM items
WHERE NOT v.constraint_success
"""

FILE_ARRIVAL_SQL = """
WITH per_file AS (SELECT file_id, COUNT(*) AS rows FROM registrations GROUP BY file_id)
SELECT location,
       COUNT(*) AS files,
       COUNT(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       COUNT(*) FILTER (WHERE size_bytes > 0 AND p.rows IS NULL) AS no_row_files,
       CAST(SUM(size_bytes) AS BIGINT) AS bytes,
       MIN(seq) AS first_seq,
       MAX(seq) AS last_seq,
       CAST(MAX(seq) - MIN(seq) + 1 - COUNT(DISTINCT seq) AS BIGINT) AS missing_seqs
FROM landing_files f LEFT JOIN per_file p ON f.file_id = p.file_id
GROUP BY location
"""

LOCATION_COMPLETENESS_SQL = (
    "WITH located AS (SELECT f.location, r.* FROM registrations r "
    "JOIN landing_files f ON r.file_id = f.file_id)\n"
    + "\nUNION ALL\n".join(
        f"SELECT location, '{c}' AS instance, COUNT(*) AS rows, "
        f"COUNT({c}) / COUNT(*) AS value FROM located GROUP BY location"
        for c in USER_COLUMNS
    )
)

REPEATED_IDS_SQL = f"""
WITH versions AS (
  SELECT id, COUNT(*) AS n FROM registrations
  GROUP BY {", ".join([*USER_COLUMNS, "file_id"])}
)
SELECT id, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions
FROM versions GROUP BY id HAVING SUM(n) > 1
"""

HEADER_DRIFT_SQL = f"""
WITH per_file AS (SELECT file_id, COUNT(*) AS rows FROM registrations GROUP BY file_id),
files AS (
  SELECT f.*, p.rows FROM landing_files f LEFT JOIN per_file p ON f.file_id = p.file_id
  WHERE f.format = 'csv' AND f.size_bytes > 0
)
SELECT location, seq,
       COUNT(*) AS files,
       COUNT(DISTINCT header) AS header_variants,
       COALESCE(list_sort(list(path) FILTER (WHERE header <> '{",".join(USER_COLUMNS)}')), [])
         AS drifted_files,
       CAST(COALESCE(SUM(rows) FILTER (WHERE header <> '{",".join(USER_COLUMNS)}'), 0) AS BIGINT)
         AS drifted_rows,
       COUNT(DISTINCT header) > 1 AS quarantined
FROM files GROUP BY location, seq
"""

METRIC_DRIFT_SQL = """
WITH runs AS (SELECT DISTINCT * FROM audit_ledger),
     items AS (SELECT location, new_checkpoint, run_timestamp, UNNEST(metrics) AS m FROM runs),
     ok AS (SELECT location, new_checkpoint, run_timestamp, m.name AS name,
                   m.instance AS instance, m.value AS value
            FROM items WHERE m.success)
SELECT location, new_checkpoint, run_timestamp, name, instance, value,
       LAG(value) OVER (PARTITION BY location, name, instance
                        ORDER BY new_checkpoint, run_timestamp) AS previous_value,
       value - LAG(value) OVER (PARTITION BY location, name, instance
                                ORDER BY new_checkpoint, run_timestamp) AS change
FROM ok
"""

LATE_REGISTRATIONS_SQL = """
WITH j AS (
  SELECT f.location, f.arrived_at, r.registration_dttm
  FROM registrations r JOIN landing_files f ON r.file_id = f.file_id
)
SELECT location, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE registration_dttm < arrived_at - INTERVAL 720 HOUR) AS late_rows,
       COUNT(*) FILTER (WHERE registration_dttm < arrived_at - INTERVAL 720 HOUR) / COUNT(*)
         AS late_share,
       CAST(MAX(date_diff('day', CAST(registration_dttm AT TIME ZONE 'UTC' AS DATE),
                              CAST(arrived_at AT TIME ZONE 'UTC' AS DATE))) AS INTEGER)
         AS max_delay_days
FROM j GROUP BY location
"""

_LEDGER_COLUMNS = """location, checkpoint, datatype, run_timestamp, validation_type, new_checkpoint,
       input_files, input_num, metrics,
       list_transform(validation, lambda v: struct_pack(
           check_name := v.check_name, check_level := v.check_level,
           check_success := v.check_success, constraint_name := v.constraint_name,
           constraint_success := v.constraint_success,
           constraint_message := v.constraint_message)) AS validation"""

LEDGER_WITH_SEEDS_SQL = f"""
SELECT {_LEDGER_COLUMNS} FROM audit_ledger
UNION ALL
SELECT DISTINCT location, 0, string_split(location, '/')[-1],
       TIMESTAMPTZ '1970-01-01 00:00:00+00', 'default', 0, [], 0, [], []
FROM landing_files
WHERE location NOT IN (SELECT location FROM audit_ledger)
"""

LATEST_LEDGER_ROWS_SQL = f"""
SELECT {_LEDGER_COLUMNS} FROM audit_ledger
QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY location)
"""

BATCH_COMPARISON_SQL = """
WITH runs AS (SELECT DISTINCT * FROM audit_ledger),
     items AS (SELECT location, new_checkpoint, run_timestamp, UNNEST(metrics) AS m FROM runs),
     ok AS (SELECT location, new_checkpoint, run_timestamp, m.name AS name,
                   m.instance AS instance, m.value AS value FROM items WHERE m.success),
     ranked AS (
       SELECT *, DENSE_RANK() OVER (PARTITION BY location
                 ORDER BY new_checkpoint DESC, run_timestamp DESC) = 1 AS newest
       FROM (SELECT DISTINCT location, new_checkpoint, run_timestamp FROM ok)),
     tagged AS (SELECT ok.*, ranked.newest FROM ok JOIN ranked
                USING (location, new_checkpoint, run_timestamp)),
     earlier AS (SELECT location, name, instance, AVG(value) AS earlier_mean
                 FROM tagged WHERE NOT newest GROUP BY location, name, instance)
SELECT t.location, t.new_checkpoint, t.name, t.instance, t.value, e.earlier_mean,
       t.value - e.earlier_mean AS difference
FROM tagged t LEFT JOIN earlier e USING (location, name, instance)
WHERE t.newest
"""

DUPLICATE_ROWS_SQL = f"""
WITH located AS (
  SELECT f.location, r.* FROM registrations r JOIN landing_files f ON r.file_id = f.file_id
), per_row AS (
  SELECT location, COUNT(*) AS n FROM located
  GROUP BY location, {", ".join(USER_COLUMNS)}
)
SELECT location, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows,
       (SUM(n) - COUNT(*)) / SUM(n) AS repeated_share
FROM per_row GROUP BY location
"""

SENDER_COMPLETENESS_SQL = (
    "WITH located AS (SELECT f.location, string_split(f.path, '/')[-2] AS sender, r.* "
    "FROM registrations r JOIN landing_files f ON r.file_id = f.file_id)\n"
    + "\nUNION ALL\n".join(
        f"SELECT location, sender, '{c}' AS instance, COUNT(*) AS rows, "
        f"COUNT({c}) / COUNT(*) AS value FROM located GROUP BY location, sender"
        for c in USER_COLUMNS
    )
)

"""Different check suites for different batches, computed together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators.analyzers import Size
from tableaudit.operators.checks import ERROR, WARNING, Check, Verification, default_checks
from tableaudit.operators.metrics import AnalysisResult, run_rollup, unique
from tableaudit.operators.relational import union_all
from tableaudit.plans.quality import USER_COLUMNS
from tableaudit.sources import materialize, read_table

BATCH = ("location", "seq", "validation_type")

SUITES: dict[str, Sequence[Check]] = {
    "default": default_checks(USER_COLUMNS),
    "partner": (
        Check(ERROR, "Size nonzero").has_size("{v} > 0"),
        Check(ERROR, "Keys unique").is_unique("id"),
        Check(WARNING, "Contact complete").is_complete("email"),
    ),
}


def verify_batches(rows: DataFrame, files: DataFrame, suites: Mapping[str, Sequence[Check]]) -> tuple[DataFrame, DataFrame]:
    """The outcome of each batch's own suite, and the batches whose validation type has none.

    ``files(file_id, location, seq, validation_type)`` says which file belongs
    to which batch.  Metrics that a scan can give are counted per file in one
    pass for all suites.  Uniqueness needs the values of a whole batch, so it is
    computed for the batches whose suite asks for it, from the key columns alone.
    A batch without rows fails every constraint.
    """
    needed = {kind: unique(c.analyzer for check in checks for c in check.constraints) for kind, checks in suites.items()}
    every = unique([Size(), *(a for analyzers in needed.values() for a in analyzers)])
    scanned, keyed = ([a for a in every if a.groups_rows is grouped] for grouped in (False, True))
    covered = files.where(F.col("validation_type").isin(list(suites)))
    columns = [c for c in rows.columns if c not in BATCH]
    result = run_rollup(rows.select(columns), scanned, ["file_id"], lambda states: covered.join(states, "file_id", "left"), BATCH)
    frame, reasons = result.frame, list(result.reasons)
    for number, analyzer in enumerate(keyed, len(scanned)):
        kinds = [kind for kind, analyzers in needed.items() if analyzer in analyzers]
        own = rows.select("file_id", *analyzer.columns).join(covered.where(F.col("validation_type").isin(kinds)), "file_id")
        shares = analyzer.frequencies(own, [F.col(c) for c in BATCH]).groupBy(*BATCH).agg(analyzer.ratio().alias(f"_v{number}"))
        frame = frame.join(shares, list(BATCH), "left")
        reasons.append(analyzer.undefined_reason())
    stored = materialize(frame, "batch-metrics")
    reports = [
        Verification(checks, AnalysisResult(stored.where(F.col("validation_type") == kind), (*scanned, *keyed), tuple(reasons), BATCH)).report()
        for kind, checks in suites.items()
    ]
    unknown = files.where(F.col("validation_type").isNull() | ~F.col("validation_type").isin(list(suites))).select(*BATCH).distinct()
    return union_all(reports), unknown


def audit_by_validation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed batch by the suite of its location: partners answer for keys and contacts, others for all fields."""
    kind = F.when(F.col("location") == "landing/partners/csv", "partner").otherwise("default")
    files = read_table(spark, data_dir, "landing_files").where("size_bytes > 0").select("file_id", "location", "seq", kind.alias("validation_type"))
    report, _ = verify_batches(read_table(spark, data_dir, "registrations"), files, SUITES)
    return report.select(
        "location", F.col("seq").alias("new_checkpoint"), "validation_type", "check_name", "check_level", "check_success",
        "metric_name", "metric_instance", "metric_value", "constraint_success",
    )


# ------------------------------------------------------- reference SQL

BATCH_SUITES_SQL = f"""
WITH batches AS (
  SELECT location, seq, COUNT(r.file_id) AS n, COUNT(*) FILTER (r.file_id IS NOT NULL AND (salary IS NULL OR salary >= 0)) AS pay,
    {", ".join(f"COUNT(r.{c}) AS {c}" for c in USER_COLUMNS)}
  FROM landing_files f LEFT JOIN registrations r USING (file_id) WHERE size_bytes > 0 GROUP BY location, seq
), single AS (
  SELECT location, seq, COUNT(*) AS once FROM (
    SELECT location, seq, id FROM landing_files JOIN registrations USING (file_id) GROUP BY ALL HAVING COUNT(*) = 1
  ) GROUP BY ALL
), measured AS (
  SELECT location, seq, 'default' AS validation_type, UNNEST([
    {{'check': 'Size nonzero', 'level': 'Error', 'metric': 'Size', 'instance': '*', 'value': CAST(n AS DOUBLE)}},
    {{'check': 'Salary positive', 'level': 'Error', 'metric': 'Compliance', 'instance': 'salary is non-negative', 'value': COALESCE(pay / NULLIF(n, 0), 0)}},
    {", ".join(f"{{'check': 'Fields complete', 'level': 'Error', 'metric': 'Completeness', 'instance': '{c}', 'value': COALESCE({c} / NULLIF(n, 0), 0)}}" for c in USER_COLUMNS)}
  ]) AS m FROM batches WHERE location <> 'landing/partners/csv'
  UNION ALL
  SELECT location, seq, 'partner', UNNEST([
    {{'check': 'Size nonzero', 'level': 'Error', 'metric': 'Size', 'instance': '*', 'value': CAST(n AS DOUBLE)}},
    {{'check': 'Keys unique', 'level': 'Error', 'metric': 'Uniqueness', 'instance': 'id', 'value': COALESCE(once / NULLIF(n, 0), 0)}},
    {{'check': 'Contact complete', 'level': 'Warning', 'metric': 'Completeness', 'instance': 'email', 'value': COALESCE(email / NULLIF(n, 0), 0)}}
  ]) FROM batches LEFT JOIN single USING (location, seq) WHERE location = 'landing/partners/csv'
), judged AS (SELECT *, CASE WHEN m.metric = 'Size' THEN m.value > 0 ELSE m.value = 1 END AS ok FROM measured)
SELECT location, seq AS new_checkpoint, validation_type, m.check AS check_name, m.level AS check_level,
  BOOL_AND(ok) OVER (PARTITION BY location, seq, m.check) AS check_success,
  m.metric AS metric_name, m.instance AS metric_instance, m.value AS metric_value, ok AS constraint_success
FROM judged
"""

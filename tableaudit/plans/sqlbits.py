"""Small builders of reference SQL text for metric and check reports.

The reference SQL states, in plain SQL over the same tables, what a query
returns; tests run it in an independent engine and compare.  These helpers
only assemble repetitive parts (one metric row per column, one report row
per constraint) so that each statement reads as the definition it is.  Every
value builder returns a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence


def q(name: str) -> str:
    """A quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def s(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def size_sql(table: str) -> str:
    return f"(SELECT COUNT(*) FROM {table})"


def completeness_sql(table: str, column: str) -> str:
    return f"(SELECT COUNT({q(column)}) / COUNT(*) FROM {table})"


def compliance_sql(table: str, predicate: str) -> str:
    return f"(SELECT COUNT(*) FILTER (WHERE {predicate}) / COUNT(*) FROM {table})"


def mean_sql(table: str, column: str) -> str:
    return f"(SELECT AVG({q(column)}) FROM {table})"


def correlation_sql(table: str, first: str, second: str) -> str:
    return f"(SELECT CORR({q(first)}, {q(second)}) FROM {table})"


def uniqueness_sql(table: str, columns: Sequence[str]) -> str:
    cols = ", ".join(q(c) for c in columns)
    present = " OR ".join(f"{q(c)} IS NOT NULL" for c in columns)
    return (
        "(SELECT COUNT(*) FILTER (WHERE n = 1) / SUM(n) FROM "
        f"(SELECT COUNT(*) AS n FROM {table} WHERE {present} GROUP BY {cols}))"
    )


def metric_row(entity: str, name: str, instance: str, value: str, success: bool = True) -> str:
    """One metric row from a scalar value subquery."""
    return (
        f"SELECT {s(entity)} AS entity, {s(name)} AS name, {s(instance)} AS instance, "
        f"{'TRUE' if success else 'FALSE'} AS success, CAST({value} AS DOUBLE) AS value"
    )


def union(rows: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(rows)


def profile_rows(table: str, columns: Sequence[str]) -> str:
    """Size, then the completeness of each column."""
    return union(
        [metric_row("Dataset", "Size", "*", size_sql(table))]
        + [
            metric_row("Column", "Completeness", c, completeness_sql(table, c))
            for c in columns
        ]
    )


IS_ONE = "{v} = 1"
POSITIVE = "{v} > 0"


def report_sql(constraints: Sequence[tuple[str, str, str, str, str, str, str]]) -> str:
    """Flattened check report, one row per constraint in declaration order.

    Each constraint is (check name, check level, metric entity, metric name,
    metric instance, value subquery, assertion with ``{v}`` for the value).
    """
    rows = [
        f"SELECT {i} AS ord, {s(check)} AS check_name, {s(level)} AS check_level, "
        f"{s(entity)} AS metric_entity, {s(name)} AS metric_name, "
        f"{s(instance)} AS metric_instance, CAST({value} AS DOUBLE) AS metric_value"
        for i, (check, level, entity, name, instance, value, _) in enumerate(constraints)
    ]
    conditions = " ".join(
        f"WHEN ord = {i} THEN {c[6].format(v='metric_value')}"
        for i, c in enumerate(constraints)
    )
    return f"""WITH measured AS (
{union(rows)}
), judged AS (
  SELECT *, CASE {conditions} END AS constraint_success FROM measured
)
SELECT check_name, check_level,
       bool_and(constraint_success) OVER (PARTITION BY check_name) AS check_success,
       constraint_success,
       CASE WHEN constraint_success THEN NULL
            ELSE 'Value: ' || CAST(metric_value AS VARCHAR)
                 || ' does not meet the constraint requirement!' END AS constraint_message,
       metric_entity, metric_name, metric_instance,
       TRUE AS metric_success, metric_value
FROM judged
ORDER BY ord"""

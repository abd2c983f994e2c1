"""What each column of a table holds, and the checks that its values support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators.analyzers import ApproxCountDistinct, column_ref, quoted
from tableaudit.operators.checks import ERROR, Check
from tableaudit.operators.metrics import sql_literal

#: A text column with at most this many values is taken for a coded one.
FEW_VALUES = 20
#: Sketches are exact for small numbers; this leaves room nevertheless.
_SURELY_MORE = 2 * FEW_VALUES


def profile_columns(df: DataFrame, few: int = FEW_VALUES) -> DataFrame:
    """A row per column: completeness, distinct values, range and mean of numbers, the values of coded text, fitting checks.

    The first scan counts distinct values with sketches.  Only columns that turn
    out to have few are then read again to gather their values, so no set
    grows with the table.  An empty table has no completeness and no checks.
    """
    numbers = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    aggregates = [F.count("*").alias("rows")]
    for i, name in enumerate(df.columns):
        counter = ApproxCountDistinct(name)
        sketch = {state: f"({sql})" for state, (sql, _) in counter.states(df).items()}
        aggregates += [F.count(column_ref(name)).alias(f"filled{i}"), F.expr(f"{counter.value(sketch)} as distinct{i}")]
        if name in numbers:
            aggregates += [f(column_ref(name).cast("double")).alias(f"{f.__name__}{i}") for f in (F.min, F.max, F.avg)]
    seen = df.agg(*aggregates).first().asDict()
    coded = [name for i, name in enumerate(df.columns) if name in texts and seen[f"distinct{i}"] <= max(_SURELY_MORE, 2 * few)]
    values = df.agg(*(F.sort_array(F.collect_set(column_ref(name))).alias(f"v{i}") for i, name in enumerate(coded))).first() if coded else []
    sets = dict(zip(coded, values))

    rows = []
    for i, name in enumerate(df.columns):
        allowed = sets.get(name)
        distinct = round(seen[f"distinct{i}"]) if allowed is None else len(allowed)
        allowed = allowed if allowed is not None and len(allowed) <= few else None
        least = seen.get(f"min{i}")
        checks = {
            "complete": seen["rows"] and seen[f"filled{i}"] == seen["rows"],
            "non-negative": least is not None and least >= 0,
            "allowed values": allowed,
        }
        completeness = seen[f"filled{i}"] / seen["rows"] if seen["rows"] else None
        rows.append((name, completeness, distinct, least, seen.get(f"max{i}"), seen.get(f"avg{i}"), allowed, [c for c, fits in checks.items() if fits]))
    schema = "column_name string, completeness double, distinct_values long, minimum double, maximum double, mean double, allowed_values array<string>, suggested_checks array<string>"
    return df.sparkSession.createDataFrame(rows, schema)


def checks_from(profile: DataFrame, level: str = ERROR) -> list[Check]:
    """The suggested checks of a profile, ready to verify this table or the next delivery of it."""
    checks = []
    for row in profile.collect():
        name = row["column_name"]
        for kind in row["suggested_checks"]:
            check = Check(level, f"{name}: {kind}")
            if kind == "complete":
                checks.append(check.is_complete(name))
            elif kind == "non-negative":
                checks.append(check.is_non_negative(name))
            else:
                listed = ", ".join(map(sql_literal, row["allowed_values"]))
                checks.append(check.satisfies(f"{quoted(name)} is null or {quoted(name)} in ({listed})", f"{name} has an allowed value"))
    return checks

"""Running analyzers: one shared aggregate per table (or per group).

``run_analysis`` turns a list of analyzers into a single aggregation.  Every
scan-based analyzer adds its value, an expression over its aggregate states,
to one ``groupBy(keys).agg(...)`` (or a global ``agg``), so a profile of any
width is one scan with partial aggregation; Catalyst computes identical
states (say, the row count) once.  Each ``Uniqueness`` adds one frequency aggregation: without
keys it is attached as a scalar subquery (Spark runs it once, no join), with
keys it is joined back on the group keys, which are few compared with rows.

The result is a lazy DataFrame with the group keys and one ``double`` column
per analyzer (NULL when the metric failed); nothing passes through Python.
``metrics`` and ``metric_array`` turn it into the long ``metric`` records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators.analyzers import (
    COUNT,
    SKETCH,
    SUM,
    Analyzer,
    Completeness,
    Size,
    column_ref,
)

METRIC_TYPE = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unique(analyzers: Iterable[Analyzer]) -> tuple[Analyzer, ...]:
    """Analyzers without repeats, first occurrence kept."""
    seen: dict[Analyzer, None] = {}
    for a in analyzers:
        seen.setdefault(a, None)
    return tuple(seen)


@dataclass(frozen=True)
class AnalysisResult:
    """Group keys plus one value column ``_v<i>`` per analyzer."""

    frame: DataFrame
    analyzers: tuple[Analyzer, ...]
    reasons: tuple[str, ...]
    keys: tuple[str, ...] = ()

    def index(self, analyzer: Analyzer) -> int:
        return self.analyzers.index(analyzer)

    def value(self, analyzer: Analyzer) -> Column:
        return F.col(f"_v{self.index(analyzer)}")

    def reason(self, analyzer: Analyzer) -> str:
        return self.reasons[self.index(analyzer)]

    def value_name(self, analyzer: Analyzer) -> str:
        return f"`_v{self.index(analyzer)}`"

    def metric_struct_sql(self, analyzer: Analyzer) -> str:
        """``metric`` record as SQL; a failed metric has success false, value 0."""
        v = self.value_name(analyzer)
        return (
            f"named_struct('entity', {sql_literal(analyzer.entity)}, "
            f"'name', {sql_literal(analyzer.name)}, "
            f"'instance', {sql_literal(analyzer.instance)}, "
            f"'success', {v} IS NOT NULL, "
            f"'value', coalesce({v}, CAST(0 AS DOUBLE)))"
        )

    def metric_struct(self, analyzer: Analyzer) -> Column:
        return F.expr(self.metric_struct_sql(analyzer))

    def metric_array(self, analyzers: Sequence[Analyzer] | None = None) -> Column:
        """The ``metric`` records of ``analyzers`` (all by default) as one array.

        Built as one SQL expression: a wide profile then costs one call to
        the session, not several per metric.
        """
        chosen = self.analyzers if analyzers is None else analyzers
        if not chosen:
            return F.array().cast(T.ArrayType(METRIC_TYPE))
        return F.expr("array(" + ", ".join(self.metric_struct_sql(a) for a in chosen) + ")")

    def metrics(self, analyzers: Sequence[Analyzer] | None = None) -> DataFrame:
        """Long format: group keys, then entity, name, instance, success, value."""
        return self.frame.select(
            *[column_ref(k) for k in self.keys],
            F.inline(self.metric_array(analyzers)),
        )

    def success_metrics(self) -> DataFrame:
        """Only the metrics that were computed, without the success flag."""
        return self.metrics().where("success").drop("success")


def _prepare(df: DataFrame, analyzers: Sequence[Analyzer]):
    """Preconditions, state aggregates and value expressions (SQL text)."""
    reasons: list[str] = []
    values: dict[int, str | Column] = {}
    inline: dict[int, str] = {}
    states: list[tuple[str, str, str]] = []
    grouped: list[int] = []
    for i, a in enumerate(analyzers):
        reason = a.precondition(df)
        if reason is not None:
            reasons.append(reason)
            values[i] = inline[i] = "CAST(NULL AS DOUBLE)"
            continue
        reasons.append(a.undefined_reason())
        if a.groups_rows:
            grouped.append(i)
            continue
        local = a.states(df)
        names = {k: f"_s{i}_{k}" for k in local}
        states.extend((names[k], sql, kind) for k, (sql, kind) in local.items())
        values[i] = a.value({k: f"`{n}`" for k, n in names.items()})
        inline[i] = a.value({k: f"({sql})" for k, (sql, _) in local.items()})
    return reasons, values, states, grouped, inline


def _as_column(value: str | Column, name: str) -> Column:
    return (F.expr(value) if isinstance(value, str) else value).alias(name)


def run_analysis(
    df: DataFrame,
    analyzers: Iterable[Analyzer],
    keys: Sequence[str] = (),
) -> AnalysisResult:
    """Compute ``analyzers`` on ``df``, per group of ``keys`` if given.

    A metric that cannot be computed (missing column, wrong type, undefined
    value) becomes NULL in its own column; the others are unaffected.
    """
    chosen = unique(analyzers)
    reasons, values, states, grouped, inline = _prepare(df, chosen)
    key_cols = [column_ref(k) for k in keys]
    if chosen and not grouped:
        # Every value is an expression over aggregates: one Aggregate node
        # computes them all (Catalyst shares identical aggregates).
        exprs = [F.expr(f"{inline[i]} AS `_v{i}`") for i in range(len(chosen))]
        frame = df.groupBy(*key_cols).agg(*exprs) if keys else df.agg(*exprs)
        return AnalysisResult(frame, chosen, tuple(reasons), tuple(keys))
    aggs = [F.expr(f"{sql} AS `{name}`") for name, sql, _ in states]
    if keys:
        frame = df.groupBy(*key_cols).agg(*(aggs or [F.count(F.lit(1)).alias("_rows")]))
    elif aggs:
        frame = df.agg(*aggs)
    else:
        # Only frequency metrics: they arrive as scalar subqueries on one row.
        frame = df.sparkSession.range(1).select()

    for i in grouped:
        a = chosen[i]
        if not keys:
            values[i] = a.frequencies(df, []).agg(a.ratio()).scalar()
            continue
        inner = [c.alias(f"_k{j}") for j, c in enumerate(key_cols)]
        per_group = (
            a.frequencies(df, inner)
            .groupBy(*[f"_k{j}" for j in range(len(keys))])
            .agg(a.ratio().alias(f"_u{i}"))
        )
        cond = None
        for j, k in enumerate(keys):
            term = column_ref(k).eqNullSafe(F.col(f"_k{j}"))
            cond = term if cond is None else cond & term
        frame = frame.join(per_group, on=cond, how="left").drop(
            *[f"_k{j}" for j in range(len(keys))]
        )
        values[i] = F.col(f"_u{i}")

    out = frame.select(
        *key_cols, *[_as_column(values[i], f"_v{i}") for i in range(len(chosen))]
    )
    return AnalysisResult(out, chosen, tuple(reasons), tuple(keys))


def _rollup_sql(name: str, kind: str) -> str:
    col = f"`{name}`"
    if kind == COUNT:
        return f"coalesce(sum({col}), 0)"
    if kind == SUM:
        return f"sum({col})"
    if kind == SKETCH:
        return f"hll_union_agg({col}, true)"
    raise ValueError(f"state {name} cannot be rolled up")


def run_rollup(
    df: DataFrame,
    analyzers: Iterable[Analyzer],
    inner_keys: Sequence[str],
    attach: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    extra: dict[str, Column] | None = None,
) -> AnalysisResult:
    """Profile per ``inner_keys`` first, then roll the states up per ``keys``.

    ``attach`` receives the per-inner-group states and returns a DataFrame
    that carries ``keys`` (typically a join of per-file states to a file
    listing).  Rows are scanned and shuffled once, as partial states; groups
    without rows after ``attach`` get counts of 0.  ``extra`` aggregates over
    the attached rows (say, the sorted file paths) are kept beside the keys.
    """
    chosen = unique(analyzers)
    reasons, values, states, grouped, _ = _prepare(df, chosen)
    if grouped:
        raise ValueError("frequency analyzers cannot be rolled up from partial states")
    per_inner = df.groupBy(*[column_ref(k) for k in inner_keys]).agg(
        *[F.expr(f"{sql} AS `{name}`") for name, sql, _ in states],
    )
    attached = attach(per_inner)
    # Values are computed in the roll-up aggregate itself: each state name
    # in a value expression stands for its rolled-up aggregate.
    rolled = {name: _rollup_sql(name, kind) for name, _, kind in states}
    rolled_values = []
    for i in range(len(chosen)):
        text = values[i]
        for name, sql in rolled.items():
            text = text.replace(f"`{name}`", f"({sql})")
        rolled_values.append(F.expr(f"{text} AS `_v{i}`"))
    key_cols = [column_ref(k) for k in keys]
    extra = extra or {}
    out = attached.groupBy(*key_cols).agg(
        *[col.alias(name) for name, col in extra.items()],
        *rolled_values,
    )
    return AnalysisResult(out, chosen, tuple(reasons), tuple(keys))


def analyze(
    df: DataFrame, analyzers: Iterable[Analyzer], keys: Sequence[str] = ()
) -> DataFrame:
    """Metric rows of ``analyzers`` on ``df`` (per group of ``keys``)."""
    return run_analysis(df, analyzers, keys).metrics()


def profile_analyzers(columns: Iterable[str]) -> list[Analyzer]:
    """Size, then the completeness of each column in the given order."""
    return [Size(), *[Completeness(c) for c in columns]]


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Size and the completeness of every top-level column, in one scan."""
    cols = list(df.columns) if columns is None else list(columns)
    return run_analysis(df, profile_analyzers(cols)).metrics()

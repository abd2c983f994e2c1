"""Declarative checks and their verification.

A ``Check`` is an immutable, named list of constraints with a level
(``Error`` or ``Warning``).  A constraint pairs an analyzer with an assertion
on the metric value: either SQL text with ``{v}`` for the value, such as
``"{v} > 0"``, or a function from the value Column to a boolean Column, such
as ``lambda v: v > 0``.

``verify`` gathers the distinct analyzers of all checks, computes them in one
shared aggregation (see ``metrics.run_analysis``) and evaluates every
assertion as a Column on that aggregate row.  A failing constraint never
stops the others: a metric that cannot be computed makes only its own
constraints fail, with the reason as the message.

Outcome vocabulary:

* constraint status ``Success`` or ``Failure``;
* check status ``Success`` if every constraint holds, else the check level;
* message NULL on success, ``Value: <v> does not meet the constraint
  requirement!`` when the assertion is false, the failure reason when the
  metric could not be computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators.analyzers import (
    Analyzer,
    ApproxCountDistinct,
    Completeness,
    Compliance,
    Correlation,
    Mean,
    NonNegative,
    Size,
    Uniqueness,
    column_ref,
)
from tableaudit.operators.metrics import (
    METRIC_TYPE,
    AnalysisResult,
    run_analysis,
    sql_literal,
    unique,
)

# An assertion maps the metric value to a boolean: either a function of the
# value Column, or SQL text in which ``{v}`` stands for the value.
Assertion = Callable[[Column], Column] | str

ERROR = "Error"
WARNING = "Warning"
SEVERITY = {"Success": 0, WARNING: 1, ERROR: 2}

VALIDATION_TYPE = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("check_level", T.StringType()),
        T.StructField("check_success", T.BooleanType()),
        T.StructField("constraint_name", T.StringType()),
        T.StructField("constraint_success", T.BooleanType()),
        T.StructField("constraint_message", T.StringType()),
        T.StructField("constraint_metric", METRIC_TYPE),
    ]
)


# The assertion of ``is_complete``, ``is_unique`` and friends.
is_one = "{v} = 1.0"


@dataclass(frozen=True)
class Constraint:
    """An analyzer and the assertion its value must satisfy."""

    analyzer: Analyzer
    assertion: Assertion = field(compare=False, hash=False)

    @property
    def name(self) -> str:
        return f"{self.analyzer.name}Constraint({self.analyzer.describe()})"

    @property
    def label(self) -> str:
        """Short text: the metric name, then its instance unless ``*``."""
        a = self.analyzer
        return a.name if a.instance == "*" else f"{a.name} {a.instance}"


@dataclass(frozen=True)
class Check:
    """A named group of constraints sharing one level."""

    level: str
    description: str
    constraints: tuple[Constraint, ...] = ()

    def __post_init__(self):
        if self.level not in (ERROR, WARNING):
            raise ValueError(f"level must be {ERROR!r} or {WARNING!r}")

    def add(self, analyzer: Analyzer, assertion: Assertion) -> Check:
        return Check(
            self.level,
            self.description,
            (*self.constraints, Constraint(analyzer, assertion)),
        )

    def has_size(self, assertion: Assertion) -> Check:
        return self.add(Size(), assertion)

    def is_complete(self, column: str) -> Check:
        return self.add(Completeness(column), is_one)

    def has_completeness(self, column: str, assertion: Assertion) -> Check:
        return self.add(Completeness(column), assertion)

    def are_complete(self, columns: Iterable[str]) -> Check:
        check = self
        for c in columns:
            check = check.is_complete(c)
        return check

    def is_unique(self, column: str) -> Check:
        return self.add(Uniqueness((column,)), is_one)

    def has_uniqueness(self, columns: Sequence[str], assertion: Assertion) -> Check:
        return self.add(Uniqueness(tuple(columns)), assertion)

    def is_non_negative(self, column: str) -> Check:
        return self.add(NonNegative(column), is_one)

    def satisfies(
        self, predicate: str, rule: str, assertion: Assertion = is_one
    ) -> Check:
        return self.add(Compliance(rule, predicate), assertion)

    def has_mean(self, column: str, assertion: Assertion) -> Check:
        return self.add(Mean(column), assertion)

    def has_approx_count_distinct(self, column: str, assertion: Assertion) -> Check:
        return self.add(ApproxCountDistinct(column), assertion)

    def has_correlation(self, first: str, second: str, assertion: Assertion) -> Check:
        return self.add(Correlation(first, second), assertion)


class Verification:
    """Checks evaluated over one shared analysis result.

    Each constraint's success and each check's success is computed once, as
    a column beside the metric values, and every report refers to those
    columns; the reports are then cheap projections of one aggregate row
    (per group).
    """

    def __init__(self, checks: Iterable[Check], result: AnalysisResult):
        self.checks = tuple(checks)
        self.result = result
        self._constraint_ids: dict[tuple[int, int], int] = {}
        ok_cols = []
        for k, check in enumerate(self.checks):
            for j, c in enumerate(check.constraints):
                n = len(ok_cols)
                self._constraint_ids[(k, j)] = n
                v_name = result.value_name(c.analyzer)
                if isinstance(c.assertion, str):
                    holds = c.assertion.format(v=v_name)
                    ok_cols.append(
                        F.expr(f"({v_name} IS NOT NULL AND coalesce({holds}, false)) AS `_ok{n}`")
                    )
                else:
                    v = result.value(c.analyzer)
                    ok = v.isNotNull() & F.coalesce(c.assertion(v), F.lit(False))
                    ok_cols.append(ok.alias(f"_ok{n}"))
        with_ok = result.frame.select("*", *ok_cols)
        check_cols = [
            F.expr(
                " AND ".join(
                    ["true"]
                    + [f"`_ok{self._constraint_ids[(k, j)]}`" for j in range(len(check.constraints))]
                )
                + f" AS `_check{k}`"
            )
            for k, check in enumerate(self.checks)
        ]
        self.frame = with_ok.select("*", *check_cols)

    def _key_cols(self) -> list[Column]:
        return [column_ref(k) for k in self.result.keys]

    def _constraints(self):
        for k, check in enumerate(self.checks):
            for j, c in enumerate(check.constraints):
                yield k, check, c, f"`_ok{self._constraint_ids[(k, j)]}`"

    def check_success(self, index: int) -> Column:
        return F.col(f"_check{index}")

    def check_status(self, index: int) -> Column:
        return F.expr(self._check_status_sql(index))

    def _check_status_sql(self, index: int) -> str:
        level = sql_literal(self.checks[index].level)
        return f"CASE WHEN `_check{index}` THEN 'Success' ELSE {level} END"

    def _message_sql(self, c: Constraint, ok: str) -> str:
        v = self.result.value_name(c.analyzer)
        reason = sql_literal(self.result.reason(c.analyzer))
        return (
            f"CASE WHEN {v} IS NULL THEN {reason} WHEN {ok} THEN CAST(NULL AS STRING) "
            f"ELSE concat('Value: ', CAST({v} AS STRING), "
            "' does not meet the constraint requirement!') END"
        )

    def validation_array(self, with_metric: bool = True) -> Column:
        """One ``validation`` record per constraint, in declaration order.

        Built as one SQL expression over the precomputed success columns.
        """
        items = []
        for k, check, c, ok in self._constraints():
            fields = (
                f"'check_name', {sql_literal(check.description)}, "
                f"'check_level', {sql_literal(check.level)}, "
                f"'check_success', `_check{k}`, "
                f"'constraint_name', {sql_literal(c.name)}, "
                f"'constraint_success', {ok}, "
                f"'constraint_message', {self._message_sql(c, ok)}"
            )
            if with_metric:
                fields += f", 'constraint_metric', {self.result.metric_struct_sql(c.analyzer)}"
            items.append(f"named_struct({fields})")
        return F.expr("array(" + ", ".join(items) + ")")

    def validations(self) -> DataFrame:
        """Validation records as rows (group keys first when grouped)."""
        return self.frame.select(*self._key_cols(), F.inline(self.validation_array()))

    def report(self) -> DataFrame:
        """Constraint outcome with its metric flattened into columns."""
        items = []
        for k, check, c, ok in self._constraints():
            v = self.result.value_name(c.analyzer)
            a = c.analyzer
            items.append(
                "named_struct("
                f"'check_name', {sql_literal(check.description)}, "
                f"'check_level', {sql_literal(check.level)}, "
                f"'check_success', `_check{k}`, "
                f"'constraint_success', {ok}, "
                f"'constraint_message', {self._message_sql(c, ok)}, "
                f"'metric_entity', {sql_literal(a.entity)}, "
                f"'metric_name', {sql_literal(a.name)}, "
                f"'metric_instance', {sql_literal(a.instance)}, "
                f"'metric_success', {v} IS NOT NULL, "
                f"'metric_value', coalesce({v}, CAST(0 AS DOUBLE)))"
            )
        return self.frame.select(
            *self._key_cols(), F.inline(F.expr("array(" + ", ".join(items) + ")"))
        )

    def check_results(self) -> DataFrame:
        """Check and constraint statuses as text, with the message."""
        items = [
            "named_struct("
            f"'check', {sql_literal(check.description)}, "
            f"'check_level', {sql_literal(check.level)}, "
            f"'check_status', {self._check_status_sql(k)}, "
            f"'constraint', {sql_literal(c.label)}, "
            f"'constraint_status', CASE WHEN {ok} THEN 'Success' ELSE 'Failure' END, "
            f"'constraint_message', {self._message_sql(c, ok)})"
            for k, check, c, ok in self._constraints()
        ]
        return self.frame.select(
            *self._key_cols(), F.inline(F.expr("array(" + ", ".join(items) + ")"))
        )

    def check_statuses(self) -> DataFrame:
        """One row per check: name, level and status."""
        items = [
            F.struct(
                F.lit(check.description).alias("check_name"),
                F.lit(check.level).alias("check_level"),
                self.check_status(k).alias("status"),
            )
            for k, check in enumerate(self.checks)
        ]
        return self.frame.select(*self._key_cols(), F.inline(F.array(*items)))

    def status(self) -> Column:
        """Overall verdict: the most severe status of any check."""
        worst = F.lit(0)
        for k, check in enumerate(self.checks):
            sev = F.when(self.check_success(k), F.lit(0)).otherwise(
                F.lit(SEVERITY[check.level])
            )
            worst = F.greatest(worst, sev)
        return (
            F.when(worst == SEVERITY[ERROR], F.lit(ERROR))
            .when(worst == SEVERITY[WARNING], F.lit(WARNING))
            .otherwise(F.lit("Success"))
        )

    def verification_status(self) -> DataFrame:
        return self.frame.select(*self._key_cols(), self.status().alias("status"))

    def verification_metrics(self) -> DataFrame:
        """The successfully computed metrics behind the checks, once each."""
        analyzers = unique(c.analyzer for ch in self.checks for c in ch.constraints)
        return (
            self.result.metrics(analyzers)
            .where("success")
            .drop("success")
            .dropDuplicates()
        )


def verify(
    df: DataFrame,
    checks: Iterable[Check],
    keys: Sequence[str] = (),
    extra: Iterable[Analyzer] = (),
) -> Verification:
    """Verify ``checks`` on ``df`` (per group of ``keys`` if given).

    ``extra`` analyzers are computed in the same aggregation, so a profile and
    a verification of the same batch share one scan.
    """
    checks = tuple(checks)
    analyzers = unique(
        [*extra, *[c.analyzer for ch in checks for c in ch.constraints]]
    )
    return Verification(checks, run_analysis(df, analyzers, keys))


def default_checks(
    columns: Sequence[str], amount_column: str = "salary"
) -> tuple[Check, ...]:
    """The stock Error-level suite for a batch of user records.

    * ``Size nonzero``: at least one row;
    * ``Salary positive``: the amount column is NULL or at least 0;
    * ``Fields complete``: every column is free of NULL.
    """
    return (
        Check(ERROR, "Size nonzero").has_size("{v} > 0"),
        Check(ERROR, "Salary positive").is_non_negative(amount_column),
        Check(ERROR, "Fields complete").are_complete(columns),
    )

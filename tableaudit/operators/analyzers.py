"""Analyzers: descriptions of one data-quality metric each.

An analyzer does not compute anything by itself.  It contributes aggregate
*states* (Spark SQL aggregate expressions, as text) to a shared aggregation
and then turns those states into one ``double`` value, or NULL when the value
is undefined.  Text keeps planning cheap: each state is one expression handed
to the session, however many columns a profile covers.  Because every
analyzer is expressed this way, any number of them over one table becomes a
single ``Aggregate`` node, i.e. one scan with partial (map-side)
aggregation, whatever the number of columns.

The states of the scan-based analyzers are re-aggregatable (counts and sums
roll up by ``sum``, HyperLogLog sketches by ``hll_union_agg``), which lets a
profile be computed per file first and rolled up per batch without touching
the rows twice.  ``Uniqueness`` needs the frequency of every value
combination and therefore its own ``groupBy``; the runner plans it separately.

The metric identity (entity, name, instance) and the constraint names follow
the conventions of the declarative data-quality checks this library
implements:

* ``Size``                -> Dataset, Size, ``*``
* ``Completeness(c)``     -> Column, Completeness, ``c``
* ``Compliance(i, p)``    -> Column, Compliance, ``i``
* ``Uniqueness(cs)``      -> Column (one column) or Multicolumn, ``a,b``
* ``Mean(c)``             -> Column, Mean, ``c``
* ``ApproxCountDistinct`` -> Column, ApproxCountDistinct, ``c``
* ``Correlation(a, b)``   -> Multicolumn, Correlation, ``a,b``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a state column re-aggregates when partial profiles are rolled up.
COUNT = "count"
SUM = "sum"
SKETCH = "sketch"


def quoted(name: str) -> str:
    """A top-level field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_ref(name: str) -> Column:
    """A Column for a top-level field, whatever characters its name holds."""
    return F.col(quoted(name))


def find_field(schema: T.StructType, name: str) -> T.StructField | None:
    """Look a top-level field up as Spark resolves names (case-insensitive)."""
    for field in schema.fields:
        if field.name == name:
            return field
    matches = [f for f in schema.fields if f.name.lower() == name.lower()]
    return matches[0] if len(matches) == 1 else None


def _missing(name: str) -> str:
    return f"Input data does not include column {name}!"


def _not_numeric(name: str, dtype: T.DataType) -> str:
    return (
        f"Expected type of column {name} to be one of numeric types, "
        f"but found {dtype.simpleString()} instead!"
    )


def _numeric_precondition(schema: T.StructType, name: str) -> str | None:
    field = find_field(schema, name)
    if field is None:
        return _missing(name)
    if not isinstance(field.dataType, T.NumericType):
        return _not_numeric(name, field.dataType)
    return None


@dataclass(frozen=True)
class Analyzer:
    """Base class; subclasses are frozen so equal analyzers de-duplicate."""

    @property
    def entity(self) -> str:
        return "Column"

    @property
    def name(self) -> str:
        return type(self).__name__

    @property
    def instance(self) -> str:
        raise NotImplementedError

    @property
    def groups_rows(self) -> bool:
        """True when the analyzer needs its own ``groupBy`` (frequencies)."""
        return False

    def describe(self) -> str:
        """Text form used inside constraint names, e.g. ``Completeness(c,None)``."""
        return f"{self.name}({self.instance},None)"

    def precondition(self, df: DataFrame) -> str | None:
        """Reason why the analyzer cannot run on ``df``, or None."""
        return None

    def states(self, df: DataFrame) -> dict[str, tuple[str, str]]:
        """Aggregate states by local name: SQL text and roll-up kind."""
        raise NotImplementedError

    def value(self, s: dict[str, str]) -> str:
        """SQL text of the metric as a double, given the state column names;
        NULL when undefined."""
        raise NotImplementedError

    def undefined_reason(self) -> str:
        return (
            f"Empty state for analyzer {self.describe()}, all input values were NULL."
        )


@dataclass(frozen=True)
class Size(Analyzer):
    """Number of rows."""

    @property
    def entity(self) -> str:
        return "Dataset"

    @property
    def instance(self) -> str:
        return "*"

    def describe(self) -> str:
        return "Size(None)"

    def states(self, df):
        return {"n": ("count(1)", COUNT)}

    def value(self, s):
        return f"CAST({s['n']} AS DOUBLE)"


@dataclass(frozen=True)
class Completeness(Analyzer):
    """Share of rows where the column is not NULL (empty text is present)."""

    column: str

    @property
    def instance(self) -> str:
        return self.column

    def precondition(self, df):
        return None if find_field(df.schema, self.column) else _missing(self.column)

    def states(self, df):
        return {"n": ("count(1)", COUNT), "k": (f"count({quoted(self.column)})", COUNT)}

    def value(self, s):
        return f"CAST(try_divide({s['k']}, {s['n']}) AS DOUBLE)"


@dataclass(frozen=True)
class Compliance(Analyzer):
    """Share of all rows for which a predicate is true; NULL is not true."""

    rule: str
    predicate: str

    @property
    def instance(self) -> str:
        return self.rule

    def describe(self) -> str:
        return f"Compliance({self.rule},{self.predicate},None)"

    def predicate_sql(self, df: DataFrame) -> str:
        return self.predicate

    def precondition(self, df):
        try:
            df.selectExpr(f"CAST(({self.predicate_sql(df)}) AS BOOLEAN)").schema
        except Exception as err:  # analysis errors name the reason
            return f"Can't execute the assertion: {err}".split("\n")[0]
        return None

    def states(self, df):
        satisfied = f"coalesce(CAST(({self.predicate_sql(df)}) AS BOOLEAN), false)"
        return {"n": ("count(1)", COUNT), "k": (f"count_if({satisfied})", COUNT)}

    def value(self, s):
        return f"CAST(try_divide({s['k']}, {s['n']}) AS DOUBLE)"


@dataclass(frozen=True)
class NonNegative(Compliance):
    """Compliance with ``COALESCE(c, 0.0) >= 0``: NULL passes, zero passes.

    A text column (an all-empty CSV column infers as text) is parsed as a
    number; text that does not parse counts as a violation.
    """

    def __init__(self, column: str):
        object.__setattr__(self, "rule", f"{column} is non-negative")
        object.__setattr__(self, "predicate", f"COALESCE({column}, 0.0) >= 0")
        object.__setattr__(self, "column", column)

    @property
    def name(self) -> str:
        return "Compliance"

    def predicate_sql(self, df):
        field = find_field(df.schema, self.column)
        col = quoted(self.column)
        if field is not None and isinstance(field.dataType, T.StringType):
            return f"({col} IS NULL OR try_cast({col} AS DOUBLE) >= 0)"
        return f"coalesce(CAST({col} AS DOUBLE), 0.0) >= 0"

    def precondition(self, df):
        field = find_field(df.schema, self.column)
        if field is None:
            return _missing(self.column)
        if not isinstance(field.dataType, (T.NumericType, T.StringType)):
            return _not_numeric(self.column, field.dataType)
        return None


@dataclass(frozen=True)
class Uniqueness(Analyzer):
    """Share of rows whose value combination occurs exactly once.

    Rows where every listed column is NULL are left out; inside a combination
    NULL equals NULL.
    """

    columns: tuple[str, ...]

    def __init__(self, columns: str | tuple[str, ...] | list[str]):
        cols = (columns,) if isinstance(columns, str) else tuple(columns)
        object.__setattr__(self, "columns", cols)

    @property
    def entity(self) -> str:
        return "Column" if len(self.columns) == 1 else "Multicolumn"

    @property
    def instance(self) -> str:
        return ",".join(self.columns)

    @property
    def groups_rows(self) -> bool:
        return True

    def describe(self) -> str:
        return f"Uniqueness(List({', '.join(self.columns)}),None)"

    def precondition(self, df):
        for c in self.columns:
            if find_field(df.schema, c) is None:
                return _missing(c)
        return None

    def frequencies(self, df: DataFrame, keys: list[Column]) -> DataFrame:
        """Row count of every value combination (per group of ``keys``)."""
        cols = [column_ref(c) for c in self.columns]
        any_present = F.lit(False)
        for c in cols:
            any_present = any_present | c.isNotNull()
        return (
            df.where(any_present)
            .groupBy(*keys, *[c.alias(f"_u{i}") for i, c in enumerate(cols)])
            .agg(F.count(F.lit(1)).alias("_cnt"))
        )

    def ratio(self) -> Column:
        """Aggregate over ``frequencies`` giving the metric value."""
        return F.try_divide(
            F.count_if(F.col("_cnt") == 1), F.sum("_cnt")
        ).cast("double")


@dataclass(frozen=True)
class Mean(Analyzer):
    """Mean of the non-NULL values of a numeric column."""

    column: str

    @property
    def instance(self) -> str:
        return self.column

    def precondition(self, df):
        return _numeric_precondition(df.schema, self.column)

    def states(self, df):
        col = f"CAST({quoted(self.column)} AS DOUBLE)"
        return {"s": (f"sum({col})", SUM), "k": (f"count({col})", COUNT)}

    def value(self, s):
        return f"CAST(try_divide({s['s']}, {s['k']}) AS DOUBLE)"


@dataclass(frozen=True)
class ApproxCountDistinct(Analyzer):
    """Estimated number of distinct non-NULL values (HyperLogLog sketch).

    ``lg_config_k`` 12 gives a relative standard error near 1.6%; the sketch
    is mergeable, so a hot value or a hot group only costs one sketch per
    partition before the shuffle.
    """

    column: str
    lg_config_k: int = 12

    @property
    def instance(self) -> str:
        return self.column

    def describe(self) -> str:
        return f"ApproxCountDistinct({self.column},None)"

    def precondition(self, df):
        return None if find_field(df.schema, self.column) else _missing(self.column)

    def states(self, df):
        # The sketch is fed a 64-bit hash of each non-NULL value: every type
        # is accepted and empty text counts as a value like any other.
        col = quoted(self.column)
        hashed = f"CASE WHEN {col} IS NOT NULL THEN xxhash64({col}) END"
        return {"h": (f"hll_sketch_agg({hashed}, {int(self.lg_config_k)})", SKETCH)}

    def value(self, s):
        return f"CAST(hll_sketch_estimate({s['h']}) AS DOUBLE)"


@dataclass(frozen=True)
class Correlation(Analyzer):
    """Pearson correlation over the rows where both columns are non-NULL."""

    first: str
    second: str

    @property
    def entity(self) -> str:
        return "Multicolumn"

    @property
    def instance(self) -> str:
        return f"{self.first},{self.second}"

    def describe(self) -> str:
        return f"Correlation({self.first},{self.second},None)"

    def precondition(self, df):
        return _numeric_precondition(df.schema, self.first) or _numeric_precondition(
            df.schema, self.second
        )

    def states(self, df):
        a = f"CAST({quoted(self.first)} AS DOUBLE)"
        b = f"CAST({quoted(self.second)} AS DOUBLE)"
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        x = f"CASE WHEN {both} THEN {a} END"
        y = f"CASE WHEN {both} THEN {b} END"
        return {
            "c": (f"covar_pop({x}, {y})", ""),
            "sx": (f"stddev_pop({x})", ""),
            "sy": (f"stddev_pop({y})", ""),
        }

    def value(self, s):
        return f"CAST(try_divide({s['c']}, {s['sx']} * {s['sy']}) AS DOUBLE)"

    def undefined_reason(self) -> str:
        return (
            f"Empty state for analyzer {self.describe()}, "
            "no complete pairs or zero variance."
        )

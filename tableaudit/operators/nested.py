"""Flattening structs and expanding maps into columns.

Flattening is decided from the schema alone and becomes one projection: every
struct leaf, to any depth and in schema order, turns into a top-level column
named by its path joined with ``sep`` (a dot inside a field name becomes
``_``).  Arrays and maps stay whole and the row count never changes.

Expanding a map needs its keys, which are data.  ``map_keys`` finds them with
one distributed ``distinct`` (each partition de-duplicates before the
shuffle) and only the distinct keys, at most ``max_keys`` of them, reach the
driver; the projection that follows is again a single ``select``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators.analyzers import column_ref

SEP = "__"


def _path_column(steps: Sequence[str]) -> Column:
    col = column_ref(steps[0])
    for step in steps[1:]:
        col = col.getField(step)
    return col


def flat_name(steps: Sequence[str], sep: str = SEP) -> str:
    """Column name of a leaf path: steps joined by ``sep``, dots become ``_``."""
    return sep.join(s.replace(".", "_") for s in steps)


def leaf_steps(schema: T.StructType) -> list[tuple[str, ...]]:
    """Every non-struct leaf as a tuple of field names, depth-first."""
    out: list[tuple[str, ...]] = []

    def walk(prefix: tuple[str, ...], struct: T.StructType) -> None:
        for field in struct.fields:
            path = (*prefix, field.name)
            if isinstance(field.dataType, T.StructType):
                walk(path, field.dataType)
            else:
                out.append(path)

    walk((), schema)
    return out


def path_text(steps: Sequence[str]) -> str:
    """Dotted path, with backticks around names that hold a dot or backtick."""
    return ".".join(
        f"`{s.replace('`', '``')}`" if ("." in s or "`" in s) else s for s in steps
    )


def leaf_paths(schema: T.StructType) -> list[str]:
    """Dotted text of every leaf path, as ``select`` accepts it."""
    return [path_text(p) for p in leaf_steps(schema)]


_STEP = re.compile(r"`((?:[^`]|``)*)`|([^.`]+)")


def parse_path(text: str) -> tuple[str, ...]:
    """Split a dotted path into field names; backticks quote dots."""
    steps = []
    pos = 0
    while pos < len(text):
        m = _STEP.match(text, pos)
        if not m:
            raise ValueError(f"bad path {text!r}")
        steps.append(m.group(1).replace("``", "`") if m.group(1) is not None else m.group(2))
        pos = m.end()
        if pos < len(text):
            if text[pos] != ".":
                raise ValueError(f"bad path {text!r}")
            pos += 1
    return tuple(steps)


def _check_names(names: Iterable[str]) -> None:
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"flattened column name {n!r} occurs twice")
        seen.add(n)


def flatten_columns(schema: T.StructType, sep: str = SEP) -> list[Column]:
    """The projection that flattens every struct of ``schema``."""
    steps = leaf_steps(schema)
    names = [flat_name(s, sep) for s in steps]
    _check_names(names)
    return [_path_column(s).alias(n) for s, n in zip(steps, names)]


def flatten(
    df: DataFrame, sep: str = SEP, paths: Iterable[str] | None = None
) -> DataFrame:
    """Flatten all structs of ``df`` into top-level columns (one projection).

    A NULL struct gives NULL in all its leaves.  With ``paths`` only those
    dotted leaf paths are projected.  Raises if two flattened names
    coincide.
    """
    if paths is not None:
        return select_paths(df, paths, sep)
    return df.select(*flatten_columns(df.schema, sep))


def select_paths(df: DataFrame, paths: Iterable[str], sep: str = SEP) -> DataFrame:
    """Project the given dotted leaf paths under flat names."""
    steps = [parse_path(p) for p in paths]
    names = [flat_name(s, sep) for s in steps]
    _check_names(names)
    return df.select(*[_path_column(s).alias(n) for s, n in zip(steps, names)])


def map_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct keys of a map column over all rows, as column ``key``."""
    return (
        df.select(F.explode(F.map_keys(column_ref(column))).alias("key"))
        .distinct()
    )


def discover_keys(df: DataFrame, column: str, max_keys: int | None = None) -> list[str]:
    """The distinct map keys, sorted as text.

    The output schema of an expansion depends on these keys, so this is the
    one eager step.  Only distinct keys are collected.  A caller that cannot
    use more than ``max_keys`` columns may set that limit to get an error.
    """
    keys = map_keys(df, column)
    rows = (keys if max_keys is None else keys.limit(max_keys + 1)).collect()
    if max_keys is not None and len(rows) > max_keys:
        raise ValueError(
            f"map column {column!r} has more than {max_keys} distinct keys"
        )
    return sorted(r["key"] for r in rows)


def map_key_columns(
    column: str, keys: Iterable[str], sep: str = SEP, source: Column | None = None
) -> list[Column]:
    """One column ``<column><sep><key>`` per key, keys sorted as text.

    A key that is absent, or maps to NULL, gives NULL.
    """
    src = column_ref(column) if source is None else source
    return [
        F.try_element_at(src, F.lit(k)).alias(f"{column}{sep}{k}")
        for k in sorted(keys)
    ]


def expand_map(
    df: DataFrame,
    column: str,
    keys: Iterable[str] | None = None,
    sep: str = SEP,
    max_keys: int | None = None,
) -> DataFrame:
    """Append one column per map key after all existing columns.

    Keys are discovered over all rows unless given.  The map column stays.
    Raises if a new name equals an existing column name.
    """
    found = discover_keys(df, column, max_keys) if keys is None else sorted(keys)
    cols = map_key_columns(column, found, sep)
    _check_names([*df.columns, *[f"{column}{sep}{k}" for k in found]])
    return df.select("*", *cols)


def flatten_and_expand(
    df: DataFrame,
    map_column: str,
    keys: Iterable[str] | None = None,
    sep: str = SEP,
    max_keys: int | None = None,
) -> DataFrame:
    """Flatten every struct, then expand one (flattened) map column."""
    return expand_map(flatten(df, sep), map_column, keys, sep, max_keys)

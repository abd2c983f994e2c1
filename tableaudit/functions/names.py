"""Column builders for the nested ``name`` record of a person.

All of them are native expressions (no Python UDF), so they stay inside
whole-stage code generation and need no data movement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, NULL parts left out.

    NULL only when both parts are NULL; an empty last name still adds the
    space.  Text is neither trimmed nor case-changed.
    """
    f, l = _col(first), _col(last)
    return F.when(f.isNull() & l.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", f, l)
    )


def code_points(text: str | Column) -> Column:
    """Array of the Unicode code points of ``text``, each as a string.

    A character outside the Basic Multilingual Plane is one element; empty
    text gives an empty array and NULL gives NULL.
    """
    return F.regexp_extract_all(_col(text), F.lit("(?s)(.)"), 1)


def char_position_map(text: str | Column) -> Column:
    """Map from zero-based position (as decimal text) to code point."""
    return F.map_from_entries(
        F.transform(
            code_points(text),
            lambda ch, i: F.struct(i.cast("string").alias("key"), ch.alias("value")),
        )
    )


def name_components(first: str | Column, last: str | Column) -> Column:
    """``[full, first, last]``; always three elements, NULLs kept."""
    f, l = _col(first), _col(last)
    return F.array(full_name(f, l), f, l)


def name_struct(first: str | Column, last: str | Column) -> Column:
    """The nested name record built from first and last name.

    ``{full, first, last, last_letters, components, name: {full, first, last}}``;
    the record itself is never NULL.
    """
    f, l = _col(first), _col(last)
    full = full_name(f, l)
    return F.struct(
        full.alias("full"),
        f.alias("first"),
        l.alias("last"),
        char_position_map(l).alias("last_letters"),
        F.array(full, f, l).alias("components"),
        F.struct(full.alias("full"), f.alias("first"), l.alias("last")).alias("name"),
    )


def key_value_line(key: str | Column, value: str | Column) -> Column:
    """``Key: <k>, Value: <v>`` for one record."""
    return F.format_string("Key: %s, Value: %s", _col(key), _col(value))

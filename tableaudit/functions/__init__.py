"""Column builders: native expressions, no Python UDFs."""

from tableaudit.functions.names import (
    char_position_map,
    code_points,
    full_name,
    key_value_line,
    name_components,
    name_struct,
)

__all__ = [
    "char_position_map",
    "code_points",
    "full_name",
    "key_value_line",
    "name_components",
    "name_struct",
]

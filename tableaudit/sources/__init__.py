"""Readers and writers for the formats an audit meets."""

from tableaudit.sources.formats import (
    AVRO,
    read,
    read_avro,
    read_csv,
    read_json,
    write,
)
from tableaudit.sources.scratch import materialize, scratch_path
from tableaudit.sources.tables import read_table

__all__ = [
    "AVRO",
    "read",
    "read_avro",
    "read_csv",
    "read_json",
    "read_table",
    "materialize",
    "scratch_path",
    "write",
]

"""Sinks: file outputs in any format and mode, and tables published by name."""

from ledgerflow.sinks.files import parse_save_mode, write_file
from ledgerflow.sinks.tables import (
    append_table,
    conform_append,
    inspect_table,
    overwrite_table,
    read_keyed_table,
    refresh_table,
    register_table,
    table_versions,
    upsert_table,
)

__all__ = [
    "parse_save_mode",
    "write_file",
    "append_table",
    "conform_append",
    "inspect_table",
    "overwrite_table",
    "read_keyed_table",
    "refresh_table",
    "register_table",
    "table_versions",
    "upsert_table",
]

"""Sources: delimited and format-named file scans, period templates, table readers."""
from ledgerflow.sources.tables import read_table, yearly_file, yearly_files

__all__ = [
    "read_table",
    "yearly_file",
    "yearly_files",
]

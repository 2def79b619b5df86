"""Relational operators of the dataflows and audit jobs, as DataFrame compositions."""

from ledgerflow.operators.fields import add_fields, filter_rows, rename_column
from ledgerflow.operators.history import validity_intervals
from ledgerflow.operators.joins import full_outer_join, merge_by_key
from ledgerflow.operators.keys import dedup_by_key, duplicate_keys, group_first, pick_per_key
from ledgerflow.operators.ranking import rank_desc, top_k

__all__ = [
    "add_fields",
    "filter_rows",
    "rename_column",
    "validity_intervals",
    "full_outer_join",
    "merge_by_key",
    "dedup_by_key",
    "duplicate_keys",
    "group_first",
    "pick_per_key",
    "rank_desc",
    "top_k",
]

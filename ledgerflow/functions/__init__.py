"""Column expressions shared by the operators and jobs."""

from ledgerflow.functions.parsing import lenient_int, unparsable_reason
from ledgerflow.functions.text import normalized_label, normalized_name, nfc, strip_spaces

__all__ = [
    "lenient_int",
    "unparsable_reason",
    "nfc",
    "strip_spaces",
    "normalized_name",
    "normalized_label",
]

"""Column functions and distribution helpers used across the library."""

from tidemark.functions.columns import (
    BRIDGE_DATE, KEY_DATE, OPEN_END, SALES_DATE, active_flag, code_of_key, composite_key,
    is_flag, open_ended, parse_date, same_tuple, to_whole_number, version_sid, week_start,
)
from tidemark.functions.distribution import checkpoint_dir, cut_lineage

__all__ = [
    "BRIDGE_DATE", "KEY_DATE", "OPEN_END", "SALES_DATE", "active_flag", 
    "checkpoint_dir", "code_of_key", "composite_key", "cut_lineage", "is_flag", "open_ended",
    "parse_date", "same_tuple", "to_whole_number", "version_sid", "week_start",
]

"""Column expressions shared by the operators and roster stages."""

from crewline.functions.expressions import (
    case_label,
    date_offset,
    fill_null,
    hour_of_day,
    in_list,
    month_label,
    newest_first,
    not_in_list,
    seconds_of_day,
    stamp_key,
    stamp_ties,
    valid_padded_time,
    version_stamp,
)

__all__ = [
    "case_label",
    "date_offset",
    "fill_null",
    "hour_of_day",
    "in_list",
    "month_label",
    "newest_first",
    "not_in_list",
    "seconds_of_day",
    "stamp_key",
    "stamp_ties",
    "valid_padded_time",
    "version_stamp",
]

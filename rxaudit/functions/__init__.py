"""Column expressions: keys, dates, rates and rules, built from Spark built-ins."""

from rxaudit.functions.dates import (
    appointment_label,
    as_date,
    closed_end,
    in_period,
    parse_cell_date,
    parse_cell_timestamp,
    period_start,
    week_start,
)
from rxaudit.functions.names import (
    booking_person_key,
    cabinet_id_of_file,
    file_base_name,
    file_stem,
    forgiving_name,
    is_summary_row,
    is_valid_snils,
    normalized_snils,
    prescription_person_key,
)
from rxaudit.functions.rates import (
    division_of,
    least_count_for_percent,
    next_band,
    rating_points,
    whole_percent,
)

__all__ = [
    "appointment_label",
    "as_date",
    "booking_person_key",
    "cabinet_id_of_file",
    "closed_end",
    "division_of",
    "file_base_name",
    "file_stem",
    "forgiving_name",
    "in_period",
    "is_summary_row",
    "is_valid_snils",
    "least_count_for_percent",
    "next_band",
    "normalized_snils",
    "parse_cell_date",
    "parse_cell_timestamp",
    "period_start",
    "prescription_person_key",
    "rating_points",
    "week_start",
    "whole_percent",
]

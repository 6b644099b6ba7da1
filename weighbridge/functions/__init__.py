"""Column expressions shared by the reports: all built-in, so they stay inside
whole-stage code generation."""

from weighbridge.functions.dates import (
    day_label, day_of_text, iso_week_start, text_in_day_range, time_of_text,
)
from weighbridge.functions.text import blank_to_null, has_defect_name, is_blank
from weighbridge.functions.numbers import parse_price_text
from weighbridge.functions.durations import hms_text, wrapped_seconds

__all__ = [
    "blank_to_null", "day_label", "day_of_text", "has_defect_name", "hms_text",
    "is_blank", "iso_week_start", "parse_price_text", "text_in_day_range",
    "time_of_text", "wrapped_seconds",
]

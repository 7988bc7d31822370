"""Column expressions shared by the operators (text, numbers, dates, statistics)."""

from panelcast.functions.text import (
    clean_text_key,
    normalize_label,
    snake_case,
    snake_case_name,
    strip_ws,
    title_case,
)
from panelcast.functions.numbers import finite_or_null, integral_year, parse_number
from panelcast.functions.dates import event_year, iso_report_year
from panelcast.functions.quantiles import exact_quantiles

__all__ = [
    "clean_text_key",
    "event_year",
    "exact_quantiles",
    "finite_or_null",
    "integral_year",
    "iso_report_year",
    "normalize_label",
    "parse_number",
    "snake_case",
    "snake_case_name",
    "strip_ws",
    "title_case",
]

"""Column expressions shared by the reports. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from postventa.functions.expressions import (
    compared_text,
    days_between,
    fiscal_number,
    hours_between,
    money_text,
    month_start,
    normalized_code,
    normalized_vin,
    ntz_literal,
    on_days,
    spanish_text,
    text_after_dash,
    to_integer,
    year_from_text,
)

__all__ = [
    "compared_text",
    "days_between",
    "fiscal_number",
    "hours_between",
    "money_text",
    "month_start",
    "normalized_code",
    "normalized_vin",
    "ntz_literal",
    "on_days",
    "spanish_text",
    "text_after_dash",
    "to_integer",
    "year_from_text",
]

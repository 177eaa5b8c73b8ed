"""Column expressions shared by every operator: coercion, ratios, calendar, formats."""

from adlens.functions.calendar import day_name, iso_day_number, iso_week, iso_week_year, month_name
from adlens.functions.formats import count_text, currency, percentage, ratio_text
from adlens.functions.numeric import (
    DECIMAL_TEXT,
    MONEY,
    is_decimal_text,
    parse_count,
    parse_money,
    parsed_value,
)
from adlens.functions.ratios import div, div0, money, per_mille, ratio, ratio0

__all__ = [
    "DECIMAL_TEXT",
    "MONEY",
    "count_text",
    "currency",
    "day_name",
    "div",
    "div0",
    "is_decimal_text",
    "iso_day_number",
    "iso_week",
    "iso_week_year",
    "money",
    "month_name",
    "parse_count",
    "parse_money",
    "parsed_value",
    "per_mille",
    "percentage",
    "ratio",
    "ratio0",
    "ratio_text",
]

"""Column-level building blocks: every function takes and returns a Column."""

from bloomstar.functions.dates import month_label, order_month, parse_date
from bloomstar.functions.money import format_price, line_margin, line_sales, round_cents
from bloomstar.functions.parsing import (
    is_integer,
    is_positive_integer,
    price_decimal,
    price_for_rounding,
    price_value,
    quantity_value,
)
from bloomstar.functions.text import UNICODE_WHITESPACE, strip_text

__all__ = [
    "UNICODE_WHITESPACE",
    "format_price",
    "is_integer",
    "is_positive_integer",
    "line_margin",
    "line_sales",
    "month_label",
    "order_month",
    "parse_date",
    "price_decimal",
    "price_for_rounding",
    "price_value",
    "quantity_value",
    "round_cents",
    "strip_text",
]

"""Exact decimal money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomstar.functions._col import as_col


def line_sales(quantity: "Column | str", unit_price: "Column | str") -> Column:
    """quantity * unit_price; int x decimal(18,2) gives decimal(29,2), no rounding."""
    return as_col(quantity) * as_col(unit_price)


def line_margin(quantity: "Column | str", unit_price: "Column | str", cost: "Column | str") -> Column:
    """quantity * (unit_price - cost): an amount, negative for a loss; decimal(30,2)."""
    return as_col(quantity) * (as_col(unit_price) - as_col(cost))


def round_cents(amount: "Column | str") -> Column:
    """Round half up to two decimals (Spark's round is HALF_UP)."""
    return F.round(as_col(amount), 2)


def format_price(amount: "Column | str") -> Column:
    """'$' and exactly two decimals, no thousands separator: 1234.5 -> '$1234.50'."""
    return F.concat(F.lit("$"), as_col(amount).cast("decimal(18,2)").cast("string"))

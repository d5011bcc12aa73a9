"""Parsing of numbers typed into the order form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomstar.functions.text import strip_text

# Optional sign and ASCII digits: '3.5', 'two', '1,000' and '' do not parse.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal or exponent notation: '12.5', '.5', '1.', '1e16', '-2.5E-3'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_PATTERN = r"^[+-]?nan\z"
POSITIVE_INF_PATTERN = r"^[+]?inf(inity)?\z"
NEGATIVE_INF_PATTERN = r"^-inf(inity)?\z"

# Wide enough for 18 integer digits (so overflow past 16 is detectable after
# rounding) and 20 fraction digits (so half-up rounding to cents is exact).
EXACT_PRICE_TYPE = "decimal(38,20)"


def quantity_value(text: "Column | str") -> Column:
    """BIGINT named by the text after trimming, or NULL (also past 64 bits)."""
    t = strip_text(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def price_value(text: "Column | str") -> Column:
    """DOUBLE named by the text after trimming; nan and inf in any case; else NULL."""
    t = strip_text(text)
    low = F.lower(t)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(low.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(low.rlike(POSITIVE_INF_PATTERN), F.lit(float("inf")))
        .when(low.rlike(NEGATIVE_INF_PATTERN), F.lit(float("-inf")))
    )


def is_integer(text: "Column | str") -> Column:
    """Whether the trimmed text is a whole number, of any size."""
    return F.coalesce(strip_text(text).rlike(INTEGER_PATTERN), F.lit(False))


def is_positive_integer(text: "Column | str") -> Column:
    """Whether the trimmed text is a whole number above zero, of any size."""
    return F.coalesce(strip_text(text).rlike(r"^[+]?[0-9]*[1-9][0-9]*\z"), F.lit(False))


def _exponent_written_out(text: Column) -> Column:
    """A number in exponent notation as plain decimals, cut after the third; NULL from 10^25 on."""
    def part(n: int) -> Column:
        return F.regexp_extract(text, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\z", n)

    digits = F.ltrim(F.concat(part(2), part(3)), F.lit("0"))
    # A huge exponent is as good as 10^9, as no price has that many digits.
    exponent = F.coalesce(part(4).try_cast("int"), F.when(part(4).startswith("-"), -10**9).otherwise(10**9))
    point = (exponent - F.length(part(3)) + F.length(digits)).cast("int")
    spread = F.concat(F.repeat(F.lit("0"), F.least(-point, F.lit(3))), digits, F.repeat(F.lit("0"), F.lit(28)))
    whole = F.greatest(point, F.lit(0))
    return F.when(point <= 25, F.concat(part(1), F.lit("0"), F.substring(spread, 1, whole), F.lit("."), F.substring(spread, whole + 1, 3)))


def price_for_rounding(text: "Column | str") -> Column:
    """As ``price_decimal``, cut after the third decimal, which alone decides how the price rounds to cents."""
    t = strip_text(text)
    plain = F.when(t.rlike("[eE]"), _exponent_written_out(t)).otherwise(F.regexp_replace(t, r"^([+-]?[0-9]*\.[0-9]{3})[0-9]+\z", "$1"))
    return F.when(t.rlike(DECIMAL_PATTERN), plain.try_cast(EXACT_PRICE_TYPE))


def price_decimal(text: "Column | str") -> Column:
    """Exact decimal value of a finite price text (no binary float in between)."""
    t = strip_text(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(EXACT_PRICE_TYPE))

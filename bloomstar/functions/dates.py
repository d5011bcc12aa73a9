"""Order-date parsing and month keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomstar.functions._col import as_col


def parse_date(col: "Column | str") -> Column:
    """Text -> DATE when it names a real Gregorian date in years 0001-9999, else NULL.

    The text must be four digits, '-', one or two digits, '-', one or two
    digits and nothing else, so month and day may be unpadded (``2024-3-7``)
    while surrounding spaces, times, other separators and impossible days
    (``2024-02-30``) give NULL.  The cast to DATE reads the parts; the checks
    refuse what it accepts beyond this form: signs, white space, longer years,
    missing days and times.
    """
    c = as_col(col)
    date = c.try_cast("date")
    form = (
        F.length(c).between(8, 10)
        & (F.substring(c, 5, 1) == F.lit("-"))
        & c.substr(1, 1).between("0", "9")
        & F.right(c, F.lit(1)).between("0", "9")
        & ~c.contains(" ") & ~c.contains("T")
    )
    return F.when(form & (date >= F.lit("0001-01-01").cast("date")), date)


def order_month(col: "Column | str") -> Column:
    """First day of the date's month; keeps the year, so it sorts and groups correctly."""
    return F.trunc(as_col(col), "month")


def month_label(col: "Column | str") -> Column:
    """``yyyy-MM`` text of a date, NULL for NULL."""
    return F.date_format(as_col(col), "yyyy-MM")

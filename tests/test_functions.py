"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from bloomstar.functions import (
    UNICODE_WHITESPACE, format_price, parse_date, price_decimal, price_for_rounding, price_value, quantity_value,
    round_cents, strip_text,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_whitespace_set_matches_python():
    assert len(UNICODE_WHITESPACE) == 29
    assert all(c.isspace() for c in UNICODE_WHITESPACE)
    assert "​" not in UNICODE_WHITESPACE  # zero-width space is not white space


def test_strip_text_matches_python_strip(spark):
    values = ["\t W1 ", "　web ", "  ", "", None, "a b", "​x", "\nweb\u0085", "x "]
    got = [r[0] for r in one_col(spark, values).select(strip_text("v")).collect()]
    assert got == [None if v is None else v.strip() for v in values]


def test_parse_date_accepts_only_real_dates(spark):
    cases = {
        "2024-3-7": dt.date(2024, 3, 7), "2024-02-29": dt.date(2024, 2, 29),
        "2024-02-30": None, "2025-02-29": None, "31/12/2024": None, " 2024-05-06": None,
        "2024-05-06 ": None, "2024-05-06T10:00:00": None, "0000-01-01": None, "": None,
        "2024": None, "2024-01": None, "0001-01-01": dt.date(1, 1, 1), "9999-12-31": dt.date(9999, 12, 31),
        "2024-13-01": None, "2024-00-10": None, "2024-001-01": None, "+2024-01-01": None,
        "2024-05-06\n": None, "N/A": None, "2024-3-7T1": None, "2024-3-7 1": None, "2024-3-7Z": None,
        "12024-3-7": None, "-2024-3-7": None, "2024-3-": None, "2024-3-٧": None, None: None,
    }
    rows = one_col(spark, list(cases)).select("v", parse_date("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_quantity_parsing(spark):
    cases = {"3": 3, " 7\t": 7, "+5": 5, "-1": -1, "007": 7, "3.5": None, "two": None,
             "1,000": None, "": None, "2147483648": 2147483648,
             "99999999999999999999": None, "3 units": None, " 12　": 12}
    rows = one_col(spark, list(cases)).select("v", quantity_value("v").alias("q")).collect()
    assert {r.v: r.q for r in rows} == cases


def test_price_parsing(spark):
    cases = {"12.50": 12.5, "12,50": None, "$12.00": None, "1e16": 1e16, ".5": 0.5, "1.": 1.0,
             "-5.50": -5.5, "": None, "abc": None, "inf": math.inf, "-Infinity": -math.inf,
             " 9.999 ": 9.999}
    rows = one_col(spark, list(cases) + ["NaN", "-nan"]).select("v", price_value("v").alias("p")).collect()
    got = {r.v: r.p for r in rows}
    assert math.isnan(got.pop("NaN")) and math.isnan(got.pop("-nan"))
    assert got == cases


def test_exact_price_rounds_half_up(spark):
    rows = one_col(spark, ["1.005", "0.004", "0.015", "12.345", "NaN", "1e16"]).select(
        "v", round_cents(price_decimal("v")).alias("c")).collect()
    got = {r.v: r.c for r in rows}
    assert got["1.005"] == Decimal("1.01")
    assert got["0.004"] == Decimal("0.00")
    assert got["0.015"] == Decimal("0.02")
    assert got["12.345"] == Decimal("12.35")
    assert got["NaN"] is None
    assert got["1e16"] == Decimal("10000000000000000.00")


def test_format_price(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("0.01"),), (Decimal("12"),)],
                               "v decimal(18,2)")
    assert [r[0] for r in df.select(format_price("v")).collect()] == ["$1234.50", "$0.01", "$12.00"]


def test_format_price_null(spark):
    df = spark.createDataFrame([(None,)], "v decimal(18,2)")
    assert df.select(format_price(F.col("v"))).first()[0] is None


def test_prices_in_exponent_notation_round_once(spark):
    cases = {"4.99999999999999999999999e-3": "0.00", "5e-3": "0.01", "1.005e0": "1.01", "1.2345E2": "123.45", ".5e1": "5.00", "12e+2": "1200.00", "0.0000012e9": "1200.00",
             "1e-999999999999": "0.00", "1e999999999999": None, "1e16": "10000000000000000.00", "1e30": None, "-1.5e-2": "-0.02", "00012.e-1": "1.20", "0e5": "0.00"}
    rows = one_col(spark, list(cases)).select("v", round_cents(price_for_rounding("v")).cast("string").alias("c")).collect()
    assert {r.v: r.c for r in rows} == {k: v for k, v in cases.items()}

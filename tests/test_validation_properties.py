"""Validation against a plain-Python statement of the same rules, on generated forms.

The forms are made up for the tests: random mixes of valid values, padding
with Unicode spaces, malformed numbers, impossible dates and unknown keys.
"""

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from bloomstar.operators import validation
from bloomstar.sources.schemas import ORDER_SUBMISSIONS

CUSTOMERS = {"C1", "C2"}
SKUS = {"S1", "S2"}
SPACES = ["", " ", "\t", " ", "　", " ", "\n"]
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_date(text):
    if text is None or not DATE_RE.fullmatch(text) or text[:4] == "0000":
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def py_code(form, strict=False):
    """The first failing rule, written directly from the rules."""
    def strip(x):
        return None if x is None else x.strip()

    q_text, p_text = strip(form["quantity"]), strip(form["unit_price"])
    q = int(q_text) if q_text is not None and INT_RE.fullmatch(q_text) else None
    p, exact = None, None
    if p_text is not None:
        low = p_text.lower()
        if DEC_RE.fullmatch(p_text):
            p, exact = float(p_text), Decimal(p_text)
        elif re.fullmatch(r"[+-]?nan", low):
            p = math.nan
        elif re.fullmatch(r"[+]?inf(inity)?", low):
            p = math.inf
        elif re.fullmatch(r"-inf(inity)?", low):
            p = -math.inf
    t = {k: strip(form[k]) for k in ("order_id", "customer_id", "sku", "channel")}
    if q is None or p is None:
        return "malformed"
    if any(not v for v in t.values()) or not form["order_date"]:
        return "required"
    for k, limit in (("order_id", 20), ("customer_id", 20), ("sku", 20), ("channel", 50)):
        if len(t[k]) > limit:
            return f"{k}_too_long"
    if q <= 0:
        return "quantity_not_positive"
    if not (p > 0 or math.isnan(p)):
        return "price_not_positive"
    if strict and (exact is None or exact != exact.quantize(Decimal("0.01"))):
        if math.isnan(p) or math.isinf(p):
            return "price_not_cents"
        if exact is not None:
            return "price_not_cents"
    if py_date(form["order_date"]) is None:
        return "bad_date"
    if t["customer_id"] not in CUSTOMERS:
        return "unknown_customer"
    if t["sku"] not in SKUS:
        return "unknown_sku"
    try:
        cents = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if exact is not None else None
    except InvalidOperation:
        cents = None
    if not (-(2**31) <= q < 2**31) or cents is None or not (0 < cents < Decimal(10) ** 16):
        return "not_storable"
    return None


def padded(values):
    return st.tuples(st.sampled_from(SPACES), st.sampled_from(values), st.sampled_from(SPACES)).map(
        lambda t: None if t[1] is None else t[0] + t[1] + t[2])


FORMS = st.fixed_dictionaries({
    "order_id": padded(["W1", "x" * 20, "x" * 21, "", None]),
    "customer_id": padded(["C1", "C2", "c1", "C9", "", None]),
    "sku": padded(["S1", "S2", "S9", None]),
    "quantity": padded(["2", "+3", "-1", "0", "3.5", "two", "2147483648", "99999999999999999999", None]),
    "unit_price": padded(["9.99", "1.005", "0.004", "0", "-1", "NaN", "inf", "-inf", "1e16", "12,50",
                          ".5", "1.", "2.5E1", "0.015", None]),
    "order_date": st.sampled_from(["2025-01-05", "2025-1-5", "2024-02-29", "2025-02-29", "0000-01-01",
                                   " 2025-01-05", "2025-01-05 10:00", "", None]),
    "channel": padded(["web", "x" * 50, "x" * 51, "   ", None]),
})


@settings(max_examples=25, deadline=None)
@given(st.lists(FORMS, min_size=1, max_size=40), st.booleans())
def test_codes_match_plain_rules(spark, forms, strict):
    rows = [(i + 1, dt.datetime(2025, 1, 1), f["order_id"], f["customer_id"], f["sku"], f["quantity"],
             f["unit_price"], f["order_date"], f["channel"]) for i, f in enumerate(forms)]
    subs = spark.createDataFrame(rows, ORDER_SUBMISSIONS)
    ck = spark.createDataFrame([(c,) for c in sorted(CUSTOMERS)], "customer_id string")
    sk = spark.createDataFrame([(s,) for s in sorted(SKUS)], "sku string")
    got = {r.seq: r.error_code for r in
           validation.validate_orders(subs, ck, sk, strict_cents=strict).select("seq", "error_code").collect()}
    expected = {i + 1: py_code(f, strict) for i, f in enumerate(forms)}
    assert got == expected

"""Intake validation: one case per rule, in order, on hand-made forms.

The forms are made up for the tests.  Each starts from one valid form and
changes one or two fields.
"""

from decimal import Decimal as D

import datetime as dt
import pytest

from bloomstar.operators import intake, validation
from bloomstar.operators import model as m
from bloomstar.sources.schemas import ORDER_SUBMISSIONS
from tests.fixtures import load_star

BASE = {"order_id": "W1", "customer_id": "C1", "sku": "S1", "quantity": "2", "unit_price": "9.99",
        "order_date": "2025-01-05", "channel": "web"}
RECEIVED = dt.datetime(2025, 3, 1, 12, 0, 0)

CASES = [
    ({}, None),
    ({"order_id": "\t W1 "}, None),
    ({"order_id": " " + "x" * 20 + "　"}, None),
    ({"quantity": "two"}, "malformed"),
    ({"quantity": "3.5"}, "malformed"),
    ({"quantity": None}, "malformed"),
    ({"unit_price": "12,50"}, "malformed"),
    ({"channel": "   "}, "required"),
    ({"order_date": ""}, "required"),
    ({"sku": None}, "required"),
    ({"order_id": "x" * 21}, "order_id_too_long"),
    ({"customer_id": "x" * 21}, "customer_id_too_long"),
    ({"sku": "x" * 21}, "sku_too_long"),
    ({"channel": "x" * 51}, "channel_too_long"),
    ({"quantity": "0"}, "quantity_not_positive"),
    ({"unit_price": "0"}, "price_not_positive"),
    ({"unit_price": "-1"}, "price_not_positive"),
    ({"unit_price": "-inf"}, "price_not_positive"),
    ({"order_date": "2025-1-5"}, None),
    ({"order_date": "2024-02-29"}, None),
    ({"order_date": "2025-02-30"}, "bad_date"),
    ({"order_date": "2025"}, "bad_date"),
    ({"order_date": "0000-01-01"}, "bad_date"),
    ({"order_date": "2025-01-05 10:00"}, "bad_date"),
    ({"order_date": " 2025-01-05"}, "bad_date"),
    ({"customer_id": "C9"}, "unknown_customer"),
    ({"customer_id": "c1"}, "unknown_customer"),
    ({"sku": "S9"}, "unknown_sku"),
    ({"sku": "S4"}, "unknown_sku"),
    ({"sku": "S5"}, "unknown_sku"),
    ({"sku": "S2"}, None),
    ({"unit_price": "0.004"}, "not_storable"),
    ({"unit_price": "NaN"}, "not_storable"),
    ({"unit_price": "inf"}, "not_storable"),
    ({"unit_price": "1e16"}, "not_storable"),
    ({"quantity": "2147483648"}, "not_storable"),
    ({"unit_price": "1.005"}, None),
    ({"order_id": "x" * 21, "quantity": "0"}, "order_id_too_long"),
]


@pytest.fixture(scope="module")
def validated(spark, tmp_path_factory):
    star = load_star(spark, str(tmp_path_factory.mktemp("vstar")))
    rows = []
    for i, (change, _) in enumerate(CASES):
        form = {**BASE, **change}
        rows.append((i + 1, RECEIVED, form["order_id"], form["customer_id"], form["sku"],
                     form["quantity"], form["unit_price"], form["order_date"], form["channel"]))
    rows.append((len(CASES) + 1, RECEIVED, *BASE.values()))  # the same form twice
    subs = spark.createDataFrame(rows, ORDER_SUBMISSIONS)
    ck = m.customer_keys(star.dim_customers)
    sk = m.sku_keys(star.dim_products)
    return {
        "default": validation.validate_orders(subs, ck, sk).cache(),
        "strict": validation.validate_orders(subs, ck, sk, strict_cents=True).cache(),
        "subs": subs,
    }


def codes(df):
    return {r.seq: r.error_code for r in df.select("seq", "error_code").collect()}


def test_every_case_gets_its_code(validated):
    got = codes(validated["default"])
    for i, (change, want) in enumerate(CASES):
        assert got[i + 1] == want, (change, got[i + 1], want)
    assert got[len(CASES) + 1] is None


def test_messages_exactly_when_rejected(validated):
    for r in validated["default"].select("error_code", "error_message").collect():
        assert (r.error_code is None) == (r.error_message is None)
        if r.error_message is not None:
            assert r.error_message == validation.MESSAGES[r.error_code]


def test_strict_cents_rule(validated):
    got = codes(validated["strict"])
    index = {str(c): i + 1 for i, (c, _) in enumerate(CASES)}
    assert got[index[str({"unit_price": "1.005"})]] == "price_not_cents"
    assert got[index[str({"unit_price": "NaN"})]] == "price_not_cents"
    assert got[index[str({"unit_price": "1e16"})]] == "not_storable"
    assert got[index[str({})]] is None
    assert got[index[str({"quantity": "0"})]] == "quantity_not_positive"


def test_accepted_rows_are_clean_and_typed(validated):
    acc, rej = validation.split_submissions(validated["default"])
    n_ok = sum(1 for _, want in CASES if want is None) + 1
    assert acc.count() == n_ok
    assert acc.count() + rej.count() == validated["subs"].count()
    assert acc.join(rej, "seq").count() == 0
    rows = {r.seq: r for r in acc.collect()}
    assert rows[2].order_id == "W1"
    price_case = next(i + 1 for i, (c, _) in enumerate(CASES) if c == {"unit_price": "1.005"})
    assert rows[price_case].unit_price == D("1.01")
    assert dict(acc.dtypes) == {"seq": "bigint", "received_at": "timestamp_ntz", "order_id": "string",
                                "customer_id": "string", "sku": "string", "quantity": "int",
                                "unit_price": "decimal(18,2)", "order_date": "date", "channel": "string"}


def test_rejects_keep_untrimmed_input(validated):
    rej = validation.rejected_rows(validated["default"])
    case = next(i + 1 for i, (c, _) in enumerate(CASES) if c == {"channel": "   "})
    assert rej.where(f"seq = {case}").first().channel == "   "


def test_ids_follow_seq_and_ignore_partitioning(validated, spark):
    acc = validation.accepted_rows(validated["default"])
    one = {r.seq: r.id for r in intake.assign_ids(acc.repartition(1), 100).collect()}
    many = {r.seq: r.id for r in intake.assign_ids(acc.repartition(7, "order_id"), 100).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(101, 101 + len(one)))
    assert [one[s] for s in sorted(one)] == sorted(one.values())


def test_ids_across_buckets(spark):
    # seq values far apart land in different numbering buckets.
    seqs = [1, 2, (1 << 20) + 5, (1 << 21) + 1, (1 << 21) + 2, -7, 3 << 40]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = {r.seq: r.id for r in intake.assign_ids(df.repartition(3), 0).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}


def test_stamp_created_at_keeps_wall_time(spark):
    now = dt.datetime(2025, 3, 9, 2, 30, 15, 250000)
    got = spark.range(1).select(intake.stamp_created_at(now).alias("t")).first().t
    assert got == now


def test_check_lengths(spark):
    df = spark.createDataFrame([(" " + "x" * 20 + " ", "y" * 21, "s", "c" * 51)],
                               "order_id string, customer_id string, sku string, channel string")
    checks = validation.check_lengths()
    got = df.select(*[c.alias(k) for k, c in checks.items()]).first().asDict()
    assert got == {"order_id": True, "customer_id": False, "sku": True, "channel": False}


def test_repeated_submissions_across_id_buckets(spark):
    # Made-up forms; seq values jump across numbering buckets, one bucket is empty.
    b = 1 << 20
    seqs = [1, 2, 3, b - 1, b + 5, 3 * b + 1, 3 * b + 2, 3 * b + 9]
    content = ["A", "A", "B", "B", "B", "C", "C", "A"]
    rows = [(s, RECEIVED, c, "C1", "S1", "1", "1.00", "2025-01-05", "web") for s, c in zip(seqs, content)]
    subs = spark.createDataFrame(rows, ORDER_SUBMISSIONS)
    got = sorted((r.seq, r.previous_seq) for r in intake.repeated_submissions(subs).collect())
    expected = [(seqs[i], seqs[i - 1]) for i in range(1, len(seqs)) if content[i] == content[i - 1]]
    assert got == sorted(expected)


def test_intake_lateness_across_id_buckets(spark):
    # Made-up arrival times; seq values jump across numbering buckets.
    b = 1 << 20
    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    forms = [(1, 0), (2, 60), (3, 30), (b + 1, 20), (3 * b, 120), (3 * b + 1, 90), (3 * b + 2, 200)]
    rows = [(s, t0 + dt.timedelta(minutes=m), "W", "C1", "S1", "1", "1.00", "2025-01-05", "web") for s, m in forms]
    got = intake.intake_lateness(spark.createDataFrame(rows, ORDER_SUBMISSIONS)).first()
    late = []
    for i, (_, m) in enumerate(forms):
        prev = max((x for _, x in forms[:i]), default=None)
        late.append(prev - m if prev is not None and prev > m else 0)
    assert (got.n_forms, got.n_late) == (len(forms), sum(1 for x in late if x > 0))
    assert got.max_late_hours == pytest.approx(max(late) / 60)


def test_numbers_beyond_every_type_and_blank_ids(spark):
    # Made-up forms at the edges of what can be stored.
    cases = [
        ("99999999999999999999", "1", "not_storable"), ("-99999999999999999999", "1", "quantity_not_positive"), ("+0", "1", "quantity_not_positive"),
        ("1", "0.0049999999999999999999999", "not_storable"), ("1", "0.005", None), ("2147483648", "1", "not_storable"),
    ]
    forms = spark.createDataFrame(
        [(i, None, f"W{i}", "C1", "S1", q, p, "2025-03-01", "web") for i, (q, p, _) in enumerate(cases)],
        "seq long, received_at timestamp_ntz, order_id string, customer_id string, sku string, quantity string, unit_price string, order_date string, channel string")
    customers = spark.createDataFrame([("C1",), ("",)], "customer_id string")
    skus = spark.createDataFrame([("S1",), ("",)], "sku string")
    from bloomstar.operators import validation

    found = {r.seq: r.error_code for r in validation.validate_orders(forms, customers, skus).collect()}
    assert found == {i: code for i, (_, _, code) in enumerate(cases)}
    blank = forms.selectExpr("seq", "' ' AS customer_id", "'' AS sku")
    assert validation.known_customers(blank, customers).count() == validation.known_skus(blank, skus).count() == 0

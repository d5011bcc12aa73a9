"""Versions of customers and products, on exports made up for the tests."""

import datetime
from decimal import Decimal

import pytest

from bloomstar.operators.model import StarModel
from bloomstar.plans.history import lines_of_their_day, load_history, read_history
from bloomstar.sources.schemas import CUSTOMER_MASTER, ORDER_LINES, PRODUCT_MASTER

DAYS = [datetime.date(y, 1, 1) for y in (2023, 2024, 2025)]


def exports(spark, customers, products, lines=()):
    return StarModel(
        spark.createDataFrame([(o, c, s, 2, Decimal(10), d, "web") for o, c, s, d in lines], ORDER_LINES),
        spark.createDataFrame([(c, "Name", country, "Retail", None) for c, country in customers], CUSTOMER_MASTER),
        spark.createDataFrame([(s, "Gift", None if cost is None else Decimal(cost), True) for s, cost in products], PRODUCT_MASTER))


@pytest.fixture()
def history(spark, scratch_dir):
    """C1 moves in 2024, C2 is missing that year and unchanged after, C3 is new in 2025; the cost of S1 changes in 2025."""
    folder = f"{scratch_dir}/history"
    load_history(spark, exports(spark, [("C1", "Peru"), ("C2", None), (None, "Peru")], [("S1", 8), ("S2", 1)]), folder, DAYS[0])
    load_history(spark, exports(spark, [("C1", "Chile")], [("S1", 8), ("S2", None)]), folder, DAYS[1])
    load_history(spark, exports(spark, [("C1", "Chile"), ("C2", None), ("C3", "Spain")], [("S1", 3), ("S2", 1)]), folder, DAYS[2])
    return folder


def versions(spark, folder, dimension, *columns):
    return sorted(map(tuple, read_history(spark, folder, dimension).select(*columns, "valid_from", "valid_to").collect()))


def test_versions_begin_when_attributes_change(spark, history):
    expected = [("C1", "Chile", DAYS[1], None), ("C1", "Peru", DAYS[0], DAYS[1]), ("C2", None, DAYS[0], None), ("C3", "Spain", DAYS[2], None)]
    assert versions(spark, history, "customers", "customer_id", "country") == expected
    assert versions(spark, history, "products", "sku", "cost") == [("S1", 3, DAYS[2], None), ("S1", 8, DAYS[0], DAYS[2]), ("S2", 1, DAYS[0], None)]


def test_a_repeated_load_changes_nothing(spark, history):
    before = versions(spark, history, "customers", "customer_id", "country")
    again = exports(spark, [("C1", "Chile"), ("C2", None), ("C3", "Spain")], [("S1", 3), ("S2", 1)])
    load_history(spark, again, history, DAYS[2])
    load_history(spark, again, history, datetime.date(2026, 1, 1))
    assert versions(spark, history, "customers", "customer_id", "country") == before
    with pytest.raises(ValueError):
        load_history(spark, again, history, DAYS[0])


def test_lines_get_the_version_of_their_day(spark, history):
    lines = [("O1", "C1", "S1", "2022-06-01"), ("O2", "C1", "S1", "2023-12-31"), ("O3", "C1", "S1", "2024-01-01"), ("O4", "C1", "S1", "2025-01-01"),
             ("O5", "C1", "S1", "no date"), ("O6", "C9", "S2", "2024-05-05"), ("O7", None, "S2", None), ("O7", None, "S2", None)]
    now = exports(spark, [("C1", "Chile")], [("S1", 3), ("S2", 1)], lines)
    got = sorted((r.order_id, r.country, int(r.cost), int(r.margin)) for r in lines_of_their_day(spark, now, history).collect())
    assert got == [("O1", "Peru", 8, 4), ("O2", "Peru", 8, 4), ("O3", "Chile", 8, 4), ("O4", "Chile", 3, 14), ("O5", "Chile", 3, 14),
                   ("O6", None, 1, 18), ("O7", None, 1, 18), ("O7", None, 1, 18)]


def test_lines_of_a_hot_key_can_be_split(spark, history):
    """Both sides of each join are shuffled for it alone, which Spark needs to split a large partition."""
    now = exports(spark, [("C1", "Chile")], [("S1", 3)], [("O1", "C1", "S1", "2024-01-01")])
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = lines_of_their_day(spark, now, history)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin" in plan and "Window" not in plan

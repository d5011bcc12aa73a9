"""Estimates against exact brute-force answers; forecast on held-out months; clusters."""

import datetime as dt
import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bloomstar.functions import order_month
from bloomstar.operators import approx, forecast
from bloomstar.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fact(spark):
    return jobs.fact_orders(spark, data_dir("sf0.01")).cache()


def test_approx_order_count_within_two_percent(fact):
    exact = fact.select("order_id").where("order_id IS NOT NULL").distinct().count()
    est = approx.approx_order_count(fact).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_orders_by_month_within_five_percent(fact):
    exact = {r[0]: r[1] for r in fact.groupBy(order_month("order_date")).agg(
        F.count_distinct("order_id")).collect()}
    est = {r.order_month: r.approx_orders for r in approx.approx_orders_by_month(fact).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n + 1e-9, month


def test_ticket_quantiles_within_rank_error(fact):
    tickets = sorted(float(r.ticket) for r in approx.order_tickets(fact).collect())
    n = len(tickets)
    got = approx.approx_ticket_quantiles(fact).first()
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact_rank = math.ceil(q * n)  # 1-based rank of the exact quantile
        ranks = [i + 1 for i, t in enumerate(tickets) if t == value]
        assert ranks, "the estimate must be an actual ticket"
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
        assert abs(value - tickets[exact_rank - 1]) <= 0.05 * tickets[exact_rank - 1]


def test_ticket_quantiles_empty(fact):
    row = approx.approx_ticket_quantiles(fact.where(F.lit(False))).first()
    assert (row.p50, row.p90, row.p99) == (None, None, None)


def test_heavy_products_match_brute_force(fact):
    units = {r.sku: r.u for r in fact.where("sku IS NOT NULL").groupBy("sku").agg(
        F.sum("quantity").alias("u")).collect()}
    total = sum(fact.agg(F.sum("quantity")).first())
    got = {r.sku: r.approx_units for r in approx.approx_top_products(fact).collect()}
    for sku, u in units.items():
        share = u / total
        if share >= 0.01:
            assert sku in got and abs(got[sku] - u) <= 0.01 * u
        if share < 0.005:
            assert sku not in got


def _synthetic_star(spark, months=36):
    """Monthly sales with a yearly peak and steady growth, for two series (made up for the test)."""
    rows = []
    start = dt.date(2022, 1, 1)
    for i in range(months):
        y, mth = start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1
        for channel, base in (("web", 1000.0), ("store", 400.0)):
            season = 1.6 if mth in (2, 5) else 1.0
            value = base * season * (1.02 ** i)
            rows.append((dt.date(y, mth, 15), channel, "Bouquet", D(f"{value:.2f}")))
    return spark.createDataFrame(rows, "order_date date, channel string, category string, total_sales decimal(29,2)")


def test_forecast_on_held_out_month(spark):
    star = _synthetic_star(spark, months=36)
    held_out = star.where(F.col("order_date") >= F.lit(dt.date(2024, 12, 1)))
    history = star.where(F.col("order_date") < F.lit(dt.date(2024, 12, 1)))
    # Forecast December 2024 from the 35 months before it.
    got = {r.channel: r for r in forecast.forecast_next_month(history).collect()}
    actual = {r.channel: float(r.total_sales) for r in held_out.collect()}
    for channel, row in got.items():
        assert row.forecast_month == dt.date(2024, 12, 1)
        assert row.method == "seasonal_yoy"
        assert abs(float(row.forecast_sales) - actual[channel]) <= 0.05 * actual[channel]
    # A February peak is forecast as a peak, not as the January level.
    feb = forecast.forecast_next_month(star.where(F.col("order_date") < F.lit(dt.date(2024, 2, 1))))
    web = {r.channel: float(r.forecast_sales) for r in feb.collect()}["web"]
    jan = [float(r.total_sales) for r in star.where("channel = 'web' AND order_date = DATE'2024-01-15'").collect()][0]
    assert web > 1.4 * jan


def test_forecast_ignores_stray_future_months(spark):
    star = _synthetic_star(spark, months=24)
    stray = spark.createDataFrame([(dt.date(2027, 3, 1), "web", "Bouquet", D("1.00"))], star.schema)
    got = forecast.forecast_next_month(star.unionByName(stray), dt.date(2023, 12, 20)) \
        .groupBy("forecast_month").agg(F.sum("later_lines")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 1, 1), 1)]


def test_order_counts_of_any_cells_combine(spark):
    """Merged sketches against exact counts, for every single filter value and for all cells."""
    from bloomstar.operators.sketches import kpis_from_cells, sketch_cells
    from bloomstar.plans.jobs import star_orders
    from tests.conftest import data_dir

    star = star_orders(spark, data_dir("sf0.01")).cache()
    cells = sketch_cells(star).cache()
    for key in ("channel", "country", "category", None):
        keys = [key] if key else []
        exact = {r[0] if key else None: r for r in star.groupBy(*keys).agg(
            F.count_distinct("order_id").alias("n"), F.sum("total_sales").alias("s")).collect()}
        got = {r[0] if key else None: r for r in kpis_from_cells(cells, *keys).collect()}
        assert set(got) == set(exact)
        for value, row in got.items():
            assert abs(row.order_count - exact[value].n) <= 0.05 * exact[value].n
            assert row.total_sales == exact[value].s
    no_ids = sketch_cells(star.limit(3).withColumn("order_id", F.lit(None).cast("string")))
    assert [(r.order_count, r.average_ticket) for r in kpis_from_cells(no_ids).collect()] == [(0, None)]
    star.unpersist()
    cells.unpersist()

"""Every named query against its SQL statement, over the sample exports and the odd copy.

The odd copy has NULL keys, repeated rows and dimension keys carried by
conflicting rows; queries that build a dimension must refuse it.
"""

import pytest

from bloomstar.plans import expected_sql, jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over

STATEMENTS = expected_sql.by_query()
LAZY = [n for n in sorted(STATEMENTS) if hasattr(jobs, n) and n not in {
    "stream_rejection_counts", "stream_hourly_intake", "stream_running_kpis", "stream_lost_orders",
    "full_refresh_run", "refresh_star_model", "load_raw_tables"}]
WRITING = ["load_raw_tables", "refresh_star_model", "full_refresh_run",
           "stream_rejection_counts", "stream_hourly_intake", "stream_running_kpis", "stream_lost_orders"]
# Queries that need a dimension with one row per key.
NEEDS_DIMENSIONS = {
    "dim_customers", "dim_products", "fact_orders", "star_orders", "total_sales", "total_margin",
    "order_count", "average_ticket", "kpi_summary", "sales_by_month", "sales_by_channel",
    "margin_by_category", "top_customers", "top_products", "top_products_by_revenue", "kpi_by_country",
    "kpi_by_month_channel", "kpi_cells", "top_customers_by_country", "filter_dates", "filter_channels",
    "filter_categories", "filter_countries", "slice_sales", "sliced_kpi_summary", "kpi_dashboard",
    "approx_top_products", "reconcile_kpis", "customer_cohort_retention", "web_orders_vs_fact",
    "companion_products", "price_as_of", "sales_change_drivers", "purchase_sequences",
}


@pytest.fixture(scope="module")
def sample():
    folder = data_dir("sf0.001")
    return folder, duck_over(folder)


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    return folder, duck_over(folder)


@pytest.mark.parametrize("name", LAZY)
def test_query_matches_statement(spark, sample, name):
    folder, con = sample
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, con.execute(STATEMENTS[name]).fetchall(), name)


@pytest.mark.parametrize("name", WRITING)
def test_writing_query_matches_statement(spark, sample, name):
    folder, con = sample
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, con.execute(STATEMENTS[name]).fetchall(), name)


@pytest.mark.parametrize("name", [n for n in LAZY if n not in NEEDS_DIMENSIONS])
def test_query_on_odd_rows(spark, odd, name):
    folder, con = odd
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, con.execute(STATEMENTS[name]).fetchall(), name)


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_orders", "kpi_summary"])
def test_conflicting_dimension_keys_fail(spark, odd, name):
    with pytest.raises(Exception, match="conflicting"):
        getattr(jobs, name)(spark, odd[0]).collect()


def test_refresh_refuses_conflicts_and_publishes_nothing(spark, odd, scratch_dir):
    from bloomstar.plans import batch

    wh = f"{scratch_dir}/wh"
    batch.load_raw_tables(spark, odd[0], wh).collect()
    with pytest.raises(batch.ConflictingDimensionKeys):
        batch.refresh_star_model(spark, batch.read_raw(spark, wh), wh)
    assert batch.published_model(spark, wh) is None

"""Named queries: each takes a session and the folder holding the exports.

The folder holds one Parquet file per export: order_lines, customer_master,
product_master, order_submissions and intake_log.  Queries are lazy unless
they must write (loads, refreshes, streams), and every one reads whole
tables: nothing is sampled or capped except where a top-k is the feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomstar.operators import approx as ax
from bloomstar.operators import forecast as fc
from bloomstar.operators import intake as io
from bloomstar.operators import kpis as k
from bloomstar.operators import model as m
from bloomstar.operators import quality as q
from bloomstar.operators import rankings as r
from bloomstar.operators import reports as rp
from bloomstar.operators import segmentation as seg
from bloomstar.operators import sequences as seq
from bloomstar.operators import sketches as sk
from bloomstar.operators import slicing as s
from bloomstar.operators import suggestions as sug
from bloomstar.operators import trends as t
from bloomstar.operators import validation as v
from bloomstar.plans import batch
from bloomstar.plans.intake import validate
from bloomstar.session import fresh_work_dir, materialize
from bloomstar.sources.exports import export_path, read_export


def exports_model(spark: SparkSession, source_dir: str) -> m.StarModel:
    """The lazily built star model over the exports in ``source_dir``."""
    return m.StarModel(
        read_export(spark, source_dir, "order_lines"),
        read_export(spark, source_dir, "customer_master"),
        read_export(spark, source_dir, "product_master"),
    )


def _validated(spark: SparkSession, source_dir: str, strict_cents: bool = False) -> DataFrame:
    return validate(
        read_export(spark, source_dir, "order_submissions"),
        read_export(spark, source_dir, "customer_master"),
        read_export(spark, source_dir, "product_master"),
        strict_cents,
    )


# -- staging and model -------------------------------------------------------

def stg_orders(spark, source_dir):
    """Order lines with a positive quantity and unit price."""
    return exports_model(spark, source_dir).stg_orders


def staging_quarantine(spark, source_dir):
    """Order lines staging drops, with the reason."""
    return m.staging_quarantine(read_export(spark, source_dir, "order_lines"))


def stg_products(spark, source_dir):
    """Products with a present, non-negative cost."""
    return exports_model(spark, source_dir).stg_products


def stg_customers(spark, source_dir):
    """Unfiltered copy of the customer export."""
    return exports_model(spark, source_dir).stg_customers


def dim_customers(spark, source_dir):
    """One row per customer; fails on a customer id with conflicting rows."""
    return exports_model(spark, source_dir).dim_customers


def dim_products(spark, source_dir):
    """One row per staged product; fails on a sku with conflicting rows."""
    return exports_model(spark, source_dir).dim_products


def fact_orders(spark, source_dir):
    """The order fact: staged lines with a known product, date, sales, margin."""
    return exports_model(spark, source_dir).fact


def star_orders(spark, source_dir):
    """The fact with customer and product attributes."""
    return exports_model(spark, source_dir).star


# -- data quality --------------------------------------------------------------

def dq_duplicate_orders(spark, source_dir):
    """Order ids carried by more than one line, with the line count."""
    return q.dq_duplicate_orders(read_export(spark, source_dir, "order_lines"))


def dq_null_counts(spark, source_dir):
    """NULL count of each of the seven order-line columns."""
    return q.dq_null_counts(read_export(spark, source_dir, "order_lines"))


def dq_invalid_amounts(spark, source_dir):
    """Order lines with a zero or negative quantity or unit price."""
    return q.dq_invalid_amounts(read_export(spark, source_dir, "order_lines"))


def dq_orphan_customers(spark, source_dir):
    """Order lines whose customer id is in no customer export row."""
    return q.dq_orphan_customers(read_export(spark, source_dir, "order_lines"),
                                 read_export(spark, source_dir, "customer_master"))


def dq_orphan_skus(spark, source_dir):
    """Order lines whose sku is in no product export row."""
    return q.dq_orphan_skus(read_export(spark, source_dir, "order_lines"),
                            read_export(spark, source_dir, "product_master"))


def dq_invalid_products(spark, source_dir):
    """Product rows with a missing sku, category or cost, or a negative cost."""
    return q.dq_invalid_products(read_export(spark, source_dir, "product_master"))


def dq_duplicate_customers(spark, source_dir):
    """Customer ids carried by more than one export row."""
    return q.dq_duplicate_customers(read_export(spark, source_dir, "customer_master"))


def dq_duplicate_products(spark, source_dir):
    """Skus carried by more than one export row."""
    return q.dq_duplicate_products(read_export(spark, source_dir, "product_master"))


def dq_invalid_dates(spark, source_dir):
    """Order lines whose date text is present but not a valid date."""
    return q.dq_invalid_dates(read_export(spark, source_dir, "order_lines"))


def dq_lines_lost_from_fact(spark, source_dir):
    """Staged lines that never reach the fact, and the sales they carry."""
    return q.dq_lines_lost_from_fact(read_export(spark, source_dir, "order_lines"),
                                     read_export(spark, source_dir, "product_master"))


def dq_near_miss_keys(spark, source_dir):
    """Orphan keys that are case or spacing variants of a known key."""
    mdl = exports_model(spark, source_dir)
    return q.dq_near_miss_keys(mdl.order_lines, mdl.customers, mdl.products)


def channel_variants(spark, source_dir):
    """Channel spellings grouped by their folded form."""
    return q.channel_variants(read_export(spark, source_dir, "order_lines"))


def dq_conflicting_orders(spark, source_dir):
    """Order ids whose lines name different customers, dates or channels."""
    return q.dq_conflicting_orders(read_export(spark, source_dir, "order_lines"))


def key_suggestions(spark, source_dir):
    """For each unknown customer id and sku of the order lines, the known key it was probably mistyped from."""
    mdl = exports_model(spark, source_dir)
    return sug.key_suggestions(mdl.order_lines, m.customer_keys(mdl.customers), m.sku_keys(mdl.products))


def data_quality_review(spark, source_dir):
    """Every raw-data check as one count per check, zeros included."""
    mdl = exports_model(spark, source_dir)
    return q.dq_report(mdl.order_lines, mdl.customers, mdl.products)


# -- headline figures and breakdowns ---------------------------------------------

def total_sales(spark, source_dir):
    """Sum of line sales over the fact."""
    return k.total_sales(exports_model(spark, source_dir).fact)


def total_margin(spark, source_dir):
    """Sum of line margins over the fact, losses included."""
    return k.total_margin(exports_model(spark, source_dir).fact)


def order_count(spark, source_dir):
    """Distinct order ids in the fact."""
    return k.order_count(exports_model(spark, source_dir).fact)


def average_ticket(spark, source_dir):
    """Total sales over distinct orders, as a double."""
    return k.average_ticket(exports_model(spark, source_dir).fact)


def kpi_summary(spark, source_dir):
    """The four headline figures in one row."""
    return k.kpi_summary(exports_model(spark, source_dir).fact)


def sales_by_month(spark, source_dir):
    """Sales per calendar month, ascending, unknown dates last."""
    return k.sales_by_month(exports_model(spark, source_dir).fact)


def sales_by_channel(spark, source_dir):
    """Sales per exact channel text."""
    return k.sales_by_channel(exports_model(spark, source_dir).fact)


def channel_mapping(spark, source_dir):
    """Sales per exact channel text next to those of all its case and spacing variants."""
    return k.channel_mapping(exports_model(spark, source_dir).fact)


def margin_by_category(spark, source_dir):
    """Margin per product category, NULL category included."""
    return k.margin_by_category(exports_model(spark, source_dir).fact_with_product)


def top_customers(spark, source_dir):
    """The ten customers with the most revenue."""
    mdl = exports_model(spark, source_dir)
    return r.top_customers(mdl.fact, mdl.join_customers)


def top_products(spark, source_dir):
    """The ten products with the most units sold."""
    return r.top_products(exports_model(spark, source_dir).fact_with_product, by="units")


def top_products_by_revenue(spark, source_dir):
    """The ten products with the most sales."""
    return r.top_products(exports_model(spark, source_dir).fact_with_product, by="revenue")


def kpi_by_country(spark, source_dir):
    """Headline figures per customer country."""
    mdl = exports_model(spark, source_dir)
    return k.kpi_by_country(mdl.fact, mdl.join_customers)


def kpi_by_month_channel(spark, source_dir):
    """Headline figures per (month, channel)."""
    return k.kpi_by_month_channel(exports_model(spark, source_dir).fact)


def kpi_cells(spark, source_dir):
    """Additive (month, channel, category, country) cells for any filter combination."""
    mdl = exports_model(spark, source_dir)
    return k.kpi_cells(mdl.fact_with_product, mdl.join_customers)


def kpi_sketch_cells(spark, source_dir):
    """Sales, estimated orders and average ticket per year and country, from stored cells that combine."""
    cells = materialize(sk.sketch_cells(exports_model(spark, source_dir).star), "kpi-cells")
    return sk.kpis_from_cells(cells, F.year("order_month").alias("order_year"), "country").drop("total_margin")


def price_as_of(spark, source_dir):
    """Each accepted web order next to the last price paid for its product before that day."""
    return t.price_as_of(accepted_submissions(spark, source_dir), exports_model(spark, source_dir).fact)


def sales_change_drivers(spark, source_dir):
    """Monthly sales per category against the year before, split into volume, price and range effects."""
    return t.sales_change_drivers(exports_model(spark, source_dir).fact_with_product)


def purchase_sequences(spark, source_dir):
    """For each product, the ten products that most customers buy on their next purchase day."""
    return seq.purchase_sequences(exports_model(spark, source_dir).fact)


def top_customers_by_country(spark, source_dir):
    """The ten customers with the most revenue within each country."""
    mdl = exports_model(spark, source_dir)
    return r.top_customers_by_country(mdl.fact, mdl.join_customers)


def companion_products(spark, source_dir):
    """For each product, the ten others that share the most orders with it."""
    return r.companion_products(exports_model(spark, source_dir).fact)


# -- slicing ----------------------------------------------------------------------
# The parameter values below are the example slices these queries publish:
# late winter to spring 2024, the two biggest channels, two gift categories.

SLICE_START, SLICE_END = "2024-02-01", "2024-05-31"
SLICE_CHANNELS = ["web", "store"]
SLICE_CATEGORIES = ["Bouquet", "Gift Set"]
SLICE_COUNTRIES = ["Colombia", None]


def filter_dates(spark, source_dir, start="2024-02-01", end="2024-02-29"):
    """Fact rows in an inclusive date range (February 2024 by default)."""
    return s.filter_dates(exports_model(spark, source_dir).fact, start, end)


def filter_channels(spark, source_dir, channels=("web", "Web", None)):
    """Fact rows of the chosen channels, exact text; None selects NULL."""
    return s.filter_channels(exports_model(spark, source_dir).fact, channels)


def filter_categories(spark, source_dir, categories=("Bouquet", "Wedding")):
    """Star rows of the chosen product categories."""
    return s.filter_categories(exports_model(spark, source_dir).star, categories)


def filter_countries(spark, source_dir, countries=("Peru", "Chile", None)):
    """Star rows of the chosen customer countries; None selects NULL."""
    return s.filter_countries(exports_model(spark, source_dir).star, countries)


def slice_sales(spark, source_dir, start=SLICE_START, end=SLICE_END, channels=SLICE_CHANNELS,
                categories=SLICE_CATEGORIES, countries=SLICE_COUNTRIES, customer_ids=None, skus=None):
    """Star rows passing every present filter (a spring 2024 slice by default)."""
    return s.slice_sales(exports_model(spark, source_dir).star, start, end, channels, categories,
                         countries, customer_ids, skus)


def sliced_kpi_summary(spark, source_dir, **params):
    """The four headline figures over the slice_sales rows."""
    return k.kpi_summary(slice_sales(spark, source_dir, **params))


def kpi_dashboard(spark, source_dir, start=None, end=None, channels=None, categories=None, countries=None):
    """The nine dashboard panels under optional filters (none by default).

    The customer dimension is joined only when a country filter needs it.
    """
    mdl = exports_model(spark, source_dir)
    base = mdl.star if countries is not None else mdl.fact_with_product
    return rp.dashboard_tables(s.slice_sales(base, start, end, channels, categories, countries))


def web_orders_vs_fact(spark, source_dir):
    """Fact and web-order sales per (month, channel), side by side, never merged."""
    return rp.web_orders_vs_fact(exports_model(spark, source_dir).fact,
                                 read_export(spark, source_dir, "intake_log"))


# -- batch jobs that write ---------------------------------------------------------

def load_raw_tables(spark, source_dir, warehouse=None):
    """Reload the three raw tables; rows stored per table."""
    return batch.load_raw_tables(spark, source_dir, warehouse or fresh_work_dir(spark, "warehouse"))


def refresh_star_model(spark, source_dir, warehouse=None):
    """Rebuild and publish staging, dimensions and fact from the exports; returns the stored fact."""
    wh = warehouse or fresh_work_dir(spark, "warehouse")
    _, fact = batch.refresh_star_model(spark, exports_model(spark, source_dir), wh)
    return fact


def full_refresh_run(spark, source_dir, warehouse=None):
    """Reload, review, rebuild and publish; returns the published dashboard."""
    return batch.full_refresh_run(spark, source_dir, warehouse or fresh_work_dir(spark, "warehouse"))


# -- intake ---------------------------------------------------------------------------

def coerce_submissions(spark, source_dir):
    """The numbers the typed quantity and price name, or NULL."""
    return v.coerce_submissions(read_export(spark, source_dir, "order_submissions"))


def validate_submissions(spark, source_dir):
    """The first intake rule each form breaks, with a message."""
    return v.validation_outcomes(_validated(spark, source_dir))


def validate_submissions_strict(spark, source_dir):
    """As validate_submissions, also rejecting prices that are not whole cents."""
    return v.validation_outcomes(_validated(spark, source_dir, strict_cents=True))


def accepted_submissions(spark, source_dir):
    """Cleaned, typed rows of the accepted forms."""
    return v.accepted_rows(_validated(spark, source_dir))


def intake_rejects(spark, source_dir):
    """Rejected forms exactly as received, with the failed rule."""
    return v.rejected_rows(_validated(spark, source_dir))


def rejection_summary(spark, source_dir):
    """Number of forms per validation outcome."""
    return v.rejection_summary(_validated(spark, source_dir))


def known_customers(spark, source_dir):
    """Forms whose trimmed customer id is in the customer dimension."""
    customers = m.customer_keys(m.stg_customers(read_export(spark, source_dir, "customer_master")))
    return v.known_customers(read_export(spark, source_dir, "order_submissions"), customers)


def known_skus(spark, source_dir):
    """Forms whose trimmed sku is in the product dimension."""
    skus = m.sku_keys(m.stg_products(read_export(spark, source_dir, "product_master")))
    return v.known_skus(read_export(spark, source_dir, "order_submissions"), skus)


def assign_intake_ids(spark, source_dir):
    """(seq, id) for accepted forms, continuing after the largest stored id."""
    # Validation runs once: the numbering reads the accepted rows twice.
    accepted = materialize(v.accepted_rows(_validated(spark, source_dir)), "accepted-forms")
    base = io.max_stored_id(read_export(spark, source_dir, "intake_log"))
    return io.assign_ids(accepted, base).select("seq", "id")


def repeated_submissions(spark, source_dir):
    """Forms identical to the form just before them (double submissions)."""
    return io.repeated_submissions(read_export(spark, source_dir, "order_submissions"))


def intake_lateness(spark, source_dir):
    """Per arrival day: forms, forms arriving after later-received ones, largest lateness."""
    return io.intake_lateness(read_export(spark, source_dir, "order_submissions"))


def recent_orders(spark, source_dir):
    """The ten stored web orders with the highest id, with the display price."""
    return io.recent_orders(read_export(spark, source_dir, "intake_log"))


def list_orders(spark, source_dir):
    """Every stored web order, newest id first."""
    return io.list_orders(read_export(spark, source_dir, "intake_log"))


# -- estimates and analytics ------------------------------------------------------------

def approx_order_count(spark, source_dir):
    """Estimated distinct orders (HyperLogLog++)."""
    return ax.approx_order_count(exports_model(spark, source_dir).fact)


def approx_orders_by_month(spark, source_dir):
    """Estimated distinct orders per month."""
    return ax.approx_orders_by_month(exports_model(spark, source_dir).fact)


def approx_ticket_quantiles(spark, source_dir):
    """Median, 90th and 99th percentile of order tickets."""
    return ax.approx_ticket_quantiles(exports_model(spark, source_dir).fact)


def approx_top_products(spark, source_dir):
    """Products with at least one percent of all units."""
    return ax.approx_top_products(exports_model(spark, source_dir).fact)


def customer_cohort_retention(spark, source_dir):
    """Share of each first-order-month cohort that orders again N months later."""
    from bloomstar.operators.cohorts import customer_cohort_retention as retention

    return retention(exports_model(spark, source_dir).fact)


def last_arrival(spark, source_dir):
    """Day of the newest order form: where the sales history ends, whatever years were mistyped in order dates."""
    return read_export(spark, source_dir, "order_submissions").agg(F.max("received_at").cast("date")).first()[0]


def sales_forecast_next_month(spark, source_dir):
    """Next month's sales per channel and category."""
    return fc.forecast_next_month(exports_model(spark, source_dir).fact_with_product, last_arrival(spark, source_dir))


def customer_value_clusters(spark, source_dir):
    """Customers grouped into value segments by recency, frequency and revenue."""
    return seg.customer_value_clusters(exports_model(spark, source_dir).fact, as_of=last_arrival(spark, source_dir))


# -- streams ------------------------------------------------------------------------------

def _run_monitor(spark, source_dir, start, read, purpose, work_dir=None):
    from bloomstar.streaming.intake_stream import submissions_stream

    wd = work_dir or fresh_work_dir(spark, purpose)
    stream = submissions_stream(spark, source_dir, "order_submissions*.parquet")
    query = start(spark, stream, source_dir, f"{wd}/out", f"{wd}/checkpoint", available_now=True)
    query.awaitTermination()
    return read(spark, f"{wd}/out")


def stream_rejection_counts(spark, source_dir, work_dir=None):
    """Running count of forms per validation outcome, over the submissions as a stream."""
    from bloomstar.streaming import monitors

    return _run_monitor(spark, source_dir, monitors.start_rejection_counts,
                        monitors.read_rejection_counts, "rejection-counts", work_dir)


def stream_hourly_intake(spark, source_dir, work_dir=None):
    """Accepted forms, units and sales per hour of arrival time, late forms in their own hour."""
    from bloomstar.streaming import monitors

    return _run_monitor(spark, source_dir, monitors.start_hourly_intake,
                        monitors.read_hourly_intake, "hourly-intake", work_dir)


def stream_running_kpis(spark, source_dir, work_dir=None):
    """Running totals of accepted forms: forms, distinct orders, units, sales."""
    from bloomstar.streaming import monitors

    return _run_monitor(spark, source_dir, monitors.start_running_kpis,
                        monitors.read_running_kpis, "running-kpis", work_dir)


def stream_lost_orders(spark, source_dir, work_dir=None):
    """Web orders whose forms were all rejected within a day, over the submissions as a stream that has ended."""
    from bloomstar.streaming import lost_orders
    from bloomstar.streaming.intake_stream import submissions_stream

    wd = work_dir or fresh_work_dir(spark, "lost-orders")
    newest = read_export(spark, source_dir, "order_submissions").agg(F.max("received_at")).first()[0]
    ended = newest and newest + lost_orders.LATENESS + 2 * lost_orders.OPEN_FOR
    for now in (None, ended):
        lost_orders.move_clock(spark, f"{wd}/clock", now)
        forms = submissions_stream(spark, source_dir, "order_submissions*.parquet")
        lost_orders.start_lost_orders(spark, forms, source_dir, f"{wd}/clock", f"{wd}/out", f"{wd}/checkpoint",
                                      available_now=True).awaitTermination()
    return lost_orders.read_lost_orders(spark, f"{wd}/out")

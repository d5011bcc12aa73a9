"""Invariants on the sample exports: breakdowns add up, joins keep rows,
intake covers every form once, and CSV exports round-trip exactly."""

import os

import pytest
from pyspark.sql import functions as F

from bloomstar.plans import jobs
from bloomstar.sources import load_customers, load_orders, load_products
from bloomstar.sources.exports import read_export
from tests.conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def totals(spark):
    return jobs.kpi_summary(spark, data_dir(FOLDER)).first()


def total_of(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_breakdowns_add_up(spark, totals):
    d = data_dir(FOLDER)
    assert total_of(jobs.sales_by_month(spark, d), "total_sales") == totals.total_sales
    assert total_of(jobs.sales_by_channel(spark, d), "total_sales") == totals.total_sales
    assert total_of(jobs.margin_by_category(spark, d), "total_margin") == totals.total_margin
    by_country = jobs.kpi_by_country(spark, d)
    assert total_of(by_country, "total_sales") == totals.total_sales
    assert total_of(by_country, "order_count") >= totals.order_count
    cells = jobs.kpi_cells(spark, d)
    assert total_of(cells, "total_sales") == totals.total_sales
    assert total_of(cells, "n_lines") == jobs.fact_orders(spark, d).count()


def test_star_keeps_fact_rows(spark):
    d = data_dir(FOLDER)
    assert jobs.star_orders(spark, d).count() == jobs.fact_orders(spark, d).count()


def test_staging_and_quarantine_partition_the_lines(spark):
    d = data_dir(FOLDER)
    lines = read_export(spark, d, "order_lines")
    staged, dropped = jobs.stg_orders(spark, d), jobs.staging_quarantine(spark, d)
    assert staged.count() + dropped.count() == lines.count()
    assert lines.exceptAll(staged.unionByName(dropped.drop("reason"))).count() == 0


def test_intake_covers_every_form_once(spark):
    d = data_dir(FOLDER)
    accepted = jobs.accepted_submissions(spark, d).select("seq")
    rejected = jobs.intake_rejects(spark, d).select("seq")
    subs = read_export(spark, d, "order_submissions")
    assert accepted.count() + rejected.count() == subs.count()
    assert accepted.unionByName(rejected).distinct().count() == subs.count()
    summary = jobs.rejection_summary(spark, d)
    assert total_of(summary, "n_submissions") == subs.count()


def test_slice_is_within_each_filter(spark):
    d = data_dir(FOLDER)
    sliced = jobs.slice_sales(spark, d)
    assert sliced.where(~F.col("channel").isin("web", "store")).count() == 0
    assert sliced.where(~F.col("category").isin("Bouquet", "Gift Set")).count() == 0
    assert sliced.where(F.col("country").isNotNull() & (F.col("country") != "Colombia")).count() == 0
    assert sliced.where((F.col("order_date") < "2024-02-01") | (F.col("order_date") > "2024-05-31")).count() == 0


def test_csv_exports_round_trip(spark, scratch_dir):
    d = data_dir("odd")
    for name, loader in (("order_lines", load_orders), ("customer_master", load_customers),
                         ("product_master", load_products)):
        original = read_export(spark, d, name)
        path = os.path.join(scratch_dir, f"{name}.csv")
        # Spaces are written as they are; NULL is written as \N so that the
        # empty strings in the data stay distinct from it.
        (original.write.option("header", True).option("nullValue", "\\N").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        loaded = loader(spark, path, null_value="\\N")
        assert loaded.schema == original.schema
        assert loaded.exceptAll(original).count() == 0 and original.exceptAll(loaded).count() == 0, name

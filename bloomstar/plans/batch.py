"""Batch jobs that write the warehouse: raw tables, quality report, star model, dashboard.

Warehouse layout under ``warehouse``::

    raw/<export>                      raw tables, each replaced whole on reload
    quality/dq_report                 the latest data-quality report
    model/_CURRENT                    name of the published model version
    model/<version>/stg_orders, stg_products, stg_customers,
                    dim_customers, dim_products,
                    fact_orders (partitioned by order_month), kpi_dashboard
    model/<version>/fact_orders_months
                    after an incremental refresh: which version holds each month

A model version is written completely, then published by switching the
pointer, so readers never see a mix of old and new tables.  A failed build
leaves the previous version published.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomstar.functions import line_margin, line_sales
from bloomstar.operators import model as m
from bloomstar.operators.changes import rows_differ
from bloomstar.operators.quality import dq_report
from bloomstar.operators.reports import dashboard_tables
from bloomstar.sources.exports import read_csv_export, read_export, with_columns_of
from bloomstar.sources.schemas import CUSTOMER_MASTER, ORDER_LINES, PRODUCT_MASTER
from bloomstar.sources.storage import (
    COMPRESSION, current_version, new_version_name, publish_version, read_text, replace_table, write_table,
    write_text_atomically,
)

RAW_EXPORTS = {
    "order_lines": ORDER_LINES,
    "customer_master": CUSTOMER_MASTER,
    "product_master": PRODUCT_MASTER,
}


class ConflictingDimensionKeys(RuntimeError):
    """A dimension key appears on two export rows that differ."""


def raw_table_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/raw/{name}"


def reload_raw(df: DataFrame, table: str, mode: str = "recreate") -> None:
    """Replace one raw table with ``df`` as a whole (no dedup, no cleaning).

    ``recreate`` drops and recreates the table from the declared schema;
    ``truncate`` keeps the table's definition and reloads its rows.
    ``table`` is a folder path or a catalog table name.
    """
    write_table(df, table, mode)


def load_raw_tables(spark: SparkSession, source_dir: str, warehouse: str, read=read_export) -> DataFrame:
    """Load the three exports with declared schemas into raw tables; (table_name, n_rows).

    ``read`` is ``read_export`` for Parquet or ``read_csv_export`` for CSV files.
    """
    counts = []
    for name, schema in RAW_EXPORTS.items():
        path = raw_table_path(warehouse, name)
        reload_raw(with_columns_of(read(spark, source_dir, name), schema), path)
        stored = spark.read.schema(schema).parquet(path)
        counts.append(stored.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_raw(spark: SparkSession, warehouse: str) -> m.StarModel:
    def read(name):
        return spark.read.schema(RAW_EXPORTS[name]).parquet(raw_table_path(warehouse, name))

    return m.StarModel(read("order_lines"), read("customer_master"), read("product_master"))


def check_dimension_keys(model: m.StarModel) -> None:
    """Raise before anything is written when a dimension key has conflicting rows."""
    bad_c = m.dimension_conflicts(model.stg_customers, "customer_id", m.CUSTOMER_ATTRIBUTES)
    bad_p = m.dimension_conflicts(model.stg_products, "sku", m.PRODUCT_ATTRIBUTES)
    found = bad_c.select(F.lit("customer_id").alias("key"), F.col("customer_id").alias("value")) \
        .unionByName(bad_p.select(F.lit("sku").alias("key"), F.col("sku").alias("value"))).limit(5).collect()
    if found:
        keys = ", ".join(f"{r['key']}={r['value']}" for r in found)
        raise ConflictingDimensionKeys(f"dimension keys on conflicting rows (first few): {keys}")


def write_dimensions(spark: SparkSession, model: m.StarModel, version_dir: str) -> DataFrame:
    """Write staging and dimensions into ``version_dir``; returns the fact with category and cost, not yet written.

    Staging is written first and read back, so the dimensions and the fact
    are built from stored tables rather than recomputed from the exports.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        replace_table(df, f"{version_dir}/{name}")
        return spark.read.parquet(f"{version_dir}/{name}")

    stg_o = stored(model.stg_orders, "stg_orders")
    stg_p = stored(model.stg_products, "stg_products")
    stg_c = stored(model.stg_customers, "stg_customers")
    stored(m.dim_customers(stg_c), "dim_customers")
    return m.with_order_month(m.fact_with_product(stg_o, stored(m.dim_products(stg_p), "dim_products")))


def write_fact(fact: DataFrame, path: str) -> None:
    """Write fact rows, given with their product's cost, with a folder for each month.

    Rebalanced by month: rows of a month go to the same tasks, so each task
    writes few month folders, and adaptive execution splits a big month into
    advisory-size partitions and merges small ones (no sampling pass).  Sales
    and margin are wide decimals, so they are worked out after rows have moved.
    """
    moved = fact.drop("total_sales", "margin", "category").hint("rebalance", "order_month")
    rows = moved.withColumns({"total_sales": line_sales("quantity", "unit_price"),
                              "margin": line_margin("quantity", "unit_price", "cost")})
    rows.select(*FACT_STORED_COLUMNS).write.mode("overwrite").partitionBy("order_month").parquet(path, compression=COMPRESSION)


FACT_STORED_COLUMNS = m.FACT_COLUMNS + ["order_month"]


FACT_SCHEMA = ("order_id string, customer_id string, sku string, quantity int, unit_price decimal(18,2), order_date date, "
               "channel string, total_sales decimal(29,2), margin decimal(30,2), order_month date")


def month_versions(spark: SparkSession, path: str) -> dict[str, str] | None:
    """After an incremental refresh: month folder -> fact folder that holds it."""
    text = read_text(spark, f"{path}_months")
    return None if text is None else json.loads(text)


def read_stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact; an empty one, or one without any valid date, has the same columns and types.

    After incremental refreshes its months lie in several versions, at most one for each month.
    """
    reader = spark.read.schema(FACT_SCHEMA)
    months = month_versions(spark, path)
    if months is None:
        return reader.parquet(path).select(*FACT_STORED_COLUMNS)
    fact = spark.createDataFrame([], FACT_SCHEMA)
    for holder in sorted(set(months.values())):
        folders = [f"{holder}/{month}" for month in sorted(months) if months[month] == holder]
        fact = fact.unionByName(reader.option("basePath", holder).parquet(*folders))
    return fact.select(*FACT_STORED_COLUMNS)


def refresh_star_model(spark: SparkSession, model: m.StarModel, warehouse: str,
                       extra_tables=None) -> tuple[str, DataFrame]:
    """Rebuild and publish the star model; returns (version folder, stored fact).

    ``extra_tables`` may map names to functions (version_dir, spark) -> None
    that write further tables into the version before it is published.
    """
    check_dimension_keys(model)
    root = f"{warehouse}/model"
    name = new_version_name()
    version_dir = f"{root}/{name}"
    write_fact(write_dimensions(spark, model, version_dir), f"{version_dir}/fact_orders")
    for writer in (extra_tables or {}).values():
        writer(spark, version_dir)
    publish_version(spark, root, name)
    return version_dir, read_stored_fact(spark, f"{version_dir}/fact_orders")


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures of every month in ``after``, and whether its rows differ from those in ``before``.

    Rows are compared by the number and the hash sums of each month, so
    neither fact is shuffled and the order of rows does not matter.
    """
    sides = after.withColumn("_side", F.lit(1).cast("bigint")).unionByName(before.withColumn("_side", F.lit(-1).cast("bigint")))
    is_after = F.col("_side") == 1

    def afterwards(column: str):
        return F.coalesce(F.sum(F.when(is_after, F.col(column))), F.lit(0)).cast("decimal(38,2)")

    return sides.groupBy("order_month").agg(
        F.count_if(is_after).alias("n_lines"), afterwards("total_sales").alias("total_sales"),
        afterwards("margin").alias("total_margin"),
        rows_differ(m.FACT_COLUMNS, "_side").alias("changed"))


def incremental_refresh(spark: SparkSession, model: m.StarModel, warehouse: str) -> DataFrame:
    """Bring the published model up to date, writing only the months of the fact whose rows changed.

    Returns order_month, n_lines, total_sales, total_margin and changed for
    each month that has or had rows.  Unchanged months stay in the version
    that wrote them, so keep versions that a later one refers to.  Without a
    published model, all months are new.
    """
    check_dimension_keys(model)
    root = f"{warehouse}/model"
    name = new_version_name()
    version_dir, previous = f"{root}/{name}", published_model(spark, warehouse)
    fact = write_dimensions(spark, model, version_dir)
    before = read_stored_fact(spark, f"{previous}/fact_orders") if previous else spark.createDataFrame([], FACT_SCHEMA)
    replace_table(compare_months(before, fact.select(*FACT_STORED_COLUMNS)), f"{version_dir}/month_changes")
    report = spark.read.parquet(f"{version_dir}/month_changes")

    months = report.collect()  # one row per calendar month
    changed = [r.order_month for r in months if r.changed and r.n_lines]
    path = f"{version_dir}/fact_orders"
    if changed:
        known = [x for x in changed if x is not None]
        write_fact(fact.where(F.col("order_month").isin(known) | (F.lit(None in changed) & F.col("order_month").isNull())),
                   path)
    old = month_versions(spark, f"{previous}/fact_orders") if previous else None
    holders = {}
    for row in (r for r in months if r.n_lines):
        folder = f"order_month={row.order_month or '__HIVE_DEFAULT_PARTITION__'}"
        holders[folder] = path if row.changed else (old[folder] if old is not None else f"{previous}/fact_orders")
    write_text_atomically(spark, f"{path}_months", json.dumps(holders))
    publish_version(spark, root, name)
    return report


def refresh_model(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Rebuild and publish the model from the exports in ``source_dir``; returns the stored fact.

    Repeatable: each run writes a new version and publishes it whole; the
    web-order table is never touched.
    """
    model = m.StarModel(*(read_export(spark, source_dir, n) for n in RAW_EXPORTS))
    return refresh_star_model(spark, model, warehouse)[1]


def refresh_from_csv(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Import the three CSV exports into raw tables, rebuild and publish the model; returns its enriched order rows."""
    load_raw_tables(spark, source_dir, warehouse, read_csv_export).collect()
    version_dir, _ = refresh_star_model(spark, read_raw(spark, warehouse), warehouse)
    return stored_star(spark, version_dir).select(*m.STAR_COLUMNS)


def published_model(spark: SparkSession, warehouse: str) -> str | None:
    return current_version(spark, f"{warehouse}/model")


def stored_star(spark: SparkSession, version_dir: str, with_customers: bool = True) -> DataFrame:
    """The enriched fact rebuilt from stored tables of one model version.

    Customers are the larger dimension, whose join may move every row, so it
    comes before product attributes widen the rows.
    """
    fact = read_stored_fact(spark, f"{version_dir}/fact_orders")
    if with_customers:
        fact = m.with_customer(fact, spark.read.parquet(f"{version_dir}/dim_customers"))
    return m.with_product(fact, spark.read.parquet(f"{version_dir}/dim_products"))


def published_dashboard(spark: SparkSession, warehouse: str, start=None, end=None, channels=None,
                        categories=None, countries=None) -> DataFrame:
    """The dashboard over the published model version, under optional filters.

    Reads the stored fact (partitioned by month, so date bounds skip whole
    months) and joins the customer dimension only for a country filter.
    """
    from bloomstar.operators.slicing import slice_sales

    version_dir = published_model(spark, warehouse)
    if version_dir is None:
        raise FileNotFoundError(f"no published model under {warehouse}")
    star = stored_star(spark, version_dir, with_customers=countries is not None)
    return dashboard_tables(slice_sales(star, start, end, channels, categories, countries))


def full_refresh_run(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Reload raw tables, store the quality report, rebuild the model, publish the dashboard.

    The quality report never stops the run; conflicting dimension keys do,
    before anything of the new model version is published.  The web-order
    table is neither read nor written.
    """
    load_raw_tables(spark, source_dir, warehouse).collect()
    model = read_raw(spark, warehouse)
    replace_table(dq_report(model.order_lines, model.customers, model.products),
                  f"{warehouse}/quality/dq_report")

    def write_dashboard(spark_: SparkSession, version_dir: str) -> None:
        replace_table(dashboard_tables(stored_star(spark_, version_dir, with_customers=False)),
                      f"{version_dir}/kpi_dashboard")

    version_dir, _ = refresh_star_model(spark, model, warehouse, {"kpi_dashboard": write_dashboard})
    return spark.read.parquet(f"{version_dir}/kpi_dashboard").select("panel", "label", "value")

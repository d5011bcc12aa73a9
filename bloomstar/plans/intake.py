"""Intake jobs: validate submitted forms, append accepted rows with continuing ids,
store rejects with their reason, and try the rejects again later.

The web-order table and the rejects table are Parquet folders.  Each load has
an id and writes one folder of each table::

    <table>/load=<load id>            its web orders
    <table>/_loads/<load id>/after    the largest id stored before it
    <table>/_loads/<load id>/done     written last
    <rejects>/load=<load id>          its rejects

A load that stopped half-way is repeated under the same id: it keeps its
decisions and its first id and replaces what it had written.  Repeating a
finished load changes nothing.  Validation runs once per load and is stored
before it is split.  Read the tables with ``read_web_orders`` and
``read_rejects``.  One load at a time may write a web-order table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomstar.operators import intake as ops
from bloomstar.operators import model as m
from bloomstar.operators import validation as v
from bloomstar.sources.exports import empty_like
from bloomstar.sources.schemas import ORDER_SUBMISSIONS, WEB_ORDERS
from bloomstar.sources.storage import (
    append_table, current_version, is_catalog_table, new_version_name, path_exists, publish_version, read_table,
    read_text, recreate_empty_table, remove_folder, replace_table, table_exists, write_load, write_text_atomically,
)

REJECTS_SCHEMA = T.StructType([*ORDER_SUBMISSIONS.fields, T.StructField("error_code", T.StringType()),
                               T.StructField("error_message", T.StringType())])


def reset_intake(spark: SparkSession, table: str) -> DataFrame:
    """Drop the web-order table if present and recreate it empty; returns its contents.

    ``table`` is a folder path or a catalog table name.  The next append
    numbers ids from 1.
    """
    recreate_empty_table(spark, table, WEB_ORDERS)
    return read_web_orders(spark, table)


def read_web_orders(spark: SparkSession, table: str, load_prefix: str | None = None) -> DataFrame:
    """The stored web orders, or those of the loads whose id starts with ``load_prefix``."""
    if not table_exists(spark, table):
        return empty_like(spark, WEB_ORDERS)
    df = read_table(spark, table, WEB_ORDERS)
    if load_prefix is not None:
        df = df.where(F.contains(F.col("_metadata.file_path"), F.lit(f"/load={load_prefix}")))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WEB_ORDERS.fields])


def append_orders(rows: DataFrame, table: str) -> None:
    """Append typed web-order rows.  A repeated order_id is allowed."""
    append_table(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WEB_ORDERS.fields]),
                 table)


def current_dimension_keys(customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Key sets of the dimensions built from the current exports."""
    return (m.customer_keys(m.stg_customers(customers)),
            m.sku_keys(m.stg_products(products)))


def validate(submissions: DataFrame, customers: DataFrame, products: DataFrame,
             strict_cents: bool = False) -> DataFrame:
    ck, sk = current_dimension_keys(customers, products)
    return v.validate_orders(submissions, ck, sk, strict_cents)


def last_stored_id(spark: SparkSession, table: str) -> int:
    """Largest id in the table, 0 when it is empty.

    The id noted by the last load lets the scan skip all row groups below it.
    """
    noted = 0 if is_catalog_table(table) else int(read_text(spark, f"{table}/_loads/last_id") or 0)
    later = read_web_orders(spark, table).where(F.col("id") > F.lit(noted)).agg(F.max("id")).first()[0]
    return int(later or noted)


def load_validated(spark: SparkSession, validated: DataFrame, table: str, load_id: str, work_dir: str,
                   store_rejects, created_at="received_at") -> int:
    """Append the accepted forms and hand the rejected ones to ``store_rejects``; returns the id before the first.

    See the top of this module for what happens when a load is repeated.
    """
    log = f"{work_dir if is_catalog_table(table) else table}/_loads/{load_id}"
    after = read_text(spark, f"{log}/after")
    if path_exists(spark, f"{log}/done"):
        return int(after)
    staged = f"{log}/validated"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        keep = [c for c in validated.columns if c not in ("_known_customer", "_known_sku")]
        replace_table(validated.select(*keep), staged)
    stored = spark.read.parquet(staged)
    if after is None:
        after = last_stored_id(spark, table)
        write_text_atomically(spark, f"{log}/after", str(after))
    after = int(after)
    write_load(ops.to_web_orders(ops.assign_ids(v.accepted_rows(stored), after), created_at), table, load_id)
    store_rejects(v.rejected_rows(stored))
    if not is_catalog_table(table):
        write_text_atomically(spark, f"{table}/_loads/last_id", str(last_stored_id(spark, table)))
    write_text_atomically(spark, f"{log}/done", "")
    remove_folder(spark, staged)
    return after


def intake_batch_load(spark: SparkSession, submissions: DataFrame, customers: DataFrame,
                      products: DataFrame, table_path: str, rejects_path: str, work_dir: str,
                      strict_cents: bool = False, created_at=None, load_id: str | None = None) -> DataFrame:
    """Validate ``submissions``, append accepted rows, store rejects; returns the appended rows.

    ids continue after the largest stored id, following seq order among the
    accepted forms.  created_at is the form's received_at unless a Column is
    given (``operators.intake.stamp_created_at()`` stamps the insert time).
    Give a ``load_id`` to be able to repeat a load that failed.
    """
    load_id = load_id or new_version_name()
    after = load_validated(spark, validate(submissions, customers, products, strict_cents), table_path, load_id,
                           work_dir, lambda rows: write_load(rows, current_rejects(spark, rejects_path), load_id),
                           created_at if created_at is not None else "received_at")
    if is_catalog_table(table_path):
        return read_web_orders(spark, table_path).where(F.col("id") > F.lit(after))
    return read_web_orders(spark, f"{table_path}/load={load_id}")


def current_rejects(spark: SparkSession, table: str) -> str:
    """Where the rejects are now: in the table's folder, or in the version that the last retry published."""
    return table if is_catalog_table(table) else current_version(spark, f"{table}/_versions") or table


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """Rejected forms as received, with the rule that they fail."""
    current = current_rejects(spark, table)
    if not table_exists(spark, current):
        return empty_like(spark, REJECTS_SCHEMA)
    return read_table(spark, current, REJECTS_SCHEMA)


def retry_rejected_orders(spark: SparkSession, customers: DataFrame, products: DataFrame, table: str,
                          rejects: str, work_dir: str) -> DataFrame:
    """Validate the stored rejects against the current exports; append and return those that now pass.

    The others stay, with the rule that they fail now.  Both tables must be
    folders.  The retry is a load named for the version of the rejects it
    reads, so one that stopped half-way goes on when it is run again.
    """
    before = current_rejects(spark, rejects)
    load_id = "retry-" + (before.rsplit("/", 1)[1] if before != rejects else "first")
    stored = read_rejects(spark, rejects).drop("error_code", "error_message")

    def replace_rejects(rows: DataFrame) -> None:
        version = new_version_name()
        replace_table(rows, f"{rejects}/_versions/{version}/load={load_id}")
        publish_version(spark, f"{rejects}/_versions", version)

    load_validated(spark, validate(stored, customers, products), table, load_id, work_dir, replace_rejects)
    return read_web_orders(spark, f"{table}/load={load_id}")


def seq_boundaries(submissions: DataFrame, n_batches: int) -> list[int]:
    """Upper seq bounds splitting the rows into ``n_batches`` consecutive ranges of about equal size."""
    if n_batches <= 1:
        return []
    probs = [i / n_batches for i in range(1, n_batches)]
    row = submissions.agg(F.percentile_approx("seq", probs, 100_000).alias("q")).first()
    return sorted({int(x) for x in (row["q"] or [])})


def intake_incremental_batches(spark: SparkSession, submissions: DataFrame, customers: DataFrame,
                               products: DataFrame, table_path: str, rejects_path: str,
                               work_dir: str, n_batches: int = 2) -> DataFrame:
    """Load the submissions in consecutive seq ranges, each appended after the previous.

    The final table equals one load of everything: ids follow the seq order
    of accepted rows with no gap or repeat, whatever the split.
    """
    bounds = seq_boundaries(submissions, n_batches)
    lower = None
    for upper in bounds + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col("seq") > F.lit(lower))
        if upper is not None:
            cond = cond & (F.col("seq") <= F.lit(upper))
        intake_batch_load(spark, submissions.where(cond), customers, products, table_path,
                          rejects_path, work_dir)
        lower = upper
    return read_web_orders(spark, table_path)

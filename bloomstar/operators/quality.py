"""Data-quality checks on the raw exports.  They report and never change a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomstar.functions import line_sales, parse_date
from bloomstar.operators.model import customer_keys, sku_keys, stg_orders, stg_products
from bloomstar.sources.schemas import ORDER_LINE_COLUMNS


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    # Partial (map-side) counting first, so a key carried by a third of all
    # rows is reduced inside each task before the shuffle.
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def dq_duplicate_orders(order_lines: DataFrame) -> DataFrame:
    """Order ids on more than one line, with the number of lines; nothing is removed."""
    return _repeated_keys(order_lines, "order_id")


def dq_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids on more than one export row, identical or not."""
    return _repeated_keys(customers, "customer_id")


def dq_duplicate_products(products: DataFrame) -> DataFrame:
    """Skus on more than one export row, identical or not."""
    return _repeated_keys(products, "sku")


def dq_null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, n_null) for each column, zeros included, from one aggregate."""
    cols = columns or ORDER_LINE_COLUMNS
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "n_null")


def invalid_amount_condition():
    q, p = F.col("quantity"), F.col("unit_price")
    return F.coalesce(q <= 0, F.lit(False)) | F.coalesce(p <= 0, F.lit(False))


def dq_invalid_amounts(order_lines: DataFrame) -> DataFrame:
    """Lines whose quantity or unit price is present and zero or negative."""
    return order_lines.where(invalid_amount_condition())


def invalid_date_condition():
    d = F.col("order_date")
    return d.isNotNull() & parse_date(d).isNull()


def dq_invalid_dates(order_lines: DataFrame) -> DataFrame:
    """Lines whose date text is present but is not a valid calendar date."""
    return order_lines.where(invalid_date_condition())


def _orphans(order_lines: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Lines whose non-NULL key is absent from ``keys`` (exact comparison).

    One anti-join against the export's rows as they are: the lines are read
    once, and adaptive execution can split the partition of a hot key.
    """
    return order_lines.where(F.col(key).isNotNull()).join(keys.select(key), key, "left_anti").select(*order_lines.columns)


def dq_orphan_customers(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose customer id is in no row of the customer export."""
    return _orphans(order_lines, customers, "customer_id")


def dq_orphan_skus(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose sku is in no row of the product export."""
    return _orphans(order_lines, products, "sku")


def invalid_product_condition():
    return (
        F.col("sku").isNull() | F.col("category").isNull() | F.col("cost").isNull()
        | (F.col("cost") < 0)
    )


def dq_invalid_products(products: DataFrame) -> DataFrame:
    """Product rows with a missing sku, category or cost, or a negative cost."""
    return products.where(invalid_product_condition())


def orphan_keys(lines: DataFrame, keys: DataFrame, key: str, *sums: Column) -> DataFrame:
    """(key, n_lines, *sums) for each key of ``lines`` that no row of ``keys`` has; NULL is a key, too.

    Lines and known keys meet in one aggregate. Of an anti-join after the
    aggregate Spark may make one before it, which moves and sorts every line.
    """
    both = lines.withColumn("_line", F.lit(1)).unionByName(keys.select(key), allowMissingColumns=True)
    per_key = both.groupBy(key).agg(F.count("_line").alias("n_lines"), *sums, F.count_if(F.col("_line").isNull()).alias("_known"))
    return per_key.where(F.col("_known") == 0).drop("_known")


def _orphan_line_count(order_lines: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Number of lines with an orphan key."""
    orphans = orphan_keys(order_lines.where(F.col(key).isNotNull()), keys, key)
    return orphans.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n"))


def dq_report(order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The whole review as (table_name, check_name, n_violations), zero counts included.

    Row checks on one table share a single aggregate; key checks count groups.
    Fifteen rows: eleven for the order lines, one for customers, two for products.
    """
    line_row_checks = order_lines.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ORDER_LINE_COLUMNS],
        F.count_if(invalid_amount_condition()).alias("invalid_amounts"),
        F.count_if(invalid_date_condition()).alias("invalid_dates"),
    )
    line_rows = line_row_checks.unpivot(
        [], [f"null_{c}" for c in ORDER_LINE_COLUMNS] + ["invalid_amounts", "invalid_dates"],
        "check_name", "n_violations",
    ).withColumn("table_name", F.lit("order_lines"))

    def one(df: DataFrame, table: str, check: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
            F.col("n").cast("bigint").alias("n_violations"),
        )

    def key_count(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n"))

    parts = [
        one(key_count(dq_duplicate_orders(order_lines)), "order_lines", "duplicate_order_ids"),
        line_rows.select("table_name", "check_name", F.col("n_violations").cast("bigint")),
        one(_orphan_line_count(order_lines, customers, "customer_id"),
            "order_lines", "orphan_customers"),
        one(_orphan_line_count(order_lines, products, "sku"), "order_lines", "orphan_skus"),
        one(key_count(dq_duplicate_customers(customers)), "customer_master", "duplicate_keys"),
        one(key_count(dq_duplicate_products(products)), "product_master", "duplicate_keys"),
        one(products.agg(F.count_if(invalid_product_condition()).alias("n")),
            "product_master", "invalid_products"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dq_lines_lost_from_fact(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines that never reach the fact (NULL, unknown or dropped sku) and their sales.

    The NULL sku is never known, so its lines are lost.
    """
    lost = orphan_keys(stg_orders(order_lines), sku_keys(stg_products(products)), "sku",
                       F.sum(line_sales("quantity", "unit_price")).alias("s"))
    return lost.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(38,2)").alias("lost_sales"),
    )


def _near_miss(order_lines: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Orphan keys of the lines that equal a known key after trimming and case folding."""
    from bloomstar.functions import strip_text

    orphans = orphan_keys(order_lines.where(F.col(key).isNotNull()), keys, key)
    folded_known = keys.select(F.col(key).alias("matched_key"),
                               F.lower(strip_text(key)).alias("_folded"))
    return orphans.withColumn("_folded", F.lower(strip_text(key))).join(folded_known, "_folded").select(
        F.lit(key).alias("key_type"), F.col(key).alias("raw_key"), "matched_key",
        F.col("n_lines").cast("bigint").alias("n_lines"))


def dq_near_miss_keys(order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan customer ids and skus that match a known key once trimmed and case-folded.

    They explain orphans that are typing variants of a real key (``c000000007``,
    `` SKU00000012``) rather than unknown buyers or products.  Lines are
    counted per key before any join, so only distinct orphan keys are joined.
    One row per (key_type, raw_key, matched_key) with the lines carrying it.
    """
    return _near_miss(order_lines, customer_keys(customers), "customer_id").unionByName(
        _near_miss(order_lines, sku_keys(products), "sku"))


def channel_variants(order_lines: DataFrame) -> DataFrame:
    """Channel spellings grouped by their folded form (trimmed, lower case, no inner spaces).

    One row per exact channel value: canonical (the folded form), channel,
    n_lines, and n_variants, the number of spellings sharing the folded form,
    so a reviewer sees which values the exact-text breakdowns split apart.
    """
    from bloomstar.functions import strip_text

    from pyspark.sql import Window

    per_value = order_lines.groupBy("channel").agg(F.count("*").alias("n_lines"))
    folded = F.regexp_replace(F.lower(strip_text("channel")), r"\s+", "")
    # The window runs over one row per distinct spelling, not over lines.
    return per_value.select(
        folded.alias("canonical"), "channel", F.col("n_lines").cast("bigint").alias("n_lines"),
        F.count("*").over(Window.partitionBy(folded)).cast("bigint").alias("n_variants"))


def dq_conflicting_orders(order_lines: DataFrame) -> DataFrame:
    """Order ids whose lines name more than one customer, date or channel, NULL being a value too.

    Lines are first counted by order and exact values, which takes care of an
    id that very many lines carry.
    """
    columns = {"n_customers": "customer_id", "n_dates": "order_date", "n_channels": "channel"}
    distinct = order_lines.where(F.col("order_id").isNotNull()).groupBy("order_id", *columns.values()).agg(F.count("*").alias("n"))
    counts = distinct.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"), *[F.size(F.collect_set(F.struct(c))).cast("bigint").alias(name) for name, c in columns.items()])
    return counts.where(F.greatest(*columns) > 1)

"""Staging, dimensions, the order fact and the enriched (star) view.

Staging keeps raw rows that are usable for analysis; dimensions hold one row
per key; the fact holds one row per staged order line whose product is known,
with the parsed date and exact decimal sales and margin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomstar.functions import line_margin, line_sales, order_month, parse_date

FACT_COLUMNS = [
    "order_id", "customer_id", "sku", "quantity", "unit_price",
    "order_date", "channel", "total_sales", "margin",
]
CUSTOMER_ATTRIBUTES = ["name", "country", "segment"]
PRODUCT_ATTRIBUTES = ["category", "cost"]
STAR_COLUMNS = FACT_COLUMNS + CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES


# -- staging ---------------------------------------------------------------

def stg_orders(order_lines: DataFrame) -> DataFrame:
    """Lines with quantity > 0 and unit_price > 0 (a NULL in either drops the line).

    Repeated lines and ids, unknown keys, bad dates and channel variants stay.
    """
    return order_lines.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def staging_quarantine(order_lines: DataFrame) -> DataFrame:
    """The lines stg_orders drops, each with the first reason that applies."""
    q, p = F.col("quantity"), F.col("unit_price")
    reason = (
        F.when(q.isNull(), "quantity_missing")
        .when(q <= 0, "quantity_not_positive")
        .when(p.isNull(), "price_missing")
        .when(p <= 0, "price_not_positive")
    )
    return order_lines.withColumn("reason", reason).where(F.col("reason").isNotNull())


def stg_products(product_master: DataFrame) -> DataFrame:
    """Products whose cost is present and not negative; zero cost and inactive stay."""
    return product_master.where(F.col("cost") >= 0)


def stg_customers(customer_master: DataFrame) -> DataFrame:
    """Unfiltered copy of the customer export."""
    return customer_master.select("*")


# -- dimensions ------------------------------------------------------------

def _one_row_per_key(staged: DataFrame, key: str, attributes: list[str], what: str,
                     include_null_keys: bool = True) -> DataFrame:
    """Collapse exact repeats to one row per key and fail on conflicting rows.

    Non-NULL keys go through one aggregate holding the smallest and largest
    attribute tuple per key (a map-side-combinable min/max, so a hot key costs
    nothing extra); when they differ the key carries two different rows and
    evaluating the key raises an error.  Rows with a NULL key are kept as
    distinct rows.
    """
    attrs = F.struct(*attributes)
    keyed = (
        staged.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(attrs).alias("_lo"), F.max(attrs).alias("_hi"))
    )
    guarded_key = F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.concat(F.lit(f"{what} key appears on conflicting rows: "), F.col(key))),
    ).otherwise(F.col(key))
    keyed = keyed.select(guarded_key.alias(key), *[F.col(f"_lo.{a}").alias(a) for a in attributes])
    if not include_null_keys:
        return keyed
    unkeyed = staged.where(F.col(key).isNull()).select(key, *attributes).distinct()
    return keyed.unionByName(unkeyed)


def dimension_conflicts(staged: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Keys that carry more than one distinct attribute tuple: (key, n_variants)."""
    attrs = F.struct(*attributes)
    return (
        staged.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(attrs).alias("_lo"), F.max(attrs).alias("_hi"), F.count("*").alias("n_rows"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(key, "n_rows")
    )


def dim_customers(stg: DataFrame, include_null_keys: bool = True) -> DataFrame:
    """customer_id, name, country, segment; one row per customer.

    ``include_null_keys=False`` leaves out rows without a customer id (they
    can never match a join), which saves a pass when only joins use it.
    """
    return _one_row_per_key(stg, "customer_id", CUSTOMER_ATTRIBUTES, "customer_id", include_null_keys)


def dim_products(stg: DataFrame, include_null_keys: bool = True) -> DataFrame:
    """sku, category, cost; one row per staged product (see ``dim_customers``)."""
    return _one_row_per_key(stg, "sku", PRODUCT_ATTRIBUTES, "sku", include_null_keys)


def customer_keys(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids (for existence checks only)."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def sku_keys(products: DataFrame) -> DataFrame:
    """Distinct non-NULL skus (for existence checks only)."""
    return products.select("sku").where(F.col("sku").isNotNull()).distinct()


# -- fact and star -----------------------------------------------------------

def _fact_projection(extra: list[Column] | None = None) -> list[Column]:
    return [
        F.col("order_id"), F.col("customer_id"), F.col("sku"), F.col("quantity"),
        F.col("unit_price"), parse_date("order_date").alias("order_date"), F.col("channel"),
        line_sales("quantity", "unit_price").alias("total_sales"),
        line_margin("quantity", "unit_price", "cost").alias("margin"),
        *(extra or []),
    ]


def fact_with_product(stg_lines: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Fact rows plus the product's category and cost, from a single join.

    Inner join on the exact sku: lines whose product is unknown or was dropped
    in staging (and NULL skus) leave the fact; repeated lines stay.  The join
    strategy is Spark's: the product dimension is broadcast only while its
    measured size is under the broadcast threshold, otherwise both sides are
    shuffled on sku and adaptive execution splits skewed skus.
    """
    joined = stg_lines.join(dim_prod.select("sku", *PRODUCT_ATTRIBUTES), "sku", "inner")
    return joined.select(*_fact_projection([F.col("category"), F.col("cost")]))


def fact_orders(stg_lines: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """The nine fact columns: parsed order_date, total_sales, margin."""
    return fact_with_product(stg_lines, dim_prod).select(*FACT_COLUMNS)


def with_customer(fact: DataFrame, dim_cust: DataFrame, hot_customers: DataFrame | None = None) -> DataFrame:
    """Left join on the exact customer id: unknown and NULL customers keep NULL attributes.

    With ``hot_customers`` (a small set of customer ids, e.g. from
    ``joins.hot_keys``) the lines of those customers are spread over salted
    sub-keys instead of landing in one join task.
    """
    attrs = dim_cust.select("customer_id", *CUSTOMER_ATTRIBUTES)
    if hot_customers is None:
        return fact.join(attrs, "customer_id", "left")
    from bloomstar.operators.joins import salted_join

    return salted_join(fact, attrs, "customer_id", "left", hot_customers)


def with_product(fact: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Left join on the exact sku: adds category and cost."""
    return fact.join(dim_prod.select("sku", *PRODUCT_ATTRIBUTES), "sku", "left")


def star_orders(stg_lines: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame,
                hot_customers: DataFrame | None = None) -> DataFrame:
    """Every fact row with its customer and product attributes (fourteen columns)."""
    return with_customer(fact_with_product(stg_lines, dim_prod), dim_cust, hot_customers).select(*STAR_COLUMNS)


def with_order_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", order_month("order_date"))


class StarModel:
    """Lazily built layers of the model over three raw DataFrames.

    Nothing is computed until an action runs; every layer is a DataFrame so
    Catalyst can prune columns and push filters across the whole chain.
    """

    def __init__(self, order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                 hot_customer_keys: int | None = None):
        """``hot_customer_keys``: when set (e.g. 1000), customers holding at least
        1/hot_customer_keys of the order lines are joined to their attributes
        through salted sub-keys (see ``joins.salted_join``); otherwise the
        star join relies on adaptive execution to split a hot customer."""
        self.order_lines = order_lines
        self.customers = customers
        self.products = products
        self.hot_customer_keys = hot_customer_keys

    @property
    def stg_orders(self) -> DataFrame:
        return stg_orders(self.order_lines)

    @property
    def stg_products(self) -> DataFrame:
        return stg_products(self.products)

    @property
    def stg_customers(self) -> DataFrame:
        return stg_customers(self.customers)

    @property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.stg_customers)

    @property
    def dim_products(self) -> DataFrame:
        return dim_products(self.stg_products)

    @property
    def join_products(self) -> DataFrame:
        """The product dimension without NULL-sku rows, for joins."""
        return dim_products(self.stg_products, include_null_keys=False)

    @property
    def join_customers(self) -> DataFrame:
        """The customer dimension without NULL-id rows, for joins."""
        return dim_customers(self.stg_customers, include_null_keys=False)

    @property
    def fact_with_product(self) -> DataFrame:
        return fact_with_product(self.stg_orders, self.join_products)

    @property
    def fact(self) -> DataFrame:
        return fact_orders(self.stg_orders, self.join_products)

    @property
    def hot_customers(self) -> DataFrame | None:
        if self.hot_customer_keys is None:
            return None
        from bloomstar.operators.joins import hot_keys

        return hot_keys(self.order_lines.select("customer_id"), "customer_id", self.hot_customer_keys)

    @property
    def star(self) -> DataFrame:
        return star_orders(self.stg_orders, self.join_products, self.join_customers, self.hot_customers)

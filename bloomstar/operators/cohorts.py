"""Customer cohorts: how many customers of each first-order month order again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomstar.functions import order_month


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """(cohort_month, months_since_first, n_customers, cohort_size, retention).

    A customer's cohort is the month of their first dated order line; for
    every later month with an order line (and the first month itself, at
    offset 0) they count as active.  Lines are first reduced to distinct
    (customer, month) pairs -- a hot customer becomes a few dozen rows -- and
    each customer's first month comes from a window over those pairs, so the
    fact is read once.  Every customer is active at offset 0, so a cohort's
    size is its offset-0 count.  Lines with a NULL customer id or an unknown
    date are left out.
    """
    active = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", order_month("order_date").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    with_offset = active.withColumn("cohort_month", first).withColumn(
        "months_since_first", F.months_between("month", "cohort_month").cast("int"))
    counts = with_offset.groupBy("cohort_month", "months_since_first").agg(
        F.count("*").alias("n_customers"))
    sizes = counts.where(F.col("months_since_first") == 0).select(
        "cohort_month", F.col("n_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first",
        F.col("n_customers").cast("bigint").alias("n_customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        (F.col("n_customers") / F.col("cohort_size")).alias("retention"),
    )

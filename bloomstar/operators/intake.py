"""The web-order table: sequential ids, appends, listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomstar.functions import format_price
from bloomstar.sources.schemas import WEB_ORDER_COLUMNS, WEB_ORDERS

# Ids are numbered inside buckets of 2**20 consecutive seq values; a bucket
# holds at most that many rows (seq is unique), so the numbering window never
# needs more than one bounded bucket in one task.
ID_BUCKET_BITS = 20


def max_stored_id(web_orders: DataFrame) -> Column:
    """Largest stored id (0 for an empty table) as a scalar subquery Column."""
    return web_orders.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()


def assign_ids(rows: DataFrame, start_after: "Column | int", order_by: str = "seq") -> DataFrame:
    """Add ``id`` = start_after + rank of ``order_by`` (1, 2, ...), independent of partitioning.

    A global row_number would run in one task.  Instead rows are bucketed by
    the high bits of ``order_by``; each bucket's size is counted (a tiny
    aggregate), a running sum over the bucket counts gives each bucket's
    offset, and a row_number partitioned by bucket gives the rank inside it.
    ``order_by`` must be unique.  ``rows`` is read twice (counts and ranks);
    pass stored or checkpointed rows when they are expensive to compute.
    """
    base = F.lit(start_after) if isinstance(start_after, int) else start_after
    bucketed = rows.withColumn("_bucket", F.shiftright(F.col(order_by), ID_BUCKET_BITS))
    counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    ranked = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_by)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranked.join(offsets, "_bucket")
        .withColumn("id", (base + F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_bucket", "_offset", "_rank")
    )


def to_web_orders(accepted_with_ids: DataFrame, created_at: "Column | str" = "received_at") -> DataFrame:
    """Shape accepted rows as web-order rows; created_at defaults to the arrival time."""
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    return accepted_with_ids.withColumn("created_at", c.cast("timestamp_ntz")).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in WEB_ORDERS.fields])


def stamp_created_at(now=None) -> Column:
    """Insert time: ``now`` (a naive datetime) when given, else the session's local clock."""
    if now is None:
        return F.localtimestamp()
    return F.make_timestamp_ntz(F.lit(now.year), F.lit(now.month), F.lit(now.day), F.lit(now.hour),
                                F.lit(now.minute), F.lit(now.second + now.microsecond / 1e6).cast("decimal(8,6)"))


def recent_orders(web_orders: DataFrame, n: int = 10) -> DataFrame:
    """The n rows with the highest id, newest first, plus the display price."""
    return (
        web_orders.orderBy(F.desc("id")).limit(n)
        .select(*WEB_ORDER_COLUMNS, format_price("unit_price").alias("price_text"))
        .orderBy(F.desc("id"))
    )


def list_orders(web_orders: DataFrame) -> DataFrame:
    """Every stored row, newest id first."""
    return web_orders.select(*WEB_ORDER_COLUMNS).orderBy(F.desc("id"))


def repeated_submissions(submissions: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Forms whose fields equal those of the form just before them in seq order.

    Double submissions (a form sent twice) show up as a form identical to
    its predecessor under a new seq.  The predecessor is found without a
    global ordering: inside each bucket of 2**20 seq values ``lag`` gives it;
    for the first form of a bucket it is the last form of the nearest
    earlier non-empty bucket, taken from a table with one row per bucket.
    One row per repeat: seq, previous_seq and the order_id as typed.
    """
    cols = fields or ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"]
    bucketed = submissions.select("seq", *cols).withColumn(
        "_bucket", F.shiftright(F.col("seq"), ID_BUCKET_BITS))
    within = Window.partitionBy("_bucket").orderBy("seq")
    prev_in_bucket = F.lag(F.struct(F.col("seq").alias("seq"), *cols)).over(within)
    rows = bucketed.select("seq", *cols, "_bucket", prev_in_bucket.alias("_prev"))
    # One row per bucket: its last form, and the last form of the bucket before it.
    last = bucketed.groupBy("_bucket").agg(
        F.max_by(F.struct(F.col("seq").alias("seq"), *cols), F.col("seq")).alias("_last"))
    before = last.select("_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_prev_bucket_last"))
    joined = rows.join(before, "_bucket", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    same = [F.col(c).eqNullSafe(prev[c]) for c in cols]
    cond = prev.isNotNull()
    for c in same:
        cond = cond & c
    return joined.where(cond).select("seq", prev["seq"].alias("previous_seq"), "order_id")


def intake_lateness(submissions: DataFrame) -> DataFrame:
    """Per day of arrival time: forms, late forms and the largest lateness in hours.

    A form is late when an earlier form (by seq) was received later; its
    lateness is how much earlier it was received than the latest of those.
    This is the lateness a stream over the forms has to tolerate.  The
    running maximum over seq order is computed without a global ordering:
    a window inside each bucket of 2**20 seq values, plus the maximum of all
    earlier buckets from a table with one row per bucket.
    """
    b = submissions.select("seq", "received_at").withColumn(
        "_bucket", F.shiftright(F.col("seq"), ID_BUCKET_BITS))
    per_bucket = b.groupBy("_bucket").agg(F.max("received_at").alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_prior_max"))
    before = Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = b.withColumn("_within_max", F.max("received_at").over(before)).join(prior, "_bucket", "left")
    prev_max = F.greatest("_within_max", "_prior_max")
    late_us = F.when(prev_max > F.col("received_at"),
                     F.timestamp_diff("MICROSECOND", F.col("received_at"), prev_max)).otherwise(F.lit(0))
    return (
        with_prev.withColumn("_late_us", late_us)
        .groupBy(F.col("received_at").cast("date").alias("received_day"))
        .agg(
            F.count("*").alias("n_forms"),
            F.count_if(F.col("_late_us") > 0).alias("n_late"),
            (F.max("_late_us") / F.lit(3_600_000_000.0)).alias("max_late_hours"),
        )
    )

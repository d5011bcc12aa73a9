"""Lost orders over forms that arrive late, in several micro-batches and across a restart, on forms made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

from bloomstar.sources.schemas import CUSTOMER_MASTER, ORDER_SUBMISSIONS, PRODUCT_MASTER
from bloomstar.streaming import lost_orders
from bloomstar.streaming.intake_stream import submissions_stream

START = dt.datetime(2024, 3, 31, 1, 30)
HOUR = dt.timedelta(hours=1)


def form(seq, order, hours, good=False, customer="C1"):
    return (seq, START + hours * HOUR, order, customer, "S1", "1" if good else "0", "2.50", "2024-03-01", "web")


ARRIVING = [
    # a: rejected only. b: accepted exactly a day after its first form. c: accepted too late. d: a late form shows that it opened earlier.
    [form(1, "a", 0), form(2, " a ", 5, customer="C2 "), form(3, "b", 0), form(4, "b", 24, good=True), form(5, "c", 0),
     form(6, "c", 25, good=True), form(7, "d", 30), form(8, "d", 53, good=True), form(9, " ", 1), form(10, None, 1)],
    # e moves time on by 20 days; the late forms of c and d still count.
    [form(11, "e", 480), form(12, "c", 3), form(13, "d", 10)],
    # a, c and d are settled now; another form of a changes nothing.
    [form(14, "f", 600, good=True)],
    [form(15, "a", 600), form(16, "a", 601, good=True)],
]
LOST = {("a", START, 2, "C2", "quantity_not_positive"), ("c", START, 2, "C1", "quantity_not_positive"),
        ("d", START + 10 * HOUR, 2, "C1", "quantity_not_positive")}


def test_lost_orders_are_reported_once_whatever_arrives_late(spark, scratch_dir):
    exports, forms, clock = (os.path.join(scratch_dir, x) for x in ("exports", "forms", "clock"))
    spark.createDataFrame([("C1", "n", "c", "s", None), ("C2", "n", "c", "s", None)], CUSTOMER_MASTER).write.parquet(f"{exports}/customer_master.parquet")
    product = {"sku": "S1", "cost": Decimal(1)}
    spark.createDataFrame([tuple(product.get(f.name) for f in PRODUCT_MASTER.fields)], PRODUCT_MASTER).write.parquet(f"{exports}/product_master.parquet")
    lost_orders.move_clock(spark, clock, None)

    def run():
        stream = submissions_stream(spark, forms, max_files_per_trigger=1)
        lost_orders.start_lost_orders(spark, stream, exports, clock, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
        return sorted(tuple(r) for r in lost_orders.read_lost_orders(spark, f"{scratch_dir}/out").collect())

    seen = []
    for rows in ARRIVING:
        spark.createDataFrame(rows, ORDER_SUBMISSIONS).coalesce(1).write.mode("append").parquet(forms)
        seen.append(run())
    assert seen[:2] == [[], []]
    assert set(seen[2]) == LOST and seen[3] == seen[2]
    lost_orders.move_clock(spark, clock, START + 2000 * HOUR)
    assert run() == sorted([*LOST, ("e", START + 480 * HOUR, 1, "C1", "quantity_not_positive")])
    assert len(run()) == 4

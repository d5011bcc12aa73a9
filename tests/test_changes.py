from bloomstar.operators.changes import record_changes


def test_changes_by_key(spark):
    schema = "sku string, cost int"
    before = spark.createDataFrame([("same", 1), ("same", 1), ("cost", 1), ("gone", 1), ("once", 1), (None, 1),
                                    ("null", None), ("swap", 1), ("swap", 2)], schema)
    after = spark.createDataFrame([("same", 1), ("same", 1), ("cost", 2), ("new", 1), ("once", 1), ("once", 1),
                                   (None, 1), (None, 2), ("null", None), ("swap", 2), ("swap", 1)], schema)
    got = {tuple(r)[1:] for r in record_changes(before, after, "sku", "products").collect()}
    assert got == {("cost", "changed", 1, 1), ("gone", "removed", 1, 0), ("new", "added", 0, 1),
                   ("once", "changed", 1, 2), (None, "changed", 1, 2)}
    back = {tuple(r)[1:3] for r in record_changes(after, before, "sku", "products").collect()}
    assert ("gone", "added") in back and ("new", "removed") in back


def test_empty_tables_have_no_changes(spark):
    empty = spark.createDataFrame([], "sku string, cost int")
    assert record_changes(empty, empty, "sku", "products").count() == 0


def test_rows_are_shuffled_once_and_by_key_only(spark):
    lines = spark.createDataFrame([("a", 1)], "sku string, cost int")
    plan = record_changes(lines, lines, "sku", "products")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate(keys=") == 2, plan

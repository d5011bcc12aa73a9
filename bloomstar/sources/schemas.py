"""Declared schemas.  Nothing is ever inferred."""

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("order_date", T.StringType()),  # text: bad dates must survive loading
    T.StructField("channel", T.StringType()),
])

CUSTOMER_MASTER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("created_at", T.DateType()),
])

PRODUCT_MASTER = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("active", T.BooleanType()),
])

# Web order forms exactly as typed, plus their arrival order and time.
ORDER_SUBMISSIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("channel", T.StringType()),
])

# The stored web-order table.  Every column is required; text columns are
# limited to 20 characters (50 for channel) by validation before writing.
WEB_ORDERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("order_id", T.StringType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("sku", T.StringType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("unit_price", T.DecimalType(18, 2), False),
    T.StructField("order_date", T.DateType(), False),
    T.StructField("channel", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
])

WEB_ORDER_COLUMNS = [f.name for f in WEB_ORDERS.fields]
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]
SUBMISSION_TEXT_COLUMNS = ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"]

# Export name -> schema, for the readers.
EXPORTS = {
    "order_lines": ORDER_LINES,
    "customer_master": CUSTOMER_MASTER,
    "product_master": PRODUCT_MASTER,
    "order_submissions": ORDER_SUBMISSIONS,
    "intake_log": WEB_ORDERS,
}

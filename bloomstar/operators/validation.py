"""Validation of web order forms, in bulk, with the intake rules in fixed order.

Each form gets the code of the FIRST rule it breaks (NULL when it passes):

    order  code                    fails when
    1      malformed               quantity or unit_price missing or not a number
    2      required                a trimmed text field or the date is missing or empty
    3      order_id_too_long       over 20 characters after trimming
    4      customer_id_too_long    over 20 characters after trimming
    5      sku_too_long            over 20 characters after trimming
    6      channel_too_long        over 50 characters after trimming
    7      quantity_not_positive   quantity <= 0
    8      price_not_positive      the parsed price (a double) <= 0
    8a     price_not_cents         only with strict_cents: not a whole number of cents
    9      bad_date                the untrimmed date text is not a valid date
    10     unknown_customer        trimmed customer id not in the customer dimension
    11     unknown_sku             trimmed sku not in the product dimension
    12     not_storable            quantity outside 32 bits, or the price rounded
                                   half up to cents is 0, NaN, infinite or has
                                   more than 16 integer digits

Repeated order ids, channel names, active flags and prices above cost are
not checked, and keys compare case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomstar.functions import (
    is_integer,
    is_positive_integer,
    parse_date,
    price_decimal,
    price_for_rounding,
    price_value,
    quantity_value,
    round_cents,
    strip_text,
)
from bloomstar.sources.schemas import SUBMISSION_TEXT_COLUMNS

TRIMMED_TEXT = ["order_id", "customer_id", "sku", "channel"]
KEY_LIMIT = 20
CHANNEL_LIMIT = 50
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
MAX_STORED_PRICE = 10**16  # decimal(18,2) holds at most 16 integer digits

RULES = [
    ("malformed", "Quantity and unit price must be numbers."),
    ("required", "Every field is required."),
    ("order_id_too_long", "Order id cannot exceed 20 characters."),
    ("customer_id_too_long", "Customer id cannot exceed 20 characters."),
    ("sku_too_long", "SKU cannot exceed 20 characters."),
    ("channel_too_long", "Channel cannot exceed 50 characters."),
    ("quantity_not_positive", "Quantity must be greater than zero."),
    ("price_not_positive", "Unit price must be greater than zero."),
    ("price_not_cents", "Unit price must be a whole number of cents."),
    ("bad_date", "Order date must be a valid date written as yyyy-mm-dd."),
    ("unknown_customer", "The customer id does not exist in the customer dimension."),
    ("unknown_sku", "The sku does not exist in the product dimension."),
    ("not_storable", "The order cannot be stored: quantity or price is out of range."),
]
MESSAGES = dict(RULES)


def coerce_submissions(submissions: DataFrame) -> DataFrame:
    """(seq, quantity_value, price_value): the numbers the typed text names, or NULL."""
    return submissions.select(
        "seq",
        quantity_value("quantity").alias("quantity_value"),
        price_value("unit_price").alias("price_value"),
    )


def check_required(c: Column) -> Column:
    """Present and not empty (after trimming, for the text fields)."""
    return c.isNotNull() & (c != F.lit(""))


def check_length(c: Column, limit: int) -> Column:
    """At most ``limit`` characters (code points, as typed after trimming)."""
    return F.length(c) <= F.lit(limit)


def check_lengths(limits: dict[str, int] | None = None) -> dict[str, Column]:
    """Length checks of the trimmed text fields, by field (defaults: 20, and 50 for channel)."""
    limits = limits or {"order_id": KEY_LIMIT, "customer_id": KEY_LIMIT, "sku": KEY_LIMIT,
                        "channel": CHANNEL_LIMIT}
    return {name: check_length(strip_text(name), limit) for name, limit in limits.items()}


def check_positive(c: Column) -> Column:
    """Strictly above zero; NaN counts as above, as in Spark and Python."""
    return c > F.lit(0)


def check_date(text: Column) -> Column:
    """The untrimmed date text names a real date."""
    return parse_date(text).isNotNull()


def check_storable(quantity: Column, price_cents: Column) -> Column:
    """Fits the web-order table: a 32-bit quantity and a positive decimal(18,2) price.

    The table's NOT NULL and CHECK constraints are not enforced by Parquet,
    so they are enforced here, before writing.
    """
    return (
        quantity.isNotNull() & quantity.between(INT32_MIN, INT32_MAX)
        & price_cents.isNotNull() & (price_cents > 0) & (price_cents < F.lit(MAX_STORED_PRICE))
    )


def check_cents(price: Column, price_exact: Column) -> Column:
    """True when the price is a whole number of cents.

    NaN and infinities are not.  A finite price too large for the exact
    decimal is left to the storability rule.
    """
    special = F.isnan(price) | (F.abs(price) == F.lit(float("inf")))
    return (
        F.when(special, F.lit(False))
        .when(price_exact.isNull(), F.lit(True))
        .otherwise(price_exact == F.round(price_exact, 2))
    )


def _parsed(submissions: DataFrame) -> DataFrame:
    """Original columns plus trimmed text, parsed numbers, the date and the stored price."""
    return submissions.select(
        "*",
        *[strip_text(c).alias(f"_t_{c}") for c in TRIMMED_TEXT],
        quantity_value("quantity").alias("_q"),
        is_integer("quantity").alias("_q_parses"),
        is_positive_integer("quantity").alias("_q_positive"),
        price_value("unit_price").alias("_p"),
        price_decimal("unit_price").alias("_p_exact"),
        round_cents(price_for_rounding("unit_price")).alias("_p_cents"),
        parse_date("order_date").alias("_d"),
    )


def _joinable(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-empty keys as ``name``, without the partitioning that finding them left."""
    return keys.select(key).where(F.col(key) != "").distinct().select(F.concat(F.col(key), F.lit("")).alias(name))


def _lookup(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Left join against distinct keys, adding a boolean ``flag`` (never duplicates rows).

    Spark chooses the strategy from measured sizes: a small key set is
    broadcast; a large one is shuffle-joined, and adaptive execution splits
    the partition of a hot key (one customer may send a third of all forms).
    It can split only what is shuffled for the join itself, so the keys must
    not arrive partitioned by ``distinct``; the expression sees to that.
    """
    k = _joinable(keys, key, f"_k_{key}").withColumn(flag, F.lit(True))
    joined = df.join(k, df[f"_t_{key}"] == k[f"_k_{key}"], "left")
    return joined.drop(f"_k_{key}").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def error_code(strict_cents: bool = False) -> Column:
    """The first failing rule over the columns built by ``_parsed`` and the lookups."""
    q, p, d = F.col("_q"), F.col("_p"), F.col("_d")
    t = {c: F.col(f"_t_{c}") for c in TRIMMED_TEXT}
    required = check_required(t["order_id"]) & check_required(t["customer_id"]) & \
        check_required(t["sku"]) & check_required(t["channel"]) & check_required(F.col("order_date"))
    chain = (
        F.when(~F.col("_q_parses") | p.isNull(), "malformed")
        .when(~required, "required")
        .when(~check_length(t["order_id"], KEY_LIMIT), "order_id_too_long")
        .when(~check_length(t["customer_id"], KEY_LIMIT), "customer_id_too_long")
        .when(~check_length(t["sku"], KEY_LIMIT), "sku_too_long")
        .when(~check_length(t["channel"], CHANNEL_LIMIT), "channel_too_long")
        .when(~F.col("_q_positive"), "quantity_not_positive")
        .when(~check_positive(p), "price_not_positive")
    )
    if strict_cents:
        chain = chain.when(~check_cents(p, F.col("_p_exact")), "price_not_cents")
    return (
        chain.when(d.isNull(), "bad_date")
        .when(~F.col("_known_customer"), "unknown_customer")
        .when(~F.col("_known_sku"), "unknown_sku")
        .when(~check_storable(q, F.col("_p_cents")), "not_storable")
    )


def error_message(code: Column) -> Column:
    out = F.lit(None).cast("string")
    for c, msg in reversed(RULES):
        out = F.when(code == F.lit(c), F.lit(msg)).otherwise(out)
    return out


def validate_orders(submissions: DataFrame, customer_keys: DataFrame, sku_keys: DataFrame,
                    strict_cents: bool = False) -> DataFrame:
    """Every submission with its parsed values, ``error_code`` and ``error_message``.

    ``customer_keys`` / ``sku_keys`` hold the keys of the current dimensions
    (a ``customer_id`` / ``sku`` column).  Internal columns start with ``_``.
    """
    parsed = _parsed(submissions)
    looked_up = _lookup(_lookup(parsed, customer_keys, "customer_id", "_known_customer"),
                        sku_keys, "sku", "_known_sku")
    code = error_code(strict_cents)
    return looked_up.withColumn("error_code", code).withColumn("error_message", error_message(F.col("error_code")))


def validation_outcomes(validated: DataFrame) -> DataFrame:
    """(seq, error_code, error_message)."""
    return validated.select("seq", "error_code", "error_message")


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Cleaned, typed rows of the accepted forms, ready to store (no id yet)."""
    return validated.where(F.col("error_code").isNull()).select(
        "seq", "received_at",
        F.col("_t_order_id").alias("order_id"),
        F.col("_t_customer_id").alias("customer_id"),
        F.col("_t_sku").alias("sku"),
        F.col("_q").cast("int").alias("quantity"),
        F.col("_p_cents").cast("decimal(18,2)").alias("unit_price"),
        F.col("_d").alias("order_date"),
        F.col("_t_channel").alias("channel"),
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Rejected forms with their untrimmed input, the first failed rule and its message."""
    return validated.where(F.col("error_code").isNotNull()).select(
        "seq", "received_at", *SUBMISSION_TEXT_COLUMNS, "error_code", "error_message",
    )


def split_submissions(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): complementary, together covering every seq once."""
    return accepted_rows(validated), rejected_rows(validated)


def known_customers(submissions: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """(seq, customer_id) of forms whose trimmed customer id is a dimension key."""
    trimmed = submissions.select("seq", strip_text("customer_id").alias("customer_id"))
    return trimmed.join(_joinable(customer_keys, "customer_id", "customer_id"), "customer_id", "left_semi") \
        .select("seq", "customer_id")


def known_skus(submissions: DataFrame, sku_keys: DataFrame) -> DataFrame:
    """(seq, sku) of forms whose trimmed sku is a key of the product dimension."""
    trimmed = submissions.select("seq", strip_text("sku").alias("sku"))
    return trimmed.join(_joinable(sku_keys, "sku", "sku"), "sku", "left_semi").select("seq", "sku")


def rejection_summary(validated: DataFrame) -> DataFrame:
    """(error_code, n_submissions) per outcome that occurs; NULL is accepted."""
    return validated.groupBy("error_code").agg(F.count("*").alias("n_submissions"))

"""Schemas, export readers and path-based table storage."""

from bloomstar.sources.exports import (
    load_customers,
    load_orders,
    load_products,
    read_export,
)
from bloomstar.sources.schemas import (
    CUSTOMER_MASTER,
    ORDER_LINES,
    ORDER_SUBMISSIONS,
    PRODUCT_MASTER,
    WEB_ORDERS,
)

__all__ = [
    "CUSTOMER_MASTER",
    "ORDER_LINES",
    "ORDER_SUBMISSIONS",
    "PRODUCT_MASTER",
    "WEB_ORDERS",
    "load_customers",
    "load_orders",
    "load_products",
    "read_export",
]

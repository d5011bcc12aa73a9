"""A hand-checkable star (customers, products, order lines) written as CSV text.

The rows are made up for the tests.  They hold one of each defect the
checks look for: a repeated order, an exact repeated line, an impossible
date, an unknown customer and sku, zero and negative amounts, a NULL price,
a product with a NULL category and zero cost, one with a negative cost and
one with no cost.
"""

import os

CUSTOMERS_CSV = """customer_id,name,country,segment,created_at
C1,Inés Luna,Ecuador,Retail,2023-01-10
C2,Inés Luna,Spain,Wholesale,2023-02-11
C3,Noa Peña,,Corporate,2023-03-12
C4,Alex Ríos,Spain,,2023-04-13
"""

PRODUCTS_CSV = """sku,category,cost,active
S1,Standard,4.00,True
S2,Luxury,12.5,False
S3,,0.0,True
S4,Luxury,-3.00,True
S5,Premium,,True
"""

ORDERS_CSV = """order_id,customer_id,sku,quantity,unit_price,order_date,channel
O1,C1,S1,2,10.00,2025-01-05,web
O1,C1,S2,1,20.00,2025-01-05,web
O2,C2,S1,3,10.00,2025-02-01,store
O2,C2,S1,3,10.00,2025-02-01,store
O3,C3,S3,10,1.50,2025-13-40,web
O4,C2,S2,1,10.00,2026-01-31,store
O5,C1,S4,1,50.00,2025-01-06,web
O6,C1,S5,1,40.00,2025-01-06,web
O7,C1,S9,1,30.00,2025-01-06,web
O8,C9,S1,1,5.00,2025-02-28,web
O9,C1,S1,0,10.00,2025-01-07,web
O10,C1,S1,-2,-10.00,2025-01-07,web
O11,C1,S1,1,,2025-01-07,web
"""


def write_star_csv(folder: str) -> dict:
    paths = {}
    for name, text in (("customers", CUSTOMERS_CSV), ("products", PRODUCTS_CSV), ("orders", ORDERS_CSV)):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[name] = path
    return paths


def load_star(spark, folder: str):
    from bloomstar.operators.model import StarModel
    from bloomstar.sources import load_customers, load_orders, load_products

    paths = write_star_csv(folder)
    orders = load_orders(spark, paths["orders"])
    customers = load_customers(spark, paths["customers"])
    products = load_products(spark, paths["products"])
    return StarModel(orders, customers, products)

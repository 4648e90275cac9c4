"""Small hand-built tables for formula tests."""

import datetime as dt

from pyspark.sql import SparkSession

from pricelens.sources.tables import CATEGORIES_SCHEMA, PRICE_QUOTES_SCHEMA, PRODUCTS_SCHEMA

D1 = dt.date(2028, 5, 14)
D2 = dt.date(2028, 5, 15)
LOADED = dt.datetime(2028, 5, 16, 3, 0, 0)


def tree(spark: SparkSession, l1_weights=(("food", 100.0), ("clothing", 80.0), ("electronics", 60.0))):
    """Three L1 nodes, one L2 (weight 1) and one leaf under each."""
    rows = []
    for i, (name, w) in enumerate(l1_weights, start=1):
        l1 = 1000000000 + i * 10000000
        l2 = l1 + 100000
        rows.append((l1, name, 1, w, None, ""))
        rows.append((l2, f"{name}-l2", 2, 1.0, None, f"{l1}.0"))
        rows.append((l2 + 1, f"{name}-leaf", 3, 1.0, None, str(l2)))
    return spark.createDataFrame(rows, CATEGORIES_SCHEMA)


def leaf_of(index: int) -> int:
    return 1000000000 + index * 10000000 + 100000 + 1


def products(spark: SparkSession, spec):
    """spec: list of (product_id, l1 index, weight, base_price)."""
    rows = [(pid, leaf_of(l1), f"P{pid}", w, base, 1) for pid, l1, w, base in spec]
    return spark.createDataFrame(rows, PRODUCTS_SCHEMA)


def quotes(spark: SparkSession, spec, file_name="product_price.csv"):
    """spec: list of (day, product_id, price text)."""
    rows = []
    for n, (day, pid, price) in enumerate(spec, start=1):
        source = f"feed=001/dt={day.isoformat()}/{file_name}"
        rows.append((day, source, n, pid, None, f"P{pid}", price, day.isoformat(), LOADED))
    return spark.createDataFrame(rows, PRICE_QUOTES_SCHEMA)

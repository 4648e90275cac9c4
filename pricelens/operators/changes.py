"""Per-product history: previous price, price change and whole-history statistics.

A product's rows span at most the date range of the index, so windows
partitioned by product stay small; one partitioning by product serves both
the ``lag`` and the whole-history statistics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import r4



def by_product():
    """Rows of one product in day order."""
    return Window.partitionBy("product_id").orderBy("dt")


def whole_history():
    """All rows of one product (the same partitioning and order as ``by_product``)."""
    return by_product().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_previous_price(sku: DataFrame) -> DataFrame:
    """Add ``prev_price`` (previous observed day) and ``change_rate`` in percent, rounded to 4 places."""
    prev = F.lag("price").over(by_product())
    return sku.withColumn("prev_price", prev).withColumn(
        "change_rate",
        F.when(F.col("prev_price") != 0, r4((F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100)),
    )


def price_change(sku: DataFrame) -> DataFrame:
    """Previous observed price and percent change per product and day."""
    return with_previous_price(sku).select("product_id", "dt", "price", "prev_price", "change_rate")


def _moments(value: Column, window=None):
    """Count, mean and sample standard deviation (null for one row)."""
    found = F.count(value), F.avg(value), F.stddev_samp(value)
    return found if window is None else tuple(c.over(window) for c in found)


def price_moments_over_history(sku: DataFrame) -> DataFrame:
    """Add ``hist_n``, ``hist_avg`` and ``hist_std`` (0 for one row) of the product's whole price history."""
    n, mean, std = _moments(F.col("price"), whole_history())
    return sku.withColumn("hist_n", n).withColumn("hist_avg", mean).withColumn(
        "hist_std", F.coalesce(std, F.lit(0.0))
    )


def product_history_stats(sku: DataFrame) -> DataFrame:
    """One row per product: price and index statistics over its whole observed history."""
    pn, pmean, pstd = _moments(F.col("price"))
    _, imean, istd = _moments(F.col("price_index"))
    first = F.min_by(F.struct("target_name", "category_l1", "base_price"), F.col("dt"))
    return sku.groupBy("product_id").agg(
        first.alias("_first"),
        pmean.alias("price_mean"),
        F.coalesce(pstd, F.lit(0.0)).alias("price_std"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        pn.alias("data_days"),
        imean.alias("index_mean"),
        istd.alias("index_std"),
    ).select(
        "product_id",
        F.col("_first.target_name").alias("product_name"),
        F.col("_first.category_l1").alias("category_l1"),
        F.col("_first.base_price").alias("base_price"),
        "price_mean",
        "price_std",
        "price_min",
        "price_max",
        "data_days",
        "index_mean",
        "index_std",
    )

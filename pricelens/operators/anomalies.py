"""Abnormal-price rules over product index rows, and views of the anomaly table.

The four rules are independent; a product-day may be flagged by several.
All thresholds are strict.  The z-score rule looks at a product's whole
history, later days included, so it is a batch rule.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import r2, signed_fixed, unsigned_fixed
from pricelens.operators.changes import price_moments_over_history, with_previous_price
from pricelens.operators.ranking import attach_scalars, positions_by_day, top_n

ANOMALY_COLUMNS = [
    "dt",
    "product_id",
    "product_name",
    "category_l1",
    "current_price",
    "prev_price",
    "base_price",
    "change_rate",
    "hist_avg",
    "hist_std",
    "z_score",
    "price_ratio",
    "anomaly_type",
    "anomaly_desc",
]


def _base(sku: DataFrame):
    return [
        "dt",
        F.col("product_id").cast("string").alias("product_id"),
        F.col("target_name").alias("product_name"),
        "category_l1",
        F.col("price").alias("current_price"),
    ]


def anomaly_jump(sku: DataFrame, threshold: float = config.JUMP_THRESHOLD_PCT) -> DataFrame:
    """Day-over-day price move beyond ``threshold`` percent against the previous observed price."""
    rows = with_previous_price(sku).filter(
        F.col("change_rate").isNotNull() & (F.abs(F.col("change_rate")) > threshold)
    )
    return rows.select(
        *_base(rows),
        "prev_price",
        "base_price",
        "change_rate",
        F.lit(config.ANOMALY_JUMP).alias("anomaly_type"),
        F.concat(F.lit("日环比"), signed_fixed(F.col("change_rate"), 2), F.lit("%")).alias("anomaly_desc"),
    )


def anomaly_zscore(sku: DataFrame, z: float = config.ZSCORE_THRESHOLD,
                   min_days: int = config.ZSCORE_MIN_DAYS) -> DataFrame:
    """Price more than ``z`` standard deviations from the product's whole-history mean."""
    rows = price_moments_over_history(sku).withColumn(
        "z_score",
        (F.col("price") - F.col("hist_avg")) / (F.col("hist_std") + F.lit(config.ZSCORE_STD_EPSILON)),
    )
    flagged = rows.filter(
        (F.abs(F.col("z_score")) > z) & (F.col("hist_std") > 0) & (F.col("hist_n") >= min_days)
    )
    return flagged.select(
        *_base(flagged),
        "base_price",
        "hist_avg",
        "hist_std",
        "z_score",
        F.lit(config.ANOMALY_ZSCORE).alias("anomaly_type"),
        F.concat(
            F.lit("偏离均值"),
            signed_fixed(F.col("z_score"), 1),
            F.lit("σ (均值:"),
            unsigned_fixed(F.col("hist_avg"), 2),
            F.lit(")"),
        ).alias("anomaly_desc"),
    )


def anomaly_range(sku: DataFrame, low: float = config.RANGE_LOW_RATIO,
                  high: float = config.RANGE_HIGH_RATIO) -> DataFrame:
    """Price below ``low`` or above ``high`` times the catalogue base price."""
    rows = sku.withColumn("price_ratio", F.try_divide(F.col("price"), F.col("base_price"))).filter(
        (F.col("price_ratio") < low) | (F.col("price_ratio") > high)
    )
    desc = F.when(
        F.col("price_ratio") > 1,
        F.concat(F.lit("价格为基础价的"), unsigned_fixed(F.col("price_ratio"), 1), F.lit("倍")),
    ).otherwise(F.concat(F.lit("价格为基础价的"), unsigned_fixed(F.col("price_ratio") * 100, 1), F.lit("%")))
    return rows.select(
        *_base(rows),
        "base_price",
        "price_ratio",
        F.lit(config.ANOMALY_RANGE).alias("anomaly_type"),
        desc.alias("anomaly_desc"),
    )


def anomaly_nonpositive(sku: DataFrame) -> DataFrame:
    """Zero or negative price among product rows (a guard: cleaning already refuses them)."""
    rows = sku.filter(F.col("price") <= 0)
    return rows.select(
        *_base(rows),
        "base_price",
        F.lit(config.ANOMALY_NONPOSITIVE).alias("anomaly_type"),
        F.lit("价格为零或负数").alias("anomaly_desc"),
    )


def anomaly_table(sku: DataFrame) -> DataFrame:
    """All four rules stacked; columns a rule does not set are null."""
    parts = [anomaly_jump(sku), anomaly_zscore(sku), anomaly_range(sku), anomaly_nonpositive(sku)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*ANOMALY_COLUMNS)


def anomaly_summary(an: DataFrame) -> DataFrame:
    """Long-form totals: all rows, rows per type, rows per L1 category, affected days."""
    total = an.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("total").alias("scope"), F.lit(None).cast("string").alias("key"), "value"
    )
    by_type = an.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("type").alias("scope"), F.col("anomaly_type").alias("key"), "value"
    )
    by_l1 = (
        an.filter(F.col("category_l1").isNotNull())
        .groupBy("category_l1")
        .agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("category_l1").alias("scope"), F.col("category_l1").alias("key"), "value")
    )
    days = an.agg(F.countDistinct("dt").alias("value")).select(
        F.lit("days").alias("scope"), F.lit(None).cast("string").alias("key"), "value"
    )
    return total.unionByName(by_type).unionByName(by_l1).unionByName(days)


def anomaly_top_products(an: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most anomaly rows; ties by product id text."""
    counts = an.groupBy("product_id").agg(F.count(F.lit(1)).alias("anomalies"))
    names = products.select(F.col("product_id").cast("string").alias("product_id"), F.col("name").alias("product_name"))
    ranked = top_n(counts, [F.col("anomalies").desc(), F.col("product_id")], n)
    return ranked.join(names, "product_id", "left").select(
        F.col("rank").cast("int"), "product_id", "product_name", "anomalies"
    )


def anomaly_type_counts(an: DataFrame) -> DataFrame:
    """Rows per type and in total on the newest anomaly day."""
    newest = an.agg(F.max("dt").alias("_d"))
    day = an.join(newest, F.col("dt") == F.col("_d"), "left_semi")
    per_type = day.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("count"))
    total = day.agg(F.count(F.lit(1)).alias("count")).select(F.lit("total").alias("anomaly_type"), "count")
    has_rows = newest.filter(F.col("_d").isNotNull())
    return per_type.unionByName(total.join(has_rows, how="left_semi"))


def anomaly_filter_counts(an: DataFrame) -> DataFrame:
    """Rows under every setting of the day and type filters (day null: all days; type 'all': any)."""
    counts = an.groupBy("dt", "anomaly_type").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.cube("dt", "anomaly_type").agg(F.sum("_rows").alias("count")).select(
        "dt", F.coalesce("anomaly_type", F.lit("all")).alias("anomaly_type"), "count")


def anomaly_order():
    """Display order inside one day: largest absolute change first, then id and type."""
    return [F.abs(F.col("change_rate")).desc_nulls_last(), F.col("product_id"), F.col("anomaly_type")]


def anomaly_positions(an: DataFrame, by_type: bool = False) -> DataFrame:
    """Position of every anomaly in the list order (newest day first), overall or within its type."""
    return positions_by_day(
        an, "dt", True, anomaly_order(), group_cols=["anomaly_type"] if by_type else None
    )


def anomaly_page(an: DataFrame, date=None, anomaly_type: str = "all", page: int = 1,
                 page_size: int = 20) -> DataFrame:
    """One page of the filtered anomaly list and the filtered total on every row."""
    rows = an
    if date is not None:
        rows = rows.filter(F.col("dt") == F.lit(date))
    if anomaly_type != "all":
        rows = rows.filter(F.col("anomaly_type") == F.lit(anomaly_type))
    positioned = anomaly_positions(rows)
    lo = (page - 1) * page_size + 1
    hi = page * page_size
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    page_rows = positioned.filter((F.col("position") >= lo) & (F.col("position") <= hi))
    return attach_scalars(page_rows, total).select(
        "position",
        "total",
        "dt",
        "product_id",
        "product_name",
        "category_l1",
        "anomaly_type",
        "current_price",
        "change_rate",
        "anomaly_desc",
    )


def implied_previous_price(an: DataFrame) -> DataFrame:
    """``current_price / (1 + change_rate / 100)`` to two places; null without a usable rate."""
    divisor = 1 + F.col("change_rate") / 100
    value = F.when(
        F.col("change_rate").isNotNull() & (F.col("change_rate") != 0) & (divisor != 0),
        r2(F.col("current_price") / divisor),
    )
    return an.select("dt", "product_id", "anomaly_type", "current_price", "change_rate", value.alias("implied_prev_price"))


def jumps_back_to_base(an: DataFrame) -> DataFrame:
    """On the newest jump day: jumps landing exactly on the base price and the others."""
    jumps = an.filter(F.col("anomaly_type") == config.ANOMALY_JUMP)
    newest = jumps.agg(F.max("dt").alias("_d"))
    day = jumps.join(newest, F.col("dt") == F.col("_d"))
    at_base = F.count_if(F.col("current_price") == F.col("base_price"))
    return day.groupBy("dt").agg(
        F.count(F.lit(1)).alias("jumps"),
        at_base.alias("at_base"),
    ).withColumn("not_at_base", F.col("jumps") - F.col("at_base"))

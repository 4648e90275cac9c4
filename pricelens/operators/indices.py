"""Fixed-base price indices: product, category levels, market and Fisher.

Each level is rounded half to even at four places before the next level
uses it.  Weighted means are taken over sums, so a level does
not depend on how its rows are spread over partitions; every aggregate is a
partial (map-side) plus final hash aggregate keyed by day and category.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import r4
from pricelens.functions.numeric import weighted_mean
from pricelens.operators.hierarchy import category_nodes, l1_nodes, l2_nodes, prefix_candidate

INDEX_COLUMNS = [
    "index_type",
    "target_id",
    "target_name",
    "dt",
    "price",
    "base_price",
    "price_index",
    "index_weight",
    "product_count",
    "category_id",
    "category_id_l2",
    "category_id_l1",
    "category_l1",
    "mom_change_rate",
]

# Types of the columns that some kinds of rows lack.
ABSENT_TYPES = {
    "price": "double",
    "base_price": "double",
    "product_count": "bigint",
    "category_id": "bigint",
    "category_id_l2": "bigint",
    "category_id_l1": "bigint",
    "category_l1": "string",
}

SKU_COLUMNS = [
    "index_type",
    "target_id",
    "target_name",
    "dt",
    "price",
    "base_price",
    "price_index",
    "index_weight",
    "category_id",
    "category_id_l2",
    "category_id_l1",
    "category_l1",
]


def _iw(index_col: str, weight_col: str):
    """Product of a rounded index and a weight."""
    return F.col(index_col) * F.col(weight_col)


def sku_index(detail: DataFrame, *more: str) -> DataFrame:
    """``r4(price / base_price * 100)`` per product and day; keeps ``product_id`` and the columns named in ``more``."""
    return detail.select(
        F.lit(config.SKU).alias("index_type"),
        F.col("product_id").cast("string").alias("target_id"),
        F.col("product_name").alias("target_name"),
        "dt",
        "price",
        "base_price",
        r4(F.try_divide(F.col("price"), F.col("base_price")) * 100).alias("price_index"),
        F.col("weight").alias("index_weight"),
        F.col("quote_category_id").alias("category_id"),
        "category_id_l2",
        "category_id_l1",
        "category_l1",
        "product_id",
        *more,
    )


def with_product_change(detail: DataFrame) -> DataFrame:
    """Detail rows with the day-over-day change of their product index, ``mom_change_rate``."""
    index = r4(F.try_divide(F.col("price"), F.col("base_price")) * 100)
    prev = F.lag("_index").over(Window.partitionBy("product_id").orderBy("dt"))
    return detail.withColumn("_index", index).withColumn("mom_change_rate", _change(F.col("_index"), prev)).drop("_index")


def category_l2_index(sku: DataFrame, categories: DataFrame) -> DataFrame:
    """Per day and L2 node: weighted mean of product indices, product count, L2 weight."""
    agg = sku.groupBy("dt", "category_id_l2").agg(
        F.sum(_iw("price_index", "index_weight")).alias("_num"),
        F.sum(F.col("index_weight")).alias("_den"),
        F.count(F.lit(1)).alias("product_count"),
    )
    dims = F.broadcast(
        l2_nodes(categories).select(
            F.col("category_id_l2").alias("_l2"),
            "category_name_l2",
            "category_l2_weight",
            "category_id_l1",
            "category_l1",
        )
    )
    return agg.join(dims, F.col("category_id_l2") == F.col("_l2"), "left").select(
        F.lit(config.CATEGORY).alias("index_type"),
        F.col("category_id_l2").cast("string").alias("target_id"),
        F.col("category_name_l2").alias("target_name"),
        "dt",
        weighted_mean(F.col("_num"), F.col("_den")).alias("price_index"),
        "product_count",
        F.col("category_l2_weight").alias("index_weight"),
        "category_id_l1",
        "category_l1",
    )


def category_l1_index(sku: DataFrame, categories: DataFrame) -> DataFrame:
    """Per day and L1 node, straight from product indices; weight is the day's sum of weights."""
    agg = sku.groupBy("dt", "category_id_l1").agg(
        F.sum(_iw("price_index", "index_weight")).alias("_num"),
        F.sum(F.col("index_weight")).alias("_den"),
        F.count(F.lit(1)).alias("product_count"),
    )
    dims = F.broadcast(l1_nodes(categories).select(F.col("category_id_l1").alias("_l1"), "category_l1"))
    return agg.join(dims, F.col("category_id_l1") == F.col("_l1"), "left").select(
        F.lit(config.CATEGORY_L1).alias("index_type"),
        F.col("category_id_l1").cast("string").alias("target_id"),
        F.col("category_l1").alias("target_name"),
        "dt",
        weighted_mean(F.col("_num"), F.col("_den")).alias("price_index"),
        "product_count",
        F.col("_den").alias("index_weight"),
    )


def _with_l1_weight(df: DataFrame, categories: DataFrame, l2_col: str) -> DataFrame:
    """Attach the weight of the L1 parent of ``l2_col`` (null when there is none)."""
    dims = F.broadcast(
        l2_nodes(categories).select(F.col("category_id_l2").alias("_l2"), F.col("category_l1_weight").alias("_w1"))
    )
    return df.join(dims, F.col(l2_col) == F.col("_l2"), "left").drop("_l2")


def with_market_weight(l2: DataFrame, categories: DataFrame) -> DataFrame:
    """L2 index rows with their ``market_weight`` (L1 times L2 weight), null where they don't count in the market index."""
    rows = _with_l1_weight(l2.withColumn("_l2id", F.col("target_id").cast("long")), categories, "_l2id")
    return rows.withColumn("market_weight", F.when(F.col("price_index").isNotNull(), F.col("_w1") * F.col("index_weight")))


def overall_index(l2: DataFrame, categories: DataFrame) -> DataFrame:
    """Per day: ``r4(sum I2*w1*w2 / sum w1*w2)`` over L2 indices, with dimension weights; null on a day without any."""
    agg = with_market_weight(l2, categories).groupBy("dt").agg(
        F.sum(F.col("price_index") * F.col("market_weight")).alias("_num"),
        F.sum("market_weight").alias("_den"),
    )
    return agg.select(
        F.lit(config.OVERALL).alias("index_type"),
        F.lit(config.OVERALL_TARGET_ID).alias("target_id"),
        F.lit(config.OVERALL_NAME).alias("target_name"),
        "dt",
        weighted_mean(F.col("_num"), F.col("_den")).alias("price_index"),
        F.lit(1.0).alias("index_weight"),
    )


def fisher_index(detail: DataFrame) -> DataFrame:
    """Per day: ``r4(sqrt(L * L) * 100)`` with ``L = sum w*p / sum w*p0`` over that day's products.

    Both legs use the same weights and basket, so the value equals the
    fixed-basket ratio; the square root is kept to match the published formula.
    """
    w = F.col("weight")
    agg = detail.groupBy("dt").agg(
        F.sum(w * F.col("price")).alias("_cur"),
        F.sum(w * F.col("base_price")).alias("_base"),
    )
    base = F.col("_base")
    ratio = F.col("_cur") / base
    return agg.select(
        F.lit(config.FISHER).alias("index_type"),
        F.lit(config.OVERALL_TARGET_ID).alias("target_id"),
        F.lit(config.FISHER_NAME).alias("target_name"),
        "dt",
        F.when(base != 0, r4(F.sqrt(ratio * ratio) * 100)).alias("price_index"),
        F.lit(1.0).alias("index_weight"),
    )


def category_leaf_index(sku: DataFrame, categories: DataFrame, divisor: int = 100) -> DataFrame:
    """Per day and leaf id as written on the quote, labelled with the L2 node found by id arithmetic."""
    agg = sku.filter(F.col("category_id").isNotNull()).groupBy("dt", "category_id").agg(
        F.sum(_iw("price_index", "index_weight")).alias("_num"),
        F.sum(F.col("index_weight")).alias("_den"),
        F.count(F.lit(1)).alias("product_count"),
    )
    l2 = F.broadcast(
        l2_nodes(categories).select(F.col("category_id_l2").alias("_l2"), F.col("category_name_l2").alias("_l2name"))
    )
    nodes = F.broadcast(category_nodes(categories).select(F.col("category_id").alias("_node"), F.col("weight").alias("leaf_weight")))
    return (
        agg.withColumn("_cand", prefix_candidate(F.col("category_id"), divisor))
        .join(l2, F.col("_cand") == F.col("_l2"))
        .join(nodes, F.col("category_id") == F.col("_node"), "left")
        .select(
            "dt",
            "category_id",
            F.col("_l2name").alias("target_name"),
            F.col("_l2").alias("category_id_l2"),
            weighted_mean(F.col("_num"), F.col("_den")).alias("price_index"),
            "product_count",
            "leaf_weight",
            F.col("_den").alias("weight_sum"),
        )
    )


def category_l1_from_l2(l2: DataFrame, categories: DataFrame) -> DataFrame:
    """Two-stage L1 index: weighted mean of L2 indices with L2 dimension weights."""
    rows = l2.filter(F.col("price_index").isNotNull() & F.col("index_weight").isNotNull())
    agg = rows.groupBy("dt", "category_id_l1").agg(
        F.sum(_iw("price_index", "index_weight")).alias("_num"),
        F.sum(F.col("index_weight")).alias("_den"),
        F.sum("product_count").alias("product_count"),
    )
    dims = F.broadcast(
        l1_nodes(categories).select(F.col("category_id_l1").alias("_l1"), "category_l1", "category_l1_weight")
    )
    return agg.join(dims, F.col("category_id_l1") == F.col("_l1"), "left").select(
        "dt",
        F.col("category_id_l1").cast("string").alias("target_id"),
        F.col("category_l1").alias("target_name"),
        weighted_mean(F.col("_num"), F.col("_den")).alias("price_index"),
        F.col("product_count").cast("long").alias("product_count"),
        F.col("category_l1_weight").alias("index_weight"),
    )


def _overall_over_leaves(leaf: DataFrame, categories: DataFrame, w2: str, default_100: bool) -> DataFrame:
    rows = _with_l1_weight(leaf, categories, "category_id_l2").filter(
        F.col("price_index").isNotNull() & F.col("_w1").isNotNull() & F.col(w2).isNotNull()
    )
    w12 = (F.col("_w1") * F.col(w2))
    agg = rows.groupBy("dt").agg(
        F.sum(F.col("price_index") * w12).alias("_num"),
        F.sum(w12).alias("_den"),
    )
    den = F.col("_den")
    value = F.when(den != 0, r4(F.col("_num") / den))
    if default_100:
        value = F.when(den > 0, r4(F.col("_num") / den)).otherwise(F.lit(100.0))
    return agg.select("dt", value.alias("price_index"))


def overall_index_leaf_weights(leaf: DataFrame, categories: DataFrame) -> DataFrame:
    """Market index over leaf indices, each leaf weighted by its dimension weight."""
    return _overall_over_leaves(leaf, categories, "leaf_weight", default_100=False)


def overall_index_sku_weights(leaf: DataFrame, categories: DataFrame) -> DataFrame:
    """Market index over leaf indices weighted by the day's summed product weights; 100 when empty."""
    return _overall_over_leaves(leaf, categories, "weight_sum", default_100=True)


def _change(index, prev):
    """Change in percent against the previous index; null without one."""
    return F.when((prev != 0) & index.isNotNull(), r4((index - prev) / prev * 100))


def change_vs_previous_row(index_rows: DataFrame) -> DataFrame:
    """Day-over-day change against the series' previous observed row, however far back."""
    w = Window.partitionBy("index_type", "target_id").orderBy("dt")
    prev = F.lag("price_index").over(w)
    return index_rows.withColumn("mom_change_rate", _change(F.col("price_index"), prev))


def index_table(sku: DataFrame, l2: DataFrame, l1: DataFrame, overall: DataFrame,
                fisher: DataFrame) -> DataFrame:
    """Stack the five index kinds (absent columns null) and add the day-over-day change."""
    return stacked_index([sku.select(*SKU_COLUMNS), l2, l1, overall, fisher])


def stacked_index(parts: list[DataFrame]) -> DataFrame:
    """Stack some kinds of index rows as index table rows, with their day-over-day change."""
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    absent = [c for c in INDEX_COLUMNS if c not in stacked.columns and c != "mom_change_rate"]
    typed = stacked.withColumns({c: F.lit(None).cast(ABSENT_TYPES[c]) for c in absent})
    return change_vs_previous_row(typed).select(*INDEX_COLUMNS)


def change_vs_previous_day(index_rows: DataFrame) -> DataFrame:
    """Change against the previous calendar day only; a gap leaves it null."""
    w = Window.partitionBy("index_type", "target_id").orderBy("dt")
    prev = F.lag("price_index").over(w)
    prev_dt = F.lag("dt").over(w)
    ok = (F.datediff(F.col("dt"), prev_dt) == 1) & (prev != 0) & F.col("price_index").isNotNull()
    return index_rows.select(
        "index_type",
        "target_id",
        "dt",
        "price_index",
        F.when(ok, r4((F.col("price_index") - prev) / prev * 100)).alias("change_prev_day"),
    )

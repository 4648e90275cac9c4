"""What lies behind the indices: longer averages, shares of a day's change, revisions and the fate of quote lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import r4
from pricelens.operators import cleaning, indices
from pricelens.sources.quotes import choose_files

SERIES_DAY = ["index_type", "target_id", "dt"]


def period_averages(index: DataFrame) -> DataFrame:
    """Mean index of every series per week (from Monday) and per calendar month, over its observed days."""
    periods = F.array(*(
        F.struct(F.lit(name).alias("period"), F.trunc("dt", name).alias("period_start")) for name in ("week", "month")))
    rows = index.filter(F.col("price_index").isNotNull()).select(
        "index_type", "target_id", "target_name", "price_index", F.inline(periods))
    return rows.groupBy("period", "period_start", "index_type", "target_id").agg(
        F.max("target_name").alias("target_name"),
        F.avg("price_index").alias("avg_index"),
        F.count(F.lit(1)).alias("days"),
    )


def category_contribution(l2: DataFrame, market: DataFrame, categories: DataFrame) -> DataFrame:
    """Percentage points that each top-level category adds to the market index change of a day.

    ``market`` has the market index with its change.  A category adds its
    weighted distance from the previous market index, today's less the previous
    day's, so the points of a day add up to the change.
    """
    weight = F.col("market_weight")
    rows = indices.with_market_weight(l2, categories).filter(weight.isNotNull()).groupBy("dt", "category_id_l1").agg(
        F.max("category_l1").alias("target_name"),
        F.sum(F.col("price_index") * weight).alias("_sum"),
        F.sum(weight).alias("_weight"),
    )
    shares = rows.withColumn("_total", F.sum("_weight").over(Window.partitionBy("dt"))).withColumnRenamed("dt", "_day")
    series = Window.partitionBy("index_type").orderBy("dt")
    days = market.select(
        "dt", F.col("mom_change_rate").alias("market_change"),
        F.lag("dt").over(series).alias("_before"), F.lag("price_index").over(series).alias("_base"),
    ).filter(F.col("market_change").isNotNull())
    sides = days.select("dt", "market_change", "_base", F.inline(F.array(
        F.struct(F.col("dt").alias("_day"), F.lit(1).alias("_sign")),
        F.struct(F.col("_before").alias("_day"), F.lit(-1).alias("_sign")))))
    distance = F.try_divide(F.col("_sum") - F.col("_base") * F.col("_weight"), F.col("_total"))
    return sides.join(shares, "_day").groupBy("dt", "category_id_l1").agg(
        F.max("target_name").alias("target_name"),
        r4(F.sum(F.col("_sign") * distance / F.col("_base")) * 100).alias("contribution"),
        F.max("market_change").alias("market_change"),
    ).select("dt", F.col("category_id_l1").cast("string").alias("target_id"), "target_name", "contribution", "market_change")


def market_change_split(sku: DataFrame, market: DataFrame, categories: DataFrame) -> DataFrame:
    """Split the market index change of a day into price moves and products that come or go.

    The price effect is the change of the market index over the products seen
    both on the day and on the market's previous day; the rest is the mix effect.
    """
    series = Window.partitionBy("index_type").orderBy("dt")
    days = market.select(
        "dt", F.col("mom_change_rate").alias("market_change"),
        F.lag("dt").over(series).alias("_before"), F.lead("dt").over(series).alias("_after"))
    own = Window.partitionBy("product_id").orderBy("dt")
    seen = sku.join(F.broadcast(days.drop("market_change")), "dt").withColumns(
        {"_had": F.lag("dt").over(own), "_has": F.lead("dt").over(own)})
    today = seen.filter(F.col("_had") == F.col("_before"))
    previous = seen.filter(F.col("_has") == F.col("_after")).withColumn("dt", F.col("_after"))

    def level(rows: DataFrame, name: str) -> DataFrame:
        l2 = indices.category_l2_index(rows, categories)
        return indices.overall_index(l2, categories).select("dt", F.col("price_index").alias(name))

    matched = today.groupBy("dt").agg(F.count(F.lit(1)).alias("matched_products"))
    now, base = F.col("_now"), F.col("_base")
    effect = F.when(base != 0, r4((now - base) / base * 100))
    return (
        days.filter(F.col("_before").isNotNull())
        .join(matched, "dt", "left").join(level(today, "_now"), "dt", "left").join(level(previous, "_base"), "dt", "left")
        .select("dt", "market_change", F.coalesce("matched_products", F.lit(0)).alias("matched_products"), effect.alias("price_effect"))
        .withColumn("mix_effect", r4(F.col("market_change") - F.col("price_effect")))
    )


def landed_in_time(quotes: DataFrame, days: int = 1) -> DataFrame:
    """Quote lines whose file landed by the end (UTC) of the given number of days after its folder day."""
    deadline = F.timestamp_seconds(F.unix_date(F.date_add("dt", days + 1)).cast("long") * 86400)
    return quotes.filter(F.col("loaded_at") < deadline)


def compare_indices(one: DataFrame, other: DataFrame, names: tuple[str, str, str]) -> DataFrame:
    """Both values of every series and day found in either index table, and their difference."""
    left, right, difference = names
    return one.select(*SERIES_DAY, F.col("price_index").alias(left)).join(
        other.select(*SERIES_DAY, F.col("price_index").alias(right)), SERIES_DAY, "full"
    ).withColumn(difference, r4(F.col(right) - F.col(left)))


def quote_file_audit(quotes: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Count every delivered line of a file once: kept, or under the first reason why it isn't in the daily detail.

    Lines are counted per file before anything is joined; only the first valid
    quotes of each product and day meet the catalogue.
    """
    lines = cleaning.tag_quotes(quotes).groupBy("source_file", "dt", "line_no", "reason").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("loaded_at").alias("_loaded"))
    files = lines.groupBy("source_file", "dt").agg(
        F.min("_loaded").alias("first_loaded"),
        F.sum("_copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("reason") == config.REASON_MISSING).alias("_missing"),
        F.count_if(F.col("reason") == config.REASON_NONPOSITIVE).alias("_nonpositive"),
    )
    chosen = choose_files(files.select("source_file").distinct()).withColumn("_chosen", F.lit(True))
    known = products.select("product_id", F.lit(True).alias("_known"))
    indexable = cleaning.indexable_products(products, categories).select("product_id", F.lit(True).alias("_indexable"))
    first = cleaning.first_valid_per_day(cleaning.valid_quotes(choose_files(quotes)))
    placed = first.join(known, "product_id", "left").join(indexable, "product_id", "left").groupBy("source_file", "dt").agg(
        F.count_if(F.col("_known").isNull()).alias("unmatched"),
        F.count_if(F.col("_known") & F.col("_indexable").isNull()).alias("unindexable"),
        F.count_if(F.col("_indexable")).alias("kept"),
    )
    counted = files.join(chosen, "source_file", "left").join(placed, ["source_file", "dt"], "left").fillna(
        0, ["unmatched", "unindexable", "kept"])

    def if_chosen(count):
        return F.when(F.col("_chosen"), count).otherwise(F.lit(0))

    valid = F.col("_lines") - F.col("_missing") - F.col("_nonpositive")
    return counted.select(
        "source_file", "dt", "first_loaded", "raw_rows",
        (F.col("raw_rows") - F.col("_lines")).alias("repeats"),
        F.when(F.col("_chosen"), F.lit(0)).otherwise(F.col("_lines")).alias("superseded"),
        if_chosen(F.col("_missing")).alias("missing_field"),
        if_chosen(F.col("_nonpositive")).alias("nonpositive"),
        if_chosen(valid - F.col("unmatched") - F.col("unindexable") - F.col("kept")).alias("duplicates"),
        "unmatched", "unindexable", "kept",
    )


def category_pages(index: DataFrame, days: int = 30, n: int = 10) -> DataFrame:
    """Dashboard page of every category: its last ``days`` calendar days and its ``n`` products with the highest index."""
    change = F.coalesce("mom_change_rate", F.lit(0.0)).alias("change")
    series = Window.partitionBy("index_type", "target_id")
    levels = {config.CATEGORY_L1: "category_id_l1", config.CATEGORY: "category_id_l2"}
    trend = (
        index.filter(F.col("index_type").isin(*levels)).withColumn("_last", F.max("dt").over(series))
        .filter(F.col("dt") >= F.date_sub("_last", days))
        .groupBy("index_type", "target_id")
        .agg(F.max_by("target_name", "dt").alias("target_name"),
             F.sort_array(F.collect_list(F.struct("dt", "price_index", change))).alias("trend"))
    )
    newest = F.broadcast(index.agg(F.max("dt").alias("dt")))
    owners = F.array(*(
        F.struct(F.lit(kind).alias("_kind"), F.col(column).cast("string").alias("_owner")) for kind, column in levels.items()))
    products = index.filter(F.col("index_type") == config.SKU).join(newest, "dt", "left_semi").select(
        F.inline(owners), "target_id", "target_name", "price", "base_price", "price_index", change)
    rank = F.row_number().over(Window.partitionBy("_kind", "_owner").orderBy(F.col("price_index").desc_nulls_last(), "target_id"))
    item = F.struct("target_id", "target_name", "price", "base_price", "price_index", "change")
    top = products.withColumn("_rank", rank).filter(F.col("_rank") <= n).groupBy(
        F.col("_kind").alias("index_type"), F.col("_owner").alias("target_id")
    ).agg(F.transform(F.sort_array(F.collect_list(F.struct("_rank", item.alias("item")))), lambda x: x["item"]).alias("top_skus"))
    return trend.join(top, ["index_type", "target_id"], "left").select(
        "index_type", "target_id", "target_name", "trend", F.coalesce("top_skus", F.array()).alias("top_skus"))

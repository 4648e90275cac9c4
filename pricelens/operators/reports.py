"""Daily reports: headline indices, counts and ranked lists per day.

Ranked lists are built with per-day window group limits and gathered into
arrays with ``sort_array(collect_list(struct(rank, ...)))``; a day's list holds
at most a handful of elements, so the gather is bounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators.dashboard import latest_date
from pricelens.operators.ranking import attach_scalars, top_n


def _ranked_array(rows: DataFrame, fields: list[tuple[str, Column]], name: str) -> DataFrame:
    """Per day: the ranked rows as an array of structs in rank order."""
    element = F.struct(F.col("rank"), *[col.alias(alias) for alias, col in fields])
    collected = rows.groupBy("dt").agg(F.sort_array(F.collect_list(element)).alias("_items"))
    names = [alias for alias, _ in fields]
    return collected.select(
        "dt",
        F.transform("_items", lambda x: F.struct(*[x[a].alias(a) for a in names])).alias(name),
    )


REPORT_FIELDS = "array<struct<target_name:string,price_index:double,mom_change_rate:double>>"
LIVE_FIELDS = "array<struct<target_name:string,price_index:double,change:double>>"


def _or_empty(col: str, array_type: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast(array_type)).alias(col)


def _headline(idx: DataFrame) -> DataFrame:
    market = idx.filter(F.col("index_type").isin(config.OVERALL, config.FISHER))
    is_overall = F.col("index_type") == config.OVERALL
    return market.groupBy("dt").agg(
        F.max(F.when(is_overall, F.col("price_index"))).alias("overall_index"),
        F.max(F.when(is_overall, F.col("mom_change_rate"))).alias("overall_mom_change"),
        F.max(F.when(F.col("index_type") == config.FISHER, F.col("price_index"))).alias("fisher_index"),
    )


def daily_report(idx: DataFrame, an: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One nested report per index day.

    Categories rank by index level; products by absolute change with nulls
    excluded, or, on a day without any change, the ten smallest ids.
    """
    days = idx.select("dt").distinct()
    sizes = attach_scalars(
        products.agg(F.count(F.lit(1)).alias("product_count")),
        categories.agg(F.count(F.lit(1)).alias("category_count")),
    )
    anomalies = an.groupBy("dt").agg(F.count(F.lit(1)).alias("anomaly_count"))
    l1 = idx.filter(F.col("index_type") == config.CATEGORY_L1)
    fields = [
        ("target_name", F.col("target_name")),
        ("price_index", F.col("price_index")),
        ("mom_change_rate", F.col("mom_change_rate")),
    ]
    gain = _ranked_array(
        top_n(l1, [F.col("price_index").desc_nulls_last(), F.col("target_id")], 5, ["dt"]), fields, "top_gain_categories"
    )
    loss = _ranked_array(
        top_n(l1, [F.col("price_index").asc_nulls_last(), F.col("target_id")], 5, ["dt"]), fields, "top_loss_categories"
    )
    sku = idx.filter(F.col("index_type") == config.SKU)
    first10 = top_n(
        sku,
        [F.col("mom_change_rate").isNull(), F.abs(F.col("mom_change_rate")).desc(), F.col("target_id")],
        10,
        ["dt"],
    )
    has_change = first10.groupBy("dt").agg(F.max(F.col("mom_change_rate").isNotNull()).alias("_any"))
    volatile_rows = first10.join(has_change, "dt").filter(F.col("mom_change_rate").isNotNull() | ~F.col("_any"))
    volatile = _ranked_array(volatile_rows, fields, "top_volatile_skus")
    head = _headline(idx)
    out = (
        attach_scalars(days, sizes)
        .join(head, "dt", "left")
        .join(anomalies, "dt", "left")
        .join(gain, "dt", "left")
        .join(loss, "dt", "left")
        .join(volatile, "dt", "left")
    )
    return out.select(
        F.col("dt").alias("date"),
        F.coalesce("overall_index", F.lit(0.0)).alias("overall_index"),
        F.coalesce("overall_mom_change", F.lit(0.0)).alias("overall_mom_change"),
        F.coalesce("fisher_index", F.lit(0.0)).alias("fisher_index"),
        "product_count",
        "category_count",
        F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
        _or_empty("top_gain_categories", REPORT_FIELDS),
        _or_empty("top_loss_categories", REPORT_FIELDS),
        _or_empty("top_volatile_skus", REPORT_FIELDS),
    )


def live_report(idx: DataFrame, an: DataFrame) -> DataFrame:
    """Report of the newest day; categories ranked by change, not level."""
    day = latest_date(idx).select(F.col("latest_dt").alias("dt"))
    rows = idx.join(F.broadcast(day), "dt", "left_semi").withColumn(
        "change", F.coalesce(F.col("mom_change_rate"), F.lit(0.0))
    )
    is_overall = F.col("index_type") == config.OVERALL
    head = rows.groupBy("dt").agg(
        F.max(F.when(is_overall, F.col("price_index"))).alias("overall_index"),
        F.max(F.when(is_overall, F.col("mom_change_rate"))).alias("overall_change"),
        F.max(F.when(F.col("index_type") == config.FISHER, F.col("price_index"))).alias("fisher_index"),
        F.countDistinct(F.when(F.col("index_type") == config.SKU, F.col("target_id"))).alias("product_count"),
        F.countDistinct(F.when(F.col("index_type") == config.CATEGORY_L1, F.col("target_id"))).alias("category_count"),
    )
    anomalies = an.join(F.broadcast(day), "dt", "left_semi").groupBy("dt").agg(
        F.count(F.lit(1)).alias("anomaly_count")
    )
    fields = [
        ("target_name", F.col("target_name")),
        ("price_index", F.col("price_index")),
        ("change", F.col("change")),
    ]
    l1 = rows.filter(F.col("index_type") == config.CATEGORY_L1)
    gain = _ranked_array(top_n(l1, [F.col("change").desc(), F.col("target_id")], 5, ["dt"]), fields, "top_gain_categories")
    loss = _ranked_array(top_n(l1, [F.col("change").asc(), F.col("target_id")], 5, ["dt"]), fields, "top_loss_categories")
    sku = rows.filter(F.col("index_type") == config.SKU)
    volatile = _ranked_array(
        top_n(sku, [F.abs(F.col("change")).desc(), F.col("target_id")], 10, ["dt"]), fields, "top_volatile_skus"
    )
    out = head.join(anomalies, "dt", "left").join(gain, "dt", "left").join(loss, "dt", "left").join(volatile, "dt", "left")
    return out.select(
        "dt",
        F.coalesce("overall_index", F.lit(0.0)).alias("overall_index"),
        F.coalesce("overall_change", F.lit(0.0)).alias("overall_change"),
        F.coalesce("fisher_index", F.lit(0.0)).alias("fisher_index"),
        "product_count",
        "category_count",
        F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
        _or_empty("top_gain_categories", LIVE_FIELDS),
        _or_empty("top_loss_categories", LIVE_FIELDS),
        _or_empty("top_volatile_skus", LIVE_FIELDS),
    )


def daily_report_observed(idx: DataFrame) -> DataFrame:
    """Per day with both market indices: observed counts and the top five L1 names as JSON text."""
    market = idx.filter(F.col("index_type").isin(config.OVERALL, config.FISHER)).groupBy("dt").agg(
        F.countDistinct("index_type").alias("_kinds")
    ).filter(F.col("_kinds") == 2)
    counts = idx.filter(F.col("index_type").isin(config.SKU, config.CATEGORY)).groupBy("dt").agg(
        F.countDistinct(F.when(F.col("index_type") == config.SKU, F.col("target_id"))).alias("product_count"),
        F.countDistinct(F.when(F.col("index_type") == config.CATEGORY, F.col("target_id"))).alias("category_count"),
    )
    l1 = idx.filter(F.col("index_type") == config.CATEGORY_L1)
    top5 = top_n(l1, [F.col("price_index").desc_nulls_last(), F.col("target_id")], 5, ["dt"])
    names = top5.groupBy("dt").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.to_json(F.array("target_name")).alias("_j")))).alias("_n")
    ).select(
        "dt",
        F.array_join(
            F.transform("_n", lambda x: F.regexp_extract(x["_j"], r"^\[(.*)\]$", 1)), ","
        ).alias("top_gain_categories"),
    )
    base = _headline(idx).join(market.select("dt"), "dt", "left_semi")
    return base.join(counts, "dt", "left").join(names, "dt", "left").select(
        "dt",
        "overall_index",
        "overall_mom_change",
        "fisher_index",
        F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
        F.coalesce("category_count", F.lit(0)).cast("long").alias("category_count"),
        F.coalesce("top_gain_categories", F.lit("")).alias("top_gain_categories"),
    )


def report_lookup(reports: DataFrame, date=None, n: int = 3) -> DataFrame:
    """A stored report by date, or the newest ``n`` reports, newest first."""
    if date is not None:
        rows = reports.filter(F.col("date") == F.lit(date)).withColumn("rank", F.lit(1))
    else:
        rows = top_n(reports, [F.col("date").desc()], n)
    return rows.select("rank", *[c for c in reports.columns if c != "rank"])

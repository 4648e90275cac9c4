"""Dashboard queries over the index table: newest day, trends, rankings, search, histograms.

"Newest day" is a one-row aggregate joined back (a broadcast of one row), so
the day is found by the engine rather than collected to the driver.  Top-k
lists use window group limits; ties break on the target id.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import r2
from pricelens.operators.ranking import attach_scalars, top_n


def _of_type(idx: DataFrame, *types: str) -> DataFrame:
    return idx.filter(F.col("index_type").isin(list(types)))


def newest_rows(rows: DataFrame) -> DataFrame:
    """Rows of the largest ``dt`` present in ``rows``."""
    newest = rows.agg(F.max("dt").alias("_newest"))
    return rows.join(F.broadcast(newest), F.col("dt") == F.col("_newest"), "left_semi")


def latest_date(idx: DataFrame) -> DataFrame:
    """One row with the newest day of the index table; none when it is empty."""
    return idx.agg(F.max("dt").alias("latest_dt")).filter(F.col("latest_dt").isNotNull())


def list_dates(idx: DataFrame, n: int = 365) -> DataFrame:
    """Distinct days, newest first, the first ``n``."""
    return top_n(idx.select("dt").distinct(), [F.col("dt").desc()], n).select("rank", "dt")


def _null_as_zero(col: str):
    return F.coalesce(F.col(col), F.lit(0.0))


def overview(idx: DataFrame, an: DataFrame) -> DataFrame:
    """Headline figures of the newest day."""
    day = latest_date(idx).select(F.col("latest_dt").alias("dt"))
    rows = idx.join(F.broadcast(day), "dt", "left_semi")
    is_overall = F.col("index_type") == config.OVERALL
    is_fisher = F.col("index_type") == config.FISHER
    head = rows.groupBy("dt").agg(
        F.max(F.when(is_overall, F.col("price_index"))).alias("overall_index"),
        F.max(F.when(is_overall, F.col("mom_change_rate"))).alias("overall_change"),
        F.max(F.when(is_fisher, F.col("price_index"))).alias("fisher_index"),
        F.max(F.when(is_fisher, F.col("mom_change_rate"))).alias("fisher_change"),
        F.countDistinct(F.when(F.col("index_type") == config.SKU, F.col("target_id"))).alias("product_count"),
        F.countDistinct(F.when(F.col("index_type") == config.CATEGORY, F.col("target_id"))).alias("category_count"),
    )
    anomalies = an.join(F.broadcast(day), "dt", "left_semi").groupBy("dt").agg(
        F.count(F.lit(1)).alias("anomaly_count")
    )
    return head.join(anomalies, "dt", "left").select(
        "dt",
        _null_as_zero("overall_index").alias("overall_index"),
        _null_as_zero("overall_change").alias("overall_change"),
        _null_as_zero("fisher_index").alias("fisher_index"),
        _null_as_zero("fisher_change").alias("fisher_change"),
        "product_count",
        "category_count",
        F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long").alias("anomaly_count"),
    )


def _market_by_day(idx: DataFrame) -> DataFrame:
    market = _of_type(idx, config.OVERALL, config.FISHER)
    is_overall = F.col("index_type") == config.OVERALL
    return market.groupBy("dt").agg(
        F.max(F.when(is_overall, F.col("price_index"))).alias("overall_index"),
        F.coalesce(F.max(F.when(is_overall, F.col("mom_change_rate"))), F.lit(0.0)).alias("overall_change"),
        F.max(F.when(F.col("index_type") == config.FISHER, F.col("price_index"))).alias("fisher_index"),
    )


def overall_trend(idx: DataFrame, days: int = 30) -> DataFrame:
    """Market and Fisher index over the last ``days`` observed days."""
    return top_n(_market_by_day(idx), [F.col("dt").desc()], days).select(
        "dt", "overall_index", "overall_change", "fisher_index"
    )


def trend_calendar_window(idx: DataFrame, days: int = 30) -> DataFrame:
    """Market trend over the calendar window ``[m - days, m]``, m the newest OVERALL day."""
    m = _of_type(idx, config.OVERALL).agg(F.max("dt").alias("_m"))
    by_day = attach_scalars(_market_by_day(idx), m)
    return by_day.filter(
        (F.col("dt") >= F.date_sub(F.col("_m"), days)) & (F.col("dt") <= F.col("_m"))
    ).select("dt", "overall_index", "overall_change", "fisher_index")


def category_ranking(idx: DataFrame) -> DataFrame:
    """L1 categories of their newest day by index level."""
    # One row per L1 node of the fixed-size tree: a bounded ranking.
    rows = newest_rows(_of_type(idx, config.CATEGORY_L1))
    ranked = top_n(rows, [F.col("price_index").desc_nulls_last(), F.col("target_id")], 1 << 30)
    return ranked.select(
        "rank", "target_id", "target_name", "price_index", _null_as_zero("mom_change_rate").alias("change"),
        "product_count",
    )


def resolve_category_series(idx: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """Map each key to one category series: L1 id, L2 id, L1 name, L2 name, first match wins.

    Category series come from the fixed-size tree, so the candidate table is
    bounded and broadcast.
    """
    series = _of_type(idx, config.CATEGORY_L1, config.CATEGORY).select(
        "index_type", "target_id", "target_name"
    ).distinct()
    is_l1 = F.col("index_type") == config.CATEGORY_L1
    by_id = series.select(
        F.col("target_id").alias("_match"),
        F.when(is_l1, 1).otherwise(2).alias("_priority"),
        "index_type",
        "target_id",
    )
    by_name = series.filter(F.col("target_name").isNotNull()).select(
        F.col("target_name").alias("_match"),
        F.when(is_l1, 3).otherwise(4).alias("_priority"),
        "index_type",
        "target_id",
    )
    candidates = by_id.unionByName(by_name)
    best = candidates.groupBy("_match").agg(
        F.min(F.struct("_priority", "target_id", "index_type")).alias("_best")
    ).select(
        "_match", F.col("_best.index_type").alias("index_type"), F.col("_best.target_id").alias("target_id")
    )
    return keys.join(F.broadcast(best), F.col(key_col) == F.col("_match")).drop("_match")


def category_trend(idx: DataFrame, key: str, days: int = 30) -> DataFrame:
    """Last ``days`` observed points of the category named by ``key`` (id or name, either level)."""
    spark = idx.sparkSession
    keys = spark.createDataFrame([(key,)], "key string")
    target = resolve_category_series(idx, "key", keys).select("index_type", "target_id")
    rows = _of_type(idx, config.CATEGORY_L1, config.CATEGORY).join(
        F.broadcast(target), ["index_type", "target_id"], "left_semi"
    )
    return top_n(rows, [F.col("dt").desc()], days).select(
        "index_type", "target_id", "dt", "price_index", _null_as_zero("mom_change_rate").alias("change")
    )


def all_category_trends(idx: DataFrame, days: int = 365) -> DataFrame:
    """Every L1 series over the last ``days`` distinct index days."""
    recent = list_dates(idx, days).select("dt")
    return _of_type(idx, config.CATEGORY_L1).join(F.broadcast(recent), "dt", "left_semi").select(
        "target_id", "target_name", "dt", "price_index", _null_as_zero("mom_change_rate").alias("change")
    )


def _newest_sku(idx: DataFrame) -> DataFrame:
    return newest_rows(_of_type(idx, config.SKU))


def _in_l1(rows: DataFrame, key: str) -> DataFrame:
    by_id = rows.filter(F.col("category_id_l1").cast("string") == F.lit(key))
    by_name = rows.filter(F.col("category_l1") == F.lit(key))
    any_id = by_id.agg(F.count(F.lit(1)).alias("_n_id"))
    return by_id.unionByName(attach_scalars(by_name, any_id).filter(F.col("_n_id") == 0).drop("_n_id"))


def category_movers(idx: DataFrame, key: str, n: int = 10) -> DataFrame:
    """A top-level category's ``n`` biggest risers and fallers of the newest day, each once."""
    rows = _in_l1(_newest_sku(idx), key).withColumn("change", _null_as_zero("mom_change_rate"))
    risers = top_n(rows, [F.col("change").desc(), F.col("target_id")], n)
    fallers = top_n(rows, [F.col("change").asc(), F.col("target_id")], n)
    cols = ["target_id", "target_name", "price", "price_index", "change"]
    return risers.select(*cols).unionByName(fallers.select(*cols)).distinct()


def category_top_skus(idx: DataFrame, key: str, n: int = 100) -> DataFrame:
    """A top-level category's products of the newest day with the largest absolute change."""
    rows = _newest_sku(idx).filter(
        (F.col("category_id_l1").cast("string") == F.lit(key)) & F.col("mom_change_rate").isNotNull()
    )
    return top_n(rows, [F.abs(F.col("mom_change_rate")).desc(), F.col("target_id")], n).select(
        "rank", "target_id", "target_name", "price", "price_index", "mom_change_rate"
    )


def name_contains(name_col, q_col):
    """Literal, case-insensitive substring test; an empty text matches every name."""
    return F.when(F.length(q_col) == 0, F.col(name_col).isNotNull()).otherwise(
        F.instr(F.lower(F.col(name_col)), F.lower(q_col)) > 0
    )


def sku_search(idx: DataFrame, q: str, n: int = 20) -> DataFrame:
    """Newest-day products whose name contains ``q``, highest index first."""
    rows = _newest_sku(idx).filter(name_contains("target_name", F.lit(q)))
    return top_n(rows, [F.col("price_index").desc_nulls_last(), F.col("target_id")], n).select(
        "rank", "target_id", "target_name", "price", "price_index", "mom_change_rate", "category_l1"
    )


def sku_trend(idx: DataFrame, sku_id: str, days: int = 30) -> DataFrame:
    """Last ``days`` observed prices and indices of one product with the change since base."""
    rows = _of_type(idx, config.SKU).filter(F.col("target_id") == F.lit(sku_id))
    return top_n(rows, [F.col("dt").desc()], days).select(
        "dt",
        "target_name",
        "price",
        "price_index",
        "mom_change_rate",
        (F.col("price_index") - 100).alias("since_base"),
    )


def _ranked_changes(idx: DataFrame, order, n: int) -> DataFrame:
    rows = _newest_sku(idx).filter(F.col("mom_change_rate").isNotNull())
    return top_n(rows, [order, F.col("target_id")], n).select(
        "rank", "target_id", "target_name", "price", "price_index", "mom_change_rate"
    )


def top_gainers(idx: DataFrame, n: int = 10) -> DataFrame:
    return _ranked_changes(idx, F.col("mom_change_rate").desc(), n)


def top_losers(idx: DataFrame, n: int = 10) -> DataFrame:
    return _ranked_changes(idx, F.col("mom_change_rate").asc(), n)


def top_volatile(idx: DataFrame, n: int = 10) -> DataFrame:
    return _ranked_changes(idx, F.abs(F.col("mom_change_rate")).desc(), n)


def _bins_frame(spark: SparkSession, edges: list[str]) -> DataFrame:
    rows = [(i + 1, edges[i], edges[i + 1], f"{edges[i]}~{edges[i + 1]}%") for i in range(len(edges) - 1)]
    return spark.createDataFrame(rows, "bin int, lo string, hi string, label string").select(
        "bin", F.col("lo").cast("double").alias("lo"), F.col("hi").cast("double").alias("hi"), "label"
    )


def _bin_of(value, edges: list[str]):
    expr = F.lit(None).cast("int")
    for i in range(len(edges) - 2, -1, -1):
        lo, hi = float(edges[i]), float(edges[i + 1])
        expr = F.when((value >= lo) & (value < hi), F.lit(i + 1)).otherwise(expr)
    return expr


def change_histogram(idx: DataFrame, edges=config.CHANGE_HISTOGRAM_EDGES) -> DataFrame:
    """Newest-day product changes in fixed ``[lo, hi)`` bins with counts and percent of all."""
    edges = [str(e) for e in edges]
    rows = _newest_sku(idx).filter(F.col("mom_change_rate").isNotNull())
    counts = rows.groupBy(_bin_of(F.col("mom_change_rate"), edges).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    bins = _bins_frame(idx.sparkSession, edges)
    joined = attach_scalars(bins.join(counts, "bin", "left"), total)
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return joined.select(
        "bin",
        "label",
        cnt.alias("count"),
        F.when(F.col("_total") > 0, r2(cnt * 100.0 / F.col("_total"))).otherwise(F.lit(0.0)).alias("percent"),
    )


def volatile_histogram(idx: DataFrame, n: int = 50, edges=config.VOLATILE_HISTOGRAM_EDGES) -> DataFrame:
    """Changes of the ``n`` most volatile newest-day products in narrow bins."""
    edges = [str(e) for e in edges]
    rows = top_volatile(idx, n)
    counts = rows.groupBy(_bin_of(F.col("mom_change_rate"), edges).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    bins = _bins_frame(idx.sparkSession, edges)
    return bins.join(counts, "bin", "left").select(
        "bin", "label", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def sku_peak_days(idx: DataFrame, name: str, since: _dt.date, n: int = 5) -> DataFrame:
    """For products with exactly this name: largest rise ever and the ``n`` largest since a day."""
    rows = _of_type(idx, config.SKU).filter(
        (F.col("target_name") == F.lit(name)) & F.col("mom_change_rate").isNotNull()
    )
    order = [F.col("mom_change_rate").desc(), F.col("dt").asc()]
    ever = top_n(rows, order, 1, ["target_id"]).withColumn("kind", F.lit("ever"))
    later = top_n(rows.filter(F.col("dt") >= F.lit(since)), order, n, ["target_id"]).withColumn(
        "kind", F.lit("since")
    )
    cols = ["target_id", "kind", "rank", "dt", "price", "price_index", "mom_change_rate"]
    return ever.select(*cols).unionByName(later.select(*cols))

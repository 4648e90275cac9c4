"""Data-quality gates and profiles, each returning a small metrics DataFrame.

Checks with a threshold carry a ``passed`` column.  All are single-pass
aggregates (partial + final), except the exact quartiles, which use the
distributed cumulative counts of ``ranking.cumulative_counts``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import exact_mean, parse_decimal_text, r2, r4
from pricelens.operators.ranking import attach_scalars, cumulative_counts

REQUIRED_QUOTE_COLUMNS = ("product_id", "category_id", "name", "price", "change_date")


def validate_columns(quotes: DataFrame, required=REQUIRED_QUOTE_COLUMNS, numeric=("price",)) -> DataFrame:
    """Required columns present; numeric text columns hold only finite numbers."""
    spark = quotes.sparkSession
    present = [(f"present:{c}", 0 if c in quotes.columns else 1) for c in required]
    checks = spark.createDataFrame(present, "check string, bad long")
    for col in numeric:
        if col not in quotes.columns:
            continue
        bad = quotes.agg(
            F.count_if(F.col(col).isNotNull() & parse_decimal_text(F.col(col)).isNull()).alias("bad")
        ).select(F.lit(f"numeric:{col}").alias("check"), F.col("bad").cast("long"))
        checks = checks.unionByName(bad)
    return checks.withColumn("passed", F.col("bad") == 0)


NULL_RATE_COLUMNS = ("target_name", "price", "base_price", "price_index", "mom_change_rate", "category_l1")


def null_rates(idx: DataFrame, columns=NULL_RATE_COLUMNS, max_pct: float = 5.0) -> DataFrame:
    """Percent of nulls per column of the product rows; each must stay below ``max_pct``."""
    sku = idx.filter(F.col("index_type") == config.SKU)
    counts = sku.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr("_rows", f"stack({len(columns)}, {stack}) as (column, nulls)")
    pct = F.when(F.col("_rows") > 0, r2(F.col("nulls") * 100.0 / F.col("_rows"))).otherwise(F.lit(0.0))
    return long.select("column", pct.alias("null_pct")).withColumn("passed", F.col("null_pct") < max_pct)


def domain_checks(idx: DataFrame, an: DataFrame) -> DataFrame:
    """Positive prices and indices, at least two days, bounded changes, known anomaly types."""
    is_sku = F.col("index_type") == config.SKU
    i = idx.agg(
        F.count_if(is_sku & (F.col("price") <= 0)).alias("price_positive"),
        F.count_if(F.col("price_index") <= 0).alias("index_positive"),
        F.when(F.countDistinct("dt") < 2, 1).otherwise(0).cast("long").alias("two_dates"),
        F.count_if(
            is_sku & F.col("mom_change_rate").isNotNull() & ((F.col("mom_change_rate") < -100) | (F.col("mom_change_rate") > 200))
        ).alias("change_range"),
    )
    a = an.agg(F.count_if(~F.col("anomaly_type").isin(list(config.ANOMALY_TYPES))).alias("anomaly_type"))
    both = attach_scalars(i, a)
    names = ["price_positive", "index_positive", "two_dates", "change_range", "anomaly_type"]
    stack = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in names)
    return both.selectExpr(f"stack({len(names)}, {stack}) as (check, bad)").withColumn("passed", F.col("bad") == 0)


def reconcile_sku_index(idx: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Largest gap between the stored product index and ``price / base_price * 100``."""
    sku = idx.filter(F.col("index_type") == config.SKU)
    gap = F.abs(F.col("price_index") - F.try_divide(F.col("price"), F.col("base_price")) * 100)
    return sku.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(gap), F.lit(0.0)).alias("max_gap")).withColumn(
        "passed", F.col("max_gap") <= tolerance
    )


def _covered_ids(idx: DataFrame) -> DataFrame:
    return idx.filter(F.col("index_type") == config.SKU).select(F.col("target_id").alias("_covered")).distinct()


def product_coverage(products: DataFrame, idx: DataFrame, min_pct: float = 80.0) -> DataFrame:
    """Share of catalogue products with at least one product index row."""
    tagged = products.select(F.col("product_id").cast("string").alias("_pid")).join(
        _covered_ids(idx), F.col("_pid") == F.col("_covered"), "left"
    )
    out = tagged.agg(
        F.count(F.lit(1)).alias("total"), F.count("_covered").alias("covered")
    )
    pct = F.when(F.col("total") > 0, r2(F.col("covered") * 100.0 / F.col("total"))).otherwise(F.lit(0.0))
    return out.select("total", "covered", pct.alias("pct")).withColumn("passed", F.col("pct") >= min_pct)


def category_coverage(products: DataFrame, idx: DataFrame, min_pct: float = 80.0) -> DataFrame:
    """Per catalogue category id: share of its products that have a product index row."""
    tagged = products.filter(F.col("category_id").isNotNull()).select(
        "category_id", F.col("product_id").cast("string").alias("_pid")
    ).join(_covered_ids(idx), F.col("_pid") == F.col("_covered"), "left")
    out = tagged.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"), F.count("_covered").alias("covered")
    )
    return out.withColumn("pct", r2(F.col("covered") * 100.0 / F.col("products"))).withColumn(
        "passed", F.col("pct") >= min_pct
    )


def detector_accuracy(idx: DataFrame, an: DataFrame, threshold: float = config.JUMP_THRESHOLD_PCT) -> DataFrame:
    """Newest-day recorded jumps against jumps recomputed from the stored change."""
    sku = idx.filter(F.col("index_type") == config.SKU)
    newest = sku.agg(F.max("dt").alias("_d"))
    day = sku.join(F.broadcast(newest), F.col("dt") == F.col("_d"))
    recorded = an.filter(F.col("anomaly_type") == config.ANOMALY_JUMP).select(
        F.col("dt").alias("_rdt"), F.col("product_id").alias("_rid")
    ).distinct()
    flags = day.join(
        recorded, (F.col("dt") == F.col("_rdt")) & (F.col("target_id") == F.col("_rid")), "left"
    ).select(
        "dt",
        (F.col("mom_change_rate").isNotNull() & (F.abs(F.col("mom_change_rate")) > threshold)).alias("expected"),
        F.col("_rid").isNotNull().alias("recorded"),
    )
    c = flags.groupBy("dt").agg(
        F.count_if(F.col("expected") & F.col("recorded")).alias("tp"),
        F.count_if(~F.col("expected") & F.col("recorded")).alias("fp"),
        F.count_if(F.col("expected") & ~F.col("recorded")).alias("fn"),
        F.count_if(~F.col("expected") & ~F.col("recorded")).alias("tn"),
    )

    def pct(num, den):
        return F.when(den > 0, r2(num * 100.0 / den)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    out = c.select(
        "dt", "tp", "fp", "fn", "tn",
        pct(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        pct(tp, tp + fp).alias("precision"),
        pct(tp, tp + fn).alias("recall"),
    )
    return out.withColumn(
        "passed", (F.col("accuracy") >= 95) & (F.col("precision") >= 80) & (F.col("recall") >= 80)
    )


def exact_quantiles(values: DataFrame, col: str, probabilities: list[float]) -> DataFrame:
    """Linearly interpolated quantiles (position ``p * (n - 1)`` from 0), computed distributed.

    Values are first reduced to (value, count), then the cumulative counts are
    computed over range partitions; the order statistics at the two positions
    around ``p * (n - 1)`` are picked by a bounded filter.
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    cum = cumulative_counts(counts, [col], "_cnt")
    n = counts.agg(F.sum("_cnt").alias("_n"))
    out = []
    for i, p in enumerate(probabilities):
        pos = (F.col("_n") - 1) * p
        lo = F.floor(pos)
        hi = F.ceil(pos)
        frac = pos - lo
        picked = attach_scalars(cum, n).select(
            F.when((F.col("_start") <= lo) & (lo < F.col("_start") + F.col("_cnt")), F.col(col)).alias("_vlo"),
            F.when((F.col("_start") <= hi) & (hi < F.col("_start") + F.col("_cnt")), F.col(col)).alias("_vhi"),
            frac.alias("_frac"),
        ).agg(F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"), F.max("_frac").alias("_frac"))
        out.append(picked.select((F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(f"q{i}")))
    result = out[0]
    for part in out[1:]:
        result = attach_scalars(result, part)
    return result


def change_statistics(idx: DataFrame) -> DataFrame:
    """Mean, sample std, interpolated quartiles and share beyond +-50 of product changes."""
    changes = idx.filter((F.col("index_type") == config.SKU) & F.col("mom_change_rate").isNotNull()).select(
        F.col("mom_change_rate").alias("v")
    )
    stats = changes.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.count_if(F.abs(F.col("v")) > 50).alias("_extreme"),
    )
    base = stats.select(
        "n", "mean", "std", F.when(F.col("n") > 0, F.col("_extreme") * 100.0 / F.col("n")).alias("extreme_pct"))
    q = exact_quantiles(changes, "v", [0.25, 0.5, 0.75]).select(
        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    out = attach_scalars(base, q)
    passed = (
        (F.col("n") > 0) & (F.abs(F.col("mean")) <= 20) & (F.coalesce(F.col("std"), F.lit(0.0)) <= 50) & (F.col("extreme_pct") < 20)
    )
    return out.select(
        "n", "mean", "std",
        F.when(F.col("n") > 0, F.col("q1")).alias("q1"),
        F.when(F.col("n") > 0, F.col("median")).alias("median"),
        F.when(F.col("n") > 0, F.col("q3")).alias("q3"),
        "extreme_pct",
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def index_table_profile(idx: DataFrame, an: DataFrame) -> DataFrame:
    """Rows, first and last day and distinct days per index type, for all rows, and for anomalies."""
    def prof(df):
        return [
            F.count(F.lit(1)).alias("rows"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.countDistinct("dt").alias("days"),
        ]

    per_type = idx.groupBy("index_type").agg(*prof(idx))
    total = idx.agg(*prof(idx)).select(F.lit("ALL").alias("index_type"), "*")
    anomalies = an.agg(*prof(an)).select(F.lit("ANOMALY").alias("index_type"), "*")
    return per_type.unionByName(total).unionByName(anomalies)


def dimension_profile(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product count, distinct categories used, product id lengths and categories per level."""
    totals = products.agg(
        F.count(F.lit(1)).alias("products"), F.countDistinct("category_id").alias("distinct_categories")
    ).selectExpr("stack(2, 'products', products, 'distinct_categories', distinct_categories) as (metric, value)")
    totals = totals.select("metric", F.lit(None).cast("string").alias("key"), F.col("value").cast("long"))
    lengths = products.groupBy(F.length(F.col("product_id").cast("string")).cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("value")
    ).select(F.lit("id_length").alias("metric"), "key", "value")
    levels = categories.groupBy(F.col("hierarchy").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("value")
    ).select(F.lit("level").alias("metric"), "key", "value")
    return totals.unionByName(lengths).unionByName(levels)


def daily_detail_profile(detail: DataFrame) -> DataFrame:
    """Per day and L1 category of the detail: distinct products and mean price."""

    return detail.groupBy("dt", "category_id_l1").agg(
        F.first("category_l1").alias("category_l1"),
        F.countDistinct("product_id").alias("products"),
        r2(exact_mean(F.col("price"))).alias("avg_price"),
    )


def daily_sku_profile(idx: DataFrame) -> DataFrame:
    """Per day: product index rows, mean index (2 places) and mean non-null change (4 places)."""

    sku = idx.filter(F.col("index_type") == config.SKU)
    return sku.groupBy("dt").agg(
        F.count(F.lit(1)).alias("sku_rows"),
        r2(exact_mean(F.col("price_index"))).alias("avg_index"),
        r4(exact_mean(F.col("mom_change_rate"))).alias("avg_change"),
    )


def daily_category_profile(idx: DataFrame) -> DataFrame:
    """Per day and category level: categories with an index and their mean index."""
    rows = idx.filter(F.col("index_type").isin(config.CATEGORY_L1, config.CATEGORY)).withColumn(
        "level", F.when(F.col("index_type") == config.CATEGORY_L1, 1).otherwise(2)
    )
    return rows.groupBy("dt", "level").agg(
        F.countDistinct("target_id").alias("categories"),
        F.when(
            F.count("price_index") > 0,
            r2(exact_mean(F.col("price_index"))),
        ).alias("avg_index"),
    )


def approx_change_quantiles(idx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate per-day quartiles of product changes (mergeable sketches), with exact ``n``.

    ``percentile_approx`` with ``accuracy = 10000`` keeps the rank error under
    1/accuracy of ``n`` and returns values present in the data.
    """
    rows = idx.filter((F.col("index_type") == config.SKU) & F.col("mom_change_rate").isNotNull())
    q = F.percentile_approx("mom_change_rate", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("dt").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "dt", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


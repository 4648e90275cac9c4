"""Answer logged dashboard requests in bulk, one pass per route.

Requests are first reduced to their distinct parameters, answered once per
distinct parameter set, and joined back to the request ids by equality.  A
hot key (the busiest product, the first anomaly page) is then one skewed
equi-join partition, which adaptive execution splits; no request is paired
with rows it cannot match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators.anomalies import anomaly_positions
from pricelens.operators.dashboard import newest_rows, resolve_category_series
from pricelens.operators.ranking import top_n

# Longest pieces of names that search texts are looked up by.
GRAM = 3

# Positions of the anomaly list that are looked up together.
BLOCK = 100


def _route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(F.col("route") == F.lit(route))


def _pieces(text, length):
    """Distinct substrings of one length (the text itself, if it is shorter)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, length)))


def search_requests_batch(requests: DataFrame, idx: DataFrame, n: int = 20) -> DataFrame:
    """Every product-search request answered against the newest index day.

    Names are listed by their pieces of up to ``GRAM`` characters, but only
    those that occur in a search text, and only with the product's id and index.
    A short text is a piece itself: its first ``n`` products come straight from
    its list.  A longer text takes the shortest list of its pieces, and the
    names on it are tested in full.  Empty texts match every name.
    """
    reqs = _route(requests, "/api/sku/search").select(
        "request_id", F.lower(F.coalesce(F.col("keyword"), F.lit(""))).alias("q")
    )
    texts = reqs.select("q").distinct()
    names = newest_rows(idx.filter(F.col("index_type") == config.SKU)).filter(
        F.col("target_name").isNotNull()
    ).select("target_id", "target_name", "price_index", F.lower("target_name").alias("_lname"))
    order = [F.col("price_index").desc_nulls_last(), F.col("target_id")]

    asked = texts.filter(F.length("q") > 0).select("q", F.explode(_pieces(F.col("q"), GRAM)).alias("piece"))
    every_piece = F.array_distinct(F.flatten(F.array(*[_pieces(F.col("_lname"), F.lit(size)) for size in range(1, GRAM + 1)])))
    listed = names.select("target_id", "price_index", F.explode(every_piece).alias("piece")).join(
        asked.select("piece").distinct(), "piece", "left_semi")
    short = top_n(listed, order, n, ["piece"]).join(
        texts.filter(F.length("q").between(1, GRAM)), F.col("piece") == F.col("q")).select("q", "target_id")
    sizes = listed.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    # a piece that no name has leaves its text without answers
    rarest = asked.filter(F.length("q") > GRAM).join(sizes, "piece", "left").groupBy("q").agg(
        F.min_by("piece", F.coalesce("names", F.lit(0))).alias("piece"))
    long = rarest.join(listed.select("piece", "target_id"), "piece").join(names.select("target_id", "_lname"), "target_id").filter(
        F.instr(F.col("_lname"), F.col("q")) > 0).select("q", "target_id")
    everything = top_n(names, order, n).select(F.lit("").alias("q"), "target_id")
    matched = short.unionByName(long).unionByName(everything).join(names.drop("_lname"), "target_id")
    return reqs.join(top_n(matched, order, n, ["q"]), "q").select("request_id", "rank", "target_id", "target_name", "price_index")


def sku_trend_requests_batch(requests: DataFrame, idx: DataFrame, default_days: int = 30) -> DataFrame:
    """Every product-trend request: the product's last ``days`` observed rows."""
    reqs = _route(requests, "/api/sku/trend").select(
        "request_id",
        F.trim(F.col("product_key")).alias("key"),
        F.coalesce(F.col("days"), F.lit(default_days)).alias("days"),
    )
    asked = reqs.select("key", "days").distinct()
    sku = idx.filter(F.col("index_type") == config.SKU).select(
        F.col("target_id").alias("key"), "dt", "price", "price_index"
    )
    rows = sku.join(asked, "key")
    newest_first = Window.partitionBy("key", "days").orderBy(F.col("dt").desc())
    answers = rows.withColumn("_n", F.row_number().over(newest_first)).filter(F.col("_n") <= F.col("days"))
    return reqs.join(answers, ["key", "days"]).select(
        "request_id", "dt", "price", "price_index", (F.col("price_index") - 100).alias("since_base")
    )


def normalize_category_key(col):
    """Trim a category key and drop a trailing '.0' from an all-digit id."""
    text = F.trim(col)
    return F.regexp_replace(text, r"^([0-9]+)\.0$", "$1")


def category_trend_requests_batch(requests: DataFrame, idx: DataFrame, default_days: int = 30) -> DataFrame:
    """Every category-trend request: ids, float-looking ids or names resolved to one series."""
    reqs = _route(requests, "/api/category/trend").select(
        "request_id",
        normalize_category_key(F.col("category_key")).alias("key"),
        F.coalesce(F.col("days"), F.lit(default_days)).alias("days"),
    )
    asked = reqs.select("key", "days").distinct()
    resolved = resolve_category_series(idx, "key", asked)
    series = idx.filter(F.col("index_type").isin(config.CATEGORY_L1, config.CATEGORY)).select(
        "index_type", "target_id", "dt", "price_index", F.coalesce(F.col("mom_change_rate"), F.lit(0.0)).alias("change")
    )
    rows = series.join(F.broadcast(resolved), ["index_type", "target_id"])
    newest_first = Window.partitionBy("key", "days").orderBy(F.col("dt").desc())
    answers = rows.withColumn("_n", F.row_number().over(newest_first)).filter(F.col("_n") <= F.col("days"))
    return reqs.join(answers, ["key", "days"]).select(
        "request_id", "index_type", "target_id", "dt", "price_index", "change"
    )


def anomaly_page_requests_batch(requests: DataFrame, an: DataFrame) -> DataFrame:
    """Every anomaly-list request: its page of the (type-filtered) list and the filtered total.

    Each distinct (type, page, page size) asks for a range of positions.  It is
    cut off at the end of the list and joined to the positioned anomalies by
    blocks, so neither a far page nor a huge one costs more than its answer.
    """
    reqs = _route(requests, "/api/anomaly").select(
        "request_id",
        F.coalesce(F.col("anomaly_type"), F.lit("all")).alias("type"),
        F.coalesce(F.col("page"), F.lit(1)).alias("page"),
        F.coalesce(F.col("page_size"), F.lit(20)).alias("page_size"),
    )
    totals = an.groupBy(F.col("anomaly_type").alias("type")).agg(F.count(F.lit(1)).alias("total")).unionByName(
        an.agg(F.count(F.lit(1)).alias("total")).select(F.lit("all").alias("type"), "total")
    )
    size = F.col("page_size").cast("long")
    asked = (
        reqs.select("type", "page", "page_size").distinct()
        .join(F.broadcast(totals), "type")
        .withColumn("first", F.greatest((F.col("page") - 1) * size, F.lit(0)))
        .withColumn("end", F.least(F.col("page") * size, F.col("total")))
        .filter("first < end")
        .withColumn("block", F.explode(F.expr(f"sequence(first div {BLOCK}, (end - 1) div {BLOCK})")))
    )
    cols = ["dt", "product_id", "anomaly_type", "change_rate", "position"]
    everything = anomaly_positions(an).select(*cols).withColumn("type", F.lit("all"))
    by_type = anomaly_positions(an, by_type=True).select(*cols).withColumn("type", F.col("anomaly_type"))
    positioned = everything.unionByName(by_type).withColumn("block", F.expr(f"(position - 1) div {BLOCK}"))
    answers = asked.join(positioned, ["type", "block"]).filter("position > first AND position <= end")
    return reqs.join(answers, ["type", "page", "page_size"]).select(
        "request_id", "position", "total", "dt", "product_id", "anomaly_type", "change_rate"
    )

"""Quote cleaning: validity, quarantine of refused lines and the daily detail layer.

A quote line is valid when it names a product and its price text is a finite
number above zero.  Per product and folder day the first valid line in file
order (source_file, then line_no) is kept.  That choice is written as a
grouped ``min`` over a (source_file, line_no, ...) struct, which keeps one line
at a time, however many sellers quote a product.  Exact line repeats fall out
of the same ``min``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import parse_decimal_text, parse_quote_day
from pricelens.operators.hierarchy import category_paths, resolve_by_prefix
from pricelens.sources.quotes import choose_files, distinct_lines, selected_lines

DETAIL_COLUMNS = [
    "dt",
    "product_id",
    "product_name",
    "quote_category_id",
    "price",
    "base_price",
    "weight",
    "category_id_l3",
    "category_id_l2",
    "category_name_l2",
    "category_id_l1",
    "category_l1",
]


DETAIL_SCHEMA = (
    "dt date, product_id bigint, product_name string, quote_category_id bigint, price double, base_price double, weight double, "
    "category_id_l3 bigint, category_id_l2 bigint, category_name_l2 string, category_id_l1 bigint, category_l1 string"
)


def tag_quotes(quotes: DataFrame) -> DataFrame:
    """Add ``price_value`` (parsed price) and ``reason`` (null for valid lines).

    A missing product or an unparsable price is '缺失字段'; a price of zero or
    below is '异常价格(<=0)'.  Each refused line gets exactly one reason.
    """
    value = parse_decimal_text(F.col("price"))
    tagged = quotes.withColumn("price_value", value)
    reason = (
        F.when(F.col("product_id").isNull() | F.col("price_value").isNull(), F.lit(config.REASON_MISSING))
        .when(F.col("price_value") <= 0, F.lit(config.REASON_NONPOSITIVE))
    )
    return tagged.withColumn("reason", reason)


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Lines with a product and a finite positive price, with ``price_value``."""
    value = parse_decimal_text(F.col("price"))
    return quotes.filter(F.col("product_id").isNotNull()).withColumn("price_value", value).filter(
        F.col("price_value") > 0
    )


def first_valid_per_day(valid: DataFrame, day_col: str = "dt") -> DataFrame:
    """First valid line by (source_file, line_no) per (product_id, day).

    The lines are dealt by product and day once and each choice is made where
    they meet.  Grouping before the shuffle would hardly shrink it, as most
    products have few quotes a day, and a product with very many is spread over
    its days.
    """
    first = F.min(F.struct("source_file", "line_no", "price_value", "category_id")).alias("_first")
    lines = valid.select("product_id", day_col, "source_file", "line_no", "price_value", "category_id")
    return lines.repartition("product_id", day_col).groupBy("product_id", day_col).agg(first).select(
        "product_id",
        day_col,
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.line_no").alias("line_no"),
        F.col("_first.price_value").alias("price"),
        F.col("_first.category_id").alias("quote_category_id"),
    )


def indexable_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with a positive base price whose category resolves to leaf, L2 and L1.

    The category paths come from the fixed-size tree and are broadcast; the
    product table itself is left to the planner (it grows with the data).
    """
    paths = F.broadcast(category_paths(categories))
    return (
        products.filter(F.col("price") > 0)
        .select(
            "product_id",
            "category_id",
            F.col("name").alias("product_name"),
            F.col("price").alias("base_price"),
            F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
        )
        .join(paths, F.col("category_id") == F.col("category_id_l3"))
        .drop("category_id")
    )


def price_detail(quotes: DataFrame, products: DataFrame, categories: DataFrame, by_product: bool = False) -> DataFrame:
    """Cleaned daily detail: one valid, catalogued, fully categorised quote per product and day.

    ``by_product`` gathers each product's days in one task while its rows are
    still narrow, for callers that compare them.
    """
    first = first_valid_per_day(valid_quotes(choose_files(quotes)))
    if by_product:
        first = first.select("product_id", "dt", "price", "quote_category_id").repartition("product_id")
    return first.join(indexable_products(products, categories), "product_id").select(*DETAIL_COLUMNS)


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Refused lines of the chosen files, once each, with their single reason.

    Only refused lines are de-duplicated, so the shuffle covers the quarantine,
    not the whole feed.
    """
    refused = tag_quotes(choose_files(quotes)).filter(F.col("reason").isNotNull())
    return distinct_lines(refused).select(
        "source_file",
        "line_no",
        "dt",
        "product_id",
        "category_id",
        F.col("name").alias("product_name"),
        "price",
        F.col("reason").alias("anomaly_type"),
    )


def change_date_detail(quotes: DataFrame) -> DataFrame:
    """Quotes dated by their own change_date, both file names, first valid per product and quote day."""
    dated = quotes.withColumn("quote_day", parse_quote_day(F.col("change_date"))).filter(
        F.col("quote_day").isNotNull()
    )
    first = first_valid_per_day(valid_quotes(dated), day_col="quote_day")
    return first.select(
        "product_id",
        "quote_day",
        "price",
        F.col("quote_category_id").alias("category_id"),
        "source_file",
        "line_no",
    )


def price_detail_all_quotes(quotes: DataFrame, products: DataFrame, categories: DataFrame,
                            divisor: int = 100) -> DataFrame:
    """Warehouse detail: every valid quote line, category path from the quote's own id."""
    valid = valid_quotes(selected_lines(quotes))
    prods = products.filter(F.col("price") > 0).select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("price").alias("base_price"),
        F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
    )
    joined = valid.join(prods, "product_id").filter(F.col("category_id").isNotNull())
    pathed = resolve_by_prefix(joined, categories, "category_id", divisor)
    return pathed.filter(F.col("category_id_l2").isNotNull() & F.col("category_l1").isNotNull()).select(
        "source_file",
        "line_no",
        "dt",
        "product_id",
        "product_name",
        "category_id",
        F.col("price_value").alias("price"),
        "base_price",
        "weight",
        "category_id_l2",
        "category_id_l1",
    )

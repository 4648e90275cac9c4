"""Quote-line selection shared by every reader of delivered price files.

A folder (the ``source_file`` path up to its last '/') holds the files of one
feed and day.  When it holds a ``product_price.csv`` only that file counts;
otherwise its ``daily_prices.csv`` does.  A file loaded twice repeats its lines
exactly, so a (source_file, line_no) pair counts once.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions import exact_mean, parse_decimal_text, r2


def _is_file(name: str):
    return (F.col("source_file") == F.lit(name)) | F.col("source_file").endswith("/" + name)


def folder_of(col):
    """The path up to its last '/' (empty for a bare file name)."""
    return F.regexp_extract(col, r"^(.*)/[^/]*$", 1)


def choose_files(quotes: DataFrame) -> DataFrame:
    """Keep the preferred file of every folder.

    The few files that another one replaces are found from the file names
    alone, so the path parsing runs once per file, not once per line.  The lines
    are then read once and never shuffled; only those file names are sent around.
    """
    name = F.col("source_file")
    folders = quotes.select(name).distinct().groupBy(folder_of(name).alias("_folder")).agg(
        F.bool_or(_is_file(config.PRIMARY_PRICE_FILE)).alias("_has_primary"),
        F.collect_set(F.when(_is_file(config.FALLBACK_PRICE_FILE), name)).alias("_fallback"),
    )
    replaced = folders.filter("_has_primary").select(F.explode("_fallback").alias("source_file"))
    offered = quotes.filter(_is_file(config.PRIMARY_PRICE_FILE) | _is_file(config.FALLBACK_PRICE_FILE))
    return offered.join(F.broadcast(replaced), "source_file", "left_anti").select(*quotes.columns)


def distinct_lines(quotes: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); repeated lines are exact copies."""
    return quotes.dropDuplicates(["source_file", "line_no"])


def selected_lines(quotes: DataFrame) -> DataFrame:
    """The file choice followed by line de-duplication."""
    return distinct_lines(choose_files(quotes))


def scan_date_range(quotes: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None,
                    dates: list[_dt.date] | None = None) -> DataFrame:
    """Quote lines of an inclusive range (or a list) of folder days, after the file choice.

    The day filter is applied first so that it reaches the scan as a pushed
    (or partition) filter; no cleaning is done.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("dt") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("dt") <= F.lit(end))
    if dates is not None:
        cond = cond & F.col("dt").isin([F.lit(d) for d in dates])
    return selected_lines(quotes.filter(cond))


def coerce_price(quotes: DataFrame) -> DataFrame:
    """Price text and its numeric value for every distinct quote line, all files included."""
    return distinct_lines(quotes.select("source_file", "line_no", "price")).select(
        "source_file",
        "line_no",
        F.col("price").alias("price_text"),
        parse_decimal_text(F.col("price")).alias("price_value"),
    )


def retain_quotes(quotes: DataFrame, as_of: _dt.date, months: int = 12) -> DataFrame:
    """Rows still inside the retention period: ``add_months(dt, months) > as_of``."""
    return quotes.filter(F.add_months("dt", months) > F.lit(as_of))


def daily_price_profile(quotes: DataFrame) -> DataFrame:
    """Per folder day: all raw rows and the mean parsed price (two places)."""
    value = parse_decimal_text(F.col("price"))
    return quotes.groupBy("dt").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        r2(exact_mean(value)).alias("avg_price"),
    )


def approx_daily_distinct_products(quotes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null products per folder day.

    Uses mergeable HLL sketches (partial aggregation, no shuffle of raw ids).
    At ``lg_config_k = 14`` the relative standard error is about 0.8%; small
    days stay in the sketch's coupon-list mode, whose estimate is exact.
    """
    return quotes.groupBy("dt").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)), F.lit(0))
        .cast("long")
        .alias("products_est")
    )

"""Query entry points: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the raw tables (``<root>/<table>.parquet``).
Every function reads the whole tables and runs the full chain lazily; within
one call the chain is built once (``PriceIndexInputs``), so repeated uses of
the same layer share one plan and Spark reuses its exchanges.

Queries of the index and the anomalies also take ``store``, the folder that the
nightly build wrote; they then read the stored tables, of which Spark opens only
the index types and days that a query asks for.
"""

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import (
    analysis,
    anomalies,
    changes,
    cleaning,
    dashboard,
    hierarchy,
    indices,
    quality,
    reports,
    requests,
    serving,
)
from pricelens.plans import batch
from pricelens.plans.storage import path_exists, read_layer
from pricelens.sources import quotes as quote_sources
from pricelens.sources import tables


class PriceIndexInputs:
    """Raw tables of one folder and the derived layers, built lazily once.

    With ``store``, the folder of a nightly build, the detail, the index and the
    anomalies are read from there.
    """

    def __init__(self, spark: SparkSession, root: str, store: str | None = None):
        self.spark = spark
        self.root = root
        self.store = store

    @cached_property
    def quotes(self) -> DataFrame:
        return tables.price_quotes(self.spark, self.root)

    @cached_property
    def products(self) -> DataFrame:
        return tables.products(self.spark, self.root)

    @cached_property
    def categories(self) -> DataFrame:
        return tables.categories(self.spark, self.root)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.dashboard_requests(self.spark, self.root)

    @cached_property
    def detail(self) -> DataFrame:
        if self.store:
            return batch.read_detail(self.spark, self.store)
        return cleaning.price_detail(self.quotes, self.products, self.categories)

    @cached_property
    def sku(self) -> DataFrame:
        return indices.sku_index(self.detail)

    @cached_property
    def l2(self) -> DataFrame:
        return indices.category_l2_index(self.sku, self.categories)

    @cached_property
    def l1(self) -> DataFrame:
        return indices.category_l1_index(self.sku, self.categories)

    @cached_property
    def overall(self) -> DataFrame:
        return indices.overall_index(self.l2, self.categories)

    @cached_property
    def fisher(self) -> DataFrame:
        return indices.fisher_index(self.detail)

    @cached_property
    def leaf(self) -> DataFrame:
        return indices.category_leaf_index(self.sku, self.categories)

    @cached_property
    def index(self) -> DataFrame:
        if self.store:
            return batch.read_index(self.spark, self.store)
        return indices.index_table(self.sku, self.l2, self.l1, self.overall, self.fisher)

    @cached_property
    def anomalies(self) -> DataFrame:
        if self.store and path_exists(self.spark, f"{self.store}/anomalies"):
            return read_layer(self.spark, f"{self.store}/anomalies", anomalies.ANOMALY_COLUMNS)
        return anomalies.anomaly_table(self.sku)

    @cached_property
    def reports(self) -> DataFrame:
        return reports.daily_report(self.index, self.anomalies, self.products, self.categories)


def _inputs(spark: SparkSession, root: str, store: str | None = None) -> PriceIndexInputs:
    return PriceIndexInputs(spark, root, store)


# ---- cleaning and sources -------------------------------------------------

def price_detail(spark, root):
    """Cleaned daily detail: one valid, catalogued, fully categorised quote per product and day."""
    return _inputs(spark, root).detail


def rejected_quotes(spark, root):
    """Refused quote lines of the chosen files, each once with one reason."""
    return cleaning.rejected_quotes(_inputs(spark, root).quotes)


def coerce_price(spark, root):
    """Every distinct quote line's price text and its finite numeric value (or null)."""
    return quote_sources.coerce_price(_inputs(spark, root).quotes)


def scan_date_range(spark, root, start=_dt.date(2025, 6, 1), end=_dt.date(2025, 6, 30)):
    """Quote lines of an inclusive range of folder days, after the file choice, uncleaned."""
    rows = quote_sources.scan_date_range(_inputs(spark, root).quotes, start, end)
    return rows.select("dt", "source_file", "line_no", "product_id", "category_id", "name", "price", "change_date")


def change_date_detail(spark, root):
    """Quotes dated by their own change_date, first valid per product and quote day."""
    return cleaning.change_date_detail(_inputs(spark, root).quotes)


def price_detail_all_quotes(spark, root):
    """Warehouse detail: every valid quote line, category from the quote's id by arithmetic."""
    x = _inputs(spark, root)
    return cleaning.price_detail_all_quotes(x.quotes, x.products, x.categories)


def quote_retention(spark, root, as_of=_dt.date(2026, 3, 1)):
    """Quote rows still inside one year of their folder day, as of ``as_of``."""
    return quote_sources.retain_quotes(_inputs(spark, root).quotes, as_of)


def daily_price_profile(spark, root):
    """Per folder day: raw rows and mean parsed price."""
    return quote_sources.daily_price_profile(_inputs(spark, root).quotes)


def approx_daily_distinct_products(spark, root):
    """Estimated distinct products quoted per folder day."""
    return quote_sources.approx_daily_distinct_products(_inputs(spark, root).quotes)


def validate_columns(spark, root):
    """Required quote columns present and price text numeric."""
    # the files' own columns: a declared schema would supply those that are missing
    return quality.validate_columns(spark.read.parquet(f"{root}/price_quotes.parquet"))


# ---- hierarchy --------------------------------------------------------------

def flatten_hierarchy(spark, root):
    """Leaf, L2 and L1 category of every product that resolves by parent pointers."""
    x = _inputs(spark, root)
    return hierarchy.flatten_hierarchy(x.products, x.categories)


def prefix_hierarchy(spark, root):
    """Category path of every product by id arithmetic (divisor 100)."""
    x = _inputs(spark, root)
    return hierarchy.prefix_hierarchy(x.products, x.categories)


def normalize_weights(spark, root):
    """Product weights as shares within their category."""
    return hierarchy.normalize_weights(_inputs(spark, root).products)


def propagate_weights(spark, root):
    """Absolute weight of every L2 node under an L1 parent."""
    return hierarchy.propagate_weights(_inputs(spark, root).categories)


def category_root_paths(spark, root):
    """Root-to-node chain of every category at any depth."""
    return hierarchy.category_root_paths(_inputs(spark, root).categories)


def orphan_categories(spark, root):
    """Products that reach no L1 category, with the reason."""
    x = _inputs(spark, root)
    return hierarchy.orphan_categories(x.products, x.categories)


# ---- indices ----------------------------------------------------------------

def sku_index(spark, root):
    """Fixed-base product index per product and day."""
    return _inputs(spark, root).sku.select(*indices.SKU_COLUMNS)


def category_l2_index(spark, root):
    """Daily index of each L2 category."""
    return _inputs(spark, root).l2


def category_l1_index(spark, root):
    """Daily index of each L1 category, straight from products."""
    return _inputs(spark, root).l1


def overall_index(spark, root):
    """Daily market index from L2 indices and dimension weights."""
    return _inputs(spark, root).overall


def fisher_index(spark, root):
    """Daily Fisher-style market index over that day's basket."""
    return _inputs(spark, root).fisher


def category_leaf_index(spark, root):
    """Daily index per leaf id as written on the quotes."""
    return _inputs(spark, root).leaf


def category_l1_from_l2(spark, root):
    """Two-stage L1 index from L2 indices."""
    x = _inputs(spark, root)
    return indices.category_l1_from_l2(x.l2, x.categories)


def overall_index_leaf_weights(spark, root):
    """Market index over leaf indices with leaf dimension weights."""
    x = _inputs(spark, root)
    return indices.overall_index_leaf_weights(x.leaf, x.categories)


def overall_index_sku_weights(spark, root):
    """Market index over leaf indices with summed product weights."""
    x = _inputs(spark, root)
    return indices.overall_index_sku_weights(x.leaf, x.categories)


def index_table(spark, root):
    """The stacked index table with day-over-day change (computed, not stored)."""
    return _inputs(spark, root).index


def conform_serving_schema(spark, root):
    """The index table in its serving form: fixed columns, category names, no nulls."""
    x = _inputs(spark, root)
    return serving.serving_index(x.index, x.products, x.categories)


def change_vs_previous_day(spark, root):
    """Change of every series against the previous calendar day only."""
    return indices.change_vs_previous_day(_inputs(spark, root).index)


def price_change(spark, root):
    """Previous observed price and percent change per product and day."""
    return changes.price_change(_inputs(spark, root).sku)


def product_history_stats(spark, root):
    """Per product: price and index statistics over its whole history."""
    return changes.product_history_stats(_inputs(spark, root).sku)


def weekly_index_rollup(spark, root):
    """Weekly and monthly means of every index series."""
    return analysis.period_averages(_inputs(spark, root).index)


def category_contribution(spark, root):
    """Percentage points of each top-level category in the day's market index change."""
    x = _inputs(spark, root)
    return analysis.category_contribution(x.l2, indices.change_vs_previous_row(x.overall), x.categories)


def market_change_split(spark, root):
    """Each day's market index change as price moves of the same products and the rest."""
    x = _inputs(spark, root)
    return analysis.market_change_split(x.sku, indices.change_vs_previous_row(x.overall), x.categories)


def index_revisions(spark, root):
    """Every index from the files that landed in time against the one from all files."""
    early, final = _inputs(spark, root), _inputs(spark, root)
    early.quotes = analysis.landed_in_time(final.quotes)
    return analysis.compare_indices(early.index, final.index, ("first_index", "final_index", "revision"))


def catalogue_change_impact(spark, root):
    """Every stored index as it is and as it would be after merging the catalogue changes."""
    before, after = _inputs(spark, root), _inputs(spark, root)
    merged = batch.merge_product_updates(before.products, tables.product_updates(spark, root))
    after.products = merged.select(*before.products.columns)
    return analysis.compare_indices(before.index, after.index, ("index_before", "index_after", "difference"))


def quote_file_audit(spark, root):
    """Per delivered file: what became of each of its lines."""
    x = _inputs(spark, root)
    return analysis.quote_file_audit(x.quotes, x.products, x.categories)


# ---- anomalies --------------------------------------------------------------

def anomaly_jump(spark, root, store=None):
    return anomalies.anomaly_jump(_inputs(spark, root, store).sku)


def anomaly_zscore(spark, root, store=None):
    return anomalies.anomaly_zscore(_inputs(spark, root, store).sku)


def anomaly_range(spark, root, store=None):
    return anomalies.anomaly_range(_inputs(spark, root, store).sku)


def anomaly_nonpositive(spark, root, store=None):
    return anomalies.anomaly_nonpositive(_inputs(spark, root, store).sku)


def anomaly_table(spark, root, store=None):
    """All four anomaly rules stacked (computed, not stored)."""
    return _inputs(spark, root, store).anomalies


def anomaly_summary(spark, root, store=None):
    return anomalies.anomaly_summary(_inputs(spark, root, store).anomalies)


def anomaly_top_products(spark, root, store=None):
    x = _inputs(spark, root, store)
    return anomalies.anomaly_top_products(x.anomalies, x.products)


def anomaly_type_counts(spark, root, store=None):
    return anomalies.anomaly_type_counts(_inputs(spark, root, store).anomalies)


def anomaly_filter_counts(spark, root, store=None):
    return anomalies.anomaly_filter_counts(_inputs(spark, root, store).anomalies)


def anomaly_page(spark, root, date=None, anomaly_type="all", page=2, page_size=20, store=None):
    return anomalies.anomaly_page(_inputs(spark, root, store).anomalies, date, anomaly_type, page, page_size)


def implied_previous_price(spark, root, store=None):
    return anomalies.implied_previous_price(_inputs(spark, root, store).anomalies)


def jumps_back_to_base(spark, root, store=None):
    return anomalies.jumps_back_to_base(_inputs(spark, root, store).anomalies)


# ---- dashboard ----------------------------------------------------------------

def latest_date(spark, root, store=None):
    return dashboard.latest_date(_inputs(spark, root, store).index)


def list_dates(spark, root, n=365, store=None):
    return dashboard.list_dates(_inputs(spark, root, store).index, n)


def overview(spark, root, store=None):
    x = _inputs(spark, root, store)
    return dashboard.overview(x.index, x.anomalies)


def overall_trend(spark, root, days=30, store=None):
    return dashboard.overall_trend(_inputs(spark, root, store).index, days)


def trend_calendar_window(spark, root, days=30, store=None):
    return dashboard.trend_calendar_window(_inputs(spark, root, store).index, days)


def category_ranking(spark, root, store=None):
    return dashboard.category_ranking(_inputs(spark, root, store).index)


def category_trend(spark, root, key="1010000000", days=30, store=None):
    return dashboard.category_trend(_inputs(spark, root, store).index, key, days)


def all_category_trends(spark, root, days=365, store=None):
    return dashboard.all_category_trends(_inputs(spark, root, store).index, days)


def category_movers(spark, root, key="1010000000", n=10, store=None):
    return dashboard.category_movers(_inputs(spark, root, store).index, key, n)


def category_top_skus(spark, root, key="1010000000", n=100, store=None):
    return dashboard.category_top_skus(_inputs(spark, root, store).index, key, n)


def sku_search(spark, root, q="牛奶", n=20, store=None):
    return dashboard.sku_search(_inputs(spark, root, store).index, q, n)


def sku_trend(spark, root, sku_id="100000000007", days=30, store=None):
    return dashboard.sku_trend(_inputs(spark, root, store).index, sku_id, days)


def top_gainers(spark, root, n=10, store=None):
    return dashboard.top_gainers(_inputs(spark, root, store).index, n)


def top_losers(spark, root, n=10, store=None):
    return dashboard.top_losers(_inputs(spark, root, store).index, n)


def top_volatile(spark, root, n=10, store=None):
    return dashboard.top_volatile(_inputs(spark, root, store).index, n)


def change_histogram(spark, root, store=None):
    return dashboard.change_histogram(_inputs(spark, root, store).index)


def volatile_histogram(spark, root, n=50, store=None):
    return dashboard.volatile_histogram(_inputs(spark, root, store).index, n)


def sku_peak_days(spark, root, name="Kalomi 纯牛奶 250ml×12", since=_dt.date(2026, 1, 1), store=None):
    return dashboard.sku_peak_days(_inputs(spark, root, store).index, name, since)


# ---- reports ----------------------------------------------------------------

def daily_report(spark, root, store=None):
    """One nested report per index day (computed, not stored)."""
    return _inputs(spark, root, store).reports


def live_report(spark, root, store=None):
    x = _inputs(spark, root, store)
    return reports.live_report(x.index, x.anomalies)


def daily_report_observed(spark, root, store=None):
    return reports.daily_report_observed(_inputs(spark, root, store).index)


def report_lookup(spark, root, date=None, n=3, store=None):
    return reports.report_lookup(_inputs(spark, root, store).reports, date, n)


# ---- request batches ----------------------------------------------------------

def search_requests_batch(spark, root, store=None):
    x = _inputs(spark, root, store)
    return requests.search_requests_batch(x.requests, x.index)


def sku_trend_requests_batch(spark, root, store=None):
    x = _inputs(spark, root, store)
    return requests.sku_trend_requests_batch(x.requests, x.index)


def category_trend_requests_batch(spark, root, store=None):
    x = _inputs(spark, root, store)
    return requests.category_trend_requests_batch(x.requests, x.index)


def anomaly_page_requests_batch(spark, root, store=None):
    x = _inputs(spark, root, store)
    return requests.anomaly_page_requests_batch(x.requests, x.anomalies)


# ---- quality and profiles -------------------------------------------------------

def null_rates(spark, root, store=None):
    return quality.null_rates(_inputs(spark, root, store).index)


def domain_checks(spark, root, store=None):
    x = _inputs(spark, root, store)
    return quality.domain_checks(x.index, x.anomalies)


def reconcile_sku_index(spark, root, store=None):
    return quality.reconcile_sku_index(_inputs(spark, root, store).index)


def product_coverage(spark, root, store=None):
    x = _inputs(spark, root, store)
    return quality.product_coverage(x.products, x.index)


def category_coverage(spark, root, store=None):
    x = _inputs(spark, root, store)
    return quality.category_coverage(x.products, x.index)


def detector_accuracy(spark, root, store=None):
    x = _inputs(spark, root, store)
    return quality.detector_accuracy(x.index, x.anomalies)


def change_statistics(spark, root, store=None):
    return quality.change_statistics(_inputs(spark, root, store).index)


def index_table_profile(spark, root, store=None):
    x = _inputs(spark, root, store)
    return quality.index_table_profile(x.index, x.anomalies)


def dimension_profile(spark, root, store=None):
    x = _inputs(spark, root, store)
    return quality.dimension_profile(x.products, x.categories)


def daily_detail_profile(spark, root, store=None):
    return quality.daily_detail_profile(_inputs(spark, root, store).detail)


def daily_sku_profile(spark, root, store=None):
    return quality.daily_sku_profile(_inputs(spark, root, store).index)


def daily_category_profile(spark, root, store=None):
    return quality.daily_category_profile(_inputs(spark, root, store).index)


def approx_change_quantiles(spark, root, store=None):
    return quality.approx_change_quantiles(_inputs(spark, root, store).index)


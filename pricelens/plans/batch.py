"""Nightly batch jobs and maintenance jobs over stored layers.

Every job takes ``(spark, root)`` for the raw tables plus an optional output
folder (default: a fresh folder below ``spark.checkpoint.dir``), writes its
layers, and returns what it stored, read back.  Stages write their output and
the next stage reads it back, which cuts lineage and lets every stage rerun
alone from stored input; full rebuilds replace whole tables, day jobs replace
only their partitions.
"""

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import parse_id_text
from pricelens.operators import analysis, anomalies, cleaning, indices, reports, serving
from pricelens.operators.ranking import cumulative_counts
from pricelens.plans.storage import delete_own_path, partition_values, read_layer, write_partitioned
from pricelens.session import fresh_dir
from pricelens.sources import tables
from pricelens.sources.files import EXACT_TEXT

REJECT_COLUMNS = ["source_file", "line_no", "dt", "product_id", "category_id", "product_name", "price", "anomaly_type"]
QUOTE_COLUMNS = [f.name for f in tables.PRICE_QUOTES_SCHEMA.fields]


# ---- nightly index build ----------------------------------------------------------

def store_detail(spark: SparkSession, quotes: DataFrame, root: str, out: str) -> None:
    """Store the cleaned detail of ``quotes`` by day, each row with the change of its product's index.

    The change needs a product's days side by side.  They meet here, before the
    rows are dealt by day, so the index stage takes each day as it is stored.
    """
    detail = cleaning.price_detail(quotes, tables.products(spark, root), tables.categories(spark, root), by_product=True)
    write_partitioned(indices.with_product_change(detail), f"{out}/detail", ["dt"], sort_cols=["product_id"])


def build_detail(spark: SparkSession, root: str, out: str) -> None:
    """Stage 1: cleaned detail and the quarantine of refused lines, both partitioned by day."""
    q = tables.price_quotes(spark, root)
    store_detail(spark, q, root, out)
    write_partitioned(cleaning.rejected_quotes(q), f"{out}/rejected", ["dt"])


def read_detail(spark: SparkSession, out: str) -> DataFrame:
    return read_layer(spark, f"{out}/detail", cleaning.DETAIL_COLUMNS)


def index_rows(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The stacked index table from the stored detail.

    Product rows, nearly all of the table, stay with the tasks that read their
    day; only the few rows of categories and the market are shuffled.
    """
    c = tables.categories(spark, root)
    detail = read_layer(spark, f"{out}/detail", [*cleaning.DETAIL_COLUMNS, "mom_change_rate"])
    sku = indices.sku_index(detail)
    l2 = indices.category_l2_index(sku, c)
    l1 = indices.category_l1_index(sku, c)
    levels = indices.stacked_index([l2, l1, indices.overall_index(l2, c), indices.fisher_index(detail)])
    products = indices.sku_index(detail, "mom_change_rate").select(*indices.SKU_COLUMNS, "mom_change_rate")
    idx = products.unionByName(levels.repartition("index_type", "dt"), allowMissingColumns=True)
    return idx.select(*indices.INDEX_COLUMNS)


def build_index(spark: SparkSession, root: str, out: str, replace: str = "static") -> None:
    """Stage 2: the stacked index table from the stored detail, partitioned by type and day."""
    write_partitioned(index_rows(spark, root, out), f"{out}/index", ["index_type", "dt"], replace=replace,
                      sort_cols=["target_id"], gather=False)


def read_index(spark: SparkSession, out: str) -> DataFrame:
    return read_layer(spark, f"{out}/index", indices.INDEX_COLUMNS)


def full_index_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw quotes and dimensions to the stored daily index table (detail, rejects, index)."""
    out = out or fresh_dir(spark, "index-build")
    build_detail(spark, root, out)
    build_index(spark, root, out)
    return read_index(spark, out)


# ---- anomaly run --------------------------------------------------------------------

def anomaly_detection_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag abnormal prices from the stored detail; write per-day anomaly files and a summary."""
    out = out or fresh_dir(spark, "anomaly-run")
    build_detail(spark, root, out)
    sku = indices.sku_index(read_detail(spark, out))
    table = anomalies.anomaly_table(sku)
    write_partitioned(table, f"{out}/anomalies", ["dt"], sort_cols=["product_id", "anomaly_type"])
    stored = read_layer(spark, f"{out}/anomalies", anomalies.ANOMALY_COLUMNS)
    anomalies.anomaly_summary(stored).write.mode("overwrite").parquet(f"{out}/anomaly_summary")
    return stored


# ---- daily reports --------------------------------------------------------------------

_ITEM = T.StructType(
    [
        T.StructField("target_name", T.StringType()),
        T.StructField("price_index", T.DoubleType()),
        T.StructField("mom_change_rate", T.DoubleType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("overall_index", T.DoubleType()),
        T.StructField("overall_mom_change", T.DoubleType()),
        T.StructField("fisher_index", T.DoubleType()),
        T.StructField("product_count", T.LongType()),
        T.StructField("category_count", T.LongType()),
        T.StructField("anomaly_count", T.LongType()),
        T.StructField("top_gain_categories", T.ArrayType(_ITEM)),
        T.StructField("top_loss_categories", T.ArrayType(_ITEM)),
        T.StructField("top_volatile_skus", T.ArrayType(_ITEM)),
        T.StructField("generate_time", T.TimestampType()),
        T.StructField("date", T.DateType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields if f.name != "generate_time"]
REPORT_COLUMNS = ["date"] + [c for c in REPORT_COLUMNS if c != "date"]


def daily_report_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One nested JSON report per day (``date=`` folders), stamped with the generation time."""
    out = out or fresh_dir(spark, "reports")
    build_detail(spark, root, out)
    build_index(spark, root, out)
    idx = read_index(spark, out)
    sku = indices.sku_index(read_detail(spark, out))
    an = anomalies.anomaly_table(sku)
    rep = reports.daily_report(idx, an, tables.products(spark, root), tables.categories(spark, root))
    stamped = rep.withColumn("generate_time", F.current_timestamp())
    stamped.repartition("date").write.mode("overwrite").partitionBy("date").json(f"{out}/reports")
    return read_layer(spark, f"{out}/reports", REPORT_COLUMNS, schema=REPORT_SCHEMA, fmt="json")


# ---- serving refresh ------------------------------------------------------------------

def conform(df: DataFrame, id_columns: tuple[str, ...] = ()) -> DataFrame:
    """Serving schema: null numbers as 0, null text as '', category ids as plain integer text ('0' if missing)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in id_columns:
            text = parse_id_text(c.cast("string")).cast("string")
            cols.append(F.coalesce(text, F.lit("0")).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


SERVING_TABLES = ("products", "categories", "index", "anomalies")


def serving_refresh(spark: SparkSession, root: str, out: str | None = None, prefix: str = "serving") -> DataFrame:
    """Reload both dimensions, the index table and the anomalies as conformed serving tables.

    Each table is created if absent, replaced whole and stamped with the load
    time.  The new rows are written first and the table then turns to them, so
    readers always find a whole table.  Returns the row count of every table.
    """
    out = out or fresh_dir(spark, "serving")
    build_detail(spark, root, out)
    build_index(spark, root, out)
    idx = read_index(spark, out)
    an = anomalies.anomaly_table(indices.sku_index(read_detail(spark, out)))
    sources = {
        "products": conform(tables.products(spark, root), ("category_id",)),
        "categories": conform(
            tables.categories(spark, root).withColumn("parent", parse_id_text(F.col("parent")).cast("string")),
            ("category_id", "parent"),
        ),
        "index": serving.serving_index(idx, tables.products(spark, root), tables.categories(spark, root)),
        "anomalies": conform(an),
    }
    counts = []
    for name in SERVING_TABLES:
        table = f"{prefix}_{name}"
        location = f"{out}/warehouse/{name}-{uuid.uuid4().hex[:12]}"
        sources[name].withColumn("load_time", F.current_timestamp()).write.parquet(location)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        ))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


# ---- SQL warehouse path ---------------------------------------------------------------

WAREHOUSE_STEPS = {
    "dws_sku": """
        WITH priced AS (
            SELECT 'SKU' AS index_type, CAST(product_id AS string) AS target_id, product_name AS target_name,
                   product_id, category_id, category_id_l2, category_id_l1, dt, price, base_price,
                   rint(price / nullif(base_price, 0) * 100 * 10000) / 10000 AS price_index, weight AS index_weight
            FROM dwd),
        earlier AS (
            SELECT product_id, dt, lag(avg(price_index)) OVER (PARTITION BY product_id ORDER BY dt) AS before
            FROM priced GROUP BY product_id, dt)
        SELECT priced.*, rint((price_index - before) / nullif(before, 0) * 100 * 10000) / 10000 AS mom_change_rate
        FROM priced JOIN earlier USING (product_id, dt)""",
    "dws_category_l2": """
        SELECT 'CATEGORY' AS index_type, CAST(s.category_id_l2 AS string) AS target_id, max(c.name) AS target_name,
               s.dt, s.category_id_l2, max(c.parent_id) AS category_id_l1, count(DISTINCT s.product_id) AS product_count,
               rint(sum(s.price_index * s.index_weight) / nullif(sum(s.index_weight), 0) * 10000) / 10000 AS price_index,
               max(c.weight) AS index_weight
        FROM dws_sku s JOIN dim_categories c ON c.category_id = s.category_id_l2 AND c.hierarchy = 2
        GROUP BY s.dt, s.category_id_l2""",
    "dws_category_l1": """
        SELECT 'CATEGORY_L1' AS index_type, CAST(s.category_id_l1 AS string) AS target_id, max(c.name) AS target_name,
               s.dt, sum(s.product_count) AS product_count,
               rint(sum(s.price_index * s.index_weight) / nullif(sum(s.index_weight), 0) * 10000) / 10000 AS price_index
        FROM dws_category_l2 s LEFT JOIN dim_categories c ON c.category_id = s.category_id_l1 AND c.hierarchy = 1
        WHERE s.price_index IS NOT NULL AND s.index_weight IS NOT NULL
        GROUP BY s.dt, s.category_id_l1""",
    "ads_overall": """
        SELECT 'OVERALL' AS index_type, 'OVERALL' AS target_id, 'OVERALL' AS target_name, s.dt,
               rint(sum(s.price_index * s.index_weight * c.weight) / nullif(sum(s.index_weight * c.weight), 0)
                 * 10000) / 10000 AS price_index
        FROM dws_category_l2 s JOIN dim_categories c ON c.category_id = s.category_id_l1 AND c.hierarchy = 1
        WHERE s.price_index IS NOT NULL AND s.index_weight IS NOT NULL AND c.weight IS NOT NULL
        GROUP BY s.dt""",
    "ads_fisher": """
        SELECT 'FISHER' AS index_type, 'OVERALL' AS target_id, 'OVERALL' AS target_name, dt,
               rint(sqrt(r * r) * 100 * 10000) / 10000 AS price_index
        FROM (SELECT dt, sum(weight * price) / nullif(sum(weight * base_price), 0) AS r FROM dwd GROUP BY dt)""",
}


def warehouse_sql_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """SQL path: detail keeping every quote, then product, category, market and Fisher indices and the daily report.

    Each layer is a SQL statement over the stored tables of earlier layers, with
    its change against the series' previous day (for a product with several
    quotes a day, against their mean).  Returns the row count of each layer.
    """
    out = out or fresh_dir(spark, "warehouse")
    q = tables.price_quotes(spark, root)
    p = tables.products(spark, root)
    c = tables.categories(spark, root)
    dwd = cleaning.price_detail_all_quotes(q, p, c)
    write_partitioned(dwd, f"{out}/dwd", ["dt"])
    spark.read.parquet(f"{out}/dwd").createOrReplaceTempView("dwd")
    c.select(
        "category_id", "name", "hierarchy", "weight", parse_id_text(F.col("parent")).alias("parent_id")
    ).createOrReplaceTempView("dim_categories")
    series = ["index_type", "target_id", "target_name", "dt", "price_index", "mom_change_rate"]
    idx = None
    for layer, sql in WAREHOUSE_STEPS.items():
        rows = spark.sql(sql)
        if "mom_change_rate" not in rows.columns:
            rows = indices.change_vs_previous_row(rows)
        write_partitioned(rows, f"{out}/{layer}", ["dt"])
        spark.read.schema(rows.schema).parquet(f"{out}/{layer}").createOrReplaceTempView(layer)
        stored = spark.table(layer).select(*series)
        idx = stored if idx is None else idx.unionByName(stored)
    reports.daily_report_observed(idx).write.mode("overwrite").parquet(f"{out}/ads_daily_report")
    spark.read.parquet(f"{out}/ads_daily_report").createOrReplaceTempView("ads_daily_report")
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{layer}' AS layer, count(*) AS rows FROM {layer}" for layer in ("dwd", *WAREHOUSE_STEPS, "ads_daily_report")))


# ---- export -----------------------------------------------------------------------------

def _computed_index(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The index table in one plain folder, for jobs that read all of it once or twice."""
    from pricelens.jobs import PriceIndexInputs

    idx = PriceIndexInputs(spark, root).index
    idx.write.mode("overwrite").parquet(path)
    return spark.read.schema(idx.schema).parquet(path)


INDEX_TEXT_SCHEMA = (
    "index_type string, target_id string, target_name string, dt date, price double, base_price double, "
    "price_index double, index_weight double, product_count long, category_id string, category_id_l2 string, "
    "category_id_l1 string, category_l1 string, mom_change_rate double"
)
_EXPORT_ORDER = ["index_type", "target_id", "dt"]


def write_index_text(idx: DataFrame, path: str) -> None:
    """Write index rows as UTF-8 CSV with a header: a folder of part files, each a contiguous range of the order."""
    idx.orderBy(*_EXPORT_ORDER).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").options(
        **EXACT_TEXT).csv(path)


def read_index_text(spark: SparkSession, path: str, schema: T.StructType | str = INDEX_TEXT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("multiLine", True).options(**EXACT_TEXT).csv(path)


def index_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the whole index table as ordered text; returns its rows with their line number."""
    out = out or fresh_dir(spark, "export")
    idx = full_index_build(spark, root, f"{out}/build")
    write_index_text(idx, f"{out}/csv")
    text = read_index_text(spark, f"{out}/csv", T.StructType([T.StructField(f.name, f.dataType) for f in idx.schema.fields]))
    numbered = cumulative_counts(text.withColumn("_one", F.lit(1)), _EXPORT_ORDER, "_one")
    return numbered.select((F.col("_start") + 1).alias("line"), *indices.INDEX_COLUMNS)


def load_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Load exported index text for serving: category ids as plain whole-number text ('0' if missing), empty text as null."""
    rows = read_index_text(spark, path)
    ids = {c: F.coalesce(parse_id_text(F.col(c)).cast("string"), F.lit("0")) for c in ("category_id", "category_id_l2", "category_id_l1")}
    return rows.withColumns(ids | {c: F.nullif(F.col(c), F.lit("")) for c in ("target_name", "category_l1")})


def index_export_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the index table as text and load it back for serving."""
    out = out or fresh_dir(spark, "export")
    write_index_text(_computed_index(spark, root, f"{out}/index"), f"{out}/csv")
    return load_index_text(spark, f"{out}/csv")


# ---- dashboard pages ------------------------------------------------------------------------

def category_page_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the dashboard page of every category; a rerun into the same folder replaces the pages."""
    out = out or fresh_dir(spark, "pages")
    pages = analysis.category_pages(_computed_index(spark, root, f"{out}/index"))
    pages.write.mode("overwrite").parquet(f"{out}/category_pages")
    return spark.read.schema(pages.schema).parquet(f"{out}/category_pages")


# ---- product dimension upsert -------------------------------------------------------------

PRODUCT_COLUMNS = ["product_id", "category_id", "name", "weight", "price", "change_count", "update_time"]


def merge_product_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Newest version of every product: updates by ``update_time``; catalogue rows only when never updated."""
    base = products if "update_time" in products.columns else products.withColumn("update_time", F.lit(None).cast("timestamp"))
    candidates = base.select(*PRODUCT_COLUMNS).unionByName(updates.select(*PRODUCT_COLUMNS)).dropDuplicates()
    version = F.coalesce(F.col("update_time"), F.lit(_dt.datetime(1, 1, 1)).cast("timestamp"))
    newest = F.max_by(F.struct(*PRODUCT_COLUMNS), version)
    return candidates.groupBy("product_id").agg(newest.alias("_row")).select("_row.*")


def _write_products(rows: DataFrame, path: str, buckets: int) -> None:
    bucket = F.concat(F.pmod(F.xxhash64("product_id"), F.lit(buckets)), F.lit(f"-of-{buckets}"))
    write_partitioned(rows.select(*PRODUCT_COLUMNS, bucket.alias("bucket")), path, ["bucket"], replace="dynamic", sort_cols=["product_id"])


def store_products(products: DataFrame, path: str, buckets: int = 16) -> None:
    """Store the product dimension in folders by a hash of the product id; ``buckets`` can't be changed later."""
    _write_products(merge_product_updates(products, products.limit(0).withColumn("update_time", F.lit(None).cast("timestamp"))), path, buckets)


def upsert_products(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Merge change records into a stored product dimension; only the folders of changed products are read and rewritten."""
    folders = partition_values(spark, path, "bucket")
    buckets = int(folders[0].rsplit("-", 1)[1])
    number = F.pmod(F.xxhash64("product_id"), F.lit(buckets))
    touched = [f"{row[0]}-of-{buckets}" for row in updates.select(number).distinct().collect()]
    merged = merge_product_updates(spark.read.parquet(path).filter(F.col("bucket").isin(touched)), updates)
    staging = fresh_dir(spark, "upsert")  # the folders that are read are about to be replaced
    merged.write.parquet(staging)
    _write_products(spark.read.schema(merged.schema).parquet(staging), path, buckets)
    delete_own_path(spark, staging)


def product_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the product dimension, merge the catalogue change records into it in place and return it."""
    path = f"{out or fresh_dir(spark, 'products')}/products"
    store_products(tables.products(spark, root), path)
    upsert_products(spark, path, tables.product_updates(spark, root))
    return read_layer(spark, path, PRODUCT_COLUMNS)


# ---- stored quote table maintenance ------------------------------------------------------------

def store_quotes(spark: SparkSession, root: str, path: str) -> None:
    """Store the raw quote table partitioned by folder day."""
    write_partitioned(tables.price_quotes(spark, root), path, ["dt"])


def read_stored_quotes(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, QUOTE_COLUMNS)


def expired_days(spark: SparkSession, path: str, as_of: _dt.date, months: int = 12) -> list[str]:
    """Day partitions of a stored quote table past retention at ``as_of``, for the store's owner to drop; reads no rows."""
    days = spark.createDataFrame([(day,) for day in partition_values(spark, path, "dt")], "dt string")
    return [r["dt"] for r in days.filter(F.add_months(F.to_date("dt"), months) <= F.lit(as_of)).orderBy("dt").collect()]


def drop_expired(spark: SparkSession, table: str, as_of: _dt.date, months: int = 12) -> list[str]:
    """Drop the day partitions of a catalogue table that are past retention at ``as_of``; returns their days.

    Only the catalogue changes: kept files are neither read nor rewritten.  The
    expired files of an external table stay where they are, for the storage's
    owner to remove.
    """
    days = spark.sql(f"SHOW PARTITIONS {table}").select(F.to_date(F.element_at(F.split("partition", "="), 2)).alias("dt"))
    expired = [str(row.dt) for row in days.filter(F.add_months("dt", months) <= F.lit(as_of)).orderBy("dt").collect()]
    if expired:
        parts = ", ".join(f"PARTITION (dt = DATE'{day}')" for day in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")
    return expired


def quote_retention(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2026, 3, 1),
                    out: str | None = None) -> DataFrame:
    """Store all quotes as a table with one partition per day, drop the expired days and return what the table holds."""
    out = out or fresh_dir(spark, "retention")
    store_quotes(spark, root, f"{out}/quotes")
    table = "quotes_" + out.rsplit("-", 1)[-1].replace("/", "_")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tables.PRICE_QUOTES_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (dt) LOCATION '{out}/quotes'")
    spark.sql(f"MSCK REPAIR TABLE {table}")
    drop_expired(spark, table, as_of)
    return spark.table(table).select(*QUOTE_COLUMNS)


def compact_month(spark: SparkSession, path: str, month: str, files: int = 2) -> None:
    """Rewrite one month of a stored quote table as ``files`` files per day, sorted by day and product.

    The month is written to a staging folder first; only when that write has
    completed are the month's partitions replaced (dynamic overwrite), so a
    failure leaves the old files in place.
    """
    staging = fresh_dir(spark, "compact-staging")
    start = _dt.date.fromisoformat(f"{month}-01")
    end = (start.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    rows = spark.read.parquet(path).filter((F.col("dt") >= F.lit(start)) & (F.col("dt") < F.lit(end)))
    spread = ["dt", F.pmod(F.xxhash64("product_id", "line_no"), F.lit(files))]
    rows.repartition(*spread).sortWithinPartitions("dt", "product_id").write.mode("overwrite").partitionBy(
        "dt"
    ).parquet(staging)
    staged = spark.read.parquet(staging)
    staged.repartition(*spread).sortWithinPartitions("dt", "product_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("dt").parquet(path)
    delete_own_path(spark, staging)


def compact_quotes(spark: SparkSession, root: str, month: str = "2025-08", out: str | None = None) -> DataFrame:
    """Store the quotes by day, compact one month, return that month's rows as stored."""
    out = out or fresh_dir(spark, "compact")
    store_quotes(spark, root, f"{out}/quotes")
    compact_month(spark, f"{out}/quotes", month)
    start = _dt.date.fromisoformat(f"{month}-01")
    end = (start.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    stored = read_stored_quotes(spark, f"{out}/quotes")
    return stored.filter((F.col("dt") >= F.lit(start)) & (F.col("dt") < F.lit(end)))


def stored_files(spark: SparkSession, path: str, partition_cols: list[str]) -> DataFrame:
    """Rows, files and bytes of every partition of a stored layer.

    No column is read, so the rows are counted from the files' footers alone.
    """
    per_file = spark.read.parquet(path).groupBy(
        *partition_cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy(*partition_cols).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("_size").cast("long").alias("bytes"))


def layer_inventory(spark: SparkSession, out: str, layers: tuple[str, ...] = ("detail", "rejected", "index")) -> DataFrame:
    """Per stored layer of a build: days covered, first and last day, rows, files and bytes, from footers alone."""
    found = None
    for layer in layers:
        part = stored_files(spark, f"{out}/{layer}", ["dt"]).agg(
            F.count("dt").alias("days"), F.min("dt").alias("first_day"), F.max("dt").alias("last_day"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "files", "bytes")]).select(F.lit(layer).alias("layer"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def build_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the nightly index build and report what it stored."""
    out = out or fresh_dir(spark, "index-build")
    full_index_build(spark, root, out)
    return layer_inventory(spark, out)


def storage_inventory_of(spark: SparkSession, path: str) -> DataFrame:
    """Per stored day partition of quotes: rows, source files, load span, stored files and bytes."""
    sources = spark.read.parquet(path).groupBy("dt").agg(
        F.countDistinct("source_file").alias("source_files"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return stored_files(spark, path, ["dt"]).join(sources, "dt").select(
        "dt", "rows", "source_files", "first_loaded", "last_loaded", "files", "bytes")


def storage_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the quotes by day and report the inventory of the stored partitions."""
    out = out or fresh_dir(spark, "inventory")
    store_quotes(spark, root, f"{out}/quotes")
    return storage_inventory_of(spark, f"{out}/quotes")


# ---- external SQL store -------------------------------------------------------------------------

def database_roundtrip(spark: SparkSession, root: str, url: str | None = None, table: str = "ADS_PRICE_INDEX",
                       batch_size: int = 100000) -> DataFrame:
    """Insert the serving form of the index table into an SQL store over JDBC in batches; read it back.

    The serving form (``conform``: no nulls, ids as integer text) is what the
    serving database holds.  Without ``url`` an embedded in-memory Derby
    database of this process is used, which only works in local mode; on a
    cluster pass the URL of a real database reachable from the executors.
    """
    from pricelens.jobs import PriceIndexInputs

    url = url or "jdbc:derby:memory:pricelens;create=true"
    idx = conform(PriceIndexInputs(spark, root).index, ("category_id", "category_id_l2", "category_id_l1"))
    (
        idx.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option(
            "createTableColumnTypes",
            "index_type VARCHAR(32), target_id VARCHAR(64), target_name VARCHAR(2048), category_id VARCHAR(32), "
            "category_id_l2 VARCHAR(32), category_id_l1 VARCHAR(32), category_l1 VARCHAR(512)",
        )
        .mode("overwrite")
        .save()
    )
    back = spark.read.format("jdbc").option("url", url).option("dbtable", table).load()
    return back.select([F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in indices.INDEX_COLUMNS])

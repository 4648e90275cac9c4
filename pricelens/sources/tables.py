"""Declared schemas of the raw tables and their readers.

Every table is read with a fixed schema, never inferred.  Raw quote cells
(price text, quote date) stay text; operators parse them explicitly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("hierarchy", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("parent", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change_count", T.LongType()),
    ]
)

PRODUCT_UPDATES_SCHEMA = T.StructType(
    PRODUCTS_SCHEMA.fields + [T.StructField("update_time", T.TimestampType())]
)

PRICE_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("change_date", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DASHBOARD_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("category_key", T.StringType()),
        T.StructField("product_key", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("days", T.IntegerType()),
    ]
)

SCHEMAS = {
    "categories": CATEGORIES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "product_updates": PRODUCT_UPDATES_SCHEMA,
    "price_quotes": PRICE_QUOTES_SCHEMA,
    "dashboard_requests": DASHBOARD_REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A fact table stored as one large row group is read by a single task, and
    every per-line step before the first shuffle would run there.  With as
    many splits as cores or more (the normal case for a large table) the scan
    is returned unchanged and no extra shuffle is added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "categories")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def product_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_updates")


def price_quotes(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "price_quotes"))


def dashboard_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dashboard_requests")

"""The serving form of the index table: fixed columns in a fixed order and no nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import config
from pricelens.functions import parse_id_text
from pricelens.operators.hierarchy import flatten_hierarchy

CATEGORY_IDS = ("category_id", "category_id_l2", "category_id_l1")

SERVING_INDEX_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("index_type", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("price_index", T.DoubleType()),
    T.StructField("mom_change_rate", T.DoubleType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_id_l2", T.StringType()),
    T.StructField("category_id_l1", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_l1", T.StringType()),
])


def conform_to(df: DataFrame, schema: T.StructType, id_columns: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` to the columns of ``schema``: cast, in its order, absent ones added.

    Null text becomes '' and null numbers 0; nulls of other types stay.
    ``id_columns`` hold ids as text: '1101000000.0' becomes '1101000000', and
    what is no id '0'.  Conforming the result again changes nothing.
    """

    def column(field: T.StructField) -> Column:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        if field.name in id_columns:
            return F.coalesce(parse_id_text(value.cast("string")).cast("string"), F.lit("0"))
        value = value.cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            return F.coalesce(value, F.lit(""))
        if isinstance(field.dataType, T.NumericType):
            return F.coalesce(value, F.lit(0).cast(field.dataType))
        return value

    return df.select(*[column(field).alias(field.name) for field in schema.fields])


def with_category_name(idx: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name``: a product's leaf category, and a category's own name."""
    leaves = flatten_hierarchy(products, categories).select(
        F.lit(config.SKU).alias("index_type"), F.col("product_id").cast("string").alias("target_id"), F.col("category_name_l3").alias("_leaf"))
    own = F.when(F.col("index_type").isin(config.CATEGORY, config.CATEGORY_L1), F.col("target_name"))
    return idx.join(leaves, ["index_type", "target_id"], "left").withColumn("category_name", F.coalesce("_leaf", own)).drop("_leaf")


def serving_index(idx: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The index table as served, with category names."""
    return conform_to(with_category_name(idx, products, categories), SERVING_INDEX_SCHEMA, CATEGORY_IDS)

"""Imports of delivered dimension files and stored anomaly files; all names are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators import anomalies, serving


SCHEMA = ("dt date, product_id string, product_name string, category_l1 string, current_price double, prev_price double, "
          "base_price double, change_rate double, hist_avg double, hist_std double, z_score double, price_ratio double, "
          "anomaly_type string, anomaly_desc string")


def test_serving_form_has_fixed_columns_and_no_nulls(spark):
    idx = spark.sql("""SELECT 9 AS more, 'SKU' AS index_type, 5.0D AS price, '1' AS target_id, DATE'2025-06-01' AS dt,
                              1010000000.0D AS category_id, CAST(NULL AS double) AS mom_change_rate, ' n ' AS target_name""")
    ids = ("category_id", "category_id_l2")
    once = serving.conform_to(idx.withColumn("category_id", F.lit("1010000000.0")), serving.SERVING_INDEX_SCHEMA, ids)
    assert once.schema.simpleString() == serving.SERVING_INDEX_SCHEMA.simpleString()
    expected = ("2025-06-01", "SKU", "1", " n ", 5.0, 0.0, 0.0, 0.0, "1010000000", "0", "", "", "")
    assert [tuple(r) for r in once.collect()] == [expected]
    again = serving.conform_to(once.select(*reversed(once.columns)), serving.SERVING_INDEX_SCHEMA, ids)
    assert [tuple(r) for r in again.collect()] == [expected]

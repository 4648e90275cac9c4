"""The SQL warehouse path on a small made-up market."""

from pyspark.sql import functions as F

from pricelens.plans.batch import warehouse_sql_build
from tests import helpers
from tests.helpers import D1, D2


def test_report_has_both_market_indices(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    quotes = helpers.quotes(spark, [(D1, 1, "10"), (D2, 1, "11")])
    leaf = F.lit(str(helpers.leaf_of(1))).cast(quotes.schema["category_id"].dataType)
    quotes.withColumn("category_id", leaf).write.parquet(f"{root}/price_quotes.parquet")
    helpers.products(spark, [(1, 1, 2.0, 10.0)]).write.parquet(f"{root}/products.parquet")
    helpers.tree(spark).write.parquet(f"{root}/categories.parquet")
    counts = {row.layer: row["rows"] for row in warehouse_sql_build(spark, root, out).collect()}
    assert counts == {"dwd": 2, "dws_sku": 2, "dws_category_l2": 2, "dws_category_l1": 2, "ads_overall": 2,
                      "ads_fisher": 2, "ads_daily_report": 2}
    first, second = spark.read.parquet(f"{out}/ads_daily_report").orderBy("dt").collect()
    assert (first.overall_index, first.overall_mom_change, first.fisher_index) == (100.0, None, 100.0)
    assert (second.overall_index, second.overall_mom_change, second.fisher_index) == (110.0, 10.0, 110.0)
    assert (second.product_count, second.category_count, second.top_gain_categories) == (1, 1, '"food"')
    changes = [row.mom_change_rate for row in spark.read.parquet(f"{out}/dws_sku").orderBy("dt").collect()]
    assert changes == [None, 10.0]

"""Catalogue tables: the layered warehouse and retention by partition."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.plans import batch
from pricelens.session import fresh_dir
from tests.helpers import D1, D2, products, quotes, tree


def _root(spark, days):
    root = fresh_dir(spark, "tables")
    tree(spark).write.parquet(f"{root}/categories.parquet")
    products(spark, [(1, 1, 1.0, 120.0), (2, 2, 1.0, 10.0)]).write.parquet(f"{root}/products.parquet")
    rows = quotes(spark, [(day, n, price) for day in days for n, price in ((1, "132"), (2, "9"), (2, "x"))])
    rows.write.parquet(f"{root}/price_quotes.parquet")
    return root


def _rows(df):
    return sorted(map(str, df.collect()))


def test_expired_days_leave_the_table_and_kept_files_stay(spark):
    out = fresh_dir(spark, "retention")
    root = _root(spark, [D1, D2])
    kept = batch.quote_retention(spark, root, dt.date(2029, 5, 14), out)
    assert {r.dt for r in kept.collect()} == {D2} and kept.count() == 3
    files = {p: p.stat().st_mtime_ns for p in Path(out).rglob("*.parquet")}
    table = f"quotes_{out.rsplit('-', 1)[-1]}"
    assert batch.drop_expired(spark, table, dt.date(2029, 5, 14)) == []
    assert batch.drop_expired(spark, table, dt.date(2029, 5, 15)) == [str(D2)]
    assert spark.table(table).where(F.col("dt").isNotNull()).count() == 0
    assert {p: p.stat().st_mtime_ns for p in Path(out).rglob("*.parquet")} == files
    spark.sql(f"DROP TABLE {table}")


def test_serving_tables_turn_to_new_rows(spark):
    for days in ([D1, D2], [D1]):
        counts = {r.table_name: r["rows"] for r in batch.serving_refresh(spark, _root(spark, days), prefix="shown").collect()}
        expected = jobs.index_table(spark, _root(spark, days)).count()
        assert (counts["products"], counts["categories"], counts["index"]) == (2, 9, expected)
        served = spark.table("shown_index")
        assert served.count() == expected and {r.dt for r in served.select("dt").distinct().collect()} == {str(d) for d in days}
    for name in batch.SERVING_TABLES:
        spark.sql(f"DROP TABLE shown_{name}")


def test_queries_of_a_stored_build_equal_those_from_raw_quotes(spark):
    root, out = _root(spark, [D1, D2]), fresh_dir(spark, "build")
    batch.full_index_build(spark, root, out)
    for query in (jobs.overall_trend, jobs.top_gainers, jobs.overview, jobs.sku_trend, jobs.anomaly_table, jobs.live_report, jobs.daily_report):
        assert _rows(query(spark, root, store=out)) == _rows(query(spark, root)), query.__name__

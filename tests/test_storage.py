"""Writing of partitioned layers and their retention."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from pricelens.plans import batch
from pricelens.plans.storage import write_partitioned
from pricelens.session import fresh_dir
from tests import helpers


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "layer")
    rows = spark.range(1000).select("id", F.lit("2025-06-01").alias("dt"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "800")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            write_partitioned(rows, path, ["dt"], replace="dynamic")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spark.read.parquet(path).count() == 1000
    assert len(list((tmp_path / "layer" / "dt=2025-06-01").glob("*.parquet"))) > 1


def test_large_prices_pass_the_statistics(spark):
    from pricelens.operators.changes import product_history_stats

    rows = [(1, f"2025-06-{day:02d}", 1e13, 1e15) for day in range(1, 13)]
    sku = spark.createDataFrame(rows, "product_id long, dt string, price double, price_index double").select(
        "*", F.lit("p").alias("target_name"), F.lit("c").alias("category_l1"), F.lit(1.0).alias("base_price"))
    (row,) = product_history_stats(sku).collect()
    assert (row.price_mean, row.price_std, row.data_days) == (1e13, 0.0, 12)


def test_expired_days_are_named_not_removed(spark):
    path = fresh_dir(spark, "quotes")
    days = spark.createDataFrame([("2027-03-01", 1), ("2027-03-02", 2)], "dt string, n int")
    write_partitioned(days.withColumn("dt", F.to_date("dt")), path, ["dt"])
    assert batch.expired_days(spark, path, dt.date(2028, 3, 1)) == ["2027-03-01"]
    assert spark.read.parquet(path).count() == 2


def test_rows_are_counted_without_reading_columns(spark, tmp_path):
    path = str(tmp_path / "layer")
    write_partitioned(spark.range(100).selectExpr("id", "date_add(DATE'2028-01-01', int(id % 3)) AS dt"), path, ["dt"])
    found = batch.stored_files(spark, path, ["dt"])
    files = {p.parent.name: p.stat().st_size for p in tmp_path.rglob("*.parquet")}
    assert {f"dt={r.dt}": (r["rows"], r.files, r.bytes) for r in found.collect()} == {
        f"dt=2028-01-0{n + 1}": (34 if n == 0 else 33, 1, files[f"dt=2028-01-0{n + 1}"]) for n in range(3)}
    assert "ReadSchema: struct<>" in found._jdf.queryExecution().toString()
    (row,) = batch.layer_inventory(spark, str(tmp_path), ("layer",)).collect()
    assert (row.layer, row.days, row.first_day, row["rows"], row.files) == ("layer", 3, dt.date(2028, 1, 1), 100, 3)


def test_upsert_rewrites_only_changed_buckets(spark, tmp_path):
    path, at = str(tmp_path / "products"), dt.datetime(2028, 1, 1)
    schema = "product_id long, category_id long, name string, weight double, price double, change_count long"
    batch.store_products(spark.createDataFrame([(n, 1, f"p{n}", 1.0, 2.0, 0) for n in range(200)], schema), path, buckets=8)
    before = {p for p in Path(path).rglob("*.parquet")}
    changes = [(5, 2, "new", 1.0, 3.0, 1, at), (5, 2, "older", 1.0, 3.0, 1, at - dt.timedelta(days=1)), (5, 2, "new", 1.0, 3.0, 1, at)]
    batch.upsert_products(spark, path, spark.createDataFrame(changes, f"{schema}, update_time timestamp"))
    assert len(before & {p for p in Path(path).rglob("*.parquet")}) == 7
    rows = {r.product_id: r for r in spark.read.parquet(path).collect()}
    assert len(rows) == 200 and (rows[5].name, rows[5].update_time, rows[6].name, rows[6].update_time) == ("new", at, "p6", None)
    # a later, older change loses; a product that is new to the catalogue is added
    late = [(5, 2, "late", 1.0, 3.0, 1, at - dt.timedelta(hours=1)), (900, 1, "added", None, None, None, at)]
    batch.upsert_products(spark, path, spark.createDataFrame(late, f"{schema}, update_time timestamp"))
    rows = {r.product_id: r.name for r in spark.read.parquet(path).collect()}
    assert (len(rows), rows[5], rows[900]) == (201, "new", "added")


def test_stored_product_rows_are_indexed_without_a_shuffle(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "build")
    later = helpers.D2 + dt.timedelta(days=3)
    tables = {
        "categories": helpers.tree(spark),
        "products": helpers.products(spark, [(1, 1, 1.0, 10.0), (2, 2, 1.0, 20.0)]),
        "price_quotes": helpers.quotes(spark, [(helpers.D1, 1, "10"), (helpers.D2, 2, "20"), (later, 1, "12"), (later, 2, "10")]),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    batch.build_detail(spark, root, out)
    products = batch.index_rows(spark, root, out).filter("index_type = 'SKU'")
    assert "Exchange" not in products._jdf.queryExecution().executedPlan().toString()
    for _ in range(2):
        batch.build_index(spark, root, out)
    stored = batch.read_index(spark, out).filter("index_type = 'SKU'").collect()
    assert sorted((r.target_id, r.dt, r.price_index, r.mom_change_rate) for r in stored if r.dt == later) == [
        ("1", later, 120.0, 20.0), ("2", later, 50.0, -50.0)]
    assert [r.mom_change_rate for r in stored if r.dt != later] == [None, None]

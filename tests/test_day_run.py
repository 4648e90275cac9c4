"""A day run against the stored index."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.operators.indices import INDEX_COLUMNS
from pricelens.plans.incremental import run_day
from pricelens.plans.storage import read_layer
from pricelens.session import fresh_dir
from tests.helpers import D1, D2, products, quotes, tree


def _root(spark, prices):
    root = fresh_dir(spark, "tables")
    tree(spark).write.parquet(f"{root}/categories.parquet")
    products(spark, [(1, 1, 1.0, 120.0), (2, 2, 1.0, 4.0)]).write.parquet(f"{root}/products.parquet")
    quotes(spark, prices).write.parquet(f"{root}/price_quotes.parquet")
    return root


def test_emptied_day_loses_its_rows(spark):
    store = fresh_dir(spark, "index")
    both = _root(spark, [(D1, 1, "120"), (D2, 1, "132")])
    run_day(spark, both, store, D1)
    run_day(spark, both, store, D2)
    changes = {r["mom_change_rate"] for r in spark.read.parquet(store).filter(f"dt = '{D2}'").collect()}
    assert changes == {10.0}
    run_day(spark, _root(spark, [(D1, 1, "120")]), store, D2)
    assert {r["dt"] for r in spark.read.parquet(store).collect()} == {D1}


def test_newest_day_reads_no_older_index_rows(spark, tmp_path):
    store = str(tmp_path / "index")
    prices = [(D1, 1, "120"), (D2, 1, "132")]
    run_day(spark, _root(spark, prices), store, D1)
    for old in Path(store).rglob("*.parquet"):  # unreadable from now on
        old.write_bytes(b"not a table")
        old.with_name(f".{old.name}.crc").unlink(missing_ok=True)
    for price, change in (("132", 10.0), ("126", 5.0)):  # the second run replaces the first
        found = run_day(spark, _root(spark, [(D1, 1, "120"), (D2, 1, price)]), store, D2).collect()
        assert {r.mom_change_rate for r in found} == {change} and len(found) == 5


def test_days_in_any_order_equal_a_full_build(spark, tmp_path):
    days = [D1 + dt.timedelta(days=n) for n in range(4)]
    root = _root(spark, [(day, 1, str(100 + 7 * n * n)) for n, day in enumerate(days) if n != 1] + [(days[1], 2, "5")])
    wanted = sorted(map(str, jobs.index_table(spark, root).collect()))
    for n, order in enumerate(([0, 1, 2, 3], [2, 0, 3, 1], [3, 3, 1, 0, 2])):
        store = str(tmp_path / f"index{n}")
        for at in order:
            run_day(spark, root, store, days[at])
        assert sorted(map(str, read_layer(spark, store, INDEX_COLUMNS).collect())) == wanted


def test_index_type_without_rows_is_replaced_too(spark, tmp_path):
    store = str(tmp_path / "index")
    run_day(spark, _root(spark, [(D1, 1, "120")]), store, D1)
    stale = spark.read.parquet(store).filter("index_type = 'FISHER'").withColumn("index_type", F.lit("OTHER"))
    stale.write.mode("append").partitionBy("index_type", "dt").parquet(store)
    run_day(spark, _root(spark, [(D1, 1, "120")]), store, D1)
    assert {r.index_type for r in spark.read.parquet(store).collect()} == {"SKU", "CATEGORY", "CATEGORY_L1", "OVERALL", "FISHER"}

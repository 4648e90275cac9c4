"""Quote cleaning edge cases on made-up lines."""

import datetime as dt

from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators import cleaning
from pricelens.sources.tables import PRICE_QUOTES_SCHEMA
from tests.helpers import D1, LOADED, products, tree


def _q(spark, rows):
    return spark.createDataFrame(
        [(D1, f, n, pid, None, "x", price, "2028-05-14", LOADED) for f, n, pid, price in rows], PRICE_QUOTES_SCHEMA
    )


def test_reasons_and_first_valid_line(spark):
    pp = "feed=001/dt=2028-05-14/product_price.csv"
    rows = [
        (pp, 1, 1, "abc"),  # invalid first line: a later valid one wins
        (pp, 2, 1, "0"),
        (pp, 3, 1, " 130 "),
        (pp, 4, 1, "125"),
        (pp, 5, None, "NaN"),  # one reason only
        (pp, 6, 2, ""),
        (pp, 7, 2, "-1"),
        (pp, 7, 2, "-1"),  # repeated line counts once
    ]
    q = _q(spark, rows)
    rejected = {(r["line_no"], r["anomaly_type"]) for r in cleaning.rejected_quotes(q).collect()}
    assert rejected == {
        (1, config.REASON_MISSING), (2, config.REASON_NONPOSITIVE), (5, config.REASON_MISSING),
        (6, config.REASON_MISSING), (7, config.REASON_NONPOSITIVE),
    }
    assert cleaning.rejected_quotes(q).count() == 5
    detail = cleaning.price_detail(q, products(spark, [(1, 1, 1.0, 100.0), (2, 1, 1.0, 100.0)]), tree(spark)).collect()
    assert [(r["product_id"], r["price"]) for r in detail] == [(1, 130.0)]


def test_primary_file_wins_per_folder(spark):
    folder = "feed=001/dt=2028-05-14/"
    rows = [(folder + "daily_prices.csv", 1, 1, "50"), (folder + "product_price.csv", 1, 1, "60"),
            ("feed=002/dt=2028-05-14/daily_prices.csv", 1, 2, "70")]
    detail = cleaning.price_detail(_q(spark, rows), products(spark, [(1, 1, 1.0, 100.0), (2, 2, 1.0, 100.0)]),
                                   tree(spark))
    assert sorted((r["product_id"], r["price"]) for r in detail.collect()) == [(1, 60.0), (2, 70.0)]


def test_lines_are_read_and_shuffled_once(spark, tmp_path):
    source = "feed=001/dt=2028-05-14/product_price.csv"
    _q(spark, [(source, n, n % 3, str(n)) for n in range(1, 20)]).write.parquet(str(tmp_path / "quotes"))
    valid = cleaning.valid_quotes(cleaning.choose_files(spark.read.parquet(str(tmp_path / "quotes"))))
    first = cleaning.first_valid_per_day(valid)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(product_id") == 1
    assert sum("FileScan" in line and "price" in line.split("Batched")[0] for line in plan.splitlines()) == 1
    assert sorted((r.product_id, r.line_no, r.price) for r in first.collect()) == [(0, 3, 3.0), (1, 1, 1.0), (2, 2, 2.0)]


def test_zero_base_price_and_unknown_product_drop_out(spark):
    rows = [("feed=001/dt=2028-05-14/product_price.csv", 1, 1, "10"), ("feed=001/dt=2028-05-14/product_price.csv", 2, 9, "10")]
    detail = cleaning.price_detail(_q(spark, rows), products(spark, [(1, 1, 1.0, 0.0)]), tree(spark))
    assert detail.count() == 0
    assert dt.date(2028, 5, 14) == D1 and F is not None

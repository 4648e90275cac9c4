"""Analyses behind the indices, on hand-computed cases."""

import datetime as dt

from pricelens.operators import analysis, anomalies, cleaning, indices
from pricelens.plans import batch
from pricelens.session import fresh_dir
from tests.helpers import D1, D2, products, quotes, tree


def _market(spark, prices):
    c = tree(spark)
    p = products(spark, [(1, 1, 1.0, 120.0), (2, 1, 1.0, 120.0), (7, 2, 1.0, 120.0)])
    sku = indices.sku_index(cleaning.price_detail(quotes(spark, prices), p, c))
    l2 = indices.category_l2_index(sku, c)
    market = indices.change_vs_previous_row(indices.overall_index(l2, c))
    return c, sku, l2, market


def test_contributions_add_up_to_the_market_change(spark):
    c, _, l2, market = _market(spark, [(D1, 1, "120"), (D1, 7, "120"), (D2, 1, "132"), (D2, 7, "108")])
    rows = {r["target_name"]: r for r in analysis.category_contribution(l2, market, c).collect()}
    assert rows["food"]["contribution"] == 5.5556 and rows["clothing"]["contribution"] == -4.4444
    assert rows["food"]["market_change"] == 1.1111 and rows["food"]["dt"] == D2


def test_new_product_is_a_mix_effect(spark):
    c, sku, _, market = _market(spark, [(D1, 1, "120"), (D1, 7, "120"), (D2, 1, "132"), (D2, 7, "120"), (D2, 2, "240")])
    (row,) = analysis.market_change_split(sku, market, c).collect()
    assert tuple(row) == (D2, 30.5556, 2, 5.5556, 25.0)


def test_no_common_products_leave_the_effects_null(spark):
    c, sku, _, market = _market(spark, [(D1, 1, "120"), (D2, 7, "132")])
    (row,) = analysis.market_change_split(sku, market, c).collect()
    assert tuple(row) == (D2, 10.0, 0, None, None)


def test_every_delivered_line_counts_once(spark):
    p = products(spark, [(1, 1, 1.0, 120.0), (2, 1, 1.0, 120.0), (3, 1, 1.0, 0.0)])
    spec = [(D1, 1, "120"), (D1, 1, "121"), (D1, 2, "junk"), (D1, 2, "-1"), (D1, 999, "5"), (D1, 3, "5")]
    q = quotes(spark, spec)
    q = q.unionByName(q.filter("line_no = 1")).unionByName(quotes(spark, [(D1, 1, "50")], "daily_prices.csv"))
    found = {r["source_file"].split("/")[-1]: r.asDict() for r in analysis.quote_file_audit(q, p, tree(spark)).collect()}
    classes = ["repeats", "superseded", "missing_field", "nonpositive", "duplicates", "unmatched", "unindexable", "kept"]
    assert [found["product_price.csv"][c] for c in classes] == [1, 0, 1, 1, 1, 1, 1, 1]
    assert [found["daily_prices.csv"][c] for c in classes] == [0, 1, 0, 0, 0, 0, 0, 0]
    assert all(sum(r[c] for c in classes) == r["raw_rows"] for r in found.values())


def test_weeks_run_across_the_year_end(spark):
    days = [(dt.date(2027, 12, 31), 100.0), (dt.date(2028, 1, 1), 104.0), (dt.date(2028, 1, 2), None)]
    index = spark.createDataFrame([("SKU", "1", "milk", *d) for d in days],
                                  "index_type string, target_id string, target_name string, dt date, price_index double")
    rows = {(r["period"], r["period_start"].isoformat()): (r["avg_index"], r["days"]) for r in analysis.period_averages(index).collect()}
    assert rows == {("week", "2027-12-27"): (102.0, 2), ("month", "2027-12-01"): (100.0, 1), ("month", "2028-01-01"): (104.0, 1)}


def test_counts_under_every_filter(spark):
    an = spark.createDataFrame([(D1, "a"), (D1, "b"), (D2, "a")], "dt date, anomaly_type string")
    found = {(r["dt"], r["anomaly_type"]): r["count"] for r in anomalies.anomaly_filter_counts(an).collect()}
    assert found == {(None, "all"): 3, (None, "a"): 2, (None, "b"): 1, (D1, "all"): 2, (D1, "a"): 1, (D1, "b"): 1,
                     (D2, "all"): 1, (D2, "a"): 1}


def test_files_after_the_next_day_are_late(spark):
    landed = analysis.landed_in_time(quotes(spark, [(D1, 1, "1"), (D2, 1, "1")]))
    assert [r["dt"] for r in landed.collect()] == [D2]


def test_difference_needs_both_sides(spark):
    schema = "index_type string, target_id string, dt date, price_index double"
    one = spark.createDataFrame([("SKU", "1", D1, 100.0), ("SKU", "2", D1, 90.0)], schema)
    other = spark.createDataFrame([("SKU", "1", D1, 101.5), ("SKU", "3", D1, 80.0)], schema)
    rows = sorted(tuple(r)[1:2] + tuple(r)[3:] for r in analysis.compare_indices(one, other, ("a", "b", "c")).collect())
    assert rows == [("1", 100.0, 101.5, 1.5), ("2", 90.0, None, None), ("3", None, 80.0, None)]


def _index_rows(spark):
    rows = [
        ("CATEGORY_L1", "1010000000", "food", D1, None, None, 99.0, 1.0, 2, None, None, None, None, None),
        ("CATEGORY_L1", "1010000000", "food", D2, None, None, 100.0, 1.0, 2, None, None, None, None, 1.0101),
        ("CATEGORY_L1", "1020000000", "food", D1, None, None, 50.0, 1.0, 2, None, None, None, None, None),
        ("SKU", "5", ' a,"b"\nc ', D2, 0.1, 3.0, 120.0, 1.0, None, "1010100001.0", "1010100000", "1010000000", "food", None),
        ("SKU", "6", "", D2, 1e-7, 1e13, 130.0, 1.0, None, "junk", "1010100000", "1010000000", "food", 2.5),
        ("SKU", "7", "old", D1, 1.0, 1.0, 190.0, 1.0, None, None, "1010100000", "1010000000", "food", 2.5),
    ]
    return spark.createDataFrame(rows, batch.INDEX_TEXT_SCHEMA)


def test_category_pages_list_the_newest_day(spark):
    pages = {r["target_id"]: r for r in analysis.category_pages(_index_rows(spark)).collect()}
    assert [(t["dt"], t["change"]) for t in pages["1010000000"]["trend"]] == [(D1, 0.0), (D2, 1.0101)]
    assert [s["target_id"] for s in pages["1010000000"]["top_skus"]] == ["6", "5"]
    assert pages["1020000000"]["top_skus"] == []


def test_exported_text_comes_back_as_it_was(spark):
    path = fresh_dir(spark, "text")
    batch.write_index_text(_index_rows(spark), path)
    rows = {(r["target_id"], r["dt"]): r for r in batch.load_index_text(spark, path).collect()}
    assert rows["5", D2]["target_name"] == ' a,"b"\nc ' and rows["5", D2]["category_id"] == "1010100001"
    assert rows["6", D2]["target_name"] is None and rows["6", D2]["category_id"] == "0"
    assert (rows["6", D2]["price"], rows["6", D2]["base_price"]) == (1e-7, 1e13)
    assert rows["1010000000", D2]["price"] is None and len(rows) == 6

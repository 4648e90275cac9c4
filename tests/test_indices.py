"""Index formulas on hand-computed cases: twelve products, base price 120, weight 1."""

from pyspark.sql import functions as F

from pricelens.operators import anomalies, changes, cleaning, indices
from tests.helpers import D1, D2, products, quotes, tree

# Products 1-6 food, 7-9 clothing, 10-12 electronics; prices per day.
DAY1 = {1: "120", 2: "125", 3: "120", 4: "110", 5: "115"}
DAY2 = {1: "128.5", 2: "115", 3: "120", 4: "95", 5: "150", 6: "60", 7: "125", 8: "80", 9: "180",
        10: "130", 11: "70", 12: "200"}
L1_OF = {p: 1 if p <= 6 else (2 if p <= 9 else 3) for p in range(1, 13)}


def _chain(spark):
    c = tree(spark)
    p = products(spark, [(pid, L1_OF[pid], 1.0, 120.0) for pid in range(1, 13)])
    q = quotes(spark, [(D1, k, v) for k, v in DAY1.items()] + [(D2, k, v) for k, v in DAY2.items()])
    detail = cleaning.price_detail(q, p, c)
    sku = indices.sku_index(detail)
    return c, detail, sku


def test_l1_and_fisher_values(spark):
    c, detail, sku = _chain(spark)
    l1 = {(r["target_name"], r["dt"]): r["price_index"] for r in indices.category_l1_index(sku, c).collect()}
    assert l1[("food", D2)] == 92.8472
    assert l1[("electronics", D2)] == 111.1111
    fisher = {r["dt"]: r["price_index"] for r in indices.fisher_index(detail).collect()}
    assert fisher[D2] == 100.9375


def test_price_change_and_jump(spark):
    _, _, sku = _chain(spark)
    rows = {r["product_id"]: r["change_rate"] for r in changes.price_change(sku).filter(F.col("dt") == D2).collect()}
    assert [rows[i] for i in range(1, 6)] == [7.0833, -8.0, 0.0, -13.6364, 30.4348]
    assert all(rows[i] is None for i in range(6, 13))
    jumps = anomalies.anomaly_jump(sku).collect()
    assert [(r["product_id"], r["anomaly_desc"]) for r in jumps] == [("5", "日环比+30.43%")]


def test_change_from_rounded_indices(spark):
    c, detail, sku = _chain(spark)
    l2 = indices.category_l2_index(sku, c)
    idx = indices.index_table(sku, l2, indices.category_l1_index(sku, c), indices.overall_index(l2, c),
                              indices.fisher_index(detail))
    b = idx.filter((F.col("index_type") == "SKU") & (F.col("target_id") == "2") & (F.col("dt") == D2)).collect()
    assert b[0]["mom_change_rate"] == -8.0001


def test_prices_at_base_give_100_everywhere(spark):
    c = tree(spark)
    p = products(spark, [(pid, L1_OF[pid], float(pid), 120.0) for pid in range(1, 13)])
    q = quotes(spark, [(D1, k, "120.00") for k in range(1, 13)])
    detail = cleaning.price_detail(q, p, c)
    sku = indices.sku_index(detail)
    l2 = indices.category_l2_index(sku, c)
    values = [r["price_index"] for r in sku.collect()]
    values += [r["price_index"] for r in l2.collect()]
    values += [r["price_index"] for r in indices.category_l1_index(sku, c).collect()]
    values += [r["price_index"] for r in indices.overall_index(l2, c).collect()]
    values += [r["price_index"] for r in indices.fisher_index(detail).collect()]
    assert values and all(v == 100.0 for v in values)


def test_results_do_not_depend_on_partitioning(spark):
    c, detail, sku = _chain(spark)
    one = sorted(indices.category_l1_index(sku, c).collect())
    spread = indices.sku_index(detail.repartition(7))
    assert sorted(indices.category_l1_index(spread, c).collect()) == one


def test_day_without_any_category_index_has_a_market_row(spark):
    l2 = spark.createDataFrame(
        [("1010100000", D1, None, 1.0), ("1010100000", D2, 110.0, 1.0), ("7", D2, 90.0, None)],
        "target_id string, dt date, price_index double, index_weight double")
    rows = indices.overall_index(l2, tree(spark)).collect()
    assert {r.dt: r.price_index for r in rows} == {D1: None, D2: 110.0}

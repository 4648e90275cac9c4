"""Queries over a stored build against independent DuckDB statements on the same stored tables."""

import datetime
import math

import duckdb
import pytest

from pricelens import jobs
from pricelens.index_sql import HIERARCHY_SQL, INDEX_QUERY_SQL
from pricelens.operators import anomalies, changes, indices
from pricelens.plans import batch
from pricelens.plans.storage import write_partitioned
from pricelens.session import fresh_dir

#: Queries whose entry point has no stored form; their operator takes the stored layers.
OPERATORS = {
    "change_vs_previous_day": lambda x: indices.change_vs_previous_day(x.index),
    "product_history_stats": lambda x: changes.product_history_stats(x.sku),
    "category_leaf_index": lambda x: x.leaf,
    "category_l1_from_l2": lambda x: indices.category_l1_from_l2(x.l2, x.categories),
    "overall_index_leaf_weights": lambda x: indices.overall_index_leaf_weights(x.leaf, x.categories),
    "overall_index_sku_weights": lambda x: indices.overall_index_sku_weights(x.leaf, x.categories),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def build(request, spark, data_dir):
    """Raw tables, the folder of a nightly build over them, and the same in DuckDB."""
    root, store = f"{data_dir}/{request.param}", fresh_dir(spark, "build")
    batch.full_index_build(spark, root, store)
    write_partitioned(anomalies.anomaly_table(jobs.PriceIndexInputs(spark, root, store).sku), f"{store}/anomalies", ["dt"])
    con = duckdb.connect()
    for table in ("categories", "products", "dashboard_requests"):
        con.execute(f"CREATE VIEW {table} AS FROM '{root}/{table}.parquet'")
    for name, layer in (("idx", "index"), ("an", "anomalies"), ("detail", "detail")):
        con.execute(f"CREATE TABLE {name} AS FROM read_parquet('{store}/{layer}/**/*.parquet', hive_partitioning = true)")
    return root, store, con


def _plain(value):
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, dict):
        return [_plain(v) for v in value.values()]
    return value.date() if isinstance(value, datetime.datetime) else value


def _same(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and b is not None or isinstance(b, float) and a is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.01e-4 if abs(a) < 1e6 else 0)
    return a == b


def _compare(df, con, sql):
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    wanted = [_plain(row) for row in cursor.fetchall()]
    assert sorted(df.columns) == sorted(columns)
    found = [_plain(row) for row in df.select(*columns).collect()]

    def order(row):
        exact = [(v is None, str(v)) for v in row if not isinstance(v, (float, list))]
        return exact, [v for v in row if isinstance(v, float)]

    assert len(found) == len(wanted)
    for mine, other in zip(sorted(found, key=order), sorted(wanted, key=order)):
        assert _same(mine, other), (mine, other)


@pytest.mark.parametrize("name", sorted(INDEX_QUERY_SQL))
def test_stored_build(spark, build, name):
    root, store, con = build
    made = OPERATORS[name](jobs.PriceIndexInputs(spark, root, store)) if name in OPERATORS else getattr(jobs, name)(spark, root, store=store)
    _compare(made, con, INDEX_QUERY_SQL[name])


@pytest.mark.parametrize("name", sorted(HIERARCHY_SQL))
def test_category_tree(spark, build, name):
    root, store, con = build
    args = {"store": store} if name == "dimension_profile" else {}
    _compare(getattr(jobs, name)(spark, root, **args), con, HIERARCHY_SQL[name])

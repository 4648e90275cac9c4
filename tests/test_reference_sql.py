"""Spark queries against independent DuckDB statements over the same tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from pricelens import jobs
from pricelens.reference_sql import ORACLE_SQL

TABLES = ("categories", "products", "product_updates", "price_quotes", "dashboard_requests")

SPARK_QUERY = {
    "price_detail": jobs.price_detail,
    "sku_index": jobs.sku_index,
    "category_l2_index": jobs.category_l2_index,
    "category_l1_index": jobs.category_l1_index,
    "overall_index": jobs.overall_index,
    "fisher_index": jobs.fisher_index,
    "full_index_build": jobs.index_table,
    "overall_trend": jobs.overall_trend,
    "latest_date": jobs.latest_date,
    "daily_price_profile": jobs.daily_price_profile,
    "coerce_price": jobs.coerce_price,
    "rejected_quotes": jobs.rejected_quotes,
    "scan_date_range": jobs.scan_date_range,
    "quote_retention": jobs.quote_retention,
    "flatten_hierarchy": jobs.flatten_hierarchy,
    "price_change": jobs.price_change,
    "top_gainers": jobs.top_gainers,
    "change_date_detail": jobs.change_date_detail,
    "price_detail_all_quotes": jobs.price_detail_all_quotes,
    "validate_columns": jobs.validate_columns,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2.1e-4)
    return a == b


def _duck(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SPARK_QUERY))
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    cols, expected = _duck(root, ORACLE_SQL[name])
    df = SPARK_QUERY[name](spark, root)
    got = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    floats = [any(isinstance(r[n], float) for r in want) for n in range(len(cols))]

    def key(r):
        """Exact columns first: the last digits of sums depend on the order of rows."""
        return [(x is None, str(x)) for x, f in zip(r, floats) if not f] + [(x is None, x or 0.0) for x, f in zip(r, floats) if f]

    assert len(got) == len(want)
    for mine, other in zip(sorted(got, key=key), sorted(want, key=key)):
        assert all(_same(a, b) for a, b in zip(mine, other)), (mine, other)

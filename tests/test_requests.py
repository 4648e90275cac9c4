"""Bulk answers to logged dashboard requests; all requests are made up for the tests."""

import datetime as dt
import random

from pricelens.operators import requests
from pricelens.sources.tables import DASHBOARD_REQUESTS_SCHEMA

AT = dt.datetime(2028, 1, 1)


def _requests(spark, rows):
    """rows: (route, keyword, anomaly_type, page, page_size)"""
    return spark.createDataFrame(
        [(n, AT, route, keyword, None, None, kind, page, size, None) for n, (route, keyword, kind, page, size) in enumerate(rows)],
        DASHBOARD_REQUESTS_SCHEMA)


def test_every_page_of_the_anomaly_list(spark):
    rng = random.Random(4)
    an = [(dt.date(2028, 1, 1 + rng.randrange(3)), str(n), rng.choice("ab"), rng.choice([None, -5.0, 5.0, 7.5])) for n in range(250)]
    table = spark.createDataFrame(an, "dt date, product_id string, anomaly_type string, change_rate double")
    asked = [(None, 1, 20), (None, 200_000_000, 200), ("a", 2, 37), ("b", None, None), ("all", 3, 100), ("all", 1, 2_147_483_647), ("c", 1, 5),
             ("a", 0, 20), ("a", 1, 0)]
    found = requests.anomaly_page_requests_batch(_requests(spark, [("/api/anomaly", None, *a) for a in asked]), table).collect()
    for n, (kind, page, size) in enumerate(asked):
        page, size = 1 if page is None else page, 20 if size is None else size
        rows = [r for r in an if kind in (None, "all", r[2])]
        rows.sort(key=lambda r: (-r[0].toordinal(), r[3] is None, -abs(r[3] or 0), r[1], r[2]))
        wanted = [(p, len(rows), *r) for p, r in enumerate(rows, 1) if (page - 1) * size < p <= page * size]
        assert sorted((r.position, r.total, r.dt, r.product_id, r.anomaly_type, r.change_rate) for r in found if r.request_id == n) == wanted


def test_bulk_search_equals_a_plain_search(spark):
    rng = random.Random(9)
    letters = "aAbB牛奶 %("

    def text(most):
        return "".join(rng.choice(letters) for _ in range(rng.randrange(0, most)))

    names = [(str(n), text(14), rng.choice([None, 90.0, 100.0, 110.0 + n % 5])) for n in range(150)] + [("999", None, 200.0)]
    idx = spark.createDataFrame(
        [("SKU", i, name, dt.date(2028, 1, 2), price) for i, name, price in names] + [("SKU", "1", "old ab", dt.date(2028, 1, 1), 1.0)],
        "index_type string, target_id string, target_name string, dt date, price_index double")
    asked = [None, "", "zzz", "牛奶", "牛奶牛奶牛奶"] + [text(7) for _ in range(80)]
    found = requests.search_requests_batch(_requests(spark, [("/api/sku/search", q, None, None, None) for q in asked]), idx).collect()
    for n, q in enumerate(asked):
        hits = [r for r in names if r[1] is not None and (q or "").lower() in r[1].lower()]
        hits.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        assert sorted((r.rank, r.target_id, r.target_name, r.price_index) for r in found if r.request_id == n) == [
            (rank, *r) for rank, r in enumerate(hits[:20], 1)], q

"""Estimates against exact counts, and exact positions of a global order."""

import bisect
import random

from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.operators import quality
from pricelens.operators.ranking import cumulative_counts


def test_daily_distinct_products(spark, data_dir):
    root = f"{data_dir}/odd"
    exact = {r.dt: r.n for r in spark.read.parquet(f"{root}/price_quotes.parquet").groupBy("dt").agg(F.countDistinct("product_id").alias("n")).collect()}
    found = {r.dt: r.products_est for r in jobs.approx_daily_distinct_products(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(found[d] == n if n < 100 else abs(found[d] - n) <= 0.05 * n for d, n in exact.items())


def test_change_quantiles(spark):
    rng = random.Random(1)
    rows = [("SKU", f"2028-01-0{1 + n % 2}", rng.choice([None, *range(-40, 60)])) for n in range(3000)]
    idx = spark.createDataFrame([(k, d, None if v is None else float(v)) for k, d, v in rows], "index_type string, dt string, mom_change_rate double")
    for r in quality.approx_change_quantiles(idx).collect():
        values = sorted(v for _, d, v in rows if d == r.dt and v is not None)
        assert r.n == len(values)
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert low <= share * r.n + 0.01 * r.n + 1 and high >= share * r.n - 0.01 * r.n - 1 and value in values


def test_positions_keep_large_and_missing_ids(spark):
    ids = [None if n % 7 == 0 else 2**53 + n for n in range(500)]
    frame = spark.createDataFrame([(n, i, n % 3) for n, i in enumerate(ids)], "n int, big long, weight int").repartition(5)
    rows = sorted(cumulative_counts(frame, ["n"], "weight", partitions=6).collect())
    assert [r.big for r in rows] == ids
    assert [r._start for r in rows] == [sum(m % 3 for m in range(n)) for n in range(500)]

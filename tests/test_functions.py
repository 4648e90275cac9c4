import math

from pyspark.sql import functions as F

from pricelens.functions import parse_decimal_text, parse_id_text, parse_quote_day, r4, signed_fixed, unsigned_fixed


def _one(spark, expr, rows, schema="x string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_decimal_text(spark):
    rows = [(v,) for v in ["12.5", " 12.5 ", "-3", "0", "1e3", "12,80", "NaN", "inf", "-inf", "", "  ", None,
                           "abc", "1e999", ".5", "5.", "+7"]]
    got = _one(spark, parse_decimal_text(F.col("x")), rows)
    assert got == [12.5, 12.5, -3.0, 0.0, 1000.0, None, None, None, None, None, None, None, None, None, 0.5, 5.0, 7.0]


def test_parse_id_text(spark):
    rows = [(v,) for v in ["1010000000", "1010000000.0", " 1010000000 ", "", None, "C0101", "10.5"]]
    assert _one(spark, parse_id_text(F.col("x")), rows) == [1010000000, 1010000000, 1010000000, None, None, None, None]


def test_parse_quote_day(spark):
    import datetime as dt

    rows = [(v,) for v in ["2025-06-01", "2025/06/01", "2025-13-01", None, "junk"]]
    assert _one(spark, parse_quote_day(F.col("x")), rows) == [dt.date(2025, 6, 1), dt.date(2025, 6, 1), None, None, None]


def test_r4_rounds_half_to_even_like_arrays(spark):
    import numpy as np

    values = [0.00005, 0.00015, 1.23445, 2.5e-5, 92.84725, -1.00005, 100.0]
    got = _one(spark, r4(F.col("x")), [(v,) for v in values], "x double")
    want = [float(np.round(v, 4)) for v in values]
    assert got == want


def test_fixed_point_text(spark):
    rows = [(25.0,), (-8.0001,), (3.45,), (1234.5,)]
    assert _one(spark, signed_fixed(F.col("x"), 2), rows, "x double") == ["+25.00", "-8.00", "+3.45", "+1234.50"]
    assert _one(spark, unsigned_fixed(F.col("x"), 1), rows, "x double") == [
        f"{v:.1f}" for v in (25.0, -8.0001, 3.45, 1234.5)
    ]
    assert not math.isnan(1.0)


def test_means_do_not_depend_on_row_order(spark):
    from pricelens.functions import exact_mean, r2

    prices = [float(f"{n % 97}.{n % 100:02d}") for n in range(1000)]
    tie = 47.915 * 2000 - sum(prices)  # the mean of all is half-way between two cents
    values = prices + [round(tie / 1000, 5)] * 1000
    for order in (1, -1):
        for parts in (1, 7):
            frame = spark.createDataFrame([(v,) for v in values[::order]], "v double").repartition(parts)
            assert frame.agg(r2(exact_mean(frame.v))).first()[0] == 47.92
    big = spark.createDataFrame([(1e300,), (3e300,), (None,)], "v double")
    assert big.agg(exact_mean(big.v)).first()[0] == 2e300
    assert big.where("v IS NULL").agg(exact_mean(big.v)).first()[0] is None

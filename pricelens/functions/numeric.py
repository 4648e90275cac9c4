"""Rounding and exact-sum helpers.

Index levels are rounded half to even at four places and each level feeds the
next, so rounding must be bit-for-bit stable.  ``rint(x * 10^k) / 10^k`` gives
the same doubles as the usual array-library rounding; Spark's ``round`` rounds
half up and ``bround`` rounds the decimal image, and both differ on near-ties.

Weighted sums are taken over doubles, so prices of any size pass; their last
digits may depend on how rows are split over partitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

def round_half_even(col: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as array libraries do."""
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def r4(col: Column) -> Column:
    """Round half to even at four decimals."""
    return round_half_even(col, 4)


def r2(col: Column) -> Column:
    """Round half to even at two decimals."""
    return round_half_even(col, 2)


def exact_mean(value: Column) -> Column:
    """Aggregate: mean of the non-null values, the same however the rows are spread; null if there are none.

    Sums of doubles depend on the order of rows, which shows where a mean lies
    half-way between two rounded numbers.  Numbers below 1e15 are therefore
    summed as decimals with eight places, larger ones as they are.
    """
    small = F.abs(value) < 1e15
    total = F.coalesce(F.sum(F.when(small, value.cast("decimal(28,8)"))).cast("double"), F.lit(0.0)) + F.coalesce(
        F.sum(F.when(~small, value)), F.lit(0.0))
    count = F.count(value)
    return F.when(count > 0, total / count)


def weighted_mean(num: Column, den: Column) -> Column:
    """``r4(num / den)``; null when ``den`` is 0 or null."""
    return F.when(den != 0, r4(num / den))

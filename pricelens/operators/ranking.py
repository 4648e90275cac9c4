"""Global order positions without funnelling rows through one task.

``positions_by_day`` handles orders that start with a day column: rows are
ranked inside their day (one window partition per day) and shifted by the
number of rows on earlier days, taken from a per-day count table whose size is
bounded by the date span.

``cumulative_counts`` handles a global order over arbitrary values: rows are
range-partitioned and sorted, a running sum is taken inside every partition,
and each partition is shifted by the totals of the partitions before it (a
table with one row per partition).  The partitioned data is checkpointed to the
shared checkpoint folder first, so the totals and the running sums are of the
same ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import work_dir


def positions_by_day(df: DataFrame, day_col: str, day_desc: bool, order_cols: list[Column],
                     group_cols: list[str] | None = None, name: str = "position") -> DataFrame:
    """1-based position in the order (group..., day, order_cols...) computed per day."""
    group_cols = list(group_cols or [])
    in_day = Window.partitionBy(*group_cols, day_col).orderBy(*order_cols)
    ranked = df.withColumn("_in_day", F.row_number().over(in_day))
    counts = df.groupBy(*group_cols, day_col).agg(F.count(F.lit(1)).alias("_n"))
    day_order = F.col(day_col).desc() if day_desc else F.col(day_col).asc()
    before = Window.partitionBy(*group_cols).orderBy(day_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return ranked.join(offsets, group_cols + [day_col]).withColumn(
        name, (F.col("_offset") + F.col("_in_day")).cast("long")
    ).drop("_offset", "_in_day")


def cumulative_counts(df: DataFrame, order_cols: list[str], weight_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``_start``: total ``weight_col`` of all rows before this row in ascending ``order_cols``.

    A window takes the running total within each range of the order, whose rows
    stream past it sorted.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_range = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_before", F.sum(weight_col).over(in_range) - F.col(weight_col))
    totals = ranged.groupBy("_pid").agg(F.sum(weight_col).alias("_total"))
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(prior), F.lit(0))).drop("_total")
    return local.join(F.broadcast(offsets), "_pid").withColumn(
        "_start", (F.col("_offset") + F.col("_before")).cast("long")
    ).drop("_pid", "_offset", "_before")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (broadcast equi-join on a constant key)."""
    key = "_scalar_key"
    return df.withColumn(key, F.lit(1)).join(
        F.broadcast(one_row.withColumn(key, F.lit(1))), key, "left"
    ).drop(key)


def top_n(df: DataFrame, order_cols: list[Column], n: int, partition_cols: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per partition in ``order_cols`` with a 1-based rank.

    ``row_number() <= n`` is planned as a window group limit: every map task
    keeps only its own first ``n`` rows per key before the shuffle.
    """
    cols = list(partition_cols or [])
    if not cols:
        df = df.withColumn("_top_all", F.lit(1))
        cols = ["_top_all"]
    w = Window.partitionBy(*cols).orderBy(*order_cols)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)
    return out.drop("_top_all") if "_top_all" in out.columns else out

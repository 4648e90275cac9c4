"""Daily incremental run over a stored index table.

A day's index rows depend only on that day's detail, except for the
day-over-day change, which needs each series' previous stored value.  Those
values are kept beside the index table, so a run of the newest day reads the
day's quotes and one row per series.  It replaces the day's partitions, an index
type without rows by nothing.  A day that comes late also reads the stored
history and rewrites the change of the next stored row of every touched series.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import r4
from pricelens.operators import cleaning, indices
from pricelens.plans.batch import read_index
from pricelens.plans.storage import partition_values, path_exists, write_partitioned
from pricelens.session import fresh_dir
from pricelens.sources import tables

SERIES = ["index_type", "target_id"]


def _day_rows(spark: SparkSession, root: str, day: _dt.date) -> DataFrame:
    """Index rows of one day (change not yet set), from that day's quotes only."""
    q = tables.price_quotes(spark, root).filter(F.col("dt") == F.lit(day))
    p = tables.products(spark, root)
    c = tables.categories(spark, root)
    detail = cleaning.price_detail(q, p, c)
    sku = indices.sku_index(detail)
    l2 = indices.category_l2_index(sku, c)
    stacked = (
        sku.select(*indices.SKU_COLUMNS)
        .unionByName(l2, allowMissingColumns=True)
        .unionByName(indices.category_l1_index(sku, c), allowMissingColumns=True)
        .unionByName(indices.overall_index(l2, c), allowMissingColumns=True)
        .unionByName(indices.fisher_index(detail), allowMissingColumns=True)
    )
    return stacked.select(*[F.col(x) for x in indices.INDEX_COLUMNS if x != "mom_change_rate"])


def _change(cur, prev):
    return F.when((prev != 0) & cur.isNotNull(), r4((cur - prev) / prev * 100))


def _last_values_path(store: str, slot: int) -> str:
    return f"{store.rstrip('/')}-last-values/slot={slot}"


def _stored_days(spark: SparkSession, store: str) -> dict[str, set[str]]:
    """Days of each index type that have a folder; reads no rows."""
    return {kind: set(partition_values(spark, f"{store}/index_type={kind}", "dt"))
            for kind in partition_values(spark, store, "index_type")}


def _last_values(spark: SparkSession, store: str, newest: _dt.date) -> tuple[DataFrame | None, int]:
    """The last value of every series as of the newest stored day, if it was kept, and its slot."""
    for slot in (0, 1):
        path = _last_values_path(store, slot)
        if path_exists(spark, f"{path}/_SUCCESS"):
            values = spark.read.parquet(path)
            if not values.filter(F.col("as_of") == F.lit(newest)).isEmpty():
                return values, slot
    return None, 1


def _keep_last_values(spark: SparkSession, store: str, before: DataFrame, rows: DataFrame, day: _dt.date, slot: int) -> None:
    """Store each series' value on ``day``, or else the one ``before`` it, with the one before that for a rerun of the day.

    Two slots take turns, so a job that stops half-way leaves the other one whole.
    """
    today = rows.select(*SERIES, F.lit(day).alias("dt"), "price_index", F.lit(True).alias("_seen"))
    older = before.select(*SERIES, F.col("dt").alias("prev_dt"), F.col("price_index").alias("prev_index"))
    both = today.join(older, SERIES, "full")
    both.select(
        *SERIES,
        F.coalesce("dt", "prev_dt").alias("dt"),
        F.when(F.col("_seen"), F.col("price_index")).otherwise(F.col("prev_index")).alias("price_index"),
        F.when(F.col("_seen"), F.col("prev_dt")).alias("prev_dt"),
        F.when(F.col("_seen"), F.col("prev_index")).alias("prev_index"),
        F.lit(day).alias("as_of"),
    ).write.mode("overwrite").parquet(_last_values_path(store, slot))


def _values_before(stored: DataFrame, day: _dt.date) -> DataFrame:
    """Each series' last stored value before ``day``, from its whole history."""
    last = F.max(F.struct("dt", "price_index")).alias("last")
    return stored.filter(F.col("dt") < F.lit(day)).groupBy(*SERIES).agg(last).select(*SERIES, "last.*")


def keep_last_values(spark: SparkSession, store: str) -> None:
    """Note the last value of every series of a stored index table, so that the next day's run reads no history."""
    newest = max((day for days in _stored_days(spark, store).values() for day in days), default=None)
    if newest:
        day = _dt.date.fromisoformat(newest)
        stored = spark.read.parquet(store).select(*SERIES, "dt", "price_index")
        _, slot = _last_values(spark, store, day)
        _keep_last_values(spark, store, _values_before(stored, day), stored.filter(F.col("dt") == F.lit(day)), day, 1 - slot)


def run_day(spark: SparkSession, root: str, store: str, day: _dt.date) -> DataFrame:
    """Compute ``day`` into the stored index table at ``store`` and return the day's stored rows.

    A run of the newest day takes the values before it from the kept last
    values.  Only a day that comes late reads the history, as it also changes
    the next stored row of its series.
    """
    days = _stored_days(spark, store)
    newest = max((_dt.date.fromisoformat(d) for kind in days.values() for d in kind), default=None)
    late = newest is not None and day < newest
    kept, slot = (None, 1) if newest is None or late else _last_values(spark, store, newest)
    if kept is not None:
        # a rerun of the newest day compares with the day before it
        older = F.col("dt") < F.lit(day)
        before = kept.select(
            *SERIES, F.when(older, F.col("dt")).otherwise(F.col("prev_dt")).alias("dt"),
            F.when(older, F.col("price_index")).otherwise(F.col("prev_index")).alias("price_index")).filter("dt IS NOT NULL")
    elif newest is not None:
        before = _values_before(spark.read.parquet(store).select(*SERIES, "dt", "price_index"), day)
    else:
        before = spark.createDataFrame([], "index_type string, target_id string, dt date, price_index double")
    previous = before.select(*SERIES, F.col("price_index").alias("_prev"))
    day_rows = _day_rows(spark, root, day).join(previous, SERIES, "left").withColumn(
        "mom_change_rate", _change(F.col("price_index"), F.col("_prev"))
    ).select(*indices.INDEX_COLUMNS)
    staging = fresh_dir(spark, "day-run")
    day_rows.write.mode("overwrite").parquet(f"{staging}/day")
    day_stored = spark.read.parquet(f"{staging}/day")
    if late:
        _rewrite_next_rows(spark, store, day, day_stored, previous, staging)
    kinds = {row.index_type for row in day_stored.select("index_type").distinct().collect()}
    nothing = day_stored.drop("index_type", "dt").limit(0)
    for kind in sorted(kind for kind, stored in days.items() if day.isoformat() in stored and kind not in kinds):
        nothing.write.mode("overwrite").parquet(f"{store}/index_type={kind}/dt={day.isoformat()}")
    if kinds:
        write_partitioned(day_stored, store, ["index_type", "dt"], replace="dynamic", sort_cols=["target_id"])
    if late:
        keep_last_values(spark, store)
    else:
        _keep_last_values(spark, store, before, day_stored, day, 1 - slot)
    return day_stored


def _rewrite_next_rows(spark, store, day, day_stored, before, staging) -> None:
    """Recompute the change of each series' first stored row after ``day``."""
    stored = spark.read.parquet(store)
    later = stored.filter(F.col("dt") > F.lit(day))
    first_after = later.groupBy(*SERIES).agg(F.min("dt").alias("_next"))
    today = day_stored.select(*SERIES, F.col("price_index").alias("_today"), F.lit(True).alias("_touched"))
    prev = first_after.join(today, SERIES, "left").join(before, SERIES, "left").select(
        *SERIES, "_next", F.when(F.col("_touched"), F.col("_today")).otherwise(F.col("_prev")).alias("_base"),
        F.coalesce("_touched", F.lit(False)).alias("_touched"),
    )
    touched_days = prev.select(F.col("_next").alias("dt")).distinct()
    affected = stored.join(F.broadcast(touched_days), "dt", "left_semi")
    fixed = affected.join(
        prev.withColumnRenamed("_next", "dt"), SERIES + ["dt"], "left"
    ).withColumn(
        "mom_change_rate",
        F.when(F.col("_touched").isNotNull(), _change(F.col("price_index"), F.col("_base")))
        .otherwise(F.col("mom_change_rate")),
    ).select(*indices.INDEX_COLUMNS)
    fixed.write.mode("overwrite").parquet(f"{staging}/next")
    write_partitioned(spark.read.parquet(f"{staging}/next"), store, ["index_type", "dt"], replace="dynamic",
                      sort_cols=["target_id"])


def incremental_day_run(spark: SparkSession, root: str, day: _dt.date = _dt.date(2025, 11, 20),
                        out: str | None = None) -> DataFrame:
    """Build the stored index from the days before ``day``, then run ``day`` incrementally."""
    from pricelens.plans.batch import build_index, store_detail

    out = out or fresh_dir(spark, "incremental")
    q = tables.price_quotes(spark, root).filter(F.col("dt") < F.lit(day))
    store_detail(spark, q, root, out)
    build_index(spark, root, out)
    keep_last_values(spark, f"{out}/index")
    run_day(spark, root, f"{out}/index", day)
    return read_index(spark, out).filter(F.col("dt") == F.lit(day))


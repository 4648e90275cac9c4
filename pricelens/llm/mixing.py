"""Mixing of sources to target weights by Sainte-Lague apportionment of equal blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import stored


def fill_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target``: the total of ``source_size``, shared by ``weight``.

    A target stops at ``max_repeats`` times the source's size; the excess is
    shared by weight among the others until none is above.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(cap / F.col("weight"), "source")  # one row per source, not per document
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # sources are full from the tightest on, up to the first one that the level does not fill
    levels = sources.withColumn("_level", F.when(level * F.col("weight") <= cap, level))
    return levels.withColumn("target", F.least(cap, F.max("_level").over(every) * F.col("weight"))).drop("_level")


def apportion(parties: DataFrame, group: list[str], party: str) -> DataFrame:
    """Add ``quota``: each group's ``seats`` go one by one to the highest ``claim`` / (2 * seats held + 1).

    Ties go to the smaller ``party``.  Seats that a party has at any divisor in
    question are given at once; only the last few, at most two per party, are
    ranked by their quotients.
    """
    whole = Window.partitionBy(*group)
    total, n = F.sum("claim").over(whole), F.count(F.when(F.col("claim") > 0, 1)).over(whole)
    at_least = F.floor(F.col("claim") * (F.col("seats") - n / 2 - 1) / total + 0.5)
    at_most = F.ceil(F.col("claim") * (F.col("seats") + n / 2 + 1) / total + 0.5)
    bounds = parties.withColumns({
        "_low": F.when(F.col("claim") > 0, F.greatest(at_least, F.lit(0))).otherwise(0),
        "_high": F.when(F.col("claim") > 0, at_most).otherwise(0)})
    seats = bounds.withColumn("_left", F.col("seats") - F.sum("_low").over(whole)).withColumn(
        "_seat", F.explode_outer(F.when(F.col("_high") > F.col("_low"), F.sequence("_low", F.col("_high") - 1))))
    ranked = seats.withColumn("_rank", F.row_number().over(
        whole.orderBy((F.col("claim") / (2 * F.col("_seat") + 1)).desc_nulls_last(), party)))
    won = F.when(F.col("_seat").isNotNull() & (F.col("_rank") <= F.col("_left")), 1).otherwise(0)
    return ranked.groupBy(*parties.columns, "_low").agg(F.sum(won).alias("_won")).select(
        *parties.columns, (F.col("_low") + F.col("_won")).alias("quota"))


def mix(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3, block: int = 32, seed: int = 17,
        shard_size: int = 100_000) -> DataFrame:
    """Take so much of each document that the sources' shares follow their weights.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words or tokens),
    ``weights`` one row per ``source`` with its ``weight`` above zero.  The mix
    is as large as all documents together; no document is taken more than
    ``max_repeats`` times.

    The sources get blocks of ``block`` words by the highest quotients, and
    each source deals its blocks to its shards in the same way.  In a shard the
    documents stand in a seeded order; its quota takes the whole shard so many
    times, and then blocks at even distances from a seeded start.

    Returns ``sizes`` with ``source_size``, ``target`` (the source's), ``taken``
    (words, repeats counted) and ``copies``, the same decision for whole
    documents.  Null sources form a source of their own; null sizes count 0.
    Equal input gives an equal result, in any partitioning.
    """
    docs = sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    targets = fill_targets(
        totals.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), max_repeats)
    all_words = F.sum("source_size").over(Window.partitionBy())
    quotas = apportion(
        targets.select("source", "source_size", "target", F.col("target").alias("claim"),
                       F.round(all_words / block).cast("long").alias("seats"),
                       F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.greatest(F.lit(shard_size), all_words / 10_000)))
                       .alias("shards")), [], "source")
    quotas = stored(quotas.drop("claim", "seats"), "source-quotas")

    dealt = docs.join(
        quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards")).drop("_source", "shards")
    by_shard = dealt.groupBy("source", "source_size", "target", "quota", "shard").agg(F.sum("size").alias("claim"))
    shards = apportion(by_shard.withColumnRenamed("quota", "seats"), ["source"], "shard").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), F.col("claim").alias("shard_size"),
        F.col("quota").alias("blocks"))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))).join(
        shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    n = f"greatest(ceil(shard_size / {block}), 1)"
    start = f"pmod(xxhash64({seed + 2}, source, shard), {n})"

    def chosen(blocks: str) -> str:
        """Blocks taken among the first so many of the shard, besides its full repeats."""
        return f"(({blocks}) * (blocks % {n}) + {start}) div {n}"

    def words(at: str) -> str:
        whole = f"(({at}) div {block})"
        return f"({block} * ({chosen(whole)}) + (({at}) % {block}) * ({chosen(whole + ' + 1')} - {chosen(whole)}))"

    middle = f"((end - size + size div 2) div {block})"
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        F.expr(f"least({max_repeats} * size, (blocks div {n}) * size + {words('end')} - {words('end - size')})").alias("taken"),
        F.expr(f"least({max_repeats}, blocks div {n} + {chosen(middle + ' + 1')} - {chosen(middle)})").cast("int").alias("copies"))


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights that repeat along the ordered source names (nulls last): one row per ``source``."""
    names = sources.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import spread, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to one node that stands for its component.

    ``links`` has two bigint columns, ``a`` and ``b``; repeats, loops and nulls
    are ignored.  Returns ``node`` and ``root``, one row per node that has a
    link to another node.

    Each round merges every node into the first of its neighbourhood, in an
    order that changes from round to round, and keeps the links between merged
    nodes.  The graph shrinks by a constant factor a round, whatever its
    diameter; a node with very many neighbours is only ever aggregated, never
    gathered.
    """
    order = random.Random(20250517)
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    merged = None
    while not links.isEmpty():
        mask = F.lit(order.getrandbits(63))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.col("b").bitwiseXOR(mask)).alias("first"))
            .select("node", F.least("first", F.col("node").bitwiseXOR(mask)).bitwiseXOR(mask).alias("root")),
            "merge",
        )
        links = stored(
            links.join(spread(step.toDF("a", "ra")), "a").join(spread(step.toDF("b", "rb")), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct(),
            "links",
        )
        if merged is None:
            merged = step
        else:
            later = step.toDF("root", "next")
            merged = merged.join(spread(later), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    if merged is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return merged

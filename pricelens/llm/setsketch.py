"""Near-duplicate documents by their shared word shingles: SetSketch registers find candidates, full sets decide.

A register is the smallest of exponentially distributed numbers that the
elements of a set draw, stored as its order of magnitude on a fine scale.  Two
sets agree in a register about as often as their Jaccard similarity says.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import stored
from pricelens.llm.components import connected_components
from pricelens.llm.shingles import shingle_hashes

REGISTERS = 256
#: Ratio of neighbouring steps of a register's scale, and the step that stands for 1.
BASE, ORIGIN = 1.001, 10_000
#: Sets are compared if all registers of a band agree. Sets of similarity 0.85 agree in none of 32 bands
#: of 6 in fewer than one of a million cases.
BANDS, BAND_REGISTERS = 32, 6
#: Largest bucket whose sets are paired until they are linked; see ``_rest`` for larger ones.
SMALL_BUCKET = 16
#: A candidate goes if its likeliest similarity is this much likelier (as a logarithm) than the wanted one.
CLEARLY = 12.5


def registers(elements: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes; those of a union are the larger ones of both sets.

    Each element draws ascending numbers, each for a random register, until
    none of them can be the smallest of its register any more.
    """
    least = np.full(REGISTERS, np.inf)
    drawn, last = 0, np.zeros(len(elements))
    while len(elements):
        step = -(-REGISTERS * 9 // len(elements))
        turns = np.arange(drawn + 1, drawn + 1 + step, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = elements[:, None] + turns
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
        gaps = -np.log(((x >> np.uint64(11)) + 0.5) * 2.0**-53) / REGISTERS
        times = last[:, None] + np.cumsum(gaps, axis=1)
        np.minimum.at(least, (x % np.uint64(REGISTERS)).ravel().astype(np.intp), times.ravel())
        going = times[:, -1] < least.max()
        elements, last, drawn = elements[going], times[going, -1], drawn + step
    return np.clip(np.floor(ORIGIN - np.log(least) / math.log(BASE)), 0, 65535).astype("<u2")


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Hashes of a text's distinct shingles, ascending."""
    return np.unique(shingle_hashes(text, words_per_shingle))


def _node(elements: np.ndarray) -> int:
    """Name of a set: equal sets have equal names."""
    return int(np.array(xxhash.xxh64_intdigest(elements.tobytes()), np.uint64).view(np.int64))


def _sketches(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """Per document its set's size and name, and the set's registers and bands; null where there is no shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, rows = [], [], []
            for text in batch.column(1):
                elements = shingle_set(text.as_py(), words_per_shingle)
                sizes.append(len(elements))
                nodes.append(_node(elements) if len(elements) else None)
                rows.append(registers(elements) if len(elements) else np.zeros(REGISTERS, "<u2"))
            if not rows:
                continue
            held = np.stack(rows)
            bands = held[:, :BANDS * BAND_REGISTERS].reshape(-1, BANDS, BAND_REGISTERS)
            keys = [[xxhash.xxh64_intdigest(band.tobytes(), seed) >> 1 for seed, band in enumerate(row)] for row in bands]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array([row.tobytes() for row in held], pa.binary())],
                ["doc_id", "size", "node", "bands", "registers"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, size bigint, node bigint, bands array<bigint>, registers binary")


def may_reach(percent: int) -> Column:
    """A function of two sets' registers and sizes: may their similarity be ``percent`` or more?

    Registers where one set is ahead, and where neither is, have known chances
    at every similarity, given both sizes.  The joint likelihood tells whether
    some lower similarity explains them much better.
    """

    def log_chance(share: np.ndarray) -> np.ndarray:
        ahead = -np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / math.log(BASE)
        return np.clip(ahead, 1e-9, 1)

    @F.pandas_udf("boolean")
    def test(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(side), "<u2").reshape(-1, REGISTERS) for side in (a, b))
        more, less = (x > y).sum(axis=1)[:, None], (x < y).sum(axis=1)[:, None]
        share = (size_a / (size_a + size_b)).to_numpy()[:, None]
        similarity = np.append(np.linspace(0, percent / 100, 60, endpoint=False), percent / 100)
        first, second = log_chance(share - (1 - share) * similarity), log_chance(1 - share - share * similarity)
        level = np.clip(1 - first - second, 1e-9, 1)
        fit = more * np.log(first) + less * np.log(second) + (REGISTERS - more - less) * np.log(level)
        return pd.Series(fit.max(axis=1) - fit[:, -1] <= CLEARLY)

    return test


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets whose similarity is ``percent`` or more, by their full sets."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.withColumn("shared", shared).where(
        f"100 * shared >= {percent} * (size(x) + size(y) - shared)").select("a", "b")


def _sets(docs: DataFrame, nodes: DataFrame, words_per_shingle: int) -> DataFrame:
    """The full sets of some ``nodes`` (with ``first_id``, a document that has the set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words_per_shingle) for text in batch.column(1)]
            # a repeated or missing id may bring the text of another set
            kept = [s.view(np.int64) for s, node in zip(sets, batch.column(0).to_pylist()) if len(s) and _node(s) == node]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in kept], pa.int64()), pa.array(kept, pa.list_(pa.int64()))], ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    wanted = texts.join(nodes, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("node", "text")
    return wanted.mapInArrow(run, "node bigint, shingles array<bigint>").dropDuplicates(["node"])


def prefix_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Every pair ``a``, ``b`` of sets of different ``root`` that may have a similarity of ``percent`` or more.

    ``sets`` has ``node``, ``root`` and ``shingles``.  With the shingles of each
    set ordered from rare to common, two sets that share enough must share one
    near their starts; how near depends on both sizes.  The larger set lists its
    start for every size class that its partner may have.  Where most sets of a
    list have one root, only the others are compared with the rest of the list,
    so that a large group that is already linked costs no pairs.
    """
    width = math.log(1.02)
    each = sets.select("node", "root", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    spread = each.join(each.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle")
    rarest = Window.partitionBy("node").orderBy("holders", "shingle")
    start = stored(
        spread.withColumn("at", F.row_number().over(rarest)).where(f"at <= n - ceil({percent} * n / 100) + 1")
        .where("holders > 1").select("shingle", "node", "root", "n", "at"),
        "set-starts")

    def needed(a: str, b: str) -> str:
        """How many shingles sets of these sizes must share."""
        return f"ceil({percent} * ({a} + {b}) / {100 + percent})"

    def size_class(n: str) -> str:
        return f"cast(floor(ln({n}) / {width}) AS int)"

    smaller = start.where(f"at <= n - {needed('n', 'n')} + 1").withColumn("class", F.expr(size_class("n")))
    least = f"greatest(1, ceil({percent} * n / 100))"
    larger = start.withColumn("class", F.explode(F.expr(f"sequence({size_class(least)}, {size_class('n')})"))).where(
        f"at <= n - {needed(f'greatest({least}, floor(exp(class * {width})) - 1)', 'n')} + 1")
    lists = ["shingle", "class"]
    main = (
        smaller.select(*lists, "root").unionByName(larger.select(*lists, "root"))
        .groupBy(*lists, "root").agg(F.count("*").alias("size"))
        .groupBy(*lists).agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("roots"))
        .where("roots > 1").drop("roots"))
    # part 0: smaller sets off the main root, with all larger ones; part 1: the other smaller sets, with larger ones off it
    x = smaller.join(main, lists).select(*lists, F.expr("int(root = main)").alias("part"), *[F.col(c).alias(f"{c}_x") for c in ("node", "root", "n", "at")])
    y = larger.join(main, lists).select(
        *lists, F.explode(F.expr("if(root = main, array(0), array(0, 1))")).alias("part"),
        *[F.col(c).alias(f"{c}_y") for c in ("node", "root", "n", "at")])
    close = x.join(y, [*lists, "part"]).where(
        "root_x <> root_y AND (n_x < n_y OR (n_x = n_y AND node_x < node_y)) "
        f"AND 1 + least(n_x - at_x, n_y - at_y) >= {needed('n_x', 'n_y')}")
    return close.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def _rest(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Sets of large buckets that still hold several groups, with the ``root`` of each.

    A large bucket first links its sets to one of them.  Most large buckets are
    groups of near copies, which this joins; what remains is compared exactly.
    """
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return placed.join(several, "band", "left_semi").select("node", "root").distinct()


def near_copies(docs: DataFrame, words_per_shingle: int = 3, percent: int = 85) -> DataFrame:
    """Group documents that are linked by chains of sets with a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (distinct word shingles, A-Z
    lower-cased), ``component_id`` (the smallest doc_id that can be reached) and
    ``kept`` (whether it is the document's own).  Every input row gives one row.
    A text with fewer words than a shingle has one shingle of all its words.
    One without words, null included, has none and is linked with nothing, not
    even with its like.  Null ids are linked like others but never chosen, so a
    group of nothing else has a null component_id.  Repeated rows are copies of
    each other.  Other columns are ignored; an empty table gives an empty result.

    Equal sets count as one throughout.  Links are never guessed: every
    candidate is confirmed on full sets.
    """
    sketches = stored(_sketches(docs, words_per_shingle), "sketches")
    shared = sketches.where("node IS NOT NULL")
    first_ids = shared.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    signatures = stored(shared.select("node", "size", "bands", "registers").dropDuplicates(["node"]), "signatures")

    banded = signatures.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("members"), F.min("node").alias("hub")).where("members > 1")
    members = stored(banded.join(buckets, "band"), "buckets")
    small, large = members.where(F.col("members") <= SMALL_BUCKET), members.where(F.col("members") > SMALL_BUCKET)
    prints = signatures.select("node", "size", "registers")

    def likely(pairs: DataFrame) -> DataFrame:
        tested = pairs.distinct().join(prints.toDF("a", "size_a", "x"), "a").join(prints.toDF("b", "size_b", "y"), "b").where(
            F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        return stored(tested.where(may_reach(percent)("x", "y", "size_a", "size_b")).select("a", "b"), "candidates")

    # each set with one of its bucket first: most buckets are groups of near copies, which need no other pairs
    candidates = likely(members.where("hub <> node").select(F.col("hub").alias("a"), F.col("node").alias("b")))
    involved = candidates.select(F.explode(F.array("a", "b")).alias("node")).unionByName(members.where("members > 2").select("node"))
    sets = stored(_sets(docs, first_ids.join(involved.distinct(), "node"), words_per_shingle), "sets")
    links = stored(_linked(candidates, sets, percent), "set-links")
    roots = connected_components(links)

    apart = stored(small.where("members > 2 AND hub <> node").select("band", "node").join(roots, "node", "left").select(
        "band", "node", F.coalesce("root", "node").alias("root")), "apart")
    paired = apart.toDF("band", "a", "root_a").join(apart.toDF("band", "b", "root_b"), "band").where("a < b AND root_a <> root_b")
    more = stored(_linked(likely(paired.select("a", "b")), sets, percent), "set-links")
    if not more.isEmpty():
        roots = connected_components(roots.toDF("a", "b").unionByName(more))

    rest = stored(_rest(large.select("band", "node"), roots), "rest")
    if not rest.isEmpty():
        more = _linked(prefix_pairs(sets.join(rest, "node"), percent), sets, percent)
        roots = connected_components(roots.toDF("a", "b").unionByName(more))

    grouped = stored(first_ids.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_set = grouped.join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.select("doc_id", "size", "node").join(of_set, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))

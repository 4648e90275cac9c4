"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import stored

#: Nodes that are compared with each other for the first lists.
PART_NODES = 5_000
#: Nodes whose neighbourhoods are joined together. There are far more such groups than a node has links, so a
#: vector is sent along each of its links, a number that doesn't grow with the table.
CENTRES = 50
_HELD = 2_000_000
_FOUND = "node long, other long, dist float"


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two vectors, in double precision."""
    square = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(square, F.lit(0.0), lambda total, x: total + x))


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows of ``vec_id`` and ``vec`` that can be compared: finite, not all zero, of the usual length, id not null."""
    finite = ~F.exists("vec", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & (F.size("vec") > 0) & finite & F.exists("vec", lambda x: x != 0))
    usual = rows.agg(F.mode(F.size("vec"), deterministic=True)).first()[0]
    return rows.where(F.size("vec") == (usual or 0))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(vectors), -1)


def _compact(vec: str) -> Column:
    """A vector as its largest component and whole numbers up to 127, a quarter of its size; enough to build the graph."""
    top = F.array_max(F.transform(vec, F.abs))
    return F.struct(
        (top / 127).cast("float").alias("step"),
        F.transform(vec, lambda x: F.rint(x / top * 127).cast("tinyint")).alias("cells"))


def _expanded(compact: pa.ChunkedArray) -> np.ndarray:
    step, cells = compact.combine_chunks().flatten()
    return cells.flatten().to_numpy().astype(np.float32).reshape(len(step), -1) * step.to_numpy()[:, None]


def _nearest(node: np.ndarray, other: np.ndarray, dist: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest others of each node, without repeats."""
    order = np.lexsort((dist, other, node))
    node, other, dist = node[order], other[order], dist[order]
    first = np.ones(len(node), bool)
    first[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1])
    node, other, dist = node[first], other[first], dist[first]
    order = np.lexsort((dist, node))
    node, other, dist = node[order], other[order], dist[order]
    rank = np.arange(len(node)) - np.searchsorted(node, node)
    return node[rank < k], other[rank < k], dist[rank < k]


def _table(ids: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    node, other, dist = found
    return pa.table({"node": ids[node], "other": ids[other], "dist": dist.astype(np.float32)})


def _first_lists(points: DataFrame, parts: int, k: int, seed: int) -> DataFrame:
    """Neighbours of each node inside a random part of the nodes."""

    def compare(table: pa.Table) -> pa.Table:
        ids, vectors = table["node"].to_numpy(), _matrix(table["vec"])
        norms = (vectors ** 2).sum(axis=1)
        found = []
        for at in range(0, len(ids), 500):
            dist = norms[at:at + 500, None] + norms - 2 * vectors[at:at + 500] @ vectors.T
            dist[np.arange(len(dist)), np.arange(at, at + len(dist))] = np.inf
            near = np.argpartition(dist, min(k, len(ids) - 1), axis=1)[:, :k]
            rows = np.repeat(np.arange(len(dist)), near.shape[1])
            keep = np.isfinite(dist[rows, near.ravel()])
            found.append((rows[keep] + at, near.ravel()[keep], dist[rows, near.ravel()][keep]))
        return _table(ids, tuple(map(np.concatenate, zip(*found))))

    part = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(parts))
    return points.withColumn("part", part).groupBy("part").applyInArrow(compare, _FOUND)


def _join_neighbours(links: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Compare, around each centre, its linked nodes with its own neighbours; return what improves a node's list."""
    order = np.argsort(members["id"].to_numpy())
    ids, reach = members["id"].to_numpy()[order], members["reach"].to_numpy()[order]
    vectors = _expanded(members["vec"])[order]
    norms = (vectors ** 2).sum(axis=1)
    centre, member = links["centre"].to_numpy(), np.searchsorted(ids, links["member"].to_numpy())
    own = links["own"].to_numpy(zero_copy_only=False)
    order = np.lexsort((~own, centre))
    centre, member, own = centre[order], member[order], own[order]
    starts = np.flatnonzero(np.concatenate(([True], centre[1:] != centre[:-1])))
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
    found, held = [], 0
    for start, end in zip(starts, [*starts[1:], len(centre)]):
        near = member[start:start + np.count_nonzero(own[start:end])]
        if not len(near):
            continue
        for at in range(start, end, 4096):  # a centre that very many nodes link to takes several steps
            some = member[at:min(end, at + 4096)]
            dist = norms[some, None] + norms[near] - 2 * vectors[some] @ vectors[near].T
            apart = some[:, None] != near
            for better, swap in ((dist < reach[some, None], False), (dist < reach[near], True)):
                a, b = np.nonzero(better & apart)
                pair = (near[b], some[a]) if swap else (some[a], near[b])
                found.append((*pair, dist[a, b]))
                held += len(a)
        if held > _HELD:
            best = _nearest(*map(np.concatenate, zip(best, *found)), k)
            found, held = [], 0
    return _table(ids, _nearest(*map(np.concatenate, zip(best, *found)), k))


def neighbour_graph(points: DataFrame, k: int = 40, settled: float = 0.01, max_rounds: int = 12) -> DataFrame:
    """Link each node to its ``k`` nearest others, nearly all of them the true ones.

    ``points`` has distinct ``node`` ids and ``vec``.  Starting from neighbours
    inside random parts, each round joins neighbours of neighbours: around every
    node, those it links to and those that link to it are compared, and each
    keeps the nearest.  It ends when a round changes less than the share
    ``settled`` of the links.  Returns ``node``, ``other`` and ``dist`` (squared).
    """
    parts = max(1, -(-points.count() // PART_NODES))
    rank = Window.partitionBy("node").orderBy("dist", "other")

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("node", "other").agg(F.min("dist").alias("dist"), F.min("new").alias("new"))
        return stored(once.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k).drop("rank"), "graph")

    seeds = [_first_lists(points, parts, k, seed) for seed in range(1 if parts == 1 else 3)]
    found = seeds[0]
    for more in seeds[1:]:
        found = found.unionByName(more)
    graph = best(found.withColumn("new", F.lit(1)))
    if parts == 1:
        return graph.drop("new")
    groups = -(-points.count() // CENTRES)
    light = stored(points.select("node", _compact("vec").alias("vec")), "light-points")
    for _ in range(max_rounds):
        ends = graph.select(F.col("node").alias("centre"), F.col("other").alias("member"), F.lit(True).alias("own")).unionByName(
            graph.select(F.col("other").alias("centre"), F.col("node").alias("member"), F.lit(False).alias("own")))
        links = ends.withColumn("part", F.pmod(F.xxhash64("centre"), F.lit(groups)))
        reach = graph.groupBy("node").agg(F.max("dist").alias("reach"))
        members = links.select("part", "member").distinct().join(
            light.join(reach, "node").withColumnRenamed("node", "member"), "member").select(
            F.col("part").alias("of_part"), F.col("member").alias("id"), "vec", "reach")
        better = links.groupBy("part").cogroup(members.groupBy("of_part")).applyInArrow(
            lambda a, b: _join_neighbours(a, b, k), _FOUND)
        graph = best(graph.withColumn("new", F.lit(0)).unionByName(better.withColumn("new", F.lit(1))))
        if graph.agg(F.avg("new")).first()[0] < settled:
            break
    return graph.drop("new")


def search(points: DataFrame, graph: DataFrame, queries: DataFrame, width: int = 60) -> DataFrame:
    """Greedy search from each query's own node: follow the links of the nearest nodes until none is nearer.

    ``queries`` has ``query`` (a node).  Returns the visited nodes as ``query``,
    ``node`` and ``dist``, the query's own node among them.
    """
    target = queries.join(points.toDF("query", "target"), "query")
    links = graph.select("node", "other")

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(points, "node").join(target, "query").select("query", "node", distance(F.col("vec"), F.col("target")).alias("dist"))

    seen = stored(measured(queries.select("query", F.col("query").alias("node"))).withColumn("open", F.lit(True)), "search")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("dist", "node"))
    while True:
        ranked = seen.withColumn("next", (rank <= width) & F.col("open"))
        front = ranked.where("next").select("query", "node")
        if front.isEmpty():
            return seen.drop("open")
        new = front.join(links, "node").select("query", F.col("other").alias("node")).distinct().join(
            seen.select("query", "node"), ["query", "node"], "left_anti")
        seen = stored(
            ranked.select("query", "node", "dist", (F.col("open") & ~F.col("next")).alias("open"))
            .unionByName(measured(new).withColumn("open", F.lit(True))), "search")


def nearest(table: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest rows of each query row, its own row left out.

    ``table`` has ``vec_id`` and ``vec``.  Equal vectors share one node of the
    graph; repeated rows count once.  Vectors that can't be compared (see usable_vectors) take no part;
    a query gets fewer rows only if there are fewer.  Returns ``query_id``,
    ``rank`` (from 1; ties by smaller vec_id), ``vec_id`` and ``score``.
    """
    rows = usable_vectors(table.select(F.col("vec_id").cast("long"), F.col("vec").cast("array<float>")))
    rows = rows.distinct()
    copies = Window.partitionBy("vec").orderBy("vec_id")
    points = stored(rows.groupBy("vec").agg(F.min("vec_id").alias("node")).select("node", "vec"), "points")
    owners = rows.join(points, "vec").select("node", "vec_id")
    # of equal vectors, only the first can be among the nearest
    first = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).join(
        points, "vec").select("node", "vec_id")
    asked = stored(owners.where(is_query).toDF("query", "query_id"), "queries")
    found = search(points, neighbour_graph(points), asked.select("query").distinct())
    near = Window.partitionBy("query").orderBy("dist", "node")
    close = found.withColumn("near", F.row_number().over(near)).where(F.col("near") <= count + 1)
    # ranked once per distinct vector; each row that has it then leaves itself out
    best = Window.partitionBy("query").orderBy("dist", "vec_id")
    lists = close.join(first, "node").withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1).groupBy(
        "query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "dist"))).alias("near"))
    others = F.slice(F.filter("near", lambda row: row["vec_id"] != F.col("query_id")), 1, count)
    return asked.join(lists, "query").select("query_id", F.posexplode(others).alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), F.col("found.dist").alias("score"))

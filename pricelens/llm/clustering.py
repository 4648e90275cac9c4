"""Centroid clustering of vectors: blocks along a Hilbert curve, each compared only with the centroids its box allows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import stored

#: Vectors of one block. Smaller blocks have tighter boxes, larger ones cost fewer steps.
BLOCK = 256
#: Bits per component in a vector's place on the curve.
CURVE_BITS = 3
#: Largest whole number a component may be; squared distances over 64 components then fit into 64 bits.
LARGEST = 2**27

_BLOCKS = "ids array<bigint>, cells array<int>, low array<int>, high array<int>"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of ``cells`` (whole numbers below ``2**bits``) on the Hilbert curve, as bytes that sort in its order.

    Works on all rows at once: from the highest bit down, each axis turns or
    mirrors the part of the cube below that bit; a Gray code then orders the
    corners.
    """
    axes = np.ascontiguousarray(cells.T.astype(np.uint8))
    for level in range(bits - 1, 0, -1):
        top, below = np.uint8(1 << level), np.uint8((1 << level) - 1)
        for axis in axes:
            upper = (axis & top) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below).astype(np.uint8)
            axes[0] ^= np.where(upper, below, swap).astype(np.uint8)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.uint8)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0).astype(np.uint8)
    axes ^= flips
    planes = [(axes >> level) & 1 for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T, axis=1)]


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A two-dimensional array as an Arrow column with one list per row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))


def curve_blocks(cells: DataFrame, dimensions: int) -> DataFrame:
    """Cut (id, cells) rows into blocks of neighbours on the curve, each with its smallest and largest components.

    Equal vectors share a place on the curve, so the id takes part in the
    ranges: even a vector that a third of all rows repeat is spread over tasks.
    """
    spread = cells.agg(F.min(F.array_min("cells")), F.max(F.array_max("cells"))).first()
    if spread[0] is None:
        return cells.sparkSession.createDataFrame([], _BLOCKS)
    least, width = spread[0], spread[1] - spread[0] + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)
            keys = hilbert_keys((rows - least << CURVE_BITS) // width, CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["id", "cells", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.append(np.arange(0, batch.num_rows, BLOCK), batch.num_rows)
            if len(starts) < 2:
                continue
            rows = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            ids = pa.ListArray.from_arrays(starts.astype(np.int32), batch.column(0))
            parts = pa.ListArray.from_arrays((starts * dimensions).astype(np.int32), pa.array(rows.ravel()))
            boxes = [_lists(edge.reduceat(rows, starts[:-1], axis=0)) for edge in (np.minimum, np.maximum)]
            yield pa.RecordBatch.from_arrays([ids, parts, *boxes], ["ids", "cells", "low", "high"])

    placed = cells.mapInArrow(place, "id bigint, cells array<int>, place binary")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return ordered.select("id", "cells").mapInArrow(cut, _BLOCKS)


def _nearest(cells: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; ties go to the smaller number.

    A centroid that is farther from the block's box than another one is from
    the box's far corner can be no row's nearest.
    """
    least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
    most = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(axis=1)
    allowed = np.flatnonzero(least <= most.min())
    near = centroids[allowed]
    away = (cells**2).sum(axis=1)[:, None] - 2 * (cells @ near.T) + (near**2).sum(axis=1)
    best = away.argmin(axis=1)
    return allowed[best], away[np.arange(len(cells)), best]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors, cluster numbers and distances of every block of a batch."""
    for cells, low, high in zip(*(batch.column(name) for name in ("cells", "low", "high"))):
        cells, low, high = (x.values.to_numpy().astype(np.int64) for x in (cells, low, high))
        cells = cells.reshape(-1, len(low))
        yield cells, *_nearest(cells, low, high, centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the exact mean of its vectors, rounded down; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for cells, cluster, _ in _assigned(batch, centroids):
                counts += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    sums[number] += cells[cluster == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts), _lists(sums)], ["cluster", "n", "sums"])

    parts = blocks.mapInArrow(run, "cluster int, n bigint, sums array<bigint>")
    totals = parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n"), F.sum("col"))
    moved = centroids.copy()
    for cluster, component, count, total in totals.collect():  # one row per component of a centroid
        if count:
            moved[cluster, component] = total // count
    return moved


def cluster(cells: DataFrame, centroids: np.ndarray, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Assign whole-number vectors to their nearest centroids after ``rounds`` moves of the centroids.

    ``cells`` has ``id`` (bigint) and ``cells`` (array<int>, all as long as a
    centroid, none null).  Returns one row per input row, repeated and null ids
    included: ``id``, ``cluster`` and ``distance`` (squared); and the final
    centroids.  Nearest means exactly nearest: the boxes only rule out centroids
    that can't be.  An empty table gives an empty result.
    """
    blocks = stored(curve_blocks(cells, centroids.shape[1]), "blocks")
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(number, distance) for _, number, distance in _assigned(batch, centroids)]
            if found:
                number, distance = (np.concatenate(column) for column in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").flatten(), pa.array(number.astype(np.int32)), pa.array(distance)],
                    ["id", "cluster", "distance"])

    return blocks.mapInArrow(run, "id bigint, cluster int, distance bigint"), centroids


def whole_cells(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Turn (id, vec) rows into whole-number vectors ``floor(scale * x)``.

    Leaves out vectors that are null, have another length or hold a null, a
    non-finite number or one beyond ``LARGEST``.
    """
    cell = F.transform("vec", lambda x: F.floor(x.cast("double") * scale))
    # the comparison is false for NaN and both infinities
    sound = F.forall("vec", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = (F.size("vec") == dimensions) & sound
    return vectors.where(whole).select(F.col("id").cast("bigint"), cell.cast("array<int>").alias("cells"))


def seed_centroids(cells: DataFrame, count: int, seed: int = 1) -> np.ndarray:
    """The ``count`` vectors with the smallest SHA-256 of ``seed:id``, in that order (all, if there are fewer)."""
    mark = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    rows = cells.where("id IS NOT NULL").orderBy(mark, "cells").limit(count).select("cells").collect()
    return np.array([row.cells for row in rows], np.int64)

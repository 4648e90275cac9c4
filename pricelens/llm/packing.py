"""Packing of documents into windows of equal length by conflict-constrained best fit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "doc_id long, start long, length long, window long, at long"


class Windows:
    """Open windows, ordered by the room that is left in them.

    Each window carries a bitmap of duplicate clusters and, for every number of
    documents up to the limit, a bitmap of the sources that have so many.
    """

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a window has room r
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest window without a conflict; returns its number and the place in it.

        ``source`` and ``cluster`` are single bits (0: no cluster).
        """
        room = size
        while left := self.rooms >> room:
            room += (left & -left).bit_length() - 1
            for n, window in enumerate(self.by_room[room]):
                if not (self.clusters[window] & cluster or self.sources[window][-1] & source):
                    self.by_room[room][n] = self.by_room[room][-1]
                    self.by_room[room].pop()
                    if not self.by_room[room]:
                        self.rooms &= ~(1 << room)
                    return self._fill(window, room, size, source, cluster)
            room += 1
        self.clusters.append(0)
        self.sources.append([0] * self.per_source)
        return self._fill(len(self.clusters) - 1, self.capacity, size, source, cluster)

    def _fill(self, window: int, room: int, size: int, source: int, cluster: int) -> tuple[int, int]:
        self.clusters[window] |= cluster
        held = self.sources[window]
        held[next(n for n, some in enumerate(held) if not some & source)] |= source
        if room > size:
            self.by_room[room - size].append(window)
            self.rooms |= 1 << (room - size)
        return window, self.capacity - room


def _pack_shard(rows: list[tuple], capacity: int, per_source: int) -> Iterator[tuple]:
    """Place the rows (doc_id, size, source, cluster) of one shard; yields the columns of the result."""
    windows = Windows(capacity, per_source)
    bits = {source: 1 << n for n, source in enumerate(dict.fromkeys(r[2] for r in rows))}
    copies = Counter(r[3] for r in rows if r[3] is not None)
    shared = {cluster: 1 << n for n, cluster in enumerate(c for c, held in copies.items() if held > 1)}
    full = 0
    for doc_id, size, _, _ in rows:
        for start in range(0, size - capacity + 1, capacity):
            yield doc_id, start, capacity, -1 - full, 0
            full += 1
    rests = ((size % capacity, doc_id, size, source, cluster) for doc_id, size, source, cluster in rows)
    for rest, doc_id, size, source, cluster in sorted(rests, key=lambda r: (-r[0], r[1] is None, r[1] or 0)):
        if rest:
            window, at = windows.place(rest, bits[source], shared.get(cluster, 0))
            yield doc_id, size - rest, rest, window, at
        elif not size:
            yield doc_id, 0, 0, None, None


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 4, shard_docs: int = 20_000) -> DataFrame:
    """Pack documents into windows of ``capacity`` words (or tokens).

    ``docs`` has ``doc_id``, ``size``, ``source`` and ``cluster`` (documents of
    one duplicate cluster share a value; null: none).  A window never holds two
    pieces of one cluster, nor more than ``per_source`` of one source.  A long
    document fills whole windows; its rest is packed with the other documents,
    largest first, each into the tightest window that it has no conflict with.

    Documents are dealt at random to shards of about ``shard_docs``, which are
    packed by themselves, so hot sources and clusters are spread evenly.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` (the piece,
    in words), ``window`` and ``at`` (its place there).  Documents without
    words, or with a null size, get one row of length 0 without a window.
    Null sources count as one source.  Repeated ids are packed like others.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.col("source").cast("string"), F.col("cluster").cast("string"))
    shards = max(1, -(-rows.count() // shard_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        first = TaskContext.get().partitionId() << 40
        found = list(_pack_shard(held, capacity, per_source))
        full = 1 + max((-row[3] for row in found if row[3] is not None), default=0)
        columns = [list(c) for c in zip(*found)] or [[]] * 5
        columns[3] = [None if w is None else first + full + w for w in columns[3]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in _SCHEMA.split(", ")])

    place = F.pmod(F.xxhash64("doc_id", "size", "source"), F.lit(shards)).cast("int")
    return rows.repartitionById(shards, place).sortWithinPartitions("doc_id", "size").mapInArrow(run, _SCHEMA)

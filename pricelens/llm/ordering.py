"""Work on each document together with the one that follows it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_with_next(docs: DataFrame, make: Callable[[int, str, str], tuple], schema: str) -> DataFrame:
    """Call ``make(doc_id, text, next text)`` for every document, in ascending doc_id order; after the last comes the first.

    ``make`` returns the values of ``schema``.  Null texts count as empty and
    null ids as smallest.  Documents are dealt to ranges of ids that start at
    existing ids, and the first document of each range also goes to the range
    before it.  So every text is shuffled once, and no range waits for another.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    shares = [n / parts for n in range(1, parts)] or [0.5]
    first, cuts = docs.agg(F.min(order), F.percentile_approx(order, shares, 100 * parts)).first()
    if first is None:
        return spark.createDataFrame([], schema)
    starts = sorted(set(cuts) - {first}) if parts > 1 else []
    known = F.array(*map(F.lit, starts)).cast("array<bigint>")
    own = F.size(F.filter(known, lambda start: start <= order))
    before = F.when(order == first, len(starts)).when(F.array_contains(known, order), own - 1)
    places = F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(False).alias("guest")),
        F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("guest")))))
    dealt = docs.select("doc_id", "text", F.inline(places)).repartitionById(len(starts) + 1, F.col("range").cast("int"))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(*(batch.column(n) for n in ("doc_id", "text", "guest"))):
                doc_id, text, guest = doc_id.as_py(), text.as_py(), guest.as_py()
                if held:
                    rows.append(make(*held, text))
                held = None if guest else (doc_id, text)
                if guest:
                    break  # a repeated id may bring more than one guest
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
            if held is None:
                return

    return dealt.sortWithinPartitions("guest", "doc_id", "text").mapInArrow(run, schema)

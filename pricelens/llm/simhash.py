"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import spread, stored
from pricelens.llm.components import connected_components
from pricelens.llm.shingles import simhash

SEGMENTS = 16
_WIDTH = 64 // SEGMENTS


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as bigint) of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(x.as_py(), words_per_shingle) for x in batch.column(1)]
            signed = pa.array([x - (1 << 64) if x >> 63 else x for x in bits], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _bits(first: int, last: int, start: int = 0) -> str:
    """Literal of the bits of segments first..last-1, counted from segment ``start`` around the ring."""
    bits = sum(((1 << _WIDTH) - 1) << (_WIDTH * ((start + k) % SEGMENTS)) for k in range(first, last))
    return f"{bits - (1 << 64) if bits >> 63 else bits}L"


def _chain(max_distance: int) -> tuple[tuple[int, int, int], list[tuple[int, int]]]:
    """Where a run of segments must be equal, and its budget of differing bits by length.

    If two fingerprints differ in at most d bits, then from some segment of the
    ring on, the first n segments differ in at most n*d/16 bits, for every n.
    So the run starts with equal segments (up to the first number returned);
    the next ones (up to the third) hold at most one difference, and either the
    part before or the part after their middle (the second) is equal as well.
    """
    budget = [n * max_distance // SEGMENTS for n in range(SEGMENTS + 1)]
    clean = max(n for n in range(SEGMENTS) if budget[n] == 0)
    single = max(n for n in range(SEGMENTS) if budget[n] <= 1)
    lengths = [n for n in range(1, SEGMENTS) if budget[n + 1] > budget[n]]
    return (clean, (clean + single + 1) // 2, single), [(n, budget[n]) for n in lengths]


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  Each fingerprint is
    turned so that every segment of the ring comes first once, and pairs meet
    on the equal bits of a run.  The running budgets prune them before the full
    distance is checked.  A pair meets at several starts; only the first counts.
    """
    if not 1 <= max_distance < SEGMENTS // 2:
        raise ValueError(f"max_distance must lie between 1 and {SEGMENTS // 2 - 1}")
    (clean, middle, single), budgets = _chain(max_distance)
    halves = [(clean, middle), (middle, single)]

    def turned(start: int) -> str:
        shift = _WIDTH * start
        return f"(shiftrightunsigned(fingerprint, {shift}) | shiftleft(fingerprint, {64 - shift}))" if shift else "fingerprint"

    def equal(start: int, half: tuple[int, int], x: str) -> str:
        return f"({x} & ({_bits(0, clean, start)} | {_bits(*half, start)}))"

    keys = ", ".join(
        f"struct({2 * start + h}Y AS n, {turned(start)} AS ring, {equal(0, half, turned(start))} AS part)"
        for start in range(SEGMENTS) for h, half in enumerate(halves))
    rows = prints.select("fingerprint", F.expr(f"inline(array({keys}))"))
    left, right = rows.toDF("a", "n", "x", "part"), rows.toDF("b", "m", "y", "other")

    def within(start: int, x: str) -> str:
        return " AND ".join(f"bit_count({x} & {_bits(0, n, start)}) <= {most}" for n, most in budgets)

    first = "CASE " + " ".join(
        f"WHEN {equal(start, half, '(a ^ b)')} = 0L AND {within(start, '(a ^ b)')} THEN {2 * start + h}"
        for start in range(SEGMENTS) for h, half in enumerate(halves)) + " END"
    test = f"a < b AND {within(0, '(x ^ y)')} AND bit_count(a ^ b) <= {max_distance} AND ({first}) = n"
    return left.join(spread(right), (F.col("n") == F.col("m")) & (F.col("part") == F.col("other")) & F.expr(test)).select("a", "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of close pairs.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest doc_id that can be reached.  Every input row gives one row.  Null
    and blank texts have fingerprint 0 and are grouped like any other; an empty
    table gives an empty result.  Columns besides doc_id and text are ignored.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    groups = stored(
        distinct.join(spread(roots.withColumnRenamed("node", "fingerprint")), "fingerprint", "left")
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"),
        "groups",
    )
    ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = groups.join(spread(ids), "root").select("fingerprint", "component_id")
    return prints.join(spread(of_print), "fingerprint").select("doc_id", "fingerprint", "component_id")

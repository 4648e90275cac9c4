"""Removal of lines that many documents share, by keep bitmaps per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import BLANKS, lower_ascii, stored

#: A key that is everywhere is counted in so many parts, so that no task gets all its lines.
PARTS = 64
_TO_THE_END = 2**31 - 1


def split_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line key, with the positions of its lines.

    The key is the trimmed, lower-cased line, held as a 128-bit hash.  Documents
    are told apart by id and text, so repeated ids do no harm.
    """
    lines = docs.select(
        F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    hashed = lines.select("doc_id", "text_hash", "at", key.alias("key")).where(F.length("key") >= min_chars).select(
        "doc_id", "text_hash", "at", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))
    return hashed.groupBy("k1", "k2", "doc_id", "text_hash").agg(F.collect_set("at").alias("lines")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS)))


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, min_chars: int = 1) -> DataFrame:
    """Find the lines to drop: those whose key occurs in at least ``min_docs`` documents.

    With ``keep_first`` the first line of each key, by document and position,
    stays.  Keys shorter than ``min_chars`` code points are never dropped.

    Returns only documents that lose lines: ``doc_id``, ``text_hash`` (xxhash64
    of the text), ``n_dropped`` and ``kept``, the keep bitmap compressed to the
    runs of lines that stay (``first`` from 0, ``length``; the last run is open).
    """
    keys = stored(_line_keys(docs, min_chars), "line-keys")
    parts = keys.groupBy("k1", "k2", "part").agg(
        F.count(F.lit(1)).alias("docs"),
        F.min(F.struct("doc_id", "text_hash", F.array_min("lines").alias("at"))).alias("first"))
    # ranges of hashes; within one, a key's parts follow each other by document and position
    stream = Window.partitionBy("k1", "k2").orderBy("first")
    spread = parts.repartitionByRange("k1", "k2").select(
        "k1", "k2", "part", "first", F.row_number().over(stream).alias("nth"),
        F.sum("docs").over(Window.partitionBy("k1", "k2")).alias("docs"))
    kept_line = F.when((F.col("nth") == 1) & F.lit(keep_first), F.col("first"))
    common = spread.where(F.col("docs") >= min_docs).select("k1", "k2", "part", kept_line.alias("first"))
    here = F.struct("doc_id", "text_hash", F.array_min("lines").alias("at"))
    lost = keys.join(common, ["k1", "k2", "part"]).select(
        "doc_id", "text_hash",
        F.explode(F.when(here.eqNullSafe(F.col("first")), F.array_remove("lines", F.array_min("lines")))
                  .otherwise(F.col("lines"))).alias("at"))
    gaps = lost.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list("at")).alias("gone"))
    runs = F.expr(f"""filter(
        transform(array_insert(gone, 1, -1), (line, i) -> struct(
            line + 1 AS first, coalesce(get(gone, i), {_TO_THE_END}) - line - 1 AS length)),
        run -> run.length > 0)""")
    return gaps.select("doc_id", "text_hash", F.size("gone").cast("long").alias("n_dropped"), runs.alias("kept"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply keep bitmaps: ``docs`` with the lines left in ``text``, ``n_lines`` (before) and ``n_dropped``.

    Columns of ``docs`` that have one of the two new names are replaced.
    """
    masks = bitmaps.toDF("_mask_id", "_mask_hash", "_mask_dropped", "_mask_kept")
    lines = split_lines(F.col("text"))
    kept = F.array_join(F.flatten(F.transform("_mask_kept", lambda r: F.slice(lines, r["first"] + 1, r["length"]))), "\n")
    return (
        docs.join(masks, F.col("doc_id").eqNullSafe(F.col("_mask_id"))
                  & (F.xxhash64("text") == F.col("_mask_hash")), "left")
        .withColumns({
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce("_mask_dropped", F.lit(0)).cast("long"),
            "text": F.when(F.col("_mask_kept").isNull(), F.col("text")).otherwise(kept),
        })
        .drop(*masks.columns)
    )


def drop_common_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, min_chars: int = 1) -> DataFrame:
    """Drop the lines that at least ``min_docs`` documents share; see keep_bitmaps and drop_lines.

    A null text stays null and counts as one empty line; a text that loses all
    its lines becomes empty.  Rows are never dropped, and an empty table gives
    an empty result.
    """
    return drop_lines(docs, keep_bitmaps(docs.select("doc_id", "text"), min_docs, keep_first, min_chars))

"""Prepare a text corpus for training: from raw documents to packed windows.

Every stage takes (spark, docs, root) and works on all that the stage before it
kept.  ``run`` applies them to the ``documents`` table and writes the rows
between stages, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import language, lines, mixing, packing, simhash
from pricelens.llm.common import BLANKS, read_table, spread, stored, word_count


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts, texts without letters, and word salads."""
    return language.keep_identified(docs, language.train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of every line that ten or more documents share, keep the first; documents with nothing left go."""
    own = {name: f"_own_{name}" for name in ("n_lines", "n_dropped") if name in docs.columns}
    cleaned = lines.drop_common_lines(docs.withColumnsRenamed(own), min_docs=10, keep_first=True)
    left = cleaned.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(BLANKS)) != "")).drop("n_lines", "n_dropped")
    left = left.withColumnsRenamed({new: name for name, new in own.items()})
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


#: Tells documents apart whose ids are missing or repeated; only copies of a whole row share it.
_ROW = "xxhash64(doc_id, text)"


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, ids that are missing last."""
    keyed = docs.withColumn("_row", F.expr(_ROW))
    groups = stored(simhash.near_duplicates(
        keyed.select(F.col("_row").alias("doc_id"), "text"), words_per_shingle=4, max_distance=4).select("doc_id", "component_id"), "groups")
    ids = keyed.select("_row", F.col("doc_id").alias("id")).join(spread(groups.distinct()), F.col("_row") == F.col("doc_id"))
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.isnull("id").alias("none"), "id", "_row")).alias("first"))
    kept = first.select("first._row").join(spread(groups.groupBy(F.col("doc_id").alias("_row")).agg(F.count("*").alias("_copies"))), "_row")
    chosen = keyed.join(spread(kept), "_row")
    once = chosen.where("_copies = 1")
    if not kept.where("_copies > 1").isEmpty():
        once = once.unionByName(chosen.where("_copies > 1").dropDuplicates(["doc_id", "text"]))
    return once.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources share the words by their weights."""
    keyed = docs.withColumn("_row", F.expr(_ROW))
    sizes = stored(keyed.select(F.col("_row").alias("doc_id"), "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixing.mix(sizes, mixing.cyclic_weights(sizes))
    copies = mixed.groupBy(F.col("doc_id").alias("_row")).agg(F.max("copies").alias("_times")).where("_times > 0")
    return keyed.join(spread(copies), "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into windows of 2048 words; copies of a text never share one."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("cluster"))
    return packing.pack(stored(sized, "sizes"), capacity=2048)


STAGES = [
    ("language identification", identify_languages),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("window packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; returns the pieces in their windows (see packing.pack)."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

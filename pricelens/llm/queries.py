"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    clustering, keyword_search, language, lines, mixing, neighbours, packing, personal_data, setsketch, simhash, spotsigs, tokens,
)
from pricelens.llm.common import read_table, stored, word_count
from pricelens.llm.ordering import map_with_next
from pricelens.session import fresh_dir


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents whose word-shingle fingerprints differ in a few bits.

    The fingerprint is given as 16 hexadecimal digits.
    """
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), words_per_shingle=4, max_distance=4)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Drop the lines that ten or more documents share; per document, what went and a digest of what stays."""
    cleaned = lines.drop_common_lines(read_table(spark, root, "documents").select("doc_id", "text"), min_docs=10)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents so that the sources share the words by weights 5, 2, 1 in turn of their names."""
    sizes = stored(
        read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix(sizes, mixing.cyclic_weights(sizes)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the plainly matched kinds, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    plain = personal_data.KINDS[:4]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    return found.select(
        "doc_id", *counts, F.sha2(joined(of(*plain)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files and check them by reading: place, length and checksum of each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = fresh_dir(spark, "tokens")
    tokens.write_tokens(read_table(spark, root, "documents"), path, os.path.join(folder, "byte_bpe_50k.json"))
    return tokens.token_digests(spark, path)


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint each document and an edited form, whose second half comes from the next document.

    Shows how far a fingerprint survives a large edit, and how unlike it is to
    a neighbour's.
    """

    def compare(doc_id: int, text: str, following: str) -> tuple:
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own, changed, other = map(spotsigs.signatures, (text, edited, following))
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), spotsigs.encoded(own), spotsigs.encoded(changed),
                spotsigs.likeness(own, changed), spotsigs.likeness(own, other))

    return map_with_next(
        read_table(spark, root, "documents"), compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into windows of 2048 words, exact copies apart."""
    text = F.col("text")
    sized = read_table(spark, root, "documents").select(
        "doc_id", "source", word_count(text).alias("size"), F.xxhash64("text").alias("cluster"))
    return packing.pack(stored(sized, "sizes"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language by a model that is fitted on four fifths of the documents."""
    docs = read_table(spark, root, "documents")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))  # a row without an id is never learned from
    model = language.train(docs.where(fold != 0))
    found = language.predict(docs, model)
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    table = read_table(spark, root, "embeddings").withColumnRenamed("embedding", "vec")
    return neighbours.nearest(table, F.col("vec_id") % 100 == 0, count=10)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all sound embeddings around 16 centroids, with the distances' sums and a digest of each centroid."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    cells = clustering.whole_cells(vectors, dimensions=64, scale=64)
    seeds = clustering.seed_centroids(cells, count=16)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(seeds):
        return spark.createDataFrame([], schema)
    assigned, centroids = clustering.cluster(cells, seeds, rounds=3)
    assigned = stored(assigned, "clusters")
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    of_cluster = sums.join(spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string"), "cluster")
    of_all = assigned.agg(F.sum("distance")).first()[0]
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(of_all).cast("long").alias("inertia"),
        "centroid_sha256")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rarity of the shared terms."""
    return keyword_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), count=10)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents that share 85 % of their three-word shingles, directly or by a chain of others."""
    return setsketch.near_copies(read_table(spark, root, "documents"), words_per_shingle=3, percent=85)

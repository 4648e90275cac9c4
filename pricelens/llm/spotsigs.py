"""Document fingerprints by SpotSigs: chains of content words that follow common words."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import stored
from pricelens.llm.setsketch import prefix_pairs

#: Common words of English, German, French and Spanish that anchor a signature.
COMMON_WORDS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im ist mit nicht und von zu
au dans de des du en est et il la le les pas pour que qui un une
con del el es las lo los no para por se su una y
""".split())
CHAIN = 2
QUIET = 8

_WORD = re.compile(r"\w+")


def signatures(text: str | None, chain: int = CHAIN) -> np.ndarray:
    """The set of signatures of a text, as sorted 32-bit hashes.

    A signature is a common word with the next ``chain`` content words; at the
    end of the text a chain may be shorter.  Where no common word has come for
    ``QUIET`` words, as in lists, every content word starts a chain.  So what a
    stretch of text adds depends on that stretch alone.  A text without words
    has no signature.
    """
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint32)
    hashes = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
    common = np.fromiter(map(COMMON_WORDS.__contains__, words), bool, len(words))
    content = np.concatenate((hashes[~common], np.zeros(chain, np.uint64)))
    place = np.arange(len(words))
    quiet = place - np.maximum.accumulate(np.where(common, place, -QUIET)) >= QUIET
    before = np.cumsum(~common)  # content words up to each place
    anchors = np.concatenate((hashes[common], np.zeros(np.count_nonzero(quiet), np.uint64)))
    after = np.concatenate((before[common], before[quiet] - 1))
    found = anchors
    for step in range(chain):
        found = (found ^ content[after + step]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return np.unique((found >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 at once if their lengths rule out ``at_least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < at_least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= at_least else 0.0


def encoded(found: np.ndarray) -> str:
    """The signature set as text: base64 of its sorted little-endian 32-bit hashes."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def signature_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (a name of the signature set; null if it is empty) and ``shingles`` (the set) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [signatures(text.as_py()).astype(np.int64) for text in batch.column(1)]
            names = [int(np.array(xxhash.xxh64_intdigest(s.tobytes()), np.uint64).view(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "node", "shingles"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, node bigint, shingles array<bigint>")


def similar_documents(docs: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Find all documents whose signature sets have a Jaccard similarity of ``percent`` or more.

    Returns the members (``doc_id`` and ``node``, one row per document) and the
    links between different sets (``a``, ``b`` and their ``similarity``).
    Documents with equal sets share a node, so copies make no links.

    Sets are dealt to classes of similar length, as sets of very different
    lengths can't be alike, and compared only where they share one of their
    rarest signatures; every link is found, and confirmed on the whole sets.
    Texts without words, null included, have no node.  Repeated and null ids are
    members like others; an empty table gives empty results.
    """
    made = stored(signature_sets(docs), "signatures")
    sets = made.where("node IS NOT NULL").select("node", "shingles").dropDuplicates(["node"])
    pairs = prefix_pairs(sets.withColumn("root", F.col("node")), percent)
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
    alike = both.withColumn("either", F.expr("size(x) + size(y) - shared")).where(f"100 * shared >= {percent} * either")
    return made.select("doc_id", "node"), alike.select("a", "b", (F.col("shared") / F.col("either")).alias("similarity"))

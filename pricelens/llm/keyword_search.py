"""Ranked keyword search without a document index: one automaton of all query terms reads the documents' text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import lower_ascii, stored

#: Characters of different query terms that one automaton may hold; more queries are searched in several passes.
AUTOMATON_CHARS = 8_000_000
#: Documents whose scores are held at once are this number divided by the number of queries.
SCORE_CELLS = 200_000

#: A term is a run of ASCII digits, ASCII letters and any characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def query_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and ``uses`` (repeats included) of every item's text."""
    text = lower_ascii(F.col("text").cast("string"))
    term = F.explode(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    return items.select("item_id", "text").distinct().select("item_id", term.alias("term")).groupBy("item_id", "term").agg(
        F.count("*").alias("uses"))


def _counted(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document with any term: ``n`` (all its terms), and which of ``terms`` it holds how often.

    Every term stands in the automaton between two spaces, and so does every
    term of a text, so only whole terms match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(shared.value):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        for batch in batches:
            ids, sizes, found = [], [], []
            for at, text in enumerate(batch.column(1)):
                spaced = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(_SPACED)
                size = len(spaced.split())
                if size:
                    guarded = f" {spaced.decode('utf-8', 'surrogatepass')} "
                    ids.append(at)
                    sizes.append(size)
                    found.append(Counter(map(itemgetter(1), automaton.iter(guarded))))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(ids)), pa.array(sizes, pa.int64()),
                     pa.array([list(c) for c in found], pa.list_(pa.int32())),
                     pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))],
                    ["doc_id", "n", "terms", "uses"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, uses array<bigint>")


class _Best:
    """The best documents of every query seen so far; memory is bounded by ``count`` rows a query."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.enough = np.ones(queries, np.int64)  # a score must reach this to count
        self.rows = np.empty((4, 0), np.int64)  # query, score, whether the id is null, id

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        doc, query = np.nonzero(scores >= self.enough)
        if not len(doc):
            return
        missing, known = ids.is_null().to_numpy(False), ids.fill_null(0).to_numpy()
        new = np.stack([query, scores[doc, query], missing[doc].astype(np.int64), known[doc]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
        self.rows = rows[:, rank < self.count]
        last = rows[:, rank == self.count - 1]
        self.enough[last[0]] = last[1]


def _ranked(counted: DataFrame, queries: int, uses: list[tuple[int, int, int]], weights: np.ndarray,
            length: Column, count: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each task's best documents of every query.

    ``uses`` lists (term, query, how often the query has the term) in the
    terms' order, so that what a document holds leads straight to the queries.
    """
    term, query, times = np.array(uses, np.int64).reshape(-1, 3).T
    first = np.searchsorted(term, np.arange(len(weights) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(queries, count)
        step = max(1, SCORE_CELLS // queries)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                held, tf = part.column("terms").flatten().to_numpy(), part.column("uses").flatten().to_numpy()
                doc = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                damp = 8 * part.column("length").to_numpy()[doc]
                value = weights[held] * ((1_000_000_000 * tf) // (1000 * tf + damp))
                # one entry for every query that has the term
                repeats = first[held + 1] - first[held]
                offset = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                use = np.repeat(first[held], repeats) + offset
                scores = np.zeros((part.num_rows, queries), np.int64)
                np.add.at(scores, (np.repeat(doc, repeats), query[use]), np.repeat(value, repeats) * times[use])
                best.add(scores, part.column("doc_id"))
        found, score, missing, ids = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(ids, mask=missing.astype(bool)), pa.array(score)], ["query", "doc_id", "score"])

    return counted.select("doc_id", "terms", "uses", length.alias("length")).mapInArrow(
        run, "query bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, block: DataFrame, count: int) -> DataFrame:
    rows = block.collect()  # at most about AUTOMATON_CHARS of terms
    terms = sorted({row.term for row in rows})
    queries = list(dict.fromkeys(row.item_id for row in rows))
    term_at, query_at = ({x: n for n, x in enumerate(xs)} for xs in (terms, queries))
    uses = sorted((term_at[row.term], query_at[row.item_id], row.uses) for row in rows)
    counted = stored(_counted(docs, terms), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = np.zeros(len(terms), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)
    length = F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms}L")
    best = _ranked(counted, len(queries), uses, weights, length, count)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    names = docs.sparkSession.createDataFrame(
        list(enumerate(queries)), f"query bigint, item_id {block.schema['item_id'].dataType.simpleString()}")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` highest-scoring documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A term that a document holds adds its rarity, damped by how often the
    document has it and by the document's length (all in whole numbers).  Equal
    scores go by ascending doc_id, null ids last.  Items that match nothing, or
    have no terms, give no rows.  A repeated item row counts once; rows of one
    item_id with different texts are searched as one item.  Repeated documents
    are ranked one by one.  Documents without terms, null texts included, count
    for nothing.  Either table may be empty.

    The items are dealt to as few passes as keep an automaton within
    ``AUTOMATON_CHARS``; each pass reads every document once.
    """
    terms = stored(query_terms(items), "query-terms")
    chars = terms.agg(F.sum(F.length("term") + 2)).first()[0]
    if chars is None:
        return docs.sparkSession.createDataFrame(
            [], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    blocks = -(-chars // AUTOMATON_CHARS)
    result = None
    for number in range(blocks):
        block = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        if blocks > 1 and block.isEmpty():
            continue
        found = _search_block(docs, block, count)
        result = found if result is None else result.unionByName(found)
    return result

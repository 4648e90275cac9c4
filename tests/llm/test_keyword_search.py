"""Keyword search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from pricelens.llm import keyword_search
from pricelens.llm.queries import benchmark_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, count=10):
    words = {}
    for n, (_, text) in enumerate(docs):
        found = Counter(TERM.findall((text or "").translate(UPPER)))
        if found:
            words[n] = found
    total = sum(sum(c.values()) for c in words.values())
    holders = Counter(t for c in words.values() for t in c)
    result = []
    for item, text in items:
        scored = []
        for n, held in words.items():
            m = 25 + 75 * sum(held.values()) * len(words) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(words) + 2) / (2 * holders[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m))
                for t in TERM.findall((text or "").translate(UPPER)) if t in held)
            if score:
                scored.append((-score, docs[n][0] is None, docs[n][0]))
        result += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:count], 1)]
    return sorted(result)


def run(spark, path, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "7 AS n", "'x' AS terms").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS query").write.parquet(f"{path}/benchmark.parquet")
    return sorted(tuple(r) for r in benchmark_search(spark, str(path)).collect())


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    words = ["Apfel", "apfel", "straße", "ÄRA", "ära", "x1", "x", "1", "the", "The", "漢字", "naïve", "a", "aa", "a a", "\U0001f600"]
    breaks = [" ", ", ", "\n", "-", "_", "\x7f", "\x00", "@"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice(breaks) for _ in range(n))

    docs = [(n, text(rng.randrange(1, 40))) for n in range(200)]
    docs += [(200, None), (201, ""), (202, " ,;\n"), (203, "the " * 50_000), (204, docs[3][1]), (3, docs[3][1]), (None, docs[4][1])]
    items = [(n, text(rng.randrange(1, 12))) for n in range(12)] + [(50, None), (51, "--"), (52, "unheard"), (53, "a a a")]
    return docs, items


def test_search_equals_a_plain_version(spark, tmp_path, monkeypatch, tables):
    monkeypatch.setattr(keyword_search, "SCORE_CELLS", 300)  # several steps per batch
    docs, items = tables
    assert run(spark, tmp_path, docs, items + items[:2]) == plain_search(docs, items)


def test_queries_in_several_passes(spark, tmp_path, monkeypatch, tables):
    monkeypatch.setattr(keyword_search, "AUTOMATON_CHARS", 120)
    docs, items = tables
    assert run(spark, tmp_path, docs, items) == plain_search(docs, items)


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path / "docs", [], [(1, "a")]) == []
    assert run(spark, tmp_path / "items", [(1, "a")], []) == []

"""Near-duplicate groups of a corpus are joined on the executors, whatever size the tables seem to have."""

import random

import corpus_pipeline
from pricelens.llm import simhash
from pricelens.llm.components import connected_components


def _plan(frame, capsys):
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def _documents(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(30)]
    return spark.createDataFrame([(n, text) for n, text in enumerate(texts + [f"{t} end" for t in texts])], "doc_id long, text string")


def test_fingerprints_and_groups_are_not_sent_through_the_driver(spark, capsys):
    prints = spark.range(40).selectExpr("id * 3 AS fingerprint")
    pairs = simhash.close_fingerprints(prints, 4)
    chain = connected_components(spark.range(60).selectExpr("id AS a", "id + 1 AS b"))
    for frame in (pairs, chain, simhash.near_duplicates(_documents(spark))):
        assert "Broadcast" not in _plan(frame, capsys)
    assert {tuple(r) for r in pairs.collect()} == {
        (a, b) for b in range(0, 120, 3) for a in range(0, b, 3) if (a ^ b).bit_count() <= 4}
    assert {r.root for r in chain.collect()} == {chain.first().root}


def test_corpus_stages_join_on_the_executors(spark, capsys):
    docs = _documents(spark).selectExpr("*", "'web' AS source")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert "Broadcast" not in _plan(kept, capsys)
    assert kept.count() < docs.count() and kept.join(docs, kept.columns, "left_anti").isEmpty()

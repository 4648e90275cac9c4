"""Fingerprints of documents and the search for similar ones, against plain versions."""

import hashlib
import random

from pricelens.llm import spotsigs
from pricelens.llm.queries import edited_fingerprints

CONTENT = [f"word{n}" for n in range(300)]


def _text(seed, size, common=True):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "and", "of"]) if common and n % 4 == 0 else rng.choice(CONTENT) for n in range(size))


def _edited(text, seed, edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(CONTENT)
    return " ".join(words)


def test_similar_documents_equal_all_pairs(spark):
    texts = [_text(n, 30 + n) for n in range(40)] + [_edited(_text(1, 120), n, n % 12) for n in range(60)]
    texts += [_text(5, 200, common=False), _edited(_text(5, 200, common=False), 1, 4), None, "", "!!", texts[0], texts[0].upper(), "one"]
    rows = list(enumerate(texts)) + [(None, texts[3]), (3, texts[3])]
    members, links = spotsigs.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node"), 80)
    node = {r.doc_id: r.node for r in members.collect() if r.doc_id is not None}
    assert members.count() == len(rows)
    found = {tuple(sorted((r.a, r.b))): r.similarity for r in links.collect()}
    sets = {node[n]: set(spotsigs.signatures(t).tolist()) for n, t in enumerate(texts) if node[n] is not None}
    assert len(sets) == len({frozenset(s) for s in sets.values()})
    wanted = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    assert found == {pair: share for pair, share in wanted.items() if share >= 0.8} and len(found) > 50


def test_word_lists_keep_their_likeness():
    text = _text(3, 300, common=False)
    for added in ("", " the"):  # a single common word must not switch the rest off
        half = text[:len(text) // 2] + added + " " + _text(4, 150)
        assert spotsigs.likeness(spotsigs.signatures(text), spotsigs.signatures(half)) > 0.25


def test_edited_texts_take_their_end_from_the_next_document(spark, tmp_path):
    rows = [(7, _text(1, 50)), (2, "héllo wörld of the 𠮷"), (40, None), (9, ""), (30, _text(2, 90)), (50, _text(1, 50))]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in edited_fingerprints(spark, str(tmp_path)).collect()}
    rows = [(i, t or "") for i, t in sorted(rows)]
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, other = (set(spotsigs.signatures(t).tolist()) for t in (text, edited, following))
        assert set(spotsigs.decoded(row.fingerprint).tolist()) == own
        assert row.near_edited == (len(own & changed) / len(own | changed) if own | changed else 1.0)
        assert row.near_next == (len(own & other) / len(own | other) if own | other else 1.0)
    assert found[7].fingerprint == found[50].fingerprint
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert edited_fingerprints(spark, f"{tmp_path}/none").count() == 0

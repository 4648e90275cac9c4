"""The corpus stages one by one on small made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_dropped long"
ENGLISH, GERMAN = "the quick brown fox jumps over lazy dogs and rivers", "der schnelle braune fuchs springt über den faulen hund"


def _text(seed, size=60, words=None):
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split() if words else [f"w{n}" for n in range(500)]) for _ in range(size))


def _docs(spark, rows):
    """rows: (doc_id, text, source)"""
    full = [(i, t, "xx", s, None if t is None else len(t), 77) for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def _stage(spark, name, docs):
    made = dict(pipeline.STAGES)[name](spark, docs, "")
    if name != "window packing":
        assert made.columns == docs.columns
        assert {r.n_dropped for r in made.select("n_dropped").distinct().collect()} <= {77}
    return made.collect()


def test_language_stage_drops_what_has_no_language(spark):
    rows = [(n, _text(n, 40, (ENGLISH, GERMAN)[n % 2]), "a") for n in range(60)]
    docs = _docs(spark, rows + [(100, None, "a"), (101, "", "a"), (102, "123 ?! 77", "a"), (None, rows[0][1], None)])
    docs = docs.withColumn("lang", docs.doc_id.cast("int") % 2)
    kept = _stage(spark, "language identification", docs.withColumn("lang", docs.lang.cast("string")))
    assert sorted(map(str, (r.doc_id for r in kept))) == sorted(map(str, [*range(60), None]))


def test_line_stage_keeps_the_first_of_each_common_line(spark):
    rows = [(n, f"own {n}\nshared line", "a") for n in range(12)] + [(20, "shared line", "a"), (21, None, "a"), (None, "own\nshared line", "a")]
    kept = {r.doc_id: r for r in _stage(spark, "line de-duplication", _docs(spark, rows))}
    assert sum("shared" in (r.text or "") for r in kept.values()) == 1
    assert 20 not in kept and kept[21].text is None and kept[5].n_chars == len(kept[5].text)
    assert {*range(12), 21, None} == set(kept)


def test_one_document_of_each_group_stays(spark):
    base = _text(1, 300)
    rows = [(5, base, "a"), (3, base, "b"), (9, base.replace("w1 ", "x ", 1), "a"), (3, base, "b"), (None, base, "a")]
    rows += [(None, _text(2), "a"), (None, _text(3), "a"), (7, _text(4), "a"), (7, _text(5), "a"), (8, None, "a"), (11, "", "a")]
    kept = _stage(spark, "near-duplicate removal", _docs(spark, rows))
    assert sorted((r.doc_id or -1, r.text or "") for r in kept) == sorted(
        [(3, base), (-1, _text(2)), (-1, _text(3)), (7, _text(4)), (7, _text(5)), (8, "")])


def test_sources_meet_their_weights(spark):
    rows = [(n, _text(n, 30 + n % 20), "abc"[n % 3]) for n in range(600)] + [(None, _text(1000), "a"), (1001, None, "b"), (4, _text(4, 34), "b")]
    kept = _stage(spark, "source mixing", _docs(spark, rows))
    words = {s: sum(len((r.text or "").split()) for r in kept if r.source == s) for s in "abc"}
    total = sum(len((t or "").split()) for _, t, _ in rows)
    for source, weight in zip("abc", (5, 2, 1)):
        assert words[source] == pytest.approx(total * weight / 8, rel=0.12)
    assert max(sum(r.doc_id == n for r in kept) for n in range(600) if n != 4) <= 3


def test_windows_hold_every_word_once(spark):
    rows = [(n, _text(n, 1 + 37 * n % 900), "ab"[n % 2]) for n in range(200)] + [(300, _text(7, 5000), "a"), (301, None, None), (302, "", "a"), (None, "x y", "b")]
    pieces = _stage(spark, "window packing", _docs(spark, rows))
    sizes = {n: len((t or "").split()) for n, t, _ in rows}
    held, windows = {}, {}
    for p in pieces:
        held[p.doc_id] = held.get(p.doc_id, 0) + p.length
        if p.window is not None:
            windows.setdefault(p.window, []).append((p["at"], p["at"] + p.length))
    assert held == sizes
    for spans in windows.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, name):
    assert _stage(spark, name, _docs(spark, [])) == []

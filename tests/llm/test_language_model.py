"""Training of the language model: its sample and its transitions."""

import random

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm import language
from pricelens.llm.queries import document_languages

SOUNDS = {"xx": ["ba", "bo", "bi", "sha"], "yy": ["ku", "ke", "ki", "sha"], "zz": ["mo", "na", "ti", "sha"]}


def _text(name, words, seed):
    rng = random.Random(f"{name}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[name], k=3)) for _ in range(words))


def test_sample_is_bounded_and_has_rare_languages(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("common words here").alias("text"), F.lit("xx").alias("lang"))
    rare = spark.createDataFrame([(n, "word " * 5000, "yy") for n in range(3)] + [(None, "x", "zz"), (5, None, "zz"), (6, "x", None)],
                                 "doc_id long, text string, lang string")
    found = language.training_sample(rows.unionAll(rare), per_language=200, most_words=50).collect()
    sizes = {name: [len(r.text.split()) for r in found if r.lang == name] for name in ("xx", "yy", "zz")}
    assert 130 < len(sizes["xx"]) < 280
    assert sizes["yy"] == [50] * 3 and sizes["zz"] == [1]
    assert len({r.text for r in found}) == 3


def test_transitions_follow_how_often_the_language_changes(monkeypatch):
    # most words are used in both languages, so only their neighbours tell which one it is
    texts = [(" ".join(random.Random(n).choices(["shasha", "sha", _text(name, 1, n)], k=60)), name) for name in ("xx", "yy") for n in range(20)]
    stay = {}
    for every in (2, 40):
        monkeypatch.setattr(language, "_SWITCH_EVERY", every)
        made = language.fit(texts, chains=200).transitions
        stay[every] = float(np.diag(made).mean() - made[~np.eye(2, dtype=bool)].mean())
    assert stay[40] > stay[2] + 0.5


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rows = [(n, _text(("xx", "yy", "zz")[n % 3], 20 + n % 30, n), ("xx", "yy", "zz")[n % 3]) for n in range(300)]
    rows += [(900, None, "xx"), (901, "12 !!", "yy"), (902, _text("xx", 20_000, 1), None), (903, "", None), (5, rows[5][1], "zz")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    frame.selectExpr("*", "'x' AS lang_pred", "1 AS score").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert {r.lang_pred for r in found if r.doc_id in (900, 901, 903)} == {"und"}
    assert {r.lang_pred for r in found if r.doc_id == 902} == {"xx"}
    truth = {n: name for n, _, name in rows[:300]}
    held = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out and r.doc_id < 300]
    assert len(held) > 30 and np.mean(held) > 0.97
    assert all(0 <= r.score <= 1 for r in found)

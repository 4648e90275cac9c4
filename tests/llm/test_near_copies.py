"""Near copies by shared shingles against a comparison of all pairs."""

import random

import numpy as np
import pytest

from pricelens.llm import setsketch
from pricelens.llm.queries import near_copy_groups

BLANKS = " \t\n\x0b\x0c\r"


def plain_groups(rows, k=3, percent=85):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else " " if c in BLANKS else c for c in text or "").split(" ")
        words = [w for w in words if w]
        n = min(k, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[find(i)] = find(j)
    smallest = {}
    for n, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(n)] = min(doc_id, smallest.get(find(n), doc_id))
    result = []
    for n, (doc_id, _) in enumerate(rows):
        component = smallest.get(find(n))
        result.append((doc_id, len(sets[n]), component, component is not None and component == doc_id))
    return sorted(result, key=str)


def run(spark, path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS component_id").write.parquet(
        f"{path}/documents.parquet")
    return sorted((tuple(r) for r in near_copy_groups(spark, str(path)).collect()), key=str)


def edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("small_bucket", [16, 3])
def test_groups_equal_all_pairs(spark, tmp_path, monkeypatch, small_bucket):
    monkeypatch.setattr(setsketch, "SMALL_BUCKET", small_bucket)
    rng = random.Random(11)
    words = [f"w{n}" for n in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(60)]
    base = rng.choices(words, k=150)
    texts += [edited(rng, base, n % 9) for n in range(120)]  # one large group: some copies link, some only nearly
    chain = rng.choices(words, k=120)
    for _ in range(30):  # each links to the next one only
        chain = edited(rng, chain, 3).split()
        texts.append(" ".join(chain))
    texts += [texts[0], texts[0].upper(), None, None, "", " \n", "one", "One", "one two", "two one", "\xa0", "ÉTÉ", "été", "word " * 60_000]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = list(zip(order, texts)) + [(order[3], texts[3]), (order[3], texts[4]), (None, texts[5]), (None, "alone here"), (None, None)]
    assert run(spark, tmp_path, rows) == plain_groups(rows)


def test_group_of_copies_makes_few_pairs(spark, tmp_path, monkeypatch):
    tested = []

    def counted(df, name, stored=setsketch.stored):
        out = stored(df, name)
        tested.extend(out.collect() if name == "candidates" else [])
        return out

    monkeypatch.setattr(setsketch, "stored", counted)
    rng = random.Random(3)
    base = [f"w{n}" for n in range(600)]
    rows = [(n, edited(rng, base, 1)) for n in range(15)]
    assert run(spark, tmp_path, rows) == plain_groups(rows)
    assert len(tested) < 60  # all pairs would be 105


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []) == []


def test_registers_merge_and_tell_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 4000).astype(np.uint64)
    a, b = pool[:3000], pool[1000:]
    merged = np.maximum(setsketch.registers(a), setsketch.registers(b))
    assert (merged == setsketch.registers(pool)).all()
    agree = np.mean([np.mean(setsketch.registers(a + np.uint64(n)) == setsketch.registers(b + np.uint64(n))) for n in range(50)])
    assert abs(agree - 0.5) < 0.02


def test_starts_of_sets_miss_no_pair(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**62, 90)
    sets = [np.append(rng.permutation(base)[:rng.integers(60, 91)], rng.integers(0, 2**62, rng.integers(0, 12))) for _ in range(80)]
    sets += [base[:n] for n in range(1, 12)]
    rows = [(n, n % 50, [int(x) for x in s]) for n, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "node long, root long, shingles array<bigint>")
    found = {tuple(r) for r in setsketch.prefix_pairs(frame, 85).collect()}
    near = {(i, j) for j in range(len(sets)) for i in range(j)
            if i % 50 != j % 50 and 100 * len({*sets[i]} & {*sets[j]}) >= 85 * len({*sets[i]} | {*sets[j]})}
    assert near and near <= found

"""Clustering of vectors against a plain version that compares every vector with every centroid."""

import hashlib

import numpy as np
import pytest

from pricelens.llm import clustering
from pricelens.llm.queries import embedding_clusters


def plain_clusters(rows, dimensions=64):
    """The same clustering in whole Python numbers."""
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(3):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for _, n, _ in found}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, inertia[n], sum(inertia.values()), digests[n]) for i, n, d in found), key=str)


def run(spark, tmp_path, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'x' AS id", "0 AS cluster")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    return sorted((tuple(r) for r in embedding_clusters(spark, str(tmp_path)).collect()), key=str)


def test_clusters_equal_a_plain_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 64))
    rows = [(n, [float(np.float32(x)) for x in centres[n % 6] + rng.normal(size=64) * 0.2]) for n in range(300)]
    rows += [(n, rows[0][1]) for n in range(300, 400)]  # one vector that many rows share
    rows += [(5, rows[5][1]), (5, rows[5][1]), (None, rows[7][1])]  # repeated rows and a missing id
    bad = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [float("nan")] + [0.5] * 63, [float("-inf")] + [0.5] * 63]
    rows += [(1000 + n, v) for n, v in enumerate(bad)]
    found = run(spark, tmp_path, rows)
    assert len(found) == 403
    assert found == plain_clusters(rows)


def test_few_vectors_and_none(spark, tmp_path):
    rows = [(n, [float(n)] * 64) for n in range(3)]
    assert run(spark, tmp_path / "few", rows) == plain_clusters(rows)
    assert run(spark, tmp_path / "none", [(1, None)]) == []


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    side = range(1 << bits)
    cells = np.array(np.meshgrid(*[side] * dimensions)).reshape(dimensions, -1).T
    keys = clustering.hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    ordered = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()

"""Nearest vectors against a comparison with all rows, with the graph built from several parts."""

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm import neighbours
from pricelens.llm.queries import nearest_vectors


def _truth(ids, vectors, query, count):
    dist = np.sqrt(((vectors - vectors[ids.index(query)]) ** 2).sum(axis=1))
    order = sorted((d, i) for d, i in zip(dist.tolist(), ids) if i != query)
    return order[:count]


def test_graph_of_several_parts_finds_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_NODES", 400)
    made = np.random.default_rng(7).normal(size=(3000, 16)).astype(np.float32)
    made[2999] *= 1e6  # one vector of quite another size
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(made)], "vec_id long, vec array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0, count=10).collect()
    found = {}
    for row in got:
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    hits, wide = 0, made.astype(float)
    for query in range(0, 3000, 50):
        truth = _truth(list(range(3000)), wide, query, 10)
        rows = sorted(found[query])
        assert [r[0] for r in rows] == list(range(1, 11))
        hits += len({r[1] for r in rows} & {i for _, i in truth})
    assert hits / 600 > 0.95


def test_repeated_rows_hide_no_equal_vector(spark, tmp_path):
    rows = [(n, [float(n), 1.0]) for n in range(5)] + [(5, [9.0, 9.0])] * 12 + [(n, [9.0, 9.0]) for n in (6, 7, 8)] + [(100, [9.0, 9.0])]
    rows += [(None, [9.0, 9.0]), (200, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS node").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r) for r in nearest_vectors(spark, str(tmp_path)).collect())
    assert [r[2] for r in got if r[0] == 100] == [5, 6, 7, 8, 4, 3, 2, 1, 0]
    assert [r[3] for r in got if r[0] == 100][:4] == [0.0] * 4
    assert [r[2] for r in got if r[0] == 0][:5] == [1, 2, 3, 4, 5]

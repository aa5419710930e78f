"""Whitened vectors against NumPy, and what whitening promises."""

import numpy as np
from pyspark.sql import functions as F

from cradle.llm.whitening import embedding_whitening, finite_vectors, whiten

VECTORS = "vec_id long, embedding array<float>, index string, row int, width double"


def made_up_vectors(n=400, width=7):
    rng = np.random.Generator(np.random.PCG64(5))
    x = rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) + 3
    x[n // 2:n // 2 + n // 10] = x[n // 2]  # repeated rows
    return x.astype(np.float32)


def table(spark, x, more=()):
    rows = [(i, row.tolist(), "a", 1, 0.5) for i, row in enumerate(x)]
    return spark.createDataFrame([*rows, *((i, row, "a", 1, 0.5) for i, row in more)], VECTORS)


def expected(x, components):
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return centred @ vectors / np.sqrt(values), values


def test_equals_numpy_in_one_matrix_and_in_several(spark):
    x = made_up_vectors()
    for rows_per_matrix in (1 << 30, 150):
        rows, explained, error = whiten(table(spark, x), "embedding", [F.col("vec_id")], components=5, rows_per_matrix=rows_per_matrix)
        assert rows.columns == ["vec_id", "embedding", "index", "row", "width", "whitened"]
        got = np.array([r.whitened for r in rows.orderBy("vec_id").collect()])
        wanted, values = expected(x.astype(float), 5)
        assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-8)
        assert np.allclose(explained, values / np.cov(x.astype(float).T, bias=True).trace())
        assert error < 1e-9 and np.allclose(got.T @ got / len(x), np.eye(5), atol=1e-9)


def test_unusable_vectors_go(spark):
    x = made_up_vectors(30, 3)
    bad = [(100, None), (101, []), (102, [1.0, None, 2.0]), (103, [1.0, float("nan"), 2.0]), (104, [1.0, float("inf"), 2.0]), (105, [1.0, 2.0])]
    assert sorted(r.vec_id for r in finite_vectors(table(spark, x, bad)).collect()) == list(range(30))


def test_components_without_variance_are_left_out(spark):
    x = made_up_vectors(60, 4)
    x[:, 3] = x[:, 0] * 2
    x[:, 2] = 7
    rows, explained, _ = whiten(table(spark, x), "embedding", [F.col("vec_id")])
    assert len(explained) == 2 and {len(r.whitened) for r in rows.collect()} == {2}
    for same in (x[:0], x[:1], x[:1].repeat(9, 0)):
        rows, explained, _ = whiten(table(spark, same), "embedding", [F.col("vec_id")])
        assert len(explained) == 0 and [r.whitened for r in rows.collect()] == [[]] * len(same)


def test_whole_number_digest(spark, scratch_dir):
    x = made_up_vectors(80, 5)
    table(spark, x, [(500, None)]).write.parquet(f"{scratch_dir}/embeddings.parquet")
    whole = np.floor(x.astype(float) * 64).astype(np.int64) + 1_000_000
    deviation = ((80 * whole - whole.sum(0)) ** 2).sum(1)
    got = embedding_whitening(spark, scratch_dir).collect()
    assert len(got) == 80 * 5 and all(r.n == 80 and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-4 for r in got)
    table(spark, x[:0]).write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert embedding_whitening(spark, f"{scratch_dir}/none").count() == 0

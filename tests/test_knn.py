"""Exact k-nearest-neighbour search: fixtures with known answers, and the two
search strategies checked against each other and against brute force."""

import random

import numpy as np
import pytest

from cradle.operators import knn

TRAIN = "id long, features array<double>, label string"
QUERY = "id long, features array<double>"


def _train(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in f], l) for i, f, l in rows], TRAIN)


def _query(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in f]) for i, f in rows], QUERY)


def _predict(spark, train, queries, dim, k, method="sql"):
    out = knn.classify(_train(spark, train), _query(spark, queries), dim, k, method=method)
    return {r.query_id: r.predicted_class for r in out.collect()}


@pytest.mark.parametrize("method", ["sql", "blocked"])
def test_two_clusters(spark, method):
    train = [(0, [1.0, 2.0], "A"), (1, [1.5, 1.8], "A"), (2, [5.0, 8.0], "B"), (3, [6.0, 9.0], "B")]
    got = _predict(spark, train, [(10, [1.2, 1.9]), (11, [5.5, 8.5])], 2, 2, method)
    assert got == {10: "A", 11: "B"}
    neigh = knn.nearest(_train(spark, train), _query(spark, [(10, [1.2, 1.9])]), 2, 2, method).collect()
    assert [(r.train_id, round(r.distance, 6), r.rank) for r in sorted(neigh, key=lambda r: r.rank)] == [
        (0, 0.223607, 1), (1, 0.316228, 2)]


@pytest.mark.parametrize("method", ["sql", "blocked"])
@pytest.mark.parametrize("train,k,expected", [
    ([(0, [1], "B"), (1, [-1], "A")], 1, "B"),                 # equal distance: lower id
    ([(0, [2], "A"), (1, [1], "B")], 2, "B"),                  # tied votes: nearer neighbour
    ([(0, [1], "A"), (1, [2], "B"), (2, [2], "B")], 3, "B"),   # votes before nearness
    ([(0, [1], "A"), (1, [2], "B"), (2, [3], "B")], 10, "B"),  # k above the training size
])
def test_tie_rules(spark, method, train, k, expected):
    assert _predict(spark, train, [(9, [0])], 1, k, method) == {9: expected}


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        knn.nearest(_train(spark, [(0, [1], "A")]), _query(spark, [(9, [0])]), 1, 0)


def test_no_queries_gives_empty_result(spark):
    out = knn.classify(_train(spark, [(0, [1], "A")]), spark.createDataFrame([], QUERY), 1, 3)
    assert out.count() == 0
    assert out.columns == ["query_id", "predicted_class", "vote_count"]


def _random_case(seed, n_train, n_query, dim, integral):
    rnd = np.random.default_rng(seed)
    make = (lambda n: rnd.integers(0, 3, size=(n, dim)).astype(float)) if integral else (
        lambda n: rnd.normal(size=(n, dim)))
    tx, qx = make(n_train), make(n_query)
    ids = rnd.permutation(n_train * 3)[:n_train]
    # repeated vectors under new ids, as in the real tables
    tx[-5:] = tx[:5]
    train = [(int(i), list(v), random.Random(int(i)).choice("PQRS")) for i, v in zip(ids, tx)]
    queries = [(1000 + j, list(v)) for j, v in enumerate(qx)]
    return train, queries, tx, qx


def _brute(train, queries, tx, qx, k):
    ids = np.array([t[0] for t in train])
    labels = [t[2] for t in train]
    out = {}
    for qid, q in zip([q[0] for q in queries], qx):
        d = np.sqrt(((tx - q) ** 2).sum(axis=1))
        order = np.lexsort((ids, d))[:k]
        votes = {}
        for rank, idx in enumerate(order):
            n, best = votes.get(labels[idx], (0, rank))
            votes[labels[idx]] = (n + 1, min(best, rank))
        out[qid] = min(votes, key=lambda l: (-votes[l][0], votes[l][1]))
    return out


@pytest.mark.parametrize("integral", [False, True])
def test_strategies_agree_with_brute_force(spark, integral):
    train, queries, tx, qx = _random_case(7, 300, 40, 4, integral)
    want = _brute(train, queries, tx, qx, 5)
    for method in ("sql", "blocked"):
        assert _predict(spark, train, queries, 4, 5, method) == want
    got = knn.classify(_train(spark, train), _query(spark, queries), 4, 5, collapse=True).collect()
    assert {r.query_id: r.predicted_class for r in got} == want


def test_blocked_neighbours_equal_sql_neighbours(spark, monkeypatch):
    train, queries, _, _ = _random_case(3, 500, 60, 16, False)
    monkeypatch.setattr(knn, "TRAIN_BLOCK_ROWS", 120)
    monkeypatch.setattr(knn, "QUERY_BLOCK_ROWS", 25)
    t, q = _train(spark, train), _query(spark, queries)
    a = sorted(tuple(r) for r in knn.nearest(t, q, 16, 5, "sql").collect())
    b = sorted(tuple(r) for r in knn.nearest(t, q, 16, 5, "blocked").collect())
    assert a == b


def test_every_block_meets_every_other_in_separate_partitions(spark, monkeypatch):
    train, queries, tx, qx = _random_case(6, 900, 50, 4, False)
    monkeypatch.setattr(knn, "TRAIN_BLOCK_ROWS", 150)
    monkeypatch.setattr(knn, "QUERY_BLOCK_ROWS", 20)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small partitions are joined to one
    try:
        assert _predict(spark, train, queries, 4, 5, "blocked") == _brute(train, queries, tx, qx, 5)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("scale,shift", [(1.0, 1e6), (1e200, 0.0), (1e-30, 0.0), (1.0, 0.0)])
def test_offered_rows_equal_a_full_sort(monkeypatch, scale, shift):
    rnd = np.random.default_rng(8)
    monkeypatch.setattr(knn, "CHUNK_CELLS", 5_000)
    monkeypatch.setattr(knn, "MOST_CANDIDATES", 300)
    points, vectors = (rnd.integers(0, 9, size=(n, 3)) / 7 * scale + shift for n in (3_000, 90))  # many ties
    ids, times, asked = rnd.permutation(3_000), np.sort(rnd.integers(0, 50, 3_000)), np.sort(rnd.integers(-1, 52, 90))
    everything, known = knn.Nearest(vectors, 6), knn.Nearest(vectors, 6, asked)
    for start in range(0, 3_000, 700):
        part = slice(start, start + 700)
        everything.offer(ids[part], ids[part].astype(str).astype(object), points[part])
        known.offer(ids[part], ids[part].astype(str).astype(object), points[part], times[part])
    for i, vector in enumerate(vectors):
        with np.errstate(over="ignore"):
            far = np.sqrt(sum((points[:, j] - vector[j]) ** 2 for j in range(3)))
        for best, some in ((everything, np.arange(3_000)), (known, np.flatnonzero(times < asked[i]))):
            order = some[np.lexsort((ids[some], far[some]))][:6]
            found = ~np.isnan(best.far[i])
            assert list(best.ids[i][found]) == list(ids[order]) and list(best.far[i][found]) == list(far[order])
            assert list(best.labels[i][found]) == [str(n) for n in ids[order]]


@pytest.mark.parametrize("timed", [False, True])
@pytest.mark.parametrize("scale,shift", [(1.0, 1e6), (1e-30, 0.0), (1.0, 0.0)])
def test_tiles_lose_no_neighbour(monkeypatch, scale, shift, timed):
    rnd = np.random.default_rng(9)
    monkeypatch.setattr(knn, "TILE_ROWS", 40)
    monkeypatch.setattr(knn, "TILED_VECTORS", 70)
    points, vectors = ((rnd.integers(0, 9, size=(n, 3)) / 7 + 50 * rnd.integers(0, 3, size=(n, 1))) * scale + shift for n in (2_000, 150))
    ids, times, asked = rnd.permutation(2_000), np.sort(rnd.integers(0, 50, 2_000)), np.sort(rnd.integers(-1, 52, 150))
    best = knn.Nearest(vectors, 6, asked if timed else None)
    for part in (slice(0, 900), slice(900, 2_000)):
        best.offer(ids[part], ids[part].astype(str).astype(object), points[part], times[part] if timed else None)
    for i, vector in enumerate(vectors):
        far = np.sqrt(sum((points[:, j] - vector[j]) ** 2 for j in range(3)))
        some = np.flatnonzero(times < asked[i]) if timed else np.arange(2_000)
        order = some[np.lexsort((ids[some], far[some]))][:6]
        found = ~np.isnan(best.far[i])
        assert list(best.ids[i][found]) == list(ids[order]) and list(best.far[i][found]) == list(far[order])


def test_tiles_far_away_are_passed_over(monkeypatch):
    monkeypatch.setattr(knn, "TILE_ROWS", 50)
    rnd = np.random.default_rng(10)
    points, vectors = (rnd.normal(size=(n, 2)) + 100 * (np.arange(n) % 4)[:, None] for n in (2_000, 200))
    best = knn.Nearest(vectors, 3)
    compared, matmul = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b, out: compared.append(out.size) or matmul(a, b, out=out))
    best.offer(np.arange(2_000), np.full(2_000, "A", object), points)
    assert 0 < sum(compared) < 2_000 * 200 / 4


def test_round_clusters_of_many_dimensions_are_passed_over(monkeypatch):
    monkeypatch.setattr(knn, "TILE_ROWS", 100)
    rnd = np.random.default_rng(11)
    centres = 12 * np.eye(16)[:5]
    points, vectors = (rnd.normal(size=(n, 16)) + centres[np.arange(n) % 5] for n in (5_000, 400))
    best = knn.Nearest(vectors, 3)
    compared, matmul = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b, out: compared.append(out.size) or matmul(a, b, out=out))
    best.offer(np.arange(5_000), np.full(5_000, "A", object), points)
    assert 0 < sum(compared) < 5_000 * 400 / 3
    far = np.sqrt(((vectors[:, None] - points) ** 2).sum(axis=2))
    assert (best.ids == far.argsort(axis=1)[:, :3]).all()


def test_blocked_shard_neighbours_equal_sql_ones(spark, monkeypatch):
    from pyspark.sql import functions as F
    train, queries, _, _ = _random_case(4, 300, 30, 6, False)
    monkeypatch.setattr(knn, "TRAIN_BLOCK_ROWS", 40)
    monkeypatch.setattr(knn, "QUERY_BLOCK_ROWS", 12)
    shard = F.when(F.col("id") % 7 > 0, (F.col("id") % 3).cast("int"))  # some rows have none
    t, q = _train(spark, train).withColumn("shard", shard), _query(spark, queries)
    columns = ["query_id", "shard", "train_id", "label", "distance", "rank"]
    a, b = (knn.shard_topk(t, q, 6, 4, method=m).select(*columns).collect() for m in ("sql", "blocked"))
    assert len(a) == 30 * 3 * 4
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_shard_candidates_contain_global_neighbours(spark):
    from pyspark.sql import functions as F
    train, queries, _, _ = _random_case(5, 200, 10, 3, False)
    t = _train(spark, train).withColumn("shard", F.pmod("id", F.lit(8)))
    cand = {(r.query_id, r.train_id) for r in knn.shard_topk(t, _query(spark, queries), 3, 5).collect()}
    best = {(r.query_id, r.train_id) for r in knn.nearest(_train(spark, train), _query(spark, queries), 3, 5).collect()}
    assert best <= cand

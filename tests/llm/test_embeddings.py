"""Near-duplicate vectors against all cosines computed by brute force."""

import numpy as np
import pyarrow as pa

from cradle.llm.embeddings import near_vectors

SCHEMA = "vec_id long, embedding array<double>, cells string, node int"


def brute_force(ids, x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        lowest = np.minimum(component, np.where(linked, component[None, :], np.iinfo(int).max).min(axis=1))
        if (lowest == component).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(1), component)}
        component = lowest


def test_links_and_groups_equal_brute_force(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(60, 16))
    x = np.concatenate([c + rnd.normal(scale=s, size=(n, 16)) for c, s, n in zip(centres, rnd.uniform(0.05, 0.4, 60), rnd.integers(1, 60, 60))])
    x = np.concatenate([x, x[:30], x[:30] * 1e-200])  # repeated vectors, and the same at another length
    ids = rnd.permutation(len(x)).tolist()
    got = near_vectors(spark.createDataFrame([(i, v.tolist(), "a", 0) for i, v in zip(ids, x)], SCHEMA)).collect()
    want = brute_force(ids, x / np.abs(x).max(1, keepdims=True))
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert len(got) == len(x)
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert all(found[i][0] <= want[i][0] for i in ids)
    assert np.mean([found[i][1] == want[i][1] for i in ids]) >= 0.99


def test_every_link_of_one_large_group_is_found(spark):
    rnd = np.random.default_rng(6)
    x = np.concatenate([rnd.normal(size=16) + rnd.normal(scale=0.22, size=(12_000, 16)), rnd.normal(size=(3_000, 16))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = np.concatenate([(unit[at:at + 1000] @ unit.T >= 0.9).sum(axis=1) - 1 for at in range(0, len(x), 1000)])
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.FixedSizeListArray.from_arrays(x.ravel(), 16).cast(pa.list_(pa.float64()))})
    got = near_vectors(spark.createDataFrame(table)).toPandas().sort_values("vec_id")
    assert want[:12_000].mean() > 5_000
    assert (got["n_links"].to_numpy() == want).all()


def test_odd_vectors_are_linked_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(i, v, None, None) for i, v in enumerate(odd * 2)] + [(50, [1.0, 0.0], None, None), (None, [2.0, 0.0], None, None), (51, [1.0, 0.0, 0.0], None, None)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got if r.vec_id is not None and r.vec_id != 50)
    assert {(r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id in (50, None)} == {(50, 1, 50), (None, 1, 50)}
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

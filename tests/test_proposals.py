"""Explanations and the choice of a model, on small tables with worked-out results."""

import pytest

from cradle.operators import knn
from cradle.operators import naive_bayes as nb
from cradle.plans import proposals
from cradle.sources.versions import VersionedTable

ROWS = "id long, features array<string>, label string"


def test_explanation_by_hand(spark):
    train = spark.createDataFrame([(1, ["x", "u"], "a"), (2, ["x", None], "a"), (3, ["y", "u"], "b")], ROWS)
    queries = spark.createDataFrame([(7, ["x", None]), (8, ["z", "u"])], "id long, features array<string>")
    got = sorted(map(tuple, nb.explain(nb.fit(train), queries).collect()))
    # Class a has 2 rows, b has 1: x is 3/3 against 1/2, nothing known 1/3 against 1/2, u 2/3 against 2/2.
    # For 8: a scores 2/3 * 1/3 * 2/3 = 4/27, b 1/3 * 1/2 * 1 = 1/6.
    assert [r[:5] for r in got] == [(7, 0, "x", "a", "b"), (7, 1, None, "a", "b"), (8, 0, "z", "b", "a"), (8, 1, "u", "b", "a")]
    assert [r[5] for r in got] == pytest.approx([2, 2 / 3, 3 / 2, 3 / 2])


def test_explanation_with_one_class(spark):
    train = spark.createDataFrame([(1, ["x"], "a")], ROWS)
    assert [tuple(r) for r in nb.explain(nb.fit(train), train).collect()] == [(1, 0, "x", "a", None, None)]


def test_release_table_names_one_model(spark, sf_small, monkeypatch, scratch_dir):
    monkeypatch.setattr(proposals, "work_path", lambda spark, job, *inputs, stable=False: f"{scratch_dir}/{job}")
    proposed = proposals.model_release(spark, sf_small)
    results = {r.model: r for r in VersionedTable(spark, f"{scratch_dir}/model_release/models").read().collect()}
    better = results["candidate"].n_correct > results["deployed"].n_correct
    assert (results["candidate"].released, results["deployed"].released) == (better, not better)
    assert [r.model for r in proposed.select("model").distinct().collect()] == ["candidate" if better else "deployed"]


def test_votes_reach_all_queries_that_share_a_vector(spark, monkeypatch):
    """Many queries with one vector are joined with plain files, which Spark can split."""
    monkeypatch.setattr(knn, "broadcast_if_small", lambda df: df)
    train = spark.createDataFrame([(i, [float(i)], "low" if i < 5 else "high") for i in range(10)], "id long, features array<double>, label string")
    queries = spark.range(2000).selectExpr("id", "array(if(id % 2 = 0, 9D, cast(id % 10 as double))) as features")
    found = knn.classify(train, queries, 1, 3, collapse=True)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Aggregate" not in plan
    assert {r.query_id: r.predicted_class for r in found.collect()} == {
        i: "high" if i % 2 == 0 or i % 10 >= 5 else "low" for i in range(2000)}

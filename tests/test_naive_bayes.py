"""Categorical Naive Bayes on small hand-made tables with worked-out answers."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cradle.operators import naive_bayes as nb

WEATHER = [
    (0, ["sunny", "hot", "high", "false"], "no"),
    (1, ["sunny", "hot", "high", "true"], "no"),
    (2, ["overcast", "hot", "high", "false"], "yes"),
    (3, ["rain", "mild", "high", "false"], "yes"),
    (4, ["rain", "cool", "normal", "false"], "yes"),
    (5, ["rain", "cool", "normal", "true"], "no"),
    (6, ["overcast", "cool", "normal", "true"], "yes"),
    (7, ["sunny", "mild", "high", "false"], "no"),
    (8, ["sunny", "cool", "normal", "false"], "yes"),
    (9, ["rain", "mild", "normal", "false"], "yes"),
]
TRAIN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("label", T.StringType()),
])
QUERY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
])


@pytest.fixture(scope="module")
def weather(spark):
    return nb.fit(spark.createDataFrame(WEATHER, TRAIN_SCHEMA))


def _queries(spark, rows):
    return spark.createDataFrame(rows, QUERY_SCHEMA)


def test_counts_and_priors(weather):
    classes = {r.label: (r.class_count, r.total_count) for r in weather.classes.collect()}
    assert classes == {"no": (4, 10), "yes": (6, 10)}
    counts = {(r.label, r.attr_idx, r.attr_value): r.attr_count for r in weather.counts.collect()}
    assert len(counts) == 19
    assert counts[("no", 0, "sunny")] == 3
    assert counts[("yes", 3, "false")] == 5
    assert ("no", 0, "overcast") not in counts


def test_likelihood_denominator_adds_one(weather):
    lik = {(r.label, r.attr_idx, r.attr_value): r.likelihood for r in weather.likelihoods().collect()}
    assert lik[("no", 0, "sunny")] == pytest.approx(4 / 5)
    assert lik[("yes", 1, "mild")] == pytest.approx(3 / 7)


@pytest.mark.parametrize("features,no,yes,winner", [
    (["sunny", "mild", "normal", "true"], math.log(96 / 3125), math.log(36 / 2401), "no"),
    (["overcast", "hot", "normal", "false"], math.log(36 / 3125), math.log(108 / 2401), "yes"),
    (["rain", "hot", "high", "false"], math.log(144 / 3125), math.log(432 / 12005), "no"),
    (["x", "x", "x", "x"], math.log(2 / 3125), math.log(3 / 12005), "no"),
    ([None, None, None, None], math.log(2 / 3125), math.log(3 / 12005), "no"),
])
def test_scores_and_prediction(spark, weather, features, no, yes, winner):
    q = _queries(spark, [(1, features)])
    scores = {r.label: r.log_score for r in nb.log_scores(weather, q).collect()}
    assert scores["no"] == pytest.approx(no, abs=1e-9)
    assert scores["yes"] == pytest.approx(yes, abs=1e-9)
    pred = nb.predict(weather, q).collect()[0]
    assert pred.predicted_class == winner


def test_empty_query_scores_on_priors(spark, weather):
    pred = nb.predict(weather, _queries(spark, [(1, [])])).collect()[0]
    assert pred.predicted_class == "yes"
    assert pred.log_score == pytest.approx(math.log(0.6))


def test_tie_goes_to_smallest_label(spark):
    model = nb.fit(spark.createDataFrame([(0, ["v"], "b"), (1, ["v"], "a")], TRAIN_SCHEMA))
    assert nb.predict(model, _queries(spark, [(5, ["v"])])).collect()[0].predicted_class == "a"


def test_hyphenated_values_and_labels(spark):
    model = nb.fit(spark.createDataFrame([(0, ["1-URGENT"], "x-y"), (1, ["5-LOW"], "z")], TRAIN_SCHEMA))
    assert nb.predict(model, _queries(spark, [(5, ["1-URGENT"])])).collect()[0].predicted_class == "x-y"


def test_join_strategy_matches_map_strategy(spark, weather, monkeypatch):
    rows = [(i, f) for i, (_, f, _) in enumerate(WEATHER)] + [(20, ["x", None, "high", "true"])]
    q = _queries(spark, rows)
    fast = {r.id: (r.predicted_class, round(r.log_score, 9)) for r in nb.predict(weather, q).collect()}
    monkeypatch.setattr(nb, "MAP_CELL_LIMIT", 0)
    slow = {r.id: (r.predicted_class, round(r.log_score, 9)) for r in nb.predict(weather, q).collect()}
    assert fast == slow


def test_repeated_ids_and_missing_arrays_score_alike_in_both_methods(spark, weather, monkeypatch):
    rows = [(1, ["sunny", "mild", "normal", "true"]), (1, ["overcast", "hot", "normal", "false"]), (None, ["x"]), (2, None), (3, [])]
    q = _queries(spark, rows)

    def results():
        predicted = [(r.id, r.predicted_class, round(r.log_score, 9)) for r in nb.predict(weather, q).collect()]
        scores = [(r.id, r.label, round(r.log_score, 9)) for r in nb.log_scores(weather, q).collect()]
        return sorted(predicted, key=str), sorted(scores, key=str)

    small = results()
    monkeypatch.setattr(nb, "MAP_CELL_LIMIT", 0)
    assert results() == small
    assert [r[1] for r in small[0] if r[0] == 1] == ["no", "yes"] and len(small[1]) == 2 * len(rows)
    assert {r[2] for r in small[0] if r[0] in (2, 3)} == {round(math.log(0.6), 9)}


@pytest.mark.parametrize("limit", [None, 0])
def test_grouped_models_are_independent(spark, monkeypatch, limit):
    if limit is not None:
        monkeypatch.setattr(nb, "MAP_CELL_LIMIT", limit)
    rows = [(0, ["a"], "p", 1), (1, ["a"], "q", 1), (2, ["a"], "q", 1), (3, ["a"], "p", 2)]
    df = spark.createDataFrame(rows, "id long, features array<string>, label string, g int")
    model = nb.fit(df, group=("g",))
    q = spark.createDataFrame([(10, ["a"], 1), (11, ["a"], 2)], "id long, features array<string>, g int")
    got = {r.id: r.predicted_class for r in nb.predict(model, q, keep=["g"]).collect()}
    assert got == {10: "q", 11: "p"}
    assert model.classes.filter(F.col("g") == 2).count() == 1


@pytest.mark.parametrize("limit", [None, 0])
def test_winner_probability_is_normalised_score(spark, weather, monkeypatch, limit):
    if limit is not None:
        monkeypatch.setattr(nb, "MAP_CELL_LIMIT", limit)
    q = _queries(spark, [(1, ["sunny", "mild", "normal", "true"]), (2, ["overcast", "hot", "normal", "false"])])
    got = {r.id: (r.predicted_class, r.probability) for r in nb.predict_with_probability(weather, q).collect()}
    no, yes = 96 / 3125, 36 / 2401
    assert got[1][0] == "no" and got[1][1] == pytest.approx(no / (no + yes), abs=1e-12)
    no, yes = 36 / 3125, 108 / 2401
    assert got[2][0] == "yes" and got[2][1] == pytest.approx(yes / (no + yes), abs=1e-12)


def test_tied_classes_share_probability(spark):
    model = nb.fit(spark.createDataFrame([(0, ["v"], "b"), (1, ["v"], "a")], TRAIN_SCHEMA))
    row = nb.predict_with_probability(model, _queries(spark, [(5, ["v"])])).collect()[0]
    assert row.predicted_class == "a" and row.probability == pytest.approx(0.5)


def test_values_are_looked_up_by_position_with_all_classes_in_order(weather):
    row = nb._model_row(weather).first()
    assert [c.label for c in row.cls] == ["no", "yes"] and set(row.lik) == {0, 1, 2, 3}
    assert set(row.lik[0]) == {"sunny", "overcast", "rain"}
    assert row.lik[0]["overcast"] == pytest.approx([math.log(1 / 5), math.log(3 / 7)])


def test_best_score_equals_comparing_rounded_scores(spark):
    steps = [0.0, 4e-10, 6e-10, 1.4e-9, 9e-9, 1.1e-8, 1e-3]
    rows = [[("a", -7.5), ("b", -7.5 + x), ("c", -7.5 + y)] for x in steps for y in steps] + [[("a", -1.0), ("b", None)], [("a", -2.0)]]
    df = spark.createDataFrame([(r,) for r in rows], "s array<struct<label:string,log_score:double>>")
    expected = [max(r, key=lambda c: -math.inf if c[1] is None else round(c[1], 9)) for r in rows]
    assert [tuple(r[0]) for r in df.select(nb._best(F.col("s"))).collect()] == expected

"""What was known when, drift, calibration and run differences, against plain Python."""

import datetime as dt
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cradle.operators.bootstrap import difference_interval, difference_intervals
from cradle.operators.drift import value_distance
from cradle.operators.history import changes, known_labels, value_changes
from cradle.plans.model_checks import calibrated, held_out_outcomes

REVISIONS = "app_id long, revision int, loaded_at timestamp"
DECISIONS = "app_id long, revision int, decision string, decided_at timestamp"
MONTHS = [dt.date(2025, m, 1) for m in range(1, 13)]


def made_up_history(seed=3):
    rnd = random.Random(seed)
    day = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 330))
    revisions = [(app, rev, day()) for app in range(60) for rev in range(1, rnd.choice([2, 2, 3, 5]))]
    decisions = [(app, rev, rnd.choice(["yes", "no", None]), day()) for app, rev, _ in revisions for _ in range(rnd.randint(0, 3))]
    revisions += [(70, 1, dt.datetime(2025, 3, 1)), (71, 1, dt.datetime(2025, 2, 28, 23, 59))]  # at and before the turn of a month
    decisions += [(70, 1, "yes", dt.datetime(2025, 1, 5)), (71, 1, "no", dt.datetime(2025, 3, 1)), (999, 1, "yes", dt.datetime(2025, 1, 5))]
    return revisions + revisions[:9], decisions + decisions[:9]


def known_at(month, revisions, decisions):
    start, found = dt.datetime(month.year, month.month, 1), {}
    for app in {r[0] for r in revisions}:
        loaded = [rev for a, rev, at in revisions if a == app and at < start]
        if loaded:
            taken = [(at, label) for a, rev, label, at in decisions if a == app and rev == max(loaded) and at < start]
            if taken and max(taken, key=lambda t: t[0])[1]:
                found[app] = max(taken, key=lambda t: t[0])[1]
    return Counter(found.values())


def monthly_counts(spark, revisions, decisions):
    spans = known_labels(spark.createDataFrame(revisions, REVISIONS), spark.createDataFrame(decisions, DECISIONS))
    rows = changes(spans).groupBy("month", "label").agg(F.sum("change").alias("n")).collect()
    return {m: +Counter({label: sum(r.n for r in rows if r.label == label and r.month <= m) for label in ("yes", "no")}) for m in MONTHS}


def test_labels_known_each_month_equal_a_look_back(spark):
    revisions, decisions = made_up_history()
    assert monthly_counts(spark, revisions, decisions) == {m: known_at(m, revisions, decisions) for m in MONTHS}


def test_late_rows_change_no_earlier_month(spark):
    revisions, decisions = made_up_history()
    before = monthly_counts(spark, revisions, decisions)
    late = dt.datetime(2025, 7, 1)
    after = monthly_counts(spark, revisions + [(a, 9, late) for a in range(40)], decisions + [(a, 9, "yes", late) for a in range(50)] + [(a, 1, "no", late) for a in range(50)])
    assert all(before[m] == after[m] for m in MONTHS if m.month <= 7) and before[MONTHS[7]] != after[MONTHS[7]]


def test_revisions_and_decisions_without_keys_or_dates(spark):
    day = dt.datetime(2025, 3, 9)
    revisions = [(1, 1, None), (2, 1, day), (2, 2, None), (3, None, day), (None, 1, day), (4, 1, day), (4, None, day), (5, 1, day)]
    decisions = [(1, 1, "a", day), (2, 1, "b", None), (2, 1, "b", None), (2, 2, "c", None), (3, None, "d", day), (None, 1, "e", day), (4, 1, "f", None), (4, 1, "g", day), (5, 1, None, None)]
    spans = known_labels(spark.createDataFrame(revisions, REVISIONS), spark.createDataFrame(decisions, DECISIONS))
    april = dt.date(2025, 4, 1)
    assert sorted(map(tuple, spans.collect())) == [(1, 1, "a", april, None), (2, 1, "b", april, None), (2, 2, "c", None, None), (4, 1, "g", april, None)]


def test_only_replaced_revisions_are_dealt_out_again(spark):
    spans = known_labels(spark.createDataFrame([], REVISIONS), spark.createDataFrame([], DECISIONS))
    plan = spans._jdf.queryExecution().executedPlan().toString()
    again = re.findall(r"Exchange hashpartitioning\(app_id#\d+L, revision#\d+, .*\n.*Project .*end#.*\n(.*)", plan)
    assert len(again) == 1 and "Filter isnotnull(end#" in again[0]


def test_changes_are_counted_by_value(spark):
    first, second = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    rows = [("yes", ["a", None], first, second)] * 2 + [("yes", [None, "b"], first, None), ("no", ["a", "b"], second, None), ("no", ["a", "c"], first, first)]
    found = value_changes(spark.createDataFrame(rows, "label string, features array<string>, begin date, end date"))
    assert {tuple(r) for r in found.collect()} == {
        (first, "yes", 0, "a", 2), (first, "yes", 1, None, 2), (second, "yes", 0, "a", -2), (second, "yes", 1, None, -2),
        (first, "yes", 0, None, 1), (first, "yes", 1, "b", 1), (second, "no", 0, "a", 1), (second, "no", 1, "b", 1)}


def test_distance_of_equal_disjoint_and_empty_sides(spark):
    rows = [("a", "same", v) for v in "xxy"] + [("a", "other", v) for v in "xxx"] + [("a", "half", v) for v in ["x", None]]
    compared = spark.createDataFrame(rows, "month string, attr string, value string")
    reference = spark.createDataFrame([("same", v) for v in "xxxxyy"] + [("other", "z"), ("half", "x")], "attr string, value string")
    found = {r.attr: (r.n_rows, r.distance) for r in value_distance(compared, reference, ["attr"], "value", ["month"]).collect()}
    assert found == {"same": (3, 0.0), "other": (3, 1.0), "half": (2, 0.5)}
    assert {r.distance for r in value_distance(compared, reference.limit(0), ["attr"], "value", ["month"]).collect()} == {None}
    assert value_distance(compared.limit(0), reference, ["attr"], "value", ["month"]).count() == 0


def test_reference_of_a_distance_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def parsed(value):
        seen.add(1)
        return value

    reference = spark.createDataFrame([("a", "x"), ("a", None), ("b", "y")], "attr string, value string").withColumn("value", F.udf(parsed)("value"))
    compared = spark.createDataFrame([("m", "a", None), ("m", "a", "x"), ("m", None, "x"), ("m", "c", "x")], "month string, attr string, value string")
    found = {r.attr: (r.n_rows, r.distance) for r in value_distance(compared, reference, ["attr"], "value", ["month"]).collect()}
    assert found == {"a": (2, 0.0), "c": (1, None)} and seen.value == 3


def rising_curve(points):
    """Pools neighbours until no value falls."""
    blocks = []
    for raw, share, weight in sorted(points):
        blocks.append([share * weight, weight, [raw]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, size, raws = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + size, blocks[-1][2] + raws]
    return {raw: total / size for total, size, raws in blocks for raw in raws}


def test_calibration_equals_pooling_neighbours(spark):
    rnd = random.Random(2)
    points = [(i / 100, rnd.random() * i / 100, float(rnd.randint(1, 9))) for i in range(10, 90, 2)]
    curve = rising_curve(points)
    asked = [i / 1000 for i in range(0, 1000, 7)]
    expected = [curve[max((raw for raw in curve if raw <= x), default=min(curve))] for x in asked]
    outcomes = spark.createDataFrame(points, "raw double, share double, weight double")
    table = spark.createDataFrame([(x,) for x in asked], "p double")
    got = [r[0] for r in table.orderBy("p").select(calibrated(outcomes, "p")).collect()]
    assert got == pytest.approx(expected) and got == sorted(got)
    assert table.select(calibrated(outcomes.limit(0), "p")).first()[0] is None


def test_alike_applications_are_scored_once(spark):
    rows = [(i, ["abc"[i % 3], None], "yes" if i % 4 else "no") for i in range(120)] + [(200, ["d", None], "yes")]
    test, scored = spark.createDataFrame(rows, "app_id long, features array<string>, label string"), []

    def proposals(alike, row_id, *keep):
        scored.append(alike.count())
        raw = F.when(F.col("features")[0] == "a", 0.5).when(F.col("features")[0] != "d", 0.75)
        return alike.select(row_id, *keep, F.lit("yes").alias("predicted_class"), raw.alias("raw"))

    got = {r.raw: (r.share, r.weight) for r in held_out_outcomes(test, proposals).collect()}
    assert got == {0.5: (0.75, 40.0), 0.75: (0.75, 80.0)} and scored == [7]


def test_interval_equals_a_plain_bootstrap(spark):
    n, only_a, only_b = 300, 60, 30
    cases = np.array([1] * only_a + [-1] * only_b + [0] * (n - only_a - only_b))
    rng = np.random.Generator(np.random.PCG64(11))
    plain = np.quantile(cases[rng.integers(0, n, (20_000, n))].mean(axis=1), [0.025, 0.975])
    diff, low, high = difference_interval(n, only_a, only_b, seed=1)
    allowed = (plain[1] - plain[0]) / 10 + 2 / n
    assert diff == pytest.approx(0.1) and abs(low - plain[0]) < allowed and abs(high - plain[1]) < allowed
    pairs = spark.createDataFrame([("a", "b", n, only_a, only_b), ("a", "c", 0, 0, 0), ("b", "c", 5, 5, 0)], "run_a string, run_b string, n_common long, only_a long, only_b long")
    first, again = (sorted(map(tuple, difference_intervals(pairs.repartition(k)).collect())) for k in (1, 3))
    assert first == again and first[1][3:] == (None, None, None) and first[2][3:] == (1.0, 1.0, 1.0)

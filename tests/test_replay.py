"""Votes of the past: small tables with worked-out answers."""

from datetime import datetime

from cradle.operators.replay import replay

TRAIN = "id long, features array<double>, label string, collected_at timestamp"
ASKED = "id long, features array<double>, requested_at timestamp"


def day(n):
    return datetime(2024, 1, n)


def answers(spark, train, asked, k=3):
    found = replay(spark.createDataFrame(train, TRAIN), spark.createDataFrame(asked, ASKED), k)
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def test_only_earlier_points_vote(spark):
    train = [(1, [9.0], "far", day(1)), (2, [0.0], "near", day(3)), (3, [0.0], "near", day(3)), (4, [8.0], "far", day(2)), (5, [1.0], "near", None)]
    asked = [(1, [0.0], day(1)), (2, [0.0], day(2)), (3, [0.0], day(3)), (4, [0.0], day(4)), (5, [0.0], None)]
    # The point of the first day is not known at its own instant; one without a time never is.
    assert answers(spark, train, asked) == {
        1: (0, None, "near"), 2: (1, "far", "near"), 3: (2, "far", "near"), 4: (4, "near", "near"), 5: (0, None, "near")}


def test_later_points_change_no_past_answer(spark):
    train = [(i, [float(i % 7)], "ab"[i % 2], day(1 + i % 9)) for i in range(90)]
    asked = [(i, [float(i)], day(5)) for i in range(7)]
    before = answers(spark, train, asked)
    after = answers(spark, train + [(i - 100, [float(i % 7)], "new", day(5)) for i in range(90)], asked)
    assert {i: r[:2] for i, r in before.items()} == {i: r[:2] for i, r in after.items()}
    assert {r[0] for r in before.values()} == {40} and "new" in {r[2] for r in after.values()}


def test_without_points(spark):
    assert answers(spark, [], [(1, [0.0], day(1))]) == {1: (0, None, None)}

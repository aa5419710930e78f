"""Current rows do not depend on arrival order, batching or repeats."""

import datetime as dt
import random

from cradle.operators.current import current_rows, merge_current, out_of_order_revisions

SCHEMA = "app_id long, revision int, loaded_at timestamp, decision string"


def _rows():
    t = dt.datetime(2025, 1, 1)
    rows = []
    for app in range(30):
        for rev in range(1, 1 + app % 4):
            # later revisions sometimes load first
            late = dt.timedelta(days=(5 - rev) if app % 3 == 0 else rev)
            rows.append((app, rev, t + late, f"d{app}-{rev}"))
    return rows + rows[:7]  # exact repeats


def test_highest_revision_wins_in_any_order(spark):
    rows = _rows()
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    a = {tuple(r) for r in current_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    b = {tuple(r) for r in current_rows(spark.createDataFrame(shuffled, SCHEMA).repartition(5)).collect()}
    assert a == b
    by_app = {r[0]: r for r in a}
    assert by_app[3][1] == 3 and by_app[3][3] == "d3-3" and by_app[3][4] == 3


def test_out_of_order_revisions(spark):
    out = out_of_order_revisions(spark.createDataFrame(_rows(), SCHEMA)).collect()
    assert out and all(r.app_id % 3 == 0 for r in out)
    assert all(r.loaded_at < r.prev_loaded_at for r in out)


def test_merging_late_and_repeated_batches_changes_nothing_more(spark):
    rows = _rows()
    batches = [spark.createDataFrame(part, SCHEMA) for part in (rows[20:], rows[:25], rows[10:30])]
    table = None
    for batch in batches:
        table = merge_current(table, batch)
    whole = merge_current(None, spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(str, table.collect())) == sorted(map(str, whole.collect()))
    assert {r.app_id: len(r.versions) for r in whole.collect()} == {i: i % 4 for i in range(30) if i % 4}


def test_current_rows_shuffle_once(spark):
    plan = current_rows(spark.createDataFrame(_rows(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1

"""Seeded hash splits, folds and dense row numbers."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cradle.operators.ids import dense_index
from cradle.operators.split import exact_test_flags, with_fold, with_grouped_split, with_hash_split


def test_hash_buckets_of_small_ids(spark):
    df = with_hash_split(spark.range(10), "id").orderBy("id").collect()
    assert [r.bucket for r in df] == [35, 68, 95, 26, 47, 48, 33, 7, 48, 91]
    assert [r.id for r in df if r.is_test] == [3, 7]


def test_split_does_not_depend_on_partitioning(spark):
    a = {r.id: r.is_test for r in with_hash_split(spark.range(0, 500, 1, 1), "id").collect()}
    b = {r.id: r.is_test for r in with_hash_split(spark.range(0, 500, 1, 7).repartition(5), "id").collect()}
    assert a == b


def test_folds_are_bucket_ranges(spark):
    rows = with_fold(with_hash_split(spark.range(300), "id"), "id").collect()
    assert all(r.fold == r.bucket // 20 for r in rows)


def test_exact_split_takes_ceiling_share(spark):
    ids = spark.range(0, 101, 1, 3)
    flags = exact_test_flags(ids, "id").collect()
    assert len(flags) == 101
    assert sum(r.is_test_exact for r in flags) == math.ceil(0.3 * 101)
    hashed = sorted(
        (r.h, r.id) for r in ids.select("id", F.md5(F.concat(F.lit("42:"), F.col("id").cast("string"))).alias("h"))
        .collect()
    )
    first = {i for _, i in hashed[: math.ceil(0.3 * 101)]}
    assert {r.id for r in flags if r.is_test_exact} == first


def test_dense_index_is_a_global_order(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "k long, v long").repartition(6)
    out = dense_index(df, [F.col("v"), F.col("k")], "row_id").collect()
    assert sorted(r.row_id for r in out) == list(range(1000))
    by_pos = [r.k for r in sorted(out, key=lambda r: r.row_id)]
    assert by_pos == [k for _, k in sorted(((r.v, r.k) for r in out))]


@pytest.mark.parametrize("largest", [4, 400])
def test_groups_stay_whole_and_labels_keep_their_share(spark, scratch_dir, largest):
    rnd = random.Random(6)
    sizes = [rnd.choice([1, 1, 2, 3, 4]) for _ in range(1_500)] + [largest]
    groups = [(g, rnd.choices("abc", [8, 3, 1])[0]) for g, size in enumerate(sizes) for _ in range(size)] + [(None, "a")]
    rows = [(i, *row) for i, row in enumerate(groups)]
    table = spark.createDataFrame(rows, "id long, household long, label string")
    split = with_grouped_split(table, "household", "label", f"{scratch_dir}/a").collect()
    sides = defaultdict(set)
    for r in split:
        sides[r.household].add(r.is_test)
    assert len(split) == len(rows) and all(len(s) == 1 for s in sides.values())
    for label in "abc":
        own = [r.is_test for r in split if r.label == label]
        assert abs(sum(own) - 0.3 * len(own)) <= largest
    assert abs(sum(s == {True} for s in sides.values()) - 0.3 * len(sides)) <= 0.02 * len(sides) + 1
    again = with_grouped_split(table.orderBy(F.desc("id")).repartition(7), "household", "label", f"{scratch_dir}/b")
    assert sorted(map(str, again.collect())) == sorted(map(str, split))

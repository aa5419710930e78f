"""A stored table is whole at any time, also when a writer stops half-way."""

import os

import pytest
from pyspark.sql import functions as F

from cradle.plans.applications import applications_current
from cradle.sources.versions import VersionedTable


def ids(df):
    return sorted(r.id for r in df.collect())


def test_failed_write_leaves_the_old_version(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/table")
    assert table.read() is None
    held = table.write(spark.range(5))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.write(spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") == 999, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("id"))))
    assert ids(VersionedTable(spark, f"{scratch_dir}/table").read()) == ids(held) == list(range(5))
    assert ids(table.write(spark.range(7))) == ids(table.read()) == list(range(7))


def test_unmarked_folder_is_not_a_version(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/table")
    table.write(spark.range(3))
    # As left by a writer that was ended after it had moved some of its files into place.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        table.write(spark.range(9))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert table.versions() == [0] and ids(table.read()) == [0, 1, 2]


def test_last_two_versions_stay(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/table")
    for n in range(5):
        table.write(spark.range(n))
    assert table.versions() == [3, 4]
    VersionedTable(spark, f"{scratch_dir}/table").write(spark.range(9))
    assert table.versions() == [3, 4, 5]  # those of another writer are left alone
    assert ids(table.read(before=4)) == [0, 1, 2]
    assert ids(table.write(spark.range(2), 4)) == [0, 1] and table.versions() == [3, 4, 5]


def test_earlier_result_of_current_applications_stays_readable(spark, sf_small):
    first = applications_current(spark, sf_small)
    again = applications_current(spark, sf_small)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert os.path.basename(first.inputFiles()[0]) != os.path.basename(again.inputFiles()[0])

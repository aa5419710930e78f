"""Streams stopped part-way and restarted give the batch result, with no row twice."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cradle.operators import naive_bayes as nb
from cradle.plans.applications import applications_current
from cradle.plans.bayes import nb_predict
from cradle.plans.common import normalized_applications, with_features
from cradle.plans.points import knn_classify, knn_neighbors
from cradle.sources.versions import VersionedTable
from cradle.streaming import jobs
from cradle.streaming.counts import read_counts, start_counts

N_FILES = 4


def _split_table(spark, src_dir, dst_dir, name, order_col):
    """Copy a table into a folder of files, in ``order_col`` order, one slice per file."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    # A global window is fine here: the test table is tiny.
    ranked = df.withColumn("_slice", F.ntile(N_FILES).over(Window.orderBy(order_col)))
    for i in range(1, N_FILES + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(
            os.path.join(dst_dir, f"{name}.parquet"))


def _stage(spark, sf_small, scratch_dir, streamed, order_col, others):
    """Table ``streamed`` in ``order_col`` order, the first half of its files in place, and ``others`` whole."""
    full = os.path.join(scratch_dir, "full")
    _split_table(spark, sf_small, full, streamed, order_col)
    for name in others:
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).write.parquet(
            os.path.join(full, f"{name}.parquet"))
    files = sorted(f for f in os.listdir(os.path.join(full, f"{streamed}.parquet")) if f.endswith(".parquet"))
    live = os.path.join(scratch_dir, "live")
    os.makedirs(os.path.join(live, f"{streamed}.parquet"))
    for name in others:
        os.symlink(os.path.join(full, f"{name}.parquet"), os.path.join(live, f"{name}.parquet"))

    def publish(part):
        for f in part:
            os.symlink(os.path.join(full, f"{streamed}.parquet", f), os.path.join(live, f"{streamed}.parquet", f))

    publish(files[: len(files) // 2])
    return live, full, lambda: publish(files[len(files) // 2:])


@pytest.fixture()
def staged(spark, sf_small, scratch_dir):
    return _stage(spark, sf_small, scratch_dir, "applications", "loaded_at", ["attribute_domain", "intake_lines"])


def test_classification_survives_restart(spark, sf_small, scratch_dir):
    live, full, publish_rest = _stage(spark, sf_small, scratch_dir, "query_points", "query_id", ["feature_points"])
    out = os.path.join(scratch_dir, "classes")
    jobs.run_knn_stream(spark, live, out, max_files=1).awaitTermination()
    publish_rest()
    jobs.run_knn_stream(spark, live, out, max_files=1).awaitTermination()
    got = spark.read.parquet(f"{out}/predictions").select("query_id", "predicted_class")
    want = knn_classify(spark, full).select("query_id", "predicted_class")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _forget_last_batch(checkpoint):
    """A micro-batch that was stored but not yet noted as done is repeated after the restart."""
    last = sorted(os.listdir(f"{checkpoint}/commits"), key=lambda name: (name.isdigit(), name))[-1]
    for name in (last, f".{last}.crc"):
        os.unlink(f"{checkpoint}/commits/{name}")


def test_neighbours_survive_restart(spark, sf_small, scratch_dir):
    live, full, publish_rest = _stage(spark, sf_small, scratch_dir, "feature_points", "label", ["query_points"])
    out = os.path.join(scratch_dir, "neighbours")
    jobs.run_neighbours_stream(spark, live, out, max_files=1).awaitTermination()
    table = VersionedTable(spark, f"{out}/table")
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, knn_neighbors(spark, live).collect()))
    _forget_last_batch(f"{out}/checkpoint")
    publish_rest()
    jobs.run_neighbours_stream(spark, live, out, max_files=1).awaitTermination()
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, knn_neighbors(spark, full).collect()))


def test_upsert_survives_restart(spark, staged, scratch_dir):
    live, full, publish_rest = staged
    out = os.path.join(scratch_dir, "upsert")
    jobs.run_applications_upsert(spark, live, out, max_files=1).awaitTermination()
    _forget_last_batch(f"{out}/checkpoint")
    publish_rest()
    jobs.run_applications_upsert(spark, live, out, max_files=1).awaitTermination()
    got = VersionedTable(spark, f"{out}/table").read()
    want = applications_current(spark, full).select("app_id", "revision", "office_id", "submitted_at", "decision")
    assert got.count() == got.select("app_id").distinct().count()
    assert len(VersionedTable(spark, f"{out}/table").versions()) <= 4  # two of each run, however many batches came
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_counts_retract_superseded_revisions(spark, staged, scratch_dir):
    live, full, publish_rest = staged
    out = os.path.join(scratch_dir, "counts")
    jobs.run_nb_counts_stream(spark, live, out, max_files=1).awaitTermination()
    publish_rest()
    jobs.run_nb_counts_stream(spark, live, out, max_files=1).awaitTermination()
    got = read_counts(spark, f"{out}/table")
    model = nb.fit(with_features(normalized_applications(spark, full)), "features", "decision")
    want = model.counts.join(model.classes.select("label", "class_count"), "label")
    cols = ["label", "attr_idx", "attr_value", "attr_count", "class_count"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_counts_keep_revisions_in_a_stored_table(spark, scratch_dir):
    def send(*rows):
        table = spark.createDataFrame(rows, "app_id long, revision int, label string, features array<string>")
        table.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(table.schema).parquet(f"{scratch_dir}/in")
        start_counts(stream, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint").awaitTermination()
        return sorted(tuple(r) for r in read_counts(spark, f"{scratch_dir}/table").collect())

    assert send((1, 1, "a", ["x", None]), (2, 2, "a", ["x", "y"])) == [("a", 0, "x", 2, 2), ("a", 1, "y", 1, 2)]
    # A higher revision replaces, a lower or a repeated one does not.
    assert send((1, 2, "b", ["x", "y"]), (2, 1, "b", ["z", "z"]), (2, 2, "a", ["x", "y"])) == [
        ("a", 0, "x", 1, 1), ("a", 1, "y", 1, 1), ("b", 0, "x", 1, 1), ("b", 1, "y", 1, 1)]
    assert VersionedTable(spark, f"{scratch_dir}/table/current").read().count() == 2


def test_restarted_scoring_keeps_its_model(spark, staged, scratch_dir):
    live, full, publish_rest = staged
    out = os.path.join(scratch_dir, "scores")
    jobs.run_nb_score_stream(spark, live, out, max_files=1).awaitTermination()
    publish_rest()
    # The intake files change while the stream is down: one line is all that is left.
    os.unlink(os.path.join(live, "intake_lines.parquet"))
    spark.read.parquet(os.path.join(full, "intake_lines.parquet")).limit(1).write.parquet(os.path.join(live, "intake_lines.parquet"))
    jobs.run_nb_score_stream(spark, live, out, max_files=1).awaitTermination()
    got = VersionedTable(spark, f"{out}/table").read().select("app_id", "predicted_class")
    want = nb_predict(spark, full).select("app_id", "predicted_class")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

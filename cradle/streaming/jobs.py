"""Streaming jobs over named tables.

Each job runs its stream until the stored table has been read completely
(an ``availableNow`` trigger), then returns the result table read back from
its sink.  Rerunning a job resumes from its checkpoint: rows already applied
are not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators import knn
from cradle.operators import naive_bayes as nb
from cradle.operators.domain import ATTRIBUTES, CLASS_NAME, canonicalize
from cradle.plans import bayes as _bayes
from cradle.plans import intake as _intake
from cradle.plans import points as _points
from cradle.plans.common import CURRENT_SQL, NORMALIZED_SQL
from cradle.plans.intake import _load as load_intake_tables
from cradle.session import work_path
from cradle.sources import intake as intake_src
from cradle.sources.points import FEATURE_DIM, point_problem, query_vectors, training_points
from cradle.sources.sinks import read_if_written, write_and_read
from cradle.sources.tables import read_table
from cradle.sources.versions import VersionedTable
from cradle.streaming.counts import read_counts, start_counts
from cradle.streaming.neighbours import start_neighbours
from cradle.streaming.sources import table_stream
from cradle.streaming.upsert import start_upsert

# Neighbours that vote in the streaming classifier.
STREAM_K = 5


def _run(query) -> None:
    query.awaitTermination()


def run_applications_upsert(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                            available_now: bool = True):
    """Start the upsert of application revisions into ``out_dir``; returns the query."""
    stream = table_stream(spark, data_dir, "applications", max_files)
    return start_upsert(stream, "app_id", "revision", ["office_id", "submitted_at", "decision"],
                        f"{out_dir}/table", f"{out_dir}/checkpoint", available_now)


def applications_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current application table kept from a stream of revisions."""
    out = work_path(spark, "applications_upsert_stream", data_dir, stable=True)
    _run(run_applications_upsert(spark, data_dir, out))
    return VersionedTable(spark, f"{out}/table").read().select(
        "app_id", "revision", "office_id", "submitted_at", "decision")


def run_intake_validation(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                          available_now: bool = True):
    """Start the two sinks of intake validation (examples, quarantine); returns both queries."""
    domain = read_table(spark, data_dir, "attribute_domain")
    tagged = intake_src.with_status(table_stream(spark, data_dir, "intake_lines", max_files), domain)
    ok = tagged.filter(F.col("status") == "ok").select(
        "file_name", "line_no",
        *[F.get(F.col("_norm"), i).alias(c) for i, c in enumerate(intake_src.INTAKE_COLUMNS)],
    )
    bad = tagged.filter(F.col("status") != "ok").select("file_name", "line_no", "line", "status")
    queries = []
    for df, name in ((ok, "examples"), (bad, "quarantine")):
        writer = df.writeStream.format("parquet").option("path", f"{out_dir}/{name}").option(
            "checkpointLocation", f"{out_dir}/checkpoint_{name}")
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def intake_validate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every intake line, from the streamed examples and quarantine sinks."""
    out = work_path(spark, "intake_validate_stream", data_dir, stable=True)
    for q in run_intake_validation(spark, data_dir, out):
        _run(q)
    ok = spark.read.parquet(f"{out}/examples").select("file_name", "line_no", F.lit("ok").alias("status"))
    bad = spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "status")
    return ok.unionByName(bad)


def run_knn_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                   available_now: bool = True):
    """Start classifying streamed query vectors against the static training points."""
    train = write_and_read(training_points(read_table(spark, data_dir, "feature_points")),
                           work_path(spark, "knn_stream_training", data_dir))
    n_train = train.count()  # once for all micro-batches

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.select("query_id", point_problem(batch, FEATURE_DIM, None).alias("reason")).filter(
            F.col("reason").isNotNull()
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        pred = knn.classify(train, query_vectors(batch), FEATURE_DIM, STREAM_K, n_train=n_train)
        pred.select("query_id", "predicted_class").write.mode("overwrite").parquet(
            f"{out_dir}/predictions/batch={batch_id}")
        batch.unpersist()

    writer = table_stream(spark, data_dir, "query_points", max_files).writeStream.foreachBatch(handle).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def knn_classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the streamed query vectors, read back from the sink."""
    out = work_path(spark, "knn_classify_stream", data_dir, stable=True)
    _run(run_knn_stream(spark, data_dir, out))
    return spark.read.parquet(f"{out}/predictions").select("query_id", "predicted_class")


def run_neighbours_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                          available_now: bool = True):
    """Start keeping the nearest labelled points of every query vector; returns the query."""
    queries = write_and_read(query_vectors(read_table(spark, data_dir, "query_points")),
                             work_path(spark, "neighbours_stream_queries", data_dir))
    return start_neighbours(table_stream(spark, data_dir, "feature_points", max_files), training_points, queries,
                            FEATURE_DIM, STREAM_K, f"{out_dir}/table", f"{out_dir}/checkpoint", available_now)


def knn_neighbors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest labelled points of every valid query, kept from a stream of points."""
    out = work_path(spark, "knn_neighbors_stream", data_dir, stable=True)
    _run(run_neighbours_stream(spark, data_dir, out))
    stored = VersionedTable(spark, f"{out}/table").read()
    if stored is None:  # no point has ever arrived
        stored = _points.knn_neighbors(spark, data_dir)
    return stored.select("query_id", "train_id", "label", "distance", F.col("rank").cast("int").alias("rank"))


def _normalized_stream(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    domain = read_table(spark, data_dir, "attribute_domain")
    stream = table_stream(spark, data_dir, "applications", max_files)
    norm = canonicalize(stream, domain, {a: a for a in ATTRIBUTES})
    return norm.withColumn("features", F.array(*[F.col(a) for a in ATTRIBUTES]))


def run_nb_score_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                        available_now: bool = True):
    """Start scoring streamed revisions with a model fitted once on intake examples.

    The model is kept beside the checkpoint: a restarted stream goes on with it,
    whatever the intake files hold by then.
    """
    model_dir = f"{out_dir}/model"
    counts, classes = (read_if_written(spark, f"{model_dir}/{name}") for name in ("counts", "classes"))
    if classes is None or counts is None:
        examples = load_intake_tables(spark, data_dir).examples.withColumn(
            "features", F.array(*[F.col(a) for a in ATTRIBUTES]))
        model = nb.materialize(nb.fit(examples, "features", CLASS_NAME), model_dir)
    else:
        model = nb.NaiveBayesModel(classes, counts)

    def score(rows: DataFrame) -> DataFrame:
        return nb.predict(model, rows, "app_id", "features", keep=["revision"]).drop("log_score")

    return start_upsert(_normalized_stream(spark, data_dir, max_files), "app_id", "revision", ["features"],
                        f"{out_dir}/table", f"{out_dir}/checkpoint", available_now, finish=score)


def nb_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per application, for its highest revision seen in the stream."""
    out = work_path(spark, "nb_score_stream", data_dir, stable=True)
    _run(run_nb_score_stream(spark, data_dir, out))
    return VersionedTable(spark, f"{out}/table").read().select("app_id", "revision", "predicted_class")


def run_nb_counts_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                         available_now: bool = True):
    """Start maintaining Naive Bayes counts over current revisions."""
    rows = _normalized_stream(spark, data_dir, max_files).select(
        "app_id", "revision", F.col("decision").alias("label"), "features")
    return start_counts(rows, f"{out_dir}/table", f"{out_dir}/checkpoint", available_now)


def nb_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and value counts of decided current revisions, from the stream of revisions."""
    out = work_path(spark, "nb_counts_stream", data_dir, stable=True)
    _run(run_nb_counts_stream(spark, data_dir, out))
    return read_counts(spark, f"{out}/table")


# --- DuckDB reference SQL: each stream, once fully read, equals a batch result.

APPLICATIONS_UPSERT_STREAM_SQL = "WITH " + CURRENT_SQL + """
SELECT app_id, revision, office_id, submitted_at, decision FROM current"""

INTAKE_VALIDATE_STREAM_SQL = "WITH " + _intake.INTAKE_STATUS_SQL + """
SELECT file_name, line_no, status FROM status"""

KNN_CLASSIFY_STREAM_SQL = _points.KNN_CLASSIFY_SQL
KNN_NEIGHBORS_STREAM_SQL = _points.KNN_NEIGHBORS_SQL

NB_SCORE_STREAM_SQL = "WITH p AS (" + _bayes.NB_PREDICT_SQL + "), " + CURRENT_SQL + """
SELECT p.app_id, current.revision, p.predicted_class FROM p JOIN current USING (app_id)"""

NB_COUNTS_STREAM_SQL = "WITH " + NORMALIZED_SQL + """,
d AS (SELECT * FROM normalized WHERE decision IS NOT NULL),
cls AS (SELECT decision AS label, count(*) AS class_count FROM d GROUP BY decision),
cells AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT decision AS label, {i} AS attr_idx, {a} AS attr_value FROM d" for i, a in enumerate(ATTRIBUTES)
) + """) WHERE attr_value IS NOT NULL)
SELECT label, CAST(attr_idx AS INTEGER) AS attr_idx, attr_value, count(*) AS attr_count, any_value(cls.class_count) AS class_count
FROM cells JOIN cls USING (label) GROUP BY label, attr_idx, attr_value"""

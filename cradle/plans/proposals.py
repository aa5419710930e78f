"""Jobs that propose decisions for undecided applications, explain them and choose the model behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators import naive_bayes as nb
from cradle.operators.domain import ATTRIBUTES, CLASS_NAME
from cradle.plans.bayes import (
    KNN_CLASSIFY_UNDECIDED_SQL, NB_CLASSIFY_UNDECIDED_SQL, NB_PREDICT_SQL, UNDECIDED_SQL, decided_applications, knn_classify_undecided,
    undecided_model, undecided_predictions,
)
from cradle.plans.common import CURRENT_SQL, current_applications, normalized_applications, with_features
from cradle.plans.intake import _load as load_intake_tables
from cradle.plans.model_checks import SPLIT_PARTS_SQL
from cradle.session import work_path
from cradle.sources.sinks import write_and_read
from cradle.sources.versions import VersionedTable


def nb_explain_undecided(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each attribute of an undecided application speaks for the class proposed.

    ``ratio`` compares its likelihood under that class with the one under the runner-up:
    above 1 it speaks for the proposal, below 1 against it.
    """
    model, undecided = undecided_model(spark, data_dir)
    return nb.explain(model, undecided, "app_id", "features").select("app_id", "attr_idx", "attr_value", "predicted_class", "runner_up", "ratio")


def undecided_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecided applications with a proposal where both classifiers agree; the others need a human.

    Proposals and the applications to be reviewed are also written as tables of their own.
    """
    waiting = current_applications(spark, data_dir, ("office_id", "decision")).where("decision is null").select("app_id", "office_id")
    by_nb = undecided_predictions(spark, data_dir).withColumnRenamed("predicted_class", "nb_class")
    by_knn = knn_classify_undecided(spark, data_dir).select("app_id", F.col("predicted_class").alias("knn_class"))
    status = F.when(F.col("knn_class").isNull(), "incomplete").when(F.col("nb_class") == F.col("knn_class"), "agreed").otherwise("disputed")
    queue = waiting.join(by_nb, "app_id", "left").join(by_knn, "app_id", "left").withColumn("status", status)
    queue = queue.withColumn("proposed", F.when(F.col("status") == "agreed", F.col("nb_class")))
    out = work_path(spark, "review_queue", data_dir, stable=True)
    queue = write_and_read(queue, f"{out}/all")
    write_and_read(queue.where("status = 'agreed'").select("app_id", "office_id", "proposed"), f"{out}/proposals")
    write_and_read(queue.where("status <> 'agreed'").drop("proposed"), f"{out}/review")
    return queue


def _hold_out_hits(model: nb.NaiveBayesModel, test: DataFrame) -> int | None:
    """Correct predictions of ``model`` on ``test``; None for a model without training rows."""
    if not model.classes.head(1):
        return None
    return nb.predict(model, test, "app_id", "features", keep=["label"]).where("predicted_class = label").count()


def model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposals for undecided applications from the better of two models.

    The deployed model knows the intake examples, the candidate the decided applications.
    The candidate is released if it predicts more held-out applications correctly.  Both
    models stay stored, and a small table tells their results and which one is released;
    it changes in one step, so there is always a released model.  Without any training
    rows there is none, and ``model`` and ``predicted_class`` are NULL.
    """
    decided = decided_applications(spark, data_dir)
    examples = with_features(load_intake_tables(spark, data_dir).examples).withColumnRenamed(CLASS_NAME, "label")
    test = decided.where("is_test")
    folder = work_path(spark, "model_release_models", data_dir)
    hits = {}
    for name, rows in (("deployed", examples), ("candidate", decided.where("not is_test"))):
        hits[name] = _hold_out_hits(nb.materialize(nb.fit(rows), f"{folder}/{name}"), test)
    usable = [name for name in hits if hits[name] is not None]
    released = max(usable, key=hits.get, default=None)  # the deployed model comes first and wins a tie

    results = [(name, f"{folder}/{name}", hits[name], name == released) for name in hits]
    out = work_path(spark, "model_release", data_dir, stable=True)
    VersionedTable(spark, f"{out}/models").write(spark.createDataFrame(results, "model string, path string, n_correct bigint, released boolean"))

    undecided = with_features(normalized_applications(spark, data_dir)).where("decision is null").select("app_id", "features")
    if released:
        model = nb.NaiveBayesModel(*(spark.read.parquet(f"{folder}/{released}/{part}") for part in ("classes", "counts")))
        undecided = nb.predict(model, undecided, "app_id", "features")
    else:
        undecided = undecided.withColumn("predicted_class", F.lit(None).cast("string"))
    proposals = undecided.select("app_id", F.lit(released).cast("string").alias("model"), "predicted_class")
    return VersionedTable(spark, f"{out}/proposals").write(proposals)


# --- DuckDB reference SQL ---------------------------------------------------

NB_EXPLAIN_UNDECIDED_SQL = "WITH " + UNDECIDED_SQL + """,
ranked AS (SELECT app_id, label, row_number() OVER (PARTITION BY app_id ORDER BY -round(s, 9), label) AS place FROM scores),
two AS (SELECT app_id, max(label) FILTER (WHERE place = 1) AS predicted_class, max(label) FILTER (WHERE place = 2) AS runner_up FROM ranked GROUP BY app_id),
likely AS (SELECT t.app_id, t.attr_idx, t.attr_value, cls.label, (coalesce(attr_count, 0) + 1) / (class_count + 1) AS p
           FROM tcells t CROSS JOIN cls LEFT JOIN cnt ON cnt.label = cls.label AND cnt.attr_idx = t.attr_idx AND cnt.attr_value = t.attr_value)
SELECT app_id, CAST(a.attr_idx AS INTEGER) AS attr_idx, a.attr_value, predicted_class, runner_up, a.p / b.p AS ratio
FROM two JOIN likely a USING (app_id) LEFT JOIN likely b ON b.app_id = two.app_id AND b.attr_idx = a.attr_idx AND b.label = runner_up
WHERE a.label = predicted_class"""

UNDECIDED_REVIEW_QUEUE_SQL = "WITH by_nb AS (" + NB_CLASSIFY_UNDECIDED_SQL + "), by_knn AS (" + KNN_CLASSIFY_UNDECIDED_SQL + "), " + CURRENT_SQL + """
SELECT c.app_id, c.office_id, n.predicted_class AS nb_class, k.predicted_class AS knn_class,
       CASE WHEN k.predicted_class IS NULL THEN 'incomplete' WHEN n.predicted_class = k.predicted_class THEN 'agreed' ELSE 'disputed' END AS status,
       CASE WHEN n.predicted_class = k.predicted_class THEN n.predicted_class END AS proposed
FROM current c LEFT JOIN by_nb n USING (app_id) LEFT JOIN by_knn k USING (app_id) WHERE c.decision IS NULL"""

MODEL_RELEASE_SQL = "WITH deployed AS (" + NB_PREDICT_SQL + "), " + SPLIT_PARTS_SQL + """,
scores AS (SELECT t.app_id, cls.label, ln(nc / n) + sum(ln((coalesce(c, 0) + 1) / (nc + 1))) AS s
  FROM (SELECT app_id, i, f[i] AS v FROM (SELECT app_id, [""" + ", ".join(ATTRIBUTES) + """] AS f FROM normalized), range(1, 9) r(i)) t
  CROSS JOIN cls LEFT JOIN cnt ON cnt.label = cls.label AND cnt.i = t.i AND cnt.v = t.v GROUP BY t.app_id, cls.label, nc, n),
candidate AS (SELECT app_id, arg_min(label, (-round(s, 9), label)) AS predicted_class FROM scores GROUP BY app_id),
chosen AS (SELECT count(*) FILTER (WHERE c.predicted_class = label) > count(*) FILTER (WHERE d.predicted_class = label) AS better
           FROM decided LEFT JOIN candidate c USING (app_id) LEFT JOIN deployed d USING (app_id) WHERE is_test)
SELECT app_id, CASE WHEN better THEN 'candidate' ELSE 'deployed' END AS model,
       CASE WHEN better THEN c.predicted_class ELSE d.predicted_class END AS predicted_class
FROM normalized CROSS JOIN chosen LEFT JOIN candidate c USING (app_id) LEFT JOIN deployed d USING (app_id) WHERE decision IS NULL"""

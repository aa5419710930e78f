"""Evaluation of stored prediction runs against current decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cradle.operators.bootstrap import difference_intervals
from cradle.operators.domain import CLASS_NAME, canonicalize
from cradle.operators.evaluate import class_metrics as metrics_per_class
from cradle.plans.common import CLEAN_SQL, CURRENT_SQL, current_applications
from cradle.sources.tables import read_table

# The two runs compared by ``compare_accuracy``.
RUN_A = "knn_k1_2026_05"
RUN_B = "knn_k5_2026_05"


def latest_predictions(predictions: DataFrame, domain: DataFrame) -> DataFrame:
    """One normalised prediction per (run_name, app_id): the latest scored wins.

    Among rows tied at the latest time the smallest prediction wins, NULL
    last.  One hash aggregate with partial combining; ``n_rows`` counts the
    stored rows of the pair.
    """
    norm = canonicalize(predictions, domain.filter(F.col("attr_name") == CLASS_NAME).withColumn(
        "attr_name", F.lit("predicted")), {"predicted": "predicted"})
    if isinstance(predictions.schema["scored_at"].dataType, T.TimestampNTZType):
        micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', scored_at)")
    else:
        micros = F.unix_micros("scored_at")
    order = F.struct(-micros, F.col("predicted").isNull(), F.col("predicted"))
    return norm.groupBy("run_name", "app_id").agg(
        F.min_by("predicted", order).alias("predicted"),
        F.max("scored_at").alias("scored_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_predictions(read_table(spark, data_dir, "run_predictions"),
                              read_table(spark, data_dir, "attribute_domain"))


def run_predictions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, normalised stored predictions, one per run and application."""
    return _latest(spark, data_dir).select("run_name", "app_id", "predicted", "scored_at", "n_rows")


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest predictions beside the current true decision of their application."""
    truth = current_applications(spark, data_dir, ("decision",)).select(
        "app_id", F.col("decision").alias("label"), F.lit(True).alias("matched")
    )
    pairs = _latest(spark, data_dir).join(truth, "app_id", "left")
    return pairs.select(
        "run_name", "app_id", "label", "predicted",
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
        F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).alias("correct"),
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's latest prediction matched to the current decision of its application."""
    return aligned(spark, data_dir)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned(spark, data_dir).filter(F.col("matched") & F.col("label").isNotNull())


def _accuracy(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if("correct").alias("n_correct")
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_scored")))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every run on the decided applications it scored."""
    runs = read_table(spark, data_dir, "run_predictions").select("run_name").distinct()
    acc = _accuracy(_scored(spark, data_dir))
    return runs.join(acc, "run_name", "left").select(
        "run_name",
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
        F.coalesce(F.col("n_correct"), F.lit(0)).cast("bigint").alias("n_correct"),
        "accuracy",
    )


def compare_accuracy(spark: SparkSession, data_dir: str, run_a: str = RUN_A, run_b: str = RUN_B) -> DataFrame:
    """Accuracies of two runs and their absolute difference, in one row."""
    pairs = _scored(spark, data_dir).filter(F.col("run_name").isin(run_a, run_b))

    def acc(run: str) -> F.Column:
        n = F.count_if(F.col("run_name") == run)
        ok = F.count_if((F.col("run_name") == run) & F.col("correct"))
        return F.try_divide(ok.cast("double"), n)

    out = pairs.agg(acc(run_a).alias("accuracy_a"), acc(run_b).alias("accuracy_b"))
    return out.withColumn("abs_diff", F.abs(F.col("accuracy_a") - F.col("accuracy_b")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, scored pairs counted by true and predicted decision."""
    return _scored(spark, data_dir).groupBy("run_name", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and decision class: precision, recall and F1."""
    classes = read_table(spark, data_dir, "attribute_domain").filter(F.col("attr_name") == CLASS_NAME).select(
        F.col("value").alias("label")
    )
    runs = read_table(spark, data_dir, "run_predictions").select("run_name").distinct()
    pairs = _scored(spark, data_dir)
    return metrics_per_class(pairs, classes, runs=runs)


def prediction_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions whose application id occurs in no application row."""
    preds = read_table(spark, data_dir, "run_predictions")
    apps = read_table(spark, data_dir, "applications").select("app_id").distinct()
    return preds.join(apps, "app_id", "left_anti").groupBy("run_name", "app_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two runs, the smaller name first."""
    runs = read_table(spark, data_dir, "run_predictions").select("run_name").distinct()
    return runs.select(F.col("run_name").alias("run_a")).crossJoin(
        F.broadcast(runs.select(F.col("run_name").alias("run_b")))
    ).filter(F.col("run_a") < F.col("run_b"))


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of runs, how often they agree on applications both predicted.

    Each (run, application) occurs once after deduplication, so the join on
    app_id pairs at most the runs of one application with each other.
    """
    latest = _latest(spark, data_dir).select("run_name", "app_id", "predicted")
    a = latest.select(F.col("run_name").alias("run_a"), "app_id", F.col("predicted").alias("pa"))
    b = latest.select(F.col("run_name").alias("run_b"), "app_id", F.col("predicted").alias("pb"))
    pairs = a.join(b, "app_id").filter(F.col("run_a") < F.col("run_b"))
    counts = pairs.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count_if(F.coalesce(F.col("pa") == F.col("pb"), F.lit(False))).alias("n_agree"),
    )
    return _run_pairs(spark, data_dir).join(counts, ["run_a", "run_b"], "left").select(
        "run_a", "run_b",
        F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint").alias("n_common"),
        F.coalesce(F.col("n_agree"), F.lit(0)).cast("bigint").alias("n_agree"),
    ).withColumn("agreement", F.try_divide(F.col("n_agree").cast("double"), F.col("n_common")))


def run_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of runs, whether their accuracies differ by more than chance.

    Compares them on the decided applications that both predicted.
    """
    scored = _scored(spark, data_dir).select("run_name", "app_id", "correct")
    a = scored.select(F.col("run_name").alias("run_a"), "app_id", F.col("correct").alias("right_a"))
    b = scored.select(F.col("run_name").alias("run_b"), "app_id", F.col("correct").alias("right_b"))
    counts = a.join(b, "app_id").filter(F.col("run_a") < F.col("run_b")).groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count_if(F.col("right_a") & ~F.col("right_b")).alias("only_a"),
        F.count_if(F.col("right_b") & ~F.col("right_a")).alias("only_b"),
    )
    pairs = _run_pairs(spark, data_dir).join(counts, ["run_a", "run_b"], "left")
    return difference_intervals(pairs.fillna(0, ["n_common", "only_a", "only_b"]))


# --- DuckDB reference SQL ---------------------------------------------------

LATEST_SQL = """
norm AS (SELECT run_name, app_id, scored_at,
         CASE WHEN """ + CLEAN_SQL.format(x="predicted") + """ IN (SELECT value FROM attribute_domain WHERE attr_name = 'class')
              THEN """ + CLEAN_SQL.format(x="predicted") + """ END AS predicted FROM run_predictions),
latest AS (SELECT run_name, app_id, max(scored_at) AS scored_at, count(*) AS n_rows,
           arg_min(predicted, (-epoch_us(scored_at), predicted IS NULL, predicted)) AS predicted
           FROM norm GROUP BY run_name, app_id)"""

RUN_PREDICTIONS_LATEST_SQL = "WITH " + LATEST_SQL + """
SELECT run_name, app_id, predicted, scored_at, n_rows FROM latest"""

_ALIGNED_SQL = LATEST_SQL + ",\n" + CURRENT_SQL + """,
aligned AS (SELECT l.run_name, l.app_id, c.decision AS label, l.predicted, c.app_id IS NOT NULL AS matched,
            coalesce(l.predicted = c.decision, false) AS correct
            FROM latest l LEFT JOIN current c USING (app_id)),
scored AS (SELECT * FROM aligned WHERE matched AND label IS NOT NULL)"""

ALIGN_PREDICTIONS_SQL = "WITH " + _ALIGNED_SQL + """
SELECT run_name, app_id, label, predicted, matched, correct FROM aligned"""

ACCURACY_SQL = "WITH " + _ALIGNED_SQL + """
SELECT r.run_name, count(s.app_id) AS n_scored, count(*) FILTER (WHERE s.correct) AS n_correct,
       CAST(count(*) FILTER (WHERE s.correct) AS DOUBLE) / nullif(count(s.app_id), 0) AS accuracy
FROM (SELECT DISTINCT run_name FROM run_predictions) r LEFT JOIN scored s USING (run_name) GROUP BY r.run_name"""

COMPARE_ACCURACY_SQL = "WITH " + _ALIGNED_SQL + """,
acc AS (SELECT run_name, CAST(count(*) FILTER (WHERE correct) AS DOUBLE) / nullif(count(*), 0) AS a
        FROM scored GROUP BY run_name)
SELECT (SELECT a FROM acc WHERE run_name = '""" + RUN_A + """') AS accuracy_a,
       (SELECT a FROM acc WHERE run_name = '""" + RUN_B + """') AS accuracy_b,
       abs((SELECT a FROM acc WHERE run_name = '""" + RUN_A + """') -
           (SELECT a FROM acc WHERE run_name = '""" + RUN_B + """')) AS abs_diff"""

CONFUSION_MATRIX_SQL = "WITH " + _ALIGNED_SQL + """
SELECT run_name, label, predicted, count(*) AS n FROM scored GROUP BY ALL"""

CLASS_METRICS_SQL = "WITH " + _ALIGNED_SQL + """,
grid AS (SELECT r.run_name, d.value AS label FROM (SELECT DISTINCT run_name FROM run_predictions) r,
         (SELECT value FROM attribute_domain WHERE attr_name = 'class') d),
m AS (SELECT g.run_name, g.label,
        (SELECT count(*) FROM scored s WHERE s.run_name = g.run_name AND s.label = g.label) AS n_true,
        (SELECT count(*) FROM scored s WHERE s.run_name = g.run_name AND s.predicted = g.label) AS n_pred,
        (SELECT count(*) FROM scored s WHERE s.run_name = g.run_name AND s.label = g.label
                                         AND s.predicted = g.label) AS n_tp FROM grid g),
p AS (SELECT *, CAST(n_tp AS DOUBLE) / nullif(n_pred, 0) AS precision,
               CAST(n_tp AS DOUBLE) / nullif(n_true, 0) AS recall FROM m)
SELECT run_name, label, n_true, n_pred, n_tp, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM p"""

PREDICTION_ORPHANS_SQL = """
SELECT run_name, app_id, count(*) AS n_rows FROM run_predictions
WHERE app_id NOT IN (SELECT app_id FROM applications) GROUP BY run_name, app_id"""

RUN_AGREEMENT_SQL = "WITH " + LATEST_SQL + """,
runs AS (SELECT DISTINCT run_name FROM run_predictions),
pairs AS (SELECT a.run_name AS run_a, b.run_name AS run_b FROM runs a, runs b WHERE a.run_name < b.run_name),
c AS (SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_common,
        count(*) FILTER (WHERE a.predicted = b.predicted) AS n_agree
      FROM latest a JOIN latest b ON a.app_id = b.app_id AND a.run_name < b.run_name GROUP BY ALL)
SELECT run_a, run_b, coalesce(n_common, 0) AS n_common, coalesce(n_agree, 0) AS n_agree,
       CAST(n_agree AS DOUBLE) / nullif(n_common, 0) AS agreement
FROM pairs LEFT JOIN c USING (run_a, run_b)"""

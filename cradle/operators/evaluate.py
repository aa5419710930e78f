"""Evaluation of predictions against true labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_row(pairs: DataFrame, label: str = "label", predicted: str = "predicted_class",
                 group: list[str] | None = None) -> DataFrame:
    """``n, n_correct, accuracy`` (per ``group``); a NULL prediction is wrong.

    Accuracy is NULL when there are no rows.
    """
    correct = F.coalesce(F.col(label) == F.col(predicted), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(correct).alias("n_correct")]
    out = pairs.groupBy(*(group or [])).agg(*aggs)
    return out.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n")))


def class_metrics(pairs: DataFrame, classes: DataFrame, group: str = "run_name",
                  label: str = "label", predicted: str = "predicted", runs: DataFrame | None = None) -> DataFrame:
    """Precision, recall and F1 per ``group`` and class.

    ``classes`` has one column ``label``; every group (from ``runs`` when
    given, else those present in ``pairs``) gets a row for every class.  Counts are found in one pass: each pair adds
    to its true class and to its predicted class.
    """
    hits = pairs.select(
        group,
        F.explode(F.array(
            F.struct(F.col(label).alias("cls"), F.lit(1).alias("t"), F.lit(0).alias("p"),
                     (F.col(label) == F.col(predicted)).cast("int").alias("tp")),
            F.struct(F.col(predicted).alias("cls"), F.lit(0).alias("t"), F.lit(1).alias("p"), F.lit(0).alias("tp")),
        )).alias("h"),
    ).filter(F.col("h.cls").isNotNull())
    counts = hits.groupBy(group, F.col("h.cls").alias("label")).agg(
        F.sum("h.t").alias("n_true"), F.sum("h.p").alias("n_pred"),
        F.sum(F.coalesce(F.col("h.tp"), F.lit(0))).alias("n_tp"),
    )
    groups = runs.select(group) if runs is not None else pairs.select(group)
    grid = groups.distinct().crossJoin(F.broadcast(classes.select("label").distinct()))
    out = grid.join(counts, [group, "label"], "left").select(
        group, "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_true", "n_pred", "n_tp")],
    )
    precision = F.try_divide(F.col("n_tp").cast("double"), F.col("n_pred"))
    recall = F.try_divide(F.col("n_tp").cast("double"), F.col("n_true"))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    return out.withColumn(
        "f1",
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )

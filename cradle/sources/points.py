"""Checks for labelled and query vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradle.functions.vectors import vector_problem

# Dimension of the feature vectors.
FEATURE_DIM = 16


def point_problem(df: DataFrame, dim: int = FEATURE_DIM, label_col: str | None = "label"):
    """Column with the first failing check of a row, or NULL when it passes."""
    reason = vector_problem("features", dim)
    if label_col is not None:
        reason = F.coalesce(reason, F.when(F.col(label_col).isNull(), F.lit("null_label")))
    return reason


def training_points(points: DataFrame, dim: int = FEATURE_DIM, *more: str) -> DataFrame:
    """Passing labelled points as ``id, features (array<double>), label (string)`` and the columns named in ``more``."""
    return points.filter(point_problem(points, dim).isNull()).select(
        F.col("point_id").cast("bigint").alias("id"),
        F.col("features").cast("array<double>").alias("features"),
        F.col("label").cast("string").alias("label"),
        *more,
    )


def query_vectors(queries: DataFrame, dim: int = FEATURE_DIM, *more: str) -> DataFrame:
    """Passing query vectors as ``id, features`` and the columns named in ``more``."""
    return queries.filter(point_problem(queries, dim, None).isNull()).select(
        F.col("query_id").cast("bigint").alias("id"),
        F.col("features").cast("array<double>").alias("features"),
        *more,
    )


def quarantined_points(points: DataFrame, queries: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """``source, id, reason`` for every failing feature point or query point."""
    bad_points = points.select(
        F.lit("feature_points").alias("source"), F.col("point_id").alias("id"),
        point_problem(points, dim).alias("reason"),
    )
    bad_queries = queries.select(
        F.lit("query_points").alias("source"), F.col("query_id").alias("id"),
        point_problem(queries, dim, None).alias("reason"),
    )
    return bad_points.unionByName(bad_queries).filter(F.col("reason").isNotNull())

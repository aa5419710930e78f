"""Shared inputs of the jobs: current and normalised applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators.current import current_rows
from cradle.operators.domain import ATTRIBUTES, canonicalize
from cradle.sources.tables import read_table


# Columns the modelling jobs need from an application (free text is left behind).
MODEL_COLUMNS = ("office_id", "submitted_at") + ATTRIBUTES + ("decision",)


def current_applications(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Highest revision per app_id.

    With ``columns``, only those columns (besides app_id and revision) are
    carried through the shuffle and no revision count is kept; otherwise
    every column is kept and ``n_revisions`` is added.
    """
    apps = read_table(spark, data_dir, "applications")
    if columns is None:
        return current_rows(apps)
    return current_rows(apps.select("app_id", "revision", *columns), count_name=None)


def normalized_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications (modelling columns) with the eight attributes canonical or NULL."""
    domain = read_table(spark, data_dir, "attribute_domain")
    current = current_applications(spark, data_dir, MODEL_COLUMNS)
    return canonicalize(current, domain, {a: a for a in ATTRIBUTES})


def with_features(df: DataFrame) -> DataFrame:
    """Add ``features``: the eight attributes in order, NULL where missing."""
    return df.withColumn("features", F.array(*[F.col(a) for a in ATTRIBUTES]))


def all_present(df: DataFrame) -> F.Column:
    """True when none of the eight attributes is NULL."""
    cond = F.lit(True)
    for a in ATTRIBUTES:
        cond = cond & F.col(a).isNotNull()
    return cond


# DuckDB building blocks for the reference SQL of the jobs.
BUCKET_SQL = "((('0x' || substr(md5('42:' || CAST({id} AS VARCHAR)), 1, 8))::BIGINT) % 100)"
CLEAN_SQL = "lower(regexp_replace({x}, '^[ \\t\\n\\r\\f\\v\\x{{00A0}}]+|[ \\t\\n\\r\\f\\v\\x{{00A0}}]+$', '', 'g'))"

CURRENT_SQL = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY app_id ORDER BY revision DESC) AS rn,
           count(DISTINCT revision) OVER (PARTITION BY app_id) AS n_revisions
    FROM applications a) WHERE rn = 1
)"""


def _norm_col(attr: str) -> str:
    clean = CLEAN_SQL.format(x=attr)
    return (f"CASE WHEN {clean} IN (SELECT value FROM attribute_domain WHERE attr_name = '{attr}') "
            f"THEN {clean} END AS {attr}")


NORMALIZED_SQL = CURRENT_SQL + """,
normalized AS (
  SELECT app_id, revision, office_id, submitted_at, decision, """ + ", ".join(_norm_col(a) for a in ATTRIBUTES) + """
  FROM current
)"""

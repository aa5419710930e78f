"""Jobs over the applications table: current rows, normalisation, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.operators.current import merge_current, out_of_order_revisions
from cradle.operators.domain import ATTRIBUTES, value_quality
from cradle.operators.ids import dense_index
from cradle.operators.split import exact_test_flags, with_grouped_split, with_hash_split
from cradle.plans.common import (
    BUCKET_SQL, CLEAN_SQL, CURRENT_SQL, NORMALIZED_SQL, current_applications, normalized_applications,
    with_features,
)
from cradle.session import work_path
from cradle.sources.sinks import write_and_read
from cradle.sources.tables import read_table
from cradle.sources.versions import VersionedTable

# Number of attributes per example.
N_FEATURES = len(ATTRIBUTES)


def applications_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per application (highest revision), with ``n_revisions``.

    Revisions are merged into a table that is kept between runs.  Each run adds a
    version of it, so a run that fails leaves the table as it was.
    """
    stored = VersionedTable(spark, work_path(spark, "applications_current_versions", data_dir, stable=True))
    table = stored.write(merge_current(stored.read(), read_table(spark, data_dir, "applications")))
    return table.withColumn("n_revisions", F.size("versions")).drop("versions")


APPLICATIONS_CURRENT_SQL = "WITH " + CURRENT_SQL + """
SELECT app_id, revision, household_id, office_id, submitted_at, loaded_at, parents, has_nurs, form,
       children, housing, finance, social, health, decision, remarks, CAST(n_revisions AS INTEGER) AS n_revisions
FROM current"""


def applications_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications with canonical attributes and ``n_missing``."""
    df = normalized_applications(spark, data_dir)
    missing = sum(F.col(a).isNull().cast("int") for a in ATTRIBUTES)
    return df.select("app_id", *ATTRIBUTES, "decision", missing.cast("int").alias("n_missing"))


APPLICATIONS_NORMALIZED_SQL = "WITH " + NORMALIZED_SQL + """
SELECT app_id, """ + ", ".join(ATTRIBUTES) + """, decision,
       CAST(""" + " + ".join(f"({a} IS NULL)::INT" for a in ATTRIBUTES) + """ AS INTEGER) AS n_missing
FROM normalized"""


def attribute_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute: stored values that are canonical, repairable, junk or NULL."""
    apps = read_table(spark, data_dir, "applications")
    domain = read_table(spark, data_dir, "attribute_domain")
    return value_quality(apps, domain, {a: a for a in ATTRIBUTES})


ATTRIBUTE_QUALITY_REPORT_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS attr_name, {a} AS raw FROM applications" for a in ATTRIBUTES
) + """)
SELECT c.attr_name, count(*) AS n_rows,
  count(*) FILTER (WHERE raw IN (SELECT value FROM attribute_domain d WHERE d.attr_name = c.attr_name)) AS n_canonical,
  count(*) FILTER (WHERE raw NOT IN (SELECT value FROM attribute_domain d WHERE d.attr_name = c.attr_name)
                     AND """ + CLEAN_SQL.format(x="raw") + """ IN
                         (SELECT value FROM attribute_domain d WHERE d.attr_name = c.attr_name)) AS n_repaired,
  count(*) FILTER (WHERE raw IS NOT NULL AND """ + CLEAN_SQL.format(x="raw") + """ NOT IN
                         (SELECT value FROM attribute_domain d WHERE d.attr_name = c.attr_name)) AS n_junk,
  count(*) FILTER (WHERE raw IS NULL) AS n_null
FROM cells c GROUP BY c.attr_name"""


def attribute_quality_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office and month of submission: shares of repaired, junk and NULL attribute values.

    Every stored row counts (repeats included), each with its eight attribute
    values.  Finds offices and months where input quality drops.
    """
    apps = read_table(spark, data_dir, "applications").withColumn(
        "month", F.trunc("submitted_at", "month"))
    domain = read_table(spark, data_dir, "attribute_domain")
    per_attr = value_quality(apps, domain, {a: a for a in ATTRIBUTES}, by=("office_id", "month"))
    sums = per_attr.groupBy("office_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_repaired", "n_junk", "n_null")])
    return sums.select(
        "office_id", "month", F.col("n_rows").alias("n_values"), "n_repaired", "n_junk", "n_null",
        *[(F.col(f"n_{c}") / F.col("n_rows")).alias(f"share_{c}") for c in ("repaired", "junk", "null")],
    )


ATTRIBUTE_QUALITY_BY_OFFICE_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT office_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month, '{a}' AS attr_name, {a} AS raw "
    f"FROM applications" for a in ATTRIBUTES
) + """),
tagged AS (SELECT c.*,
  raw IN (SELECT value FROM attribute_domain d WHERE d.attr_name = c.attr_name) AS exact,
  """ + CLEAN_SQL.format(x="raw") + """ IN (SELECT value FROM attribute_domain d WHERE d.attr_name = c.attr_name) AS fixed
  FROM cells c)
SELECT office_id, month, count(*) AS n_values,
  count(*) FILTER (WHERE NOT exact AND fixed) AS n_repaired,
  count(*) FILTER (WHERE raw IS NOT NULL AND NOT fixed) AS n_junk,
  count(*) FILTER (WHERE raw IS NULL) AS n_null,
  count(*) FILTER (WHERE NOT exact AND fixed) / count(*) AS share_repaired,
  count(*) FILTER (WHERE raw IS NOT NULL AND NOT fixed) / count(*) AS share_junk,
  count(*) FILTER (WHERE raw IS NULL) / count(*) AS share_null
FROM tagged GROUP BY office_id, month"""


def applications_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that loaded before an earlier revision of the same application."""
    return out_of_order_revisions(read_table(spark, data_dir, "applications"))


APPLICATIONS_OUT_OF_ORDER_SQL = """
WITH r AS (SELECT DISTINCT app_id, revision, loaded_at FROM applications),
p AS (SELECT app_id, revision, loaded_at,
        max(loaded_at) OVER (PARTITION BY app_id ORDER BY revision
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_loaded_at FROM r)
SELECT app_id, revision, loaded_at, prev_loaded_at FROM p WHERE loaded_at < prev_loaded_at"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications as ``app_id, features (eight values), label``."""
    df = with_features(normalized_applications(spark, data_dir))
    return df.select("app_id", "features", F.col("decision").alias("label"))


ASSEMBLE_FEATURES_SQL = "WITH " + NORMALIZED_SQL + """
SELECT app_id, [""" + ", ".join(ATTRIBUTES) + """] AS features, decision AS label FROM normalized"""


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ``row_id`` 0..n-1 of current applications by (submitted_at, app_id)."""
    cur = current_applications(spark, data_dir, ("submitted_at",)).select("app_id", "submitted_at")
    return dense_index(cur, [F.col("submitted_at"), F.col("app_id")], "row_id").select("app_id", "row_id")


ASSIGN_ROW_IDS_SQL = "WITH " + CURRENT_SQL + """
SELECT app_id, row_number() OVER (ORDER BY submitted_at, app_id) - 1 AS row_id FROM current"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 membership per distinct app_id, by hash bucket and by exact hash rank."""
    ids = read_table(spark, data_dir, "applications").select("app_id").distinct()
    hashed = with_hash_split(ids, "app_id", bucket="bucket", flag="is_test_hash")
    exact = exact_test_flags(ids, "app_id", flag="is_test_exact")
    return hashed.join(exact, "app_id").select("app_id", "bucket", "is_test_hash", "is_test_exact")


TRAIN_TEST_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT app_id FROM applications),
h AS (SELECT app_id, md5('42:' || CAST(app_id AS VARCHAR)) AS h, """ + BUCKET_SQL.format(id="app_id") + """ AS bucket FROM ids),
r AS (SELECT *, row_number() OVER (ORDER BY h, app_id) AS pos, count(*) OVER () AS n FROM h)
SELECT app_id, CAST(bucket AS INTEGER) AS bucket, bucket < 30 AS is_test_hash, pos <= ceil(0.3 * n) AS is_test_exact FROM r"""


def _decided_split(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_applications(spark, data_dir, ("decision",)).filter(F.col("decision").isNotNull())
    return with_hash_split(cur, "app_id")


def household_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test side of decided applications, with no household on both.

    Siblings resemble each other, so a model judged on the sibling of a case it learned
    from would look better than it is.
    """
    decided = current_applications(spark, data_dir, ("household_id", "decision")).filter(F.col("decision").isNotNull())
    path = work_path(spark, "household_split", data_dir)
    decided = write_and_read(decided.select("app_id", "household_id", "decision"), f"{path}/decided")
    return with_grouped_split(decided, "household_id", "decision", path)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_train, n_test, n_features`` of the hash split of decided current applications."""
    return _decided_split(spark, data_dir).agg(
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("is_test")).alias("n_test"),
    ).withColumn("n_features", F.lit(N_FEATURES))


DECIDED_SPLIT_SQL = CURRENT_SQL + """,
decided AS (SELECT *, """ + BUCKET_SQL.format(id="app_id") + """ AS bucket FROM current WHERE decision IS NOT NULL)"""

SPLIT_SUMMARY_SQL = "WITH " + DECIDED_SPLIT_SQL + """
SELECT count(*) FILTER (WHERE bucket >= 30) AS n_train, count(*) FILTER (WHERE bucket < 30) AS n_test,
       8 AS n_features FROM decided"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, percentage and rank of each decision among training rows of the hash split."""
    train = _decided_split(spark, data_dir).filter(~F.col("is_test"))
    counts = train.groupBy(F.col("decision").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # Both windows run over one row per class.
    total = F.sum("n").over(Window.partitionBy())
    order = Window.orderBy(F.desc("n"), F.asc("label"))
    return counts.select(
        "label", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"),
        F.row_number().over(order).cast("int").alias("position"),
    )


CLASS_DISTRIBUTION_SQL = "WITH " + DECIDED_SPLIT_SQL + """,
c AS (SELECT decision AS label, count(*) AS n FROM decided WHERE bucket >= 30 GROUP BY decision)
SELECT label, n, 100.0 * n / sum(n) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS position FROM c"""

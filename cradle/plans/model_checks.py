"""Jobs that ask how far a Naive Bayes model can be trusted: over time, by attribute, by score."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators import naive_bayes as nb
from cradle.operators.domain import ATTRIBUTES, CLASS_NAME, canonicalize
from cradle.operators.drift import value_distance
from cradle.operators.evaluate import accuracy_row
from cradle.operators.history import known_labels, value_changes
from cradle.operators.selection import forward_selection
from cradle.plans.bayes import decided_applications, split_model
from cradle.plans.common import BUCKET_SQL, CLEAN_SQL, NORMALIZED_SQL, current_applications, normalized_applications, with_features
from cradle.session import broadcast_if_small, work_path
from cradle.sources.intake import examples
from cradle.sources.sinks import write_and_read
from cradle.sources.tables import read_table


def nb_point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per month of a model that learned only from what was known when the month began.

    Every known label is counted once, in the month from which it was known, and taken
    back in the month in which something newer replaced it.  A month's model is the sum
    of all changes up to its start, so the history is read once for all months.
    """
    apps = read_table(spark, data_dir, "applications").select("app_id", "revision", "loaded_at", *ATTRIBUTES)
    spans = known_labels(apps, read_table(spark, data_dir, "decision_log"))
    values = canonicalize(apps, read_table(spark, data_dir, "attribute_domain"), {a: a for a in ATTRIBUTES})
    learned = with_features(values).select("app_id", "revision", "features").dropDuplicates(["app_id", "revision"]).join(spans, ["app_id", "revision"])
    known = write_and_read(value_changes(learned.select("label", "features", "begin", "end")), work_path(spark, "nb_known_changes", data_dir))

    test = decided_applications(spark, data_dir).withColumn("month", F.trunc("submitted_at", "month").cast("date"))
    months = F.broadcast(test.select(F.col("month").alias("test_month")).distinct())

    def up_to(parts: DataFrame, *keys: str) -> DataFrame:
        """Changes summed over all months up to each test month."""
        part = parts.groupBy("month", *keys).agg(F.sum("change").alias("change"))
        return part.join(months, F.col("month") <= F.col("test_month")).groupBy(F.col("test_month").alias("month"), *keys).agg(F.sum("change").alias("n")).where("n > 0")

    # Every application has a first attribute, given or missing.
    classes = up_to(known.where("attr_idx = 0"), "label").withColumnRenamed("n", "class_count")
    classes = classes.join(classes.groupBy("month").agg(F.sum("class_count").alias("total_count")), "month")
    model = nb.materialize(nb.NaiveBayesModel(classes, up_to(known.where("attr_value is not null"), "label", "attr_idx", "attr_value").withColumnRenamed("n", "attr_count"), ("month",)),
                           work_path(spark, "nb_known_models", data_dir))
    trained = model.classes.groupBy("month").agg(F.max("total_count").alias("n_train"))
    predicted = nb.predict(model, test.join(F.broadcast(trained.select("month")), "month"), "app_id", "features", keep=["month", "label"])
    return accuracy_row(predicted, group=["month"]).join(trained, "month").select("month", "n_train", F.col("n").alias("n_test"), "n_correct", "accuracy")


def nb_attribute_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes in the order in which they add most to hold-out accuracy."""
    model, test = split_model(spark, data_dir)
    steps = forward_selection(model, test, list(ATTRIBUTES), work_path(spark, "nb_score_parts", data_dir))
    return spark.createDataFrame(steps, "step int, attr_name string, n_test bigint, n_correct bigint, accuracy double")


def intake_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and attribute, how far applications differ from the intake examples.

    The distance is the share of applications that would have to change their value to
    match the examples: 0 for equal shares, 1 where no value is common.
    """
    domain = read_table(spark, data_dir, "attribute_domain")
    columns = [*ATTRIBUTES, CLASS_NAME]

    def long(rows: DataFrame, *keys: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("attr_name"), F.col(c).alias("value")) for c in columns))
        return rows.select(*keys, F.inline(pairs))

    current = current_applications(spark, data_dir, ("submitted_at", *ATTRIBUTES, "decision")).withColumnRenamed("decision", CLASS_NAME)
    compared = long(canonicalize(current, domain, {c: c for c in columns}).withColumn("month", F.trunc("submitted_at", "month").cast("date")), "month")
    compared = compared.where((F.col("attr_name") != CLASS_NAME) | F.col("value").isNotNull())
    reference = long(examples(read_table(spark, data_dir, "intake_lines"), domain))
    return value_distance(compared, reference, ["attr_name"], "value", ["month"])


def nb_calibrated_undecided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposals for undecided applications, each with a probability of being right.

    How often predictions came true on held-out applications is fitted as a curve that
    never falls as the model's own probability rises.
    """
    model, test = split_model(spark, data_dir)

    def proposals(rows: DataFrame, row_id: str, *keep: str) -> DataFrame:
        return nb.predict_with_probability(model, rows, row_id, "features", keep=list(keep)).withColumn("raw", F.round("probability", 9))

    outcomes = write_and_read(held_out_outcomes(test, proposals), work_path(spark, "nb_outcomes", data_dir))
    undecided = proposals(with_features(normalized_applications(spark, data_dir)).where("decision is null"), "app_id")
    return undecided.select("app_id", "predicted_class", "raw", calibrated(outcomes, "raw").alias("probability"))


def held_out_outcomes(test: DataFrame, proposals: Callable[..., DataFrame]) -> DataFrame:
    """``raw, share, weight``: the share of ``test`` (``features, label``) that was predicted rightly at each probability.

    Applications with the same attributes and decision are counted first and scored once.
    """
    alike = test.groupBy("features", "label").agg(F.count(F.lit(1)).alias("n"))
    # Scoring a row takes far longer than moving it, so the few rows left are spread over all cores.
    scored = proposals(alike.repartition(2 * test.sparkSession.sparkContext.defaultParallelism), "label", "n").where("raw is not null")
    right = F.when(F.col("predicted_class") == F.col("label"), F.col("n")).otherwise(0)
    return scored.groupBy("raw").agg((F.sum(right) / F.sum("n")).alias("share"), F.sum("n").cast("double").alias("weight"))


def calibrated(outcomes: DataFrame, raw: str) -> Column:
    """The rising curve through ``outcomes`` (``raw, share, weight``) at column ``raw``; NULL without outcomes.

    Between two known values the lower one counts, below all of them the first.
    """
    if not outcomes.head(1):
        return F.lit(None).cast("double")
    curve = IsotonicRegression(featuresCol="raw", labelCol="share", weightCol="weight").fit(outcomes)
    # One entry where the curve begins and one for each rise, so the list is short.
    starts, value = [], None
    for at, here in zip(curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist()):
        if here != value:
            starts.append(F.struct(F.lit(at).alias("at"), F.lit(min(max(here, 0.0), 1.0)).alias("value")))
            value = here
    steps = F.array(*starts)
    below = F.filter(steps, lambda s: s["at"] <= F.col(raw))
    return F.coalesce(F.try_element_at(below, F.lit(-1)), steps[0])["value"]


# --- DuckDB reference SQL ---------------------------------------------------

_CELLS = "[" + ", ".join(ATTRIBUTES) + "]"

NB_POINT_IN_TIME_BACKTEST_SQL = "WITH " + NORMALIZED_SQL + """,
test AS (SELECT app_id, decision AS label, CAST(date_trunc('month', submitted_at) AS DATE) AS month, """ + _CELLS + """ AS f
         FROM normalized WHERE decision IS NOT NULL),
months AS (SELECT DISTINCT month FROM test),
revisions AS (SELECT DISTINCT app_id, revision, loaded_at, """ + ", ".join(
    f"CASE WHEN {CLEAN_SQL.format(x=a)} IN (SELECT value FROM attribute_domain WHERE attr_name = '{a}') THEN {CLEAN_SQL.format(x=a)} END AS {a}" for a in ATTRIBUTES) + """
  FROM applications),
seen AS (SELECT month, r.* FROM months JOIN revisions r ON r.loaded_at < month
         QUALIFY row_number() OVER (PARTITION BY month, app_id ORDER BY revision DESC) = 1),
train AS (SELECT month, decision AS label, """ + _CELLS + """ AS f FROM (
  SELECT seen.*, d.decision FROM seen JOIN decision_log d ON d.app_id = seen.app_id AND d.revision = seen.revision AND d.decided_at < month
  QUALIFY row_number() OVER (PARTITION BY month, seen.app_id ORDER BY decided_at DESC) = 1) WHERE decision IS NOT NULL),
cls AS (SELECT month, label, count(*) AS nc FROM train GROUP BY ALL),
tot AS (SELECT month, CAST(sum(nc) AS BIGINT) AS n FROM cls GROUP BY month),
cnt AS (SELECT month, label, i, f[i] AS v, count(*) AS c FROM train, range(1, 9) r(i) WHERE f[i] IS NOT NULL GROUP BY ALL),
scores AS (
  SELECT t.app_id, cls.label, ln(nc / tot.n) + sum(ln((coalesce(c, 0) + 1) / (nc + 1))) AS s
  FROM (SELECT test.*, i, f[i] AS v FROM test, range(1, 9) r(i)) t JOIN cls ON cls.month = t.month JOIN tot ON tot.month = t.month
  LEFT JOIN cnt ON cnt.month = t.month AND cnt.label = cls.label AND cnt.i = t.i AND cnt.v = t.v
  GROUP BY t.app_id, cls.label, nc, tot.n),
pred AS (SELECT app_id, arg_min(label, (-round(s, 9), label)) AS p FROM scores GROUP BY app_id)
SELECT test.month, tot.n AS n_train, count(*) AS n_test, count(*) FILTER (WHERE p = label) AS n_correct,
       count(*) FILTER (WHERE p = label) / count(*) AS accuracy
FROM test JOIN tot USING (month) JOIN pred USING (app_id) GROUP BY test.month, tot.n"""

SPLIT_PARTS_SQL = NORMALIZED_SQL + """,
decided AS (SELECT app_id, decision AS label, """ + _CELLS + " AS f, " + BUCKET_SQL.format(id="app_id") + """ < 30 AS is_test
            FROM normalized WHERE decision IS NOT NULL),
cls AS (SELECT label, count(*) AS nc, sum(count(*)) OVER () AS n FROM decided WHERE NOT is_test GROUP BY label),
cnt AS (SELECT label, i, f[i] AS v, count(*) AS c FROM decided, range(1, 9) r(i) WHERE NOT is_test AND f[i] IS NOT NULL GROUP BY ALL)"""

NB_ATTRIBUTE_SELECTION_SQL = "WITH " + SPLIT_PARTS_SQL + """,
parts AS MATERIALIZED (
  SELECT t.app_id, cls.label AS c, t.i, ln((coalesce(cnt.c, 0) + 1) / (nc + 1)) AS ll
  FROM (SELECT app_id, i, f[i] AS v FROM decided, range(1, 9) r(i) WHERE is_test) t CROSS JOIN cls
  LEFT JOIN cnt ON cnt.label = cls.label AND cnt.i = t.i AND cnt.v = t.v),
base0 AS MATERIALIZED (SELECT app_id, decided.label, cls.label AS c, ln(nc / n) AS s FROM decided CROSS JOIN cls WHERE is_test),
best0 AS (SELECT 0 AS step, CAST(0 AS BIGINT) AS i, 0 AS n_test, 0 AS n_correct WHERE false)""" + "".join(f""",
best{k} AS MATERIALIZED (
  SELECT {k} AS step, i, count(*) AS n_test, count(*) FILTER (WHERE p = label) AS n_correct FROM (
    SELECT i, app_id, label, arg_min(c, (-round(s + ll, 9), c)) AS p FROM base{k - 1} JOIN parts USING (app_id, c)
    WHERE i NOT IN ({' UNION ALL '.join(f'SELECT i FROM best{j}' for j in range(k))}) GROUP BY ALL)
  GROUP BY i ORDER BY n_correct DESC, i LIMIT 1),
base{k} AS MATERIALIZED (SELECT app_id, label, c, s + ll AS s FROM base{k - 1} JOIN parts USING (app_id, c) WHERE i = (SELECT i FROM best{k}))"""
    for k in range(1, 9)) + """
SELECT CAST(step AS INTEGER) AS step, [""" + ", ".join(f"'{a}'" for a in ATTRIBUTES) + """][i] AS attr_name, n_test, n_correct, n_correct / n_test AS accuracy
FROM (""" + " UNION ALL ".join(f"SELECT * FROM best{k}" for k in range(1, 9)) + ")"

_LINE_SQL = "regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '')"

INTAKE_MODEL_DRIFT_SQL = """
WITH current AS (SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY revision DESC) = 1),
names AS (SELECT DISTINCT attr_name, attr_idx FROM attribute_domain),
fields AS (SELECT list_transform(string_split(""" + _LINE_SQL + """, ','),
                                 lambda x: """ + CLEAN_SQL.format(x="regexp_replace(x, '^\"(.*)\"$', '\\1')") + """) AS f FROM intake_lines),
ok AS (SELECT f FROM fields WHERE len(f) = 9 AND (""" + " AND ".join(
    f"f[{i + 1}] IN (SELECT value FROM attribute_domain WHERE attr_name = '{a}')" for i, a in enumerate([*ATTRIBUTES, CLASS_NAME])) + """)),
reference AS (SELECT attr_name, f[attr_idx + 1] AS value, count(*) / (SELECT count(*) FROM ok) AS q FROM ok CROSS JOIN names GROUP BY ALL),
long AS (""" + " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, '{name}' AS attr_name, {CLEAN_SQL.format(x=column)} AS raw FROM current"
    for name, column in [*((a, a) for a in ATTRIBUTES), (CLASS_NAME, "decision")]) + """),
valued AS (SELECT month, long.attr_name, d.value FROM long LEFT JOIN attribute_domain d ON d.attr_name = long.attr_name AND d.value = raw
           WHERE long.attr_name <> 'class' OR d.value IS NOT NULL),
sizes AS (SELECT month, attr_name, count(*) AS n_rows FROM valued GROUP BY ALL),
shares AS (SELECT month, attr_name, value, count(*) / any_value(n_rows) AS p FROM valued JOIN sizes USING (month, attr_name) GROUP BY ALL),
every AS (SELECT month, attr_name, value FROM shares UNION SELECT month, attr_name, value FROM sizes JOIN reference USING (attr_name))
SELECT e.month, e.attr_name, n_rows, CASE WHEN (SELECT count(*) FROM ok) > 0 THEN sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2 END AS distance
FROM every e JOIN sizes USING (month, attr_name)
LEFT JOIN shares s ON s.month = e.month AND s.attr_name = e.attr_name AND s.value IS NOT DISTINCT FROM e.value
LEFT JOIN reference r ON r.attr_name = e.attr_name AND r.value = e.value GROUP BY ALL"""

"""Naive Bayes jobs on applications and orders, and the k-NN comparison on applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators import knn
from cradle.operators import naive_bayes as nb
from cradle.operators.domain import ATTRIBUTES, CLASS_NAME
from cradle.operators.encode import category_dictionary, encode_columns
from cradle.operators.evaluate import accuracy_row
from cradle.operators.split import with_fold, with_hash_split
from cradle.plans.common import BUCKET_SQL, CLEAN_SQL, NORMALIZED_SQL, all_present, current_applications, normalized_applications, with_features
from cradle.plans.intake import _load as load_intake_tables
from cradle.session import work_path
from cradle.sources.sinks import write_and_read
from cradle.sources.tables import read_table

# Folds of the cross-validation.
N_FOLDS = 5
# Neighbours that vote when applications are classified by k-NN.
APPLICATION_K = 5


def decided_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided current applications with ``features``, ``label`` and the hash split.

    Written once per call: the model is fitted on one side and applied to the
    other, and reading the written rows twice is cheaper than recomputing
    the current revisions and their normalisation twice.
    """
    df = with_features(normalized_applications(spark, data_dir)).filter(F.col("decision").isNotNull())
    df = with_hash_split(df.withColumn("label", F.col("decision")), "app_id").select(
        "app_id", "office_id", "submitted_at", *ATTRIBUTES, "decision", "label", "features", "bucket", "is_test")
    return write_and_read(df, work_path(spark, "decided_applications", data_dir))


def _fit(spark: SparkSession, data_dir: str, rows: DataFrame, label: str = "label",
         group: tuple[str, ...] = ()) -> nb.NaiveBayesModel:
    """Fit and write the model tables for this call."""
    model = nb.fit(rows, "features", label, group=group)
    return nb.materialize(model, work_path(spark, "nb_model_tables", data_dir))


def split_model(spark: SparkSession, data_dir: str) -> tuple[nb.NaiveBayesModel, DataFrame]:
    """Model fitted on the training side of the decided applications, and the test side."""
    rows = decided_applications(spark, data_dir)
    return _fit(spark, data_dir, rows.filter(~F.col("is_test"))), rows.filter(F.col("is_test"))


def _model(spark: SparkSession, data_dir: str) -> nb.NaiveBayesModel:
    return split_model(spark, data_dir)[0]


def _class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the training side; reads decisions alone."""
    decided = current_applications(spark, data_dir, ("decision",)).filter(F.col("decision").isNotNull())
    return nb.class_counts(with_hash_split(decided, "app_id").filter(~F.col("is_test")), "decision")


def nb_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per decision class and in total."""
    return _class_counts(spark, data_dir).select("label", "class_count", "total_count")


def nb_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed class priors N_c / N."""
    return _class_counts(spark, data_dir).select("label", (F.col("class_count") / F.col("total_count")).alias("prior"))


def nb_feature_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training application and present attribute."""
    train = decided_applications(spark, data_dir).filter(~F.col("is_test"))
    return nb.feature_cells(train, "app_id", "features", "label").withColumnRenamed("id", "app_id")


def nb_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per class, attribute position and value."""
    return _model(spark, data_dir).counts.select("label", "attr_idx", "attr_value", "attr_count")


def nb_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed likelihood of every observed cell; class and likelihood tables are written."""
    model = _model(spark, data_dir)
    out = work_path(spark, "nb_model", data_dir)
    write_and_read(model.classes, f"{out}/classes")
    return write_and_read(model.likelihoods(), f"{out}/likelihoods")


def nb_likelihood_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of each test application's value per class and position."""
    model, test = split_model(spark, data_dir)
    return nb.likelihood_lookup(model, test, "app_id", "features").withColumnRenamed("id", "app_id")


def nb_log_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log score of every test application under every class."""
    model, test = split_model(spark, data_dir)
    return nb.log_scores(model, test, "app_id", "features").withColumnRenamed("id", "app_id")


def nb_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every test application, with its features as text."""
    model, test = split_model(spark, data_dir)
    test = test.withColumn("features_text", F.concat_ws(",", *[F.coalesce(F.col(a), F.lit("")) for a in ATTRIBUTES]))
    return nb.predict(model, test, "app_id", "features", keep=["features_text"]).select(
        "app_id", "features_text", "predicted_class"
    )


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model from valid intake examples applied to every current application."""
    examples = load_intake_tables(spark, data_dir).examples.withColumn(
        "features", F.array(*[F.col(a) for a in ATTRIBUTES])
    )
    model = _fit(spark, data_dir, examples, CLASS_NAME)
    apps = with_features(normalized_applications(spark, data_dir))
    return nb.predict(model, apps, "app_id", "features").select("app_id", "predicted_class", "log_score")


def undecided_model(spark: SparkSession, data_dir: str) -> tuple[nb.NaiveBayesModel, DataFrame]:
    """Model fitted on all decided current applications, and the undecided ones."""
    apps = with_features(normalized_applications(spark, data_dir)).select("app_id", "decision", "features")
    apps = write_and_read(apps, work_path(spark, "current_features", data_dir))
    return _fit(spark, data_dir, apps.filter(F.col("decision").isNotNull()), "decision"), apps.filter(F.col("decision").isNull())


def undecided_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``app_id, predicted_class`` for every undecided current application."""
    model, queries = undecided_model(spark, data_dir)
    return nb.predict(model, queries, "app_id", "features").select("app_id", "predicted_class")


def nb_classify_undecided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for undecided applications, written as a table (reruns overwrite)."""
    return write_and_read(undecided_predictions(spark, data_dir), work_path(spark, "nb_undecided", data_dir, stable=True))


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecided-application predictions written to a Parquet folder and read back."""
    return write_and_read(undecided_predictions(spark, data_dir), work_path(spark, "prediction_sink", data_dir, stable=True))


def nb_kfold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy; folds are equal ranges of the hash bucket.

    The model of fold f is the whole-data model minus fold f's counts, so the
    data is counted once rather than five times.
    """
    rows = with_fold(decided_applications(spark, data_dir), "app_id", N_FOLDS)
    per_fold = _fit(spark, data_dir, rows, group=("fold",))
    whole_cls = per_fold.classes.groupBy("label").agg(F.sum("class_count").alias("_all"))
    whole_cnt = per_fold.counts.groupBy("label", "attr_idx", "attr_value").agg(F.sum("attr_count").alias("_all"))
    folds = spark.range(N_FOLDS).select(F.col("id").cast("int").alias("fold"))
    cls = (
        F.broadcast(folds).crossJoin(whole_cls)
        .join(per_fold.classes.select("fold", "label", "class_count"), ["fold", "label"], "left")
        .select("fold", "label", (F.col("_all") - F.coalesce(F.col("class_count"), F.lit(0))).alias("class_count"))
        .filter(F.col("class_count") > 0)
    )
    cls = cls.join(cls.groupBy("fold").agg(F.sum("class_count").alias("total_count")), "fold")
    cnt = (
        F.broadcast(folds).crossJoin(whole_cnt)
        .join(per_fold.counts, ["fold", "label", "attr_idx", "attr_value"], "left")
        .select("fold", "label", "attr_idx", "attr_value",
                (F.col("_all") - F.coalesce(F.col("attr_count"), F.lit(0))).alias("attr_count"))
        .filter(F.col("attr_count") > 0)
    )
    model = nb.materialize(nb.NaiveBayesModel(classes=cls, counts=cnt, group=("fold",)),
                           work_path(spark, "nb_fold_models", data_dir))
    cls = model.classes
    pred = nb.predict(model, rows, "app_id", "features", keep=["fold", "label"])
    acc = accuracy_row(pred, group=["fold"])
    n_train = cls.groupBy("fold").agg(F.max("total_count").alias("n_train"))
    return acc.join(n_train, "fold", "left").select(
        "fold", F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"), "n_correct", "accuracy",
    )


def nb_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: a model from all earlier submissions scored on that month's submissions.

    Counts are taken once per month; each test month's model is the sum of
    the counts of the months before it (a join against the short list of
    months), so the data is read once however many months there are.
    """
    rows = decided_applications(spark, data_dir).withColumn("month", F.trunc("submitted_at", "month").cast("date"))
    monthly = _fit(spark, data_dir, rows, group=("month",))
    months = rows.select("month").distinct()
    first = months.agg(F.min("month").alias("_first"))
    test_months = months.join(F.broadcast(first), F.col("month") > F.col("_first")).select(
        F.col("month").alias("test_month")
    )
    tm = F.broadcast(test_months)
    cls = monthly.classes.join(tm, F.col("month") < F.col("test_month")).groupBy("test_month", "label").agg(
        F.sum("class_count").alias("class_count")
    )
    cls = cls.join(cls.groupBy("test_month").agg(F.sum("class_count").alias("total_count")), "test_month")
    cnt = monthly.counts.join(tm, F.col("month") < F.col("test_month")).groupBy(
        "test_month", "label", "attr_idx", "attr_value"
    ).agg(F.sum("attr_count").alias("attr_count"))
    model = nb.materialize(nb.NaiveBayesModel(
        classes=cls.withColumnRenamed("test_month", "month"),
        counts=cnt.withColumnRenamed("test_month", "month"),
        group=("month",),
    ), work_path(spark, "nb_month_models", data_dir))
    cls = model.classes.withColumnRenamed("month", "test_month")
    test = rows.join(F.broadcast(test_months.withColumnRenamed("test_month", "month")), "month")
    pred = nb.predict(model, test, "app_id", "features", keep=["month", "label"])
    acc = accuracy_row(pred, group=["month"])
    n_train = cls.groupBy(F.col("test_month").alias("month")).agg(F.max("total_count").alias("n_train"))
    return acc.join(n_train, "month", "left").select(
        "month", F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"), "n_correct", "accuracy",
    )


def accuracy_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of one Naive Bayes model, per intake office."""
    model, test = split_model(spark, data_dir)
    pred = nb.predict(model, test, "app_id", "features", keep=["office_id", "label"])
    return accuracy_row(pred, group=["office_id"]).select(
        "office_id", F.col("n").alias("n_test"), "n_correct", "accuracy"
    )


# Bins of the winner's probability in the calibration report.
CALIBRATION_BINS = 10


def nb_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicted class and probability decile of the winner, the share of correct hold-out predictions.

    The winner's probability is its score normalised over the classes; it is
    rounded to 9 decimals before binning so that tied classes land in the
    same bin whatever the order of summation.  Tells how far a score can be
    trusted.
    """
    model, test = split_model(spark, data_dir)
    pred = nb.predict_with_probability(model, test, "app_id", "features", keep=["label"])
    binned = pred.withColumn("score_decile", F.least(
        F.floor(F.round("probability", 9) * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)).cast("int"))
    return binned.groupBy("predicted_class", "score_decile").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_if(F.col("predicted_class") == F.col("label")).alias("n_correct"),
        F.avg("probability").alias("mean_probability"),
    ).withColumn("share_correct", F.col("n_correct") / F.col("n_predictions")).select(
        "predicted_class", "score_decile", "n_predictions", "n_correct", "share_correct", "mean_probability")


def nb_orders_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status predicted from priority, segment, nation and year, 30% held out."""
    orders = read_table(spark, data_dir, "orders")
    customer = read_table(spark, data_dir, "customer")
    rows = orders.join(customer, orders["o_custkey"] == customer["c_custkey"]).select(
        F.col("o_orderkey").cast("bigint").alias("id"),
        F.array(
            F.col("o_orderpriority").cast("string"), F.col("c_mktsegment").cast("string"),
            F.col("c_nationkey").cast("string"), F.year("o_orderdate").cast("string"),
        ).alias("features"),
        F.col("o_orderstatus").cast("string").alias("label"),
    )
    rows = with_hash_split(rows, "id")
    model = _fit(spark, data_dir, rows.filter(~F.col("is_test")))
    return nb.predict(model, rows.filter(F.col("is_test")), "id", "features", keep=["label"]).select(
        "id", "label", "predicted_class"
    )


def _coded_examples(apps: DataFrame, out_dir: str) -> DataFrame:
    """Applications coded by sorted distinct value per attribute, as double vectors.

    The input, the dictionary and the coded table are written under
    ``out_dir``: the dictionary and the codes both read the input, the
    search below reads the coded rows several times (sizes, blocks), and
    reading files is cheaper and safer than recomputing the lineage.
    """
    apps = write_and_read(apps, f"{out_dir}/input")
    dictionary = write_and_read(category_dictionary(apps, list(ATTRIBUTES)), f"{out_dir}/dictionary")
    coded = encode_columns(apps, dictionary, {a: f"_code_{a}" for a in ATTRIBUTES})
    coded = coded.withColumn("codes", F.array(*[F.col(f"_code_{a}").cast("double") for a in ATTRIBUTES]))
    return write_and_read(coded.select("app_id", "decision", "label", "is_test", "features", "codes"),
                          f"{out_dir}/coded")


def _hit(col: str) -> F.Column:
    return F.coalesce(F.col("label") == F.col(col), F.lit(False))


def knn_vs_nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-NN on attribute codes against Naive Bayes on strings, on one 30% hold-out."""
    apps = with_features(normalized_applications(spark, data_dir))
    examples = apps.filter(F.col("decision").isNotNull() & all_present(apps))
    examples = with_hash_split(examples.withColumn("label", F.col("decision")), "app_id")
    coded = _coded_examples(examples, work_path(spark, "knn_vs_nb_examples", data_dir))
    train, test = coded.filter(~F.col("is_test")), coded.filter(F.col("is_test"))
    knn_pred = knn.classify(
        train.select(F.col("app_id").alias("id"), F.col("codes").alias("features"), "label"),
        test.select(F.col("app_id").alias("id"), F.col("codes").alias("features")),
        len(ATTRIBUTES), APPLICATION_K, collapse=True,
    ).select(F.col("query_id").alias("app_id"), F.col("predicted_class").alias("knn_pred"))
    model = _fit(spark, data_dir, train)
    nb_pred = nb.predict(model, test, "app_id", "features").select(
        "app_id", F.col("predicted_class").alias("nb_pred")
    )
    both = test.select("app_id", "label").join(knn_pred, "app_id", "left").join(nb_pred, "app_id", "left")
    out = both.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(_hit("knn_pred")).alias("knn_correct"),
        F.count_if(_hit("nb_pred")).alias("nb_correct"),
    )
    out = out.withColumn("knn_accuracy", F.try_divide(F.col("knn_correct").cast("double"), F.col("n_test")))
    out = out.withColumn("nb_accuracy", F.try_divide(F.col("nb_correct").cast("double"), F.col("n_test")))
    return out.withColumn("abs_diff", F.abs(F.col("knn_accuracy") - F.col("nb_accuracy")))


def knn_classify_undecided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision of each undecided application from its five nearest decided ones in code space.

    Applications with a missing or invalid attribute are written to a
    quarantine table and left out on both sides; predictions are written.
    """
    apps = write_and_read(with_features(normalized_applications(spark, data_dir)),
                          work_path(spark, "knn_undecided_applications", data_dir))
    write_and_read(
        apps.filter(~all_present(apps)).select("app_id", "decision", "features"),
        work_path(spark, "knn_undecided_quarantine", data_dir),
    )
    eligible = apps.filter(all_present(apps)).withColumn("label", F.col("decision")).withColumn(
        "is_test", F.lit(False))
    eligible = _coded_examples(eligible, work_path(spark, "knn_undecided_examples", data_dir))
    train = eligible.filter(F.col("decision").isNotNull()).select(
        F.col("app_id").alias("id"), F.col("codes").alias("features"), F.col("decision").alias("label")
    )
    queries = eligible.filter(F.col("decision").isNull()).select(
        F.col("app_id").alias("id"), F.col("codes").alias("features")
    )
    pred = knn.classify(train, queries, len(ATTRIBUTES), APPLICATION_K, collapse=True).select(
        F.col("query_id").alias("app_id"), "predicted_class", F.col("vote_count").alias("n_votes")
    )
    return write_and_read(pred, work_path(spark, "knn_undecided", data_dir))


# --- DuckDB reference SQL ---------------------------------------------------

_MODEL_SQL = NORMALIZED_SQL + """,
decided AS (SELECT *, decision AS label, """ + BUCKET_SQL.format(id="app_id") + """ AS bucket
            FROM normalized WHERE decision IS NOT NULL),
train AS (SELECT * FROM decided WHERE bucket >= 30),
test AS (SELECT * FROM decided WHERE bucket < 30),
cls AS (SELECT label, count(*) AS class_count, (SELECT count(*) FROM train) AS total_count FROM train GROUP BY label),
cells AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT app_id, label, {i} AS attr_idx, {a} AS attr_value FROM train" for i, a in enumerate(ATTRIBUTES)
) + """) WHERE attr_value IS NOT NULL),
cnt AS (SELECT label, attr_idx, attr_value, count(*) AS attr_count FROM cells GROUP BY ALL),
tcells AS (""" + " UNION ALL ".join(
    f"SELECT app_id, {i} AS attr_idx, {a} AS attr_value FROM test" for i, a in enumerate(ATTRIBUTES)
) + """),
lookup AS (
  SELECT t.app_id, cls.label, CAST(t.attr_idx AS INTEGER) AS attr_idx,
         (coalesce(cnt.attr_count, 0) + 1) / (cls.class_count + 1) AS likelihood, cnt.attr_count IS NULL AS is_unseen
  FROM tcells t CROSS JOIN cls
  LEFT JOIN cnt ON cnt.label = cls.label AND cnt.attr_idx = t.attr_idx AND cnt.attr_value = t.attr_value),
scores AS (
  SELECT l.app_id, l.label, ln(cls.class_count / cls.total_count) + sum(ln(l.likelihood)) AS log_score
  FROM lookup l JOIN cls USING (label) GROUP BY l.app_id, l.label, cls.class_count, cls.total_count),
pred AS (SELECT app_id, arg_min(label, (-round(log_score, 9), label)) AS predicted_class FROM scores GROUP BY app_id)"""

NB_CLASS_COUNTS_SQL = "WITH " + _MODEL_SQL + "\nSELECT label, class_count, total_count FROM cls"
NB_PRIORS_SQL = "WITH " + _MODEL_SQL + "\nSELECT label, class_count / total_count AS prior FROM cls"
NB_FEATURE_CELLS_SQL = "WITH " + _MODEL_SQL + """
SELECT app_id, label, CAST(attr_idx AS INTEGER) AS attr_idx, attr_value FROM cells"""
NB_VALUE_COUNTS_SQL = "WITH " + _MODEL_SQL + """
SELECT label, CAST(attr_idx AS INTEGER) AS attr_idx, attr_value, attr_count FROM cnt"""
NB_LIKELIHOODS_SQL = "WITH " + _MODEL_SQL + """
SELECT label, CAST(attr_idx AS INTEGER) AS attr_idx, attr_value, attr_count,
       (attr_count + 1) / (class_count + 1) AS likelihood FROM cnt JOIN cls USING (label)"""
NB_LIKELIHOOD_LOOKUP_SQL = "WITH " + _MODEL_SQL + """
SELECT app_id, label, attr_idx, likelihood, is_unseen FROM lookup"""
NB_LOG_SCORES_SQL = "WITH " + _MODEL_SQL + "\nSELECT app_id, label, log_score FROM scores"
NB_CLASSIFY_SQL = "WITH " + _MODEL_SQL + """
SELECT test.app_id, concat_ws(',', """ + ", ".join(f"coalesce({a}, '')" for a in ATTRIBUTES) + """) AS features_text,
       predicted_class FROM test JOIN pred USING (app_id)"""
ACCURACY_BY_OFFICE_SQL = "WITH " + _MODEL_SQL + """
SELECT office_id, count(*) AS n_test, count(*) FILTER (WHERE predicted_class = label) AS n_correct,
       CAST(count(*) FILTER (WHERE predicted_class = label) AS DOUBLE) / count(*) AS accuracy
FROM test JOIN pred USING (app_id) GROUP BY office_id"""

NB_CALIBRATION_SQL = "WITH " + _MODEL_SQL + """,
win AS (SELECT s.app_id, pred.predicted_class, 1.0 / sum(exp(s.log_score - w.log_score)) AS probability
        FROM scores s JOIN pred USING (app_id)
        JOIN scores w ON w.app_id = s.app_id AND w.label = pred.predicted_class
        GROUP BY s.app_id, pred.predicted_class),
binned AS (SELECT win.*, test.label, CAST(least(floor(round(probability, 9) * 10), 9) AS INTEGER) AS score_decile
           FROM win JOIN test USING (app_id))
SELECT predicted_class, score_decile, count(*) AS n_predictions,
       count(*) FILTER (WHERE predicted_class = label) AS n_correct,
       count(*) FILTER (WHERE predicted_class = label) / count(*) AS share_correct,
       avg(probability) AS mean_probability
FROM binned GROUP BY predicted_class, score_decile"""

UNDECIDED_SQL = NORMALIZED_SQL + """,
train AS (SELECT *, decision AS label FROM normalized WHERE decision IS NOT NULL),
test AS (SELECT * FROM normalized WHERE decision IS NULL),
cls AS (SELECT label, count(*) AS class_count, (SELECT count(*) FROM train) AS total_count FROM train GROUP BY label),
cells AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT label, {i} AS attr_idx, {a} AS attr_value FROM train" for i, a in enumerate(ATTRIBUTES)
) + """) WHERE attr_value IS NOT NULL),
cnt AS (SELECT label, attr_idx, attr_value, count(*) AS attr_count FROM cells GROUP BY ALL),
tcells AS (""" + " UNION ALL ".join(
    f"SELECT app_id, {i} AS attr_idx, {a} AS attr_value FROM test" for i, a in enumerate(ATTRIBUTES)
) + """),
scores AS (
  SELECT t.app_id, cls.label,
         ln(cls.class_count / cls.total_count) + sum(ln((coalesce(cnt.attr_count, 0) + 1) / (cls.class_count + 1))) AS s
  FROM tcells t CROSS JOIN cls
  LEFT JOIN cnt ON cnt.label = cls.label AND cnt.attr_idx = t.attr_idx AND cnt.attr_value = t.attr_value
  GROUP BY t.app_id, cls.label, cls.class_count, cls.total_count)"""

NB_CLASSIFY_UNDECIDED_SQL = "WITH " + UNDECIDED_SQL + """
SELECT app_id, arg_min(label, (-round(s, 9), label)) AS predicted_class FROM scores GROUP BY app_id"""
PREDICTION_SINK_SQL = NB_CLASSIFY_UNDECIDED_SQL

NB_ORDERS_HOLDOUT_SQL = """
WITH rows AS (
  SELECT o_orderkey AS id, [o_orderpriority, c_mktsegment, CAST(c_nationkey AS VARCHAR),
         CAST(year(o_orderdate) AS VARCHAR)] AS f, o_orderstatus AS label,
         """ + BUCKET_SQL.format(id="o_orderkey") + """ < 30 AS is_test
  FROM orders JOIN customer ON o_custkey = c_custkey),
train AS (SELECT * FROM rows WHERE NOT is_test),
cls AS (SELECT label, count(*) AS nc, (SELECT count(*) FROM train) AS n FROM train GROUP BY label),
cells AS (SELECT label, i, f[i] AS v FROM train, range(1, 5) r(i) WHERE f[i] IS NOT NULL),
cnt AS (SELECT label, i, v, count(*) AS c FROM cells GROUP BY ALL),
tcells AS (SELECT id, i, f[i] AS v FROM rows, range(1, 5) r(i) WHERE is_test),
scores AS (SELECT t.id, cls.label, ln(nc / n) + sum(ln((coalesce(c, 0) + 1) / (nc + 1))) AS s
  FROM tcells t CROSS JOIN cls LEFT JOIN cnt ON cnt.label = cls.label AND cnt.i = t.i AND cnt.v = t.v
  GROUP BY t.id, cls.label, nc, n),
pred AS (SELECT id, arg_min(label, (-round(s, 9), label)) AS predicted_class FROM scores GROUP BY id)
SELECT rows.id, rows.label, predicted_class FROM rows JOIN pred USING (id) WHERE is_test"""

NB_KFOLD_ACCURACY_SQL = NORMALIZED_SQL.join(["WITH ", """,
d AS (SELECT *, decision AS label, CAST(floor(""" + BUCKET_SQL.format(id="app_id") + """ * 5 / 100) AS INTEGER) AS fold
      FROM normalized WHERE decision IS NOT NULL),
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
cls AS (SELECT f.fold, d.label, count(*) AS nc FROM folds f JOIN d ON d.fold <> f.fold GROUP BY ALL),
tot AS (SELECT fold, sum(nc) AS n FROM cls GROUP BY fold),
cells AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT fold, label, {i} AS i, {a} AS v FROM d" for i, a in enumerate(ATTRIBUTES)) + """) WHERE v IS NOT NULL),
cnt AS (SELECT f.fold, c.label, c.i, c.v, count(*) AS c FROM folds f JOIN cells c ON c.fold <> f.fold GROUP BY ALL),
tcells AS (""" + " UNION ALL ".join(
    f"SELECT app_id, fold, {i} AS i, {a} AS v FROM d" for i, a in enumerate(ATTRIBUTES)) + """),
scores AS (
  SELECT t.app_id, t.fold, cls.label, ln(nc / tot.n) + sum(ln((coalesce(cnt.c, 0) + 1) / (nc + 1))) AS s
  FROM tcells t JOIN cls ON cls.fold = t.fold JOIN tot ON tot.fold = t.fold
  LEFT JOIN cnt ON cnt.fold = t.fold AND cnt.label = cls.label AND cnt.i = t.i AND cnt.v = t.v
  GROUP BY t.app_id, t.fold, cls.label, nc, tot.n),
pred AS (SELECT app_id, arg_min(label, (-round(s, 9), label)) AS p FROM scores GROUP BY app_id)
SELECT d.fold, CAST(tot.n AS BIGINT) AS n_train, count(*) AS n_test, count(*) FILTER (WHERE p = label) AS n_correct,
       CAST(count(*) FILTER (WHERE p = label) AS DOUBLE) / count(*) AS accuracy
FROM d JOIN pred USING (app_id) JOIN tot ON tot.fold = d.fold GROUP BY d.fold, tot.n"""])

NB_MONTHLY_BACKTEST_SQL = NORMALIZED_SQL.join(["WITH ", """,
d AS (SELECT *, decision AS label, CAST(date_trunc('month', submitted_at) AS DATE) AS month
      FROM normalized WHERE decision IS NOT NULL),
months AS (SELECT DISTINCT month FROM d WHERE month > (SELECT min(month) FROM d)),
cls AS (SELECT m.month, d.label, count(*) AS nc FROM months m JOIN d ON d.month < m.month GROUP BY ALL),
tot AS (SELECT month, sum(nc) AS n FROM cls GROUP BY month),
cells AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT month, label, {i} AS i, {a} AS v FROM d" for i, a in enumerate(ATTRIBUTES)) + """) WHERE v IS NOT NULL),
cnt AS (SELECT m.month, c.label, c.i, c.v, count(*) AS c FROM months m JOIN cells c ON c.month < m.month GROUP BY ALL),
tcells AS (""" + " UNION ALL ".join(
    f"SELECT app_id, month, {i} AS i, {a} AS v FROM d" for i, a in enumerate(ATTRIBUTES)) + """),
scores AS (
  SELECT t.app_id, cls.label, ln(nc / tot.n) + sum(ln((coalesce(cnt.c, 0) + 1) / (nc + 1))) AS s
  FROM tcells t JOIN cls ON cls.month = t.month JOIN tot ON tot.month = t.month
  LEFT JOIN cnt ON cnt.month = t.month AND cnt.label = cls.label AND cnt.i = t.i AND cnt.v = t.v
  GROUP BY t.app_id, cls.label, nc, tot.n),
pred AS (SELECT app_id, arg_min(label, (-round(s, 9), label)) AS p FROM scores GROUP BY app_id)
SELECT d.month, CAST(tot.n AS BIGINT) AS n_train, count(*) AS n_test, count(*) FILTER (WHERE p = label) AS n_correct,
       CAST(count(*) FILTER (WHERE p = label) AS DOUBLE) / count(*) AS accuracy
FROM d JOIN months USING (month) LEFT JOIN pred USING (app_id) JOIN tot ON tot.month = d.month
GROUP BY d.month, tot.n"""])

NB_PREDICT_SQL = NORMALIZED_SQL.join(["WITH ", """,
prep AS (SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS s FROM intake_lines),
split AS (SELECT *, list_transform(string_split(s, ','), lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"')
              AND ends_with(x, '"') THEN substr(x, 2, length(x) - 2) ELSE x END) AS fields FROM prep),
normed AS (SELECT *, list_transform(fields, lambda x: """ + CLEAN_SQL.format(x="x") + """) AS norm FROM split),
ok AS (SELECT norm FROM normed WHERE len(fields) = 9
         AND regexp_replace(s, '[ \\t\\n\\r\\f\\v\\x{00A0}]', '', 'g') <> ''
         AND norm <> ['parents', 'has_nurs', 'form', 'children', 'housing', 'finance', 'social', 'health', 'class']
         AND """ + " AND ".join(
    f"coalesce(list_contains((SELECT list(value) FROM attribute_domain WHERE attr_name = '{c}'), norm[{i + 1}]), false)"
    for i, c in enumerate(ATTRIBUTES + (CLASS_NAME,))) + """),
cls AS (SELECT norm[9] AS label, count(*) AS nc, (SELECT count(*) FROM ok) AS n FROM ok GROUP BY label),
cnt AS (SELECT norm[9] AS label, i, norm[i] AS v, count(*) AS c FROM ok, range(1, 9) r(i) GROUP BY ALL),
tcells AS (""" + " UNION ALL ".join(
    f"SELECT app_id, {i + 1} AS i, {a} AS v FROM normalized" for i, a in enumerate(ATTRIBUTES)) + """),
scores AS (SELECT t.app_id, cls.label, ln(nc / n) + sum(ln((coalesce(c, 0) + 1) / (nc + 1))) AS s
  FROM tcells t CROSS JOIN cls LEFT JOIN cnt ON cnt.label = cls.label AND cnt.i = t.i AND cnt.v = t.v
  GROUP BY t.app_id, cls.label, nc, n)
SELECT app_id, arg_min(label, (-round(s, 9), label)) AS predicted_class,
       arg_min(s, (-round(s, 9), label)) AS log_score FROM scores GROUP BY app_id"""])

_CODED_APPS_SQL = NORMALIZED_SQL + """,
elig AS (SELECT * FROM normalized WHERE """ + " AND ".join(f"{a} IS NOT NULL" for a in ATTRIBUTES) + """{extra}),
""" + ",\n".join(
    f"d_{a} AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT {a} AS v FROM elig))"
    for a in ATTRIBUTES) + """,
coded AS (SELECT elig.*, [""" + ", ".join(
    f"CAST((SELECT code FROM d_{a} WHERE v = elig.{a}) AS DOUBLE)" for a in ATTRIBUTES) + """] AS vec FROM elig)"""

KNN_CLASSIFY_UNDECIDED_SQL = "WITH " + _CODED_APPS_SQL.replace("{extra}", "") + """,
pairs AS (SELECT q.app_id AS qid, t.app_id AS tid, t.decision AS label, list_distance(q.vec, t.vec) AS d
          FROM coded q, coded t WHERE q.decision IS NULL AND t.decision IS NOT NULL),
nn AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d, tid) AS rk FROM pairs QUALIFY rk <= 5),
votes AS (SELECT qid, label, count(*) AS vc, min(rk) AS br FROM nn GROUP BY ALL)
SELECT qid AS app_id, arg_min(label, (-vc, br)) AS predicted_class, max(vc) AS n_votes FROM votes GROUP BY qid"""

KNN_VS_NB_ACCURACY_SQL = "WITH " + _CODED_APPS_SQL.replace("{extra}", " AND decision IS NOT NULL") + """,
sp AS (SELECT *, decision AS label, """ + BUCKET_SQL.format(id="app_id") + """ < 30 AS is_test FROM coded),
pairs AS (SELECT q.app_id AS qid, t.app_id AS tid, t.label, list_distance(q.vec, t.vec) AS d
          FROM sp q, sp t WHERE q.is_test AND NOT t.is_test),
nn AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d, tid) AS rk FROM pairs QUALIFY rk <= 5),
votes AS (SELECT qid, label, count(*) AS vc, min(rk) AS br FROM nn GROUP BY ALL),
kp AS (SELECT qid AS app_id, arg_min(label, (-vc, br)) AS p FROM votes GROUP BY qid),
train AS (SELECT * FROM sp WHERE NOT is_test),
cls AS (SELECT label, count(*) AS nc, (SELECT count(*) FROM train) AS n FROM train GROUP BY label),
cells AS (""" + " UNION ALL ".join(f"SELECT label, {i} AS i, {a} AS v FROM train" for i, a in enumerate(ATTRIBUTES)) + """),
cnt AS (SELECT label, i, v, count(*) AS c FROM cells GROUP BY ALL),
tcells AS (""" + " UNION ALL ".join(
    f"SELECT app_id, {i} AS i, {a} AS v FROM sp WHERE is_test" for i, a in enumerate(ATTRIBUTES)) + """),
scores AS (SELECT t.app_id, cls.label, ln(nc / n) + sum(ln((coalesce(c, 0) + 1) / (nc + 1))) AS s
  FROM tcells t CROSS JOIN cls LEFT JOIN cnt ON cnt.label = cls.label AND cnt.i = t.i AND cnt.v = t.v
  GROUP BY t.app_id, cls.label, nc, n),
np AS (SELECT app_id, arg_min(label, (-round(s, 9), label)) AS p FROM scores GROUP BY app_id),
r AS (SELECT count(*) AS n_test, count(*) FILTER (WHERE kp.p = sp.label) AS knn_correct,
             count(*) FILTER (WHERE np.p = sp.label) AS nb_correct
      FROM sp LEFT JOIN kp USING (app_id) LEFT JOIN np USING (app_id) WHERE sp.is_test)
SELECT n_test, knn_correct, nb_correct, CAST(knn_correct AS DOUBLE) / nullif(n_test, 0) AS knn_accuracy,
       CAST(nb_correct AS DOUBLE) / nullif(n_test, 0) AS nb_accuracy,
       abs(CAST(knn_correct AS DOUBLE) / nullif(n_test, 0) - CAST(nb_correct AS DOUBLE) / nullif(n_test, 0)) AS abs_diff
FROM r"""

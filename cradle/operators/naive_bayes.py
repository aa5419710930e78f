"""Categorical Naive Bayes as Spark aggregations and lookups.

With ``N`` training rows, ``N_c`` rows of class ``c`` and ``n(c, i, v)`` rows
of class ``c`` whose position ``i`` holds value ``v``, the model scores

    score(c, x) = ln(N_c / N) + sum_i ln((n(c, i, x_i) + 1) / (N_c + 1))

A combination never seen in training, or a missing (NULL) query value,
contributes ``ln(1 / (N_c + 1))``.  Note the denominator adds 1, not the
number of values, so this is not Laplace smoothing.  Missing training values
are not counted, but their rows still count in ``N_c``.  The prediction is
the class with the highest score compared after rounding to 9 decimals,
with ties going to the smallest label.

Fitting is a pair of grouped counts.  Scoring folds a small model into one
broadcast row of maps, so query rows are scored where they lie, with no
shuffle.  A larger model is joined with the distinct feature arrays.  Both ways
give every row the same scores, also where ids repeat or arrays are missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradle.session import broadcast_if_small, has_at_most, work_path
from cradle.sources.sinks import write_and_read

# Number of decimals scores are rounded to before they are compared.
SCORE_DECIMALS = 9
# Most cells of a model that is searched as a map within each row; larger ones are hash-joined.
MAP_CELL_LIMIT = 5_000


@dataclass
class NaiveBayesModel:
    """Model tables: per-class counts and the sparse contingency table."""

    classes: DataFrame  # *group, label, class_count, total_count
    counts: DataFrame   # *group, label, attr_idx, attr_value, attr_count
    group: tuple[str, ...] = ()

    def priors(self) -> DataFrame:
        """``label, prior`` with prior = N_c / N."""
        return self.classes.select(
            *self.group, "label", (F.col("class_count") / F.col("total_count")).alias("prior")
        )

    def likelihoods(self) -> DataFrame:
        """``label, attr_idx, attr_value, attr_count, likelihood`` for observed cells."""
        cls = broadcast_if_small(self.classes.select(*self.group, "label", "class_count"))
        return self.counts.join(cls, [*self.group, "label"]).select(
            *self.group, "label", "attr_idx", "attr_value", "attr_count",
            ((F.col("attr_count") + 1) / (F.col("class_count") + 1)).alias("likelihood"),
        )


def materialize(model: NaiveBayesModel, path: str) -> NaiveBayesModel:
    """Write the model tables under ``path`` and return the model read back.

    The tables are small (classes times observed values), and scoring reads
    them several times: size check, broadcast row, lookups.  Reading them
    back avoids recounting the training data each time.
    """
    return NaiveBayesModel(
        classes=write_and_read(model.classes, f"{path}/classes"),
        counts=write_and_read(model.counts, f"{path}/counts"),
        group=model.group,
    )


def feature_cells(df: DataFrame, id_col: str, features_col: str, label_col: str) -> DataFrame:
    """Long form ``id, label, attr_idx, attr_value`` of the non-NULL feature cells."""
    return (
        df.select(
            F.col(id_col).alias("id"),
            F.col(label_col).alias("label"),
            F.posexplode(features_col).alias("attr_idx", "attr_value"),
        )
        .filter(F.col("attr_value").isNotNull())
        .withColumn("attr_idx", F.col("attr_idx").cast("int"))
    )


def class_counts(df: DataFrame, label_col: str, group: tuple[str, ...] = ()) -> DataFrame:
    """``*group, label, class_count, total_count``; total is the sum over the class rows."""
    counts = df.groupBy(*group, F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("class_count"))
    # The window runs over one row per class, not over data rows.
    return counts.withColumn("total_count", F.sum("class_count").over(Window.partitionBy(*group)))


def fit(df: DataFrame, features_col: str = "features", label_col: str = "label",
        group: tuple[str, ...] = ()) -> NaiveBayesModel:
    """Fit on rows with an ``array<string>`` of features and a label.

    Rows whose label is NULL are not training rows and are left out.  With
    ``group`` columns, one model is fitted per group value.
    """
    labelled = df.select(
        *group, F.col(features_col).alias("features"), F.col(label_col).alias("label"),
    ).filter(F.col("label").isNotNull())
    classes = class_counts(labelled, "label", group)
    cells = labelled.select(
        *group, "label", F.posexplode("features").alias("attr_idx", "attr_value")
    ).filter(F.col("attr_value").isNotNull())
    counts = cells.groupBy(
        *group, "label", F.col("attr_idx").cast("int").alias("attr_idx"), "attr_value"
    ).agg(F.count(F.lit(1)).alias("attr_count"))
    return NaiveBayesModel(classes=classes, counts=counts, group=tuple(group))


def _model_row(model: NaiveBayesModel) -> DataFrame:
    """The model as one row: ``cls`` (classes sorted by label) and ``lik`` (map from
    position to a map from value to its log-likelihoods, in the order of ``cls``)."""
    g = list(model.group)
    cls = model.classes.select(
        *g, "label",
        F.log(F.col("class_count") / F.col("total_count")).alias("log_prior"),
        F.log(F.lit(1.0) / (F.col("class_count") + 1)).alias("log_unseen"),
    )
    cls_row = cls.groupBy(*g).agg(
        F.array_sort(F.collect_list(F.struct("label", "log_prior", "log_unseen"))).alias("cls")
    )
    per_value = model.likelihoods().groupBy(*g, "attr_idx", "attr_value").agg(
        F.map_from_entries(F.collect_list(F.struct("label", F.log("likelihood").alias("ll")))).alias("by_label"))
    per_value = per_value.join(F.broadcast(cls_row), g) if g else per_value.crossJoin(F.broadcast(cls_row))
    in_order = F.transform("cls", lambda c: F.coalesce(F.try_element_at(F.col("by_label"), c["label"]), c["log_unseen"]))
    per_position = per_value.groupBy(*g, "attr_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("attr_value", in_order.alias("lls")))).alias("found"))
    none = F.create_map().cast("map<int,map<string,array<double>>>")
    lik_row = per_position.groupBy(*g).agg(
        F.coalesce(F.map_from_entries(F.collect_list(F.struct("attr_idx", "found"))), none).alias("lik"))
    if not g:
        return cls_row.crossJoin(lik_row)
    return cls_row.join(lik_row, g, "left").withColumn("lik", F.coalesce(F.col("lik"), none))


def _features(features_col: str) -> Column:
    """The feature array; a NULL one counts as empty, so its row is scored on the priors."""
    return F.coalesce(F.col(features_col), F.array().cast("array<string>"))


def _scored(model: NaiveBayesModel, queries: DataFrame, features_col: str) -> DataFrame:
    """Queries with a ``_scores`` array of (label, log_score), in label order.

    Each cell is looked up once, among the values of its position alone; every class
    then reads its own place in what was found.
    """
    model_row = F.broadcast(_model_row(model))
    found = F.transform(_features(features_col), lambda v, i: F.try_element_at(F.try_element_at(F.col("lik"), i), v))

    def class_scores(cells: Column) -> Column:
        def score(c: Column, place: Column) -> Column:
            total = F.aggregate(cells, c["log_prior"], lambda acc, cell: acc + F.coalesce(F.get(cell, place), c["log_unseen"]))
            return F.struct(c["label"].alias("label"), total.alias("log_score"))
        return F.transform(F.col("cls"), score)

    joined = queries.join(model_row, list(model.group)) if model.group else queries.crossJoin(model_row)
    # As the argument of a lambda, the cells found are computed once per row.
    scores = F.element_at(F.transform(F.array(found), class_scores), 1)
    return joined.withColumn("_scores", scores).drop("cls", "lik")


def _model_is_small(model: NaiveBayesModel) -> bool:
    return has_at_most(model.counts, MAP_CELL_LIMIT)


def log_scores(model: NaiveBayesModel, queries: DataFrame, id_col: str = "id",
               features_col: str = "features") -> DataFrame:
    """``id, label, log_score`` for every query row and training class."""
    rows = queries.select(F.col(id_col).alias("id"), *model.group, features_col)
    scored = _with_scores(model, rows, features_col)
    return scored.select("id", F.explode("_scores").alias("s")).select("id", "s.label", "s.log_score")


def likelihood_lookup(model: NaiveBayesModel, queries: DataFrame, id_col: str = "id",
                      features_col: str = "features", keep: list[str] | None = None) -> DataFrame:
    """``*keep, id, label, attr_idx, likelihood, is_unseen`` per query, class and position."""
    g = list(model.group)
    cls = broadcast_if_small(model.classes.select(*g, "label", "class_count"))
    cells = queries.select(
        F.col(id_col).alias("id"), *g, F.posexplode(features_col).alias("attr_idx", "attr_value")
    ).withColumn("attr_idx", F.col("attr_idx").cast("int"))
    grid = cells.join(cls, g) if g else cells.crossJoin(cls)
    counts = broadcast_if_small(model.counts)
    looked = grid.join(counts, [*g, "label", "attr_idx", "attr_value"], "left")
    unseen = F.col("attr_count").isNull()
    return looked.select(
        *(keep or []), "id", "label", "attr_idx",
        (F.coalesce(F.col("attr_count"), F.lit(0)) + 1).cast("double").__truediv__(F.col("class_count") + 1).alias(
            "likelihood"
        ),
        unseen.alias("is_unseen"),
    )


def _scored_by_join(model: NaiveBayesModel, queries: DataFrame, features_col: str) -> DataFrame:
    """As :func:`_scored`, for a model of any size.

    Every distinct feature array is scored once, by joins with the model
    tables, and joined back on the array; row ids play no part.
    """
    g = list(model.group)
    rows = queries.withColumn("_x", _features(features_col))
    arrays = rows.select(*g, "_x").distinct()
    cls = broadcast_if_small(model.classes.select(*g, "label", F.log(F.col("class_count") / F.col("total_count")).alias("log_prior")))
    base = arrays.join(cls, g) if g else arrays.crossJoin(cls)
    cells = likelihood_lookup(model, arrays.withColumn("_id", F.col("_x")), "_id", "_x", g)
    sums = cells.groupBy(*g, F.col("id").alias("_x"), "label").agg(F.sum(F.log("likelihood")).alias("_ll"))
    scores = base.join(sums, [*g, "_x", "label"], "left").groupBy(*g, "_x").agg(F.array_sort(F.collect_list(
        F.struct("label", (F.col("log_prior") + F.coalesce("_ll", F.lit(0.0))).alias("log_score")))).alias("_scores"))
    # Read from files, so that Spark can split the join where very many rows share one array.
    scores = broadcast_if_small(write_and_read(scores, work_path(queries.sparkSession, "nb_array_scores")))
    return rows.join(scores, [*g, "_x"], "inner" if g else "left").drop("_x")


def _with_scores(model: NaiveBayesModel, queries: DataFrame, features_col: str) -> DataFrame:
    method = _scored if _model_is_small(model) else _scored_by_join
    return method(model, queries, features_col)


def _best(scores: Column) -> Column:
    """The (label, log_score) with the highest rounded score; first (smallest label) on ties.

    Rounding takes longer than all the rest, so only scores that may round to the same
    number are rounded.
    """
    def beats(x: Column, acc: Column) -> Column:
        rounded = F.round(x, SCORE_DECIMALS) > F.round(acc, SCORE_DECIMALS)
        return (x > acc) & ((x > acc + 10 * 10.0 ** -SCORE_DECIMALS) | rounded)

    return F.aggregate(
        F.slice(scores, 2, F.greatest(F.size(scores) - 1, F.lit(0))),
        F.element_at(scores, 1),
        lambda acc, x: F.when(beats(x["log_score"], acc["log_score"]), x).otherwise(acc),
    )


def predict(model: NaiveBayesModel, queries: DataFrame, id_col: str = "id",
            features_col: str = "features", keep: list[str] | None = None) -> DataFrame:
    """``id_col, *keep, predicted_class, log_score`` (score of the winner, unrounded)."""
    keep = keep or []
    g = [c for c in model.group if c not in keep]
    scored = _with_scores(model, queries.select(F.col(id_col).alias("id"), *g, features_col, *keep), features_col)
    out = scored.withColumn("b", _best(F.col("_scores")))
    return out.select(
        F.col("id").alias(id_col), *keep,
        F.col("b.label").alias("predicted_class"), F.col("b.log_score").alias("log_score"),
    )


def _winner_probability(scores: Column, best: Column) -> Column:
    """Posterior probability of ``best`` among ``scores``: 1 / sum_c exp(s_c - s_best)."""
    return F.lit(1.0) / F.aggregate(
        scores, F.lit(0.0), lambda acc, x: acc + F.exp(x["log_score"] - best["log_score"]))


def predict_with_probability(model: NaiveBayesModel, queries: DataFrame, id_col: str = "id",
                             features_col: str = "features", keep: list[str] | None = None) -> DataFrame:
    """``id_col, *keep, predicted_class, log_score, probability`` (normalised over the classes)."""
    keep = keep or []
    g = [c for c in model.group if c not in keep]
    scored = _with_scores(model, queries.select(F.col(id_col).alias("id"), *g, features_col, *keep), features_col)
    out = scored.withColumn("b", _best(F.col("_scores")))
    return out.select(
        F.col("id").alias(id_col), *keep,
        F.col("b.label").alias("predicted_class"), F.col("b.log_score").alias("log_score"),
        _winner_probability(F.col("_scores"), F.col("b")).alias("probability"),
    )


def explain(model: NaiveBayesModel, queries: DataFrame, id_col: str = "id", features_col: str = "features") -> DataFrame:
    """What each cell of a query adds to its prediction.

    Returns ``id_col, attr_idx, attr_value, predicted_class, runner_up, ratio``, where
    ``ratio`` is the cell's likelihood under the predicted class over the one under the
    class ranked second.  With a single class, ``runner_up`` and ``ratio`` are NULL.
    """
    scored = _with_scores(model, queries.select(F.col(id_col).alias("id"), features_col), features_col)
    ranked = F.array_sort(F.transform("_scores", lambda s: F.struct((-F.round(s["log_score"], SCORE_DECIMALS)).alias("behind"), s["label"].alias("label"))))
    cells = scored.select("id", F.get(ranked, 0)["label"].alias("predicted_class"), F.get(ranked, 1)["label"].alias("runner_up"),
                          F.posexplode(features_col).alias("attr_idx", "attr_value"))
    unseen = broadcast_if_small(model.classes.select("label", (F.lit(1.0) / (F.col("class_count") + 1)).alias("unseen")))
    seen = broadcast_if_small(model.likelihoods().select("label", "attr_idx", "attr_value", "likelihood"))
    for role in ("predicted_class", "runner_up"):
        cells = cells.join(unseen.withColumnRenamed("label", role), role, "left").join(
            seen.withColumnRenamed("label", role), [role, "attr_idx", "attr_value"], "left")
        cells = cells.withColumn(f"_{role}", F.coalesce("likelihood", "unseen")).drop("likelihood", "unseen")
    return cells.select(F.col("id").alias(id_col), "attr_idx", "attr_value", "predicted_class", "runner_up",
                        (F.col("_predicted_class") / F.col("_runner_up")).alias("ratio"))

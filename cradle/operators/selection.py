"""Greedy choice of the attributes that a Naive Bayes model profits from most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradle.operators import naive_bayes as nb
from cradle.sources.sinks import write_and_read


def _score_parts(model: nb.NaiveBayesModel, test: DataFrame) -> DataFrame:
    """``label, n, classes``: for each feature array and true label, what every attribute adds to every class."""
    rows = test.groupBy("features", "label").agg(F.count("*").alias("n"))
    arrays = rows.select("features").distinct()
    looked = nb.likelihood_lookup(model, arrays.withColumn("id", F.col("features")))
    parts = looked.groupBy("id", "label").agg(F.array_sort(F.collect_list(F.struct("attr_idx", F.log("likelihood").alias("part")))).alias("parts"))
    prior = F.broadcast(model.priors().select("label", F.log("prior").alias("score")))
    classes = parts.join(prior, "label").groupBy(F.col("id").alias("features")).agg(
        F.array_sort(F.collect_list(F.struct("label", "score", F.col("parts.part").alias("parts")))).alias("classes"))
    return rows.join(classes, "features", "left").select("label", "n", "classes")


def _is_right(used: list[int]) -> Column:
    """Whether the attributes ``used`` together predict the true label."""
    def score(c: Column) -> Column:
        return F.round(sum((c["parts"][i] for i in used), c["score"]), nb.SCORE_DECIMALS)
    # Negated, so that the least entry has the highest score and, of equal ones, the smallest label.
    ranked = F.transform("classes", lambda c: F.struct((-score(c)).alias("score"), c["label"].alias("label")))
    return F.coalesce(F.array_min(ranked)["label"] == F.col("label"), F.lit(False))


def forward_selection(model: nb.NaiveBayesModel, test: DataFrame, names: list[str], path: str) -> list[tuple]:
    """Add attributes one by one, each time the one that gives most correct predictions.

    ``test`` has ``features`` (an array in the order of ``names``) and ``label``.  What
    each attribute contributes to the score of each class is written once to ``path``, for
    distinct rows only; a step then tries all remaining attributes in one pass over it.
    Ties go to the first name.  Returns ``step, name, n_test, n_correct, accuracy`` per
    attribute; accuracy is None without test rows.
    """
    parts = write_and_read(_score_parts(model, test), path)
    chosen: list[int] = []
    steps = []
    while len(chosen) < len(names):
        left = [i for i in range(len(names)) if i not in chosen]
        # In the order of the attributes, whatever the order of choice, so that sums agree.
        found = parts.agg(F.sum("n").alias("n"), *(F.sum(F.when(_is_right(sorted([*chosen, i])), F.col("n"))).alias(f"right_{i}") for i in left)).first()
        best = max(left, key=lambda i: (found[f"right_{i}"] or 0, -i))
        chosen.append(best)
        n, right = found["n"] or 0, found[f"right_{best}"] or 0
        steps.append((len(chosen), names[best], n, right, right / n if n else None))
    return steps

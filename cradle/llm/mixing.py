"""Sampling a corpus so that its tokens meet target shares of source, language and topic.

Iterative proportional fitting: tokens are summed by cell (source, language, topic);
each category gets a factor, and the factors of one dimension after the other are
scaled until the tokens expected from a sample meet every target.  A document's
probability is the product of its factors, at most one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.llm.rows import keyed
from cradle.session import broadcast_if_small, read_table, work_path, write_table

DIMENSIONS = ("source", "lang", "topic")
SAMPLED_SHARE = 0.5
FLATTENING = 0.7
TOLERANCE = 0.002


def tokens() -> Column:
    """Tokens of ``text``, estimated as one per four UTF-8 bytes, rounded up."""
    return F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("bigint")


def surface_topic() -> Column:
    """A coarse topic from the text's form: ``legal``, ``table``, ``markup``, ``prose`` or ``none``."""
    text = F.col("text")
    bars = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("|"), F.lit("")))
    return (F.when(F.coalesce(F.octet_length(text), F.lit(0)) == 0, "none")
            .when(text.contains("icense") | text.contains("opyright"), "legal")
            .when(bars * 50 > F.octet_length(text), "table")
            .when(text.contains("</") | text.contains("();"), "markup").otherwise("prose"))


def _category(name: str) -> Column:
    """Category as a string that also tells a missing one from an empty one."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def flattened_targets(cells: DataFrame, dimension: str, power: float = FLATTENING) -> DataFrame:
    """Target shares in proportion to present token counts raised to ``power``.

    A power below one moves weight from large categories to small ones.
    """
    sizes = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share"))
    return sizes.crossJoin(F.broadcast(sizes.agg(F.sum("share").alias("all")))).select(dimension, (F.col("share") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sampled_share: float = SAMPLED_SHARE) -> DataFrame:
    """Add ``probability`` to ``cells`` (dimension columns and ``tokens``).

    ``targets`` maps each dimension to a table of its categories and their ``target``
    shares; a category without a target gets none.  ``sampled_share`` of all tokens is
    expected in the sample.  A target above what its category holds cannot be met: the
    category is then taken whole and the sample is smaller by what is missing.
    Goes on until the shares are within ``TOLERANCE`` of the targets in total or stop
    changing; :func:`missed_targets` tells how far each category is from its target then.
    """
    path = work_path(cells.sparkSession, "raking")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("weight", F.lit(float(sampled_share)))
    for name, target in targets.items():
        wanted = target.select(name, (F.col("target") * sampled_share * total).alias(f"want_{name}"))
        cells = cells.join(wanted, name, "left").fillna(0.0, [f"want_{name}"])
    cells = write_table(cells, f"{path}/start")
    have = F.sum(F.col("tokens") * F.least("weight", F.lit(1.0)))
    last, turn = None, 0
    while total and targets:
        turn += 1
        for name in targets:
            want = F.max(f"want_{name}")
            # The gap of a category is spread over its cells, so that their sum is the gap of the dimension.
            sums = cells.groupBy(name).agg(F.when(have > 0, want / have).otherwise(1.0).alias("ratio"), (F.abs(have - want) / F.count("*")).alias(f"gap_{name}"))
            weight = F.least(F.col("weight") * F.col("ratio"), F.lit(1e9))
            cells = cells.drop(f"gap_{name}").join(sums, name).withColumn("weight", weight).drop("ratio")
        cells = write_table(cells, f"{path}/{turn}")
        gap = max(cells.agg(*(F.sum(f"gap_{name}") for name in targets)).first()) / total / sampled_share
        if gap < TOLERANCE or last is not None and abs(last - gap) < TOLERANCE / 10:
            break
        last = gap
    return cells.withColumn("probability", F.least("weight", F.lit(1.0)))


def missed_targets(cells: DataFrame, dimensions: list[str]) -> DataFrame:
    """``dimension, category, wanted, expected`` tokens of each category of raked ``cells``."""
    met = F.sum(F.col("tokens") * F.col("probability")).alias("expected")
    parts = [cells.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("category")).agg(F.max(f"want_{d}").alias("wanted"), met) for d in dimensions]
    return reduce(DataFrame.union, parts)


def calibrated_sample(docs: DataFrame, topic: Column | None = None, targets: dict[str, DataFrame] | None = None,
                      sampled_share: float = SAMPLED_SHARE, seed: int = 23) -> DataFrame:
    """Give every row of ``docs`` its sampling probability and the decision.

    Returns ``row`` (the input row as a struct), ``topic``, ``tokens``, ``probability``
    and ``selected``.  The decision depends on doc_id, text and seed alone, so equal
    rows share it.  Missing categories form one of their own; documents without text
    have no tokens and the probability of their cell.
    """
    rows = keyed(docs, tokens().alias("tokens"), (surface_topic() if topic is None else topic).alias("topic"),
                 F.col("source").alias("source"), F.col("lang").alias("lang"))
    rows = rows.withColumns({f"c_{d}": _category(d) for d in DIMENSIONS})
    names = [f"c_{d}" for d in DIMENSIONS]
    cells = write_table(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), work_path(docs.sparkSession, "cells"))
    if targets is None:
        wanted = {n: flattened_targets(cells, n) for n in names}
    else:
        wanted = {f"c_{d}": t.select(_category(d).alias(f"c_{d}"), "target") for d, t in targets.items()}
    weights = broadcast_if_small(rake(cells, wanted, sampled_share).select(*names, "probability"), 500_000)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "key"), 11) / F.lit(float(1 << 53))
    return (rows.join(weights, names).withColumn("selected", chance < F.col("probability"))
            .select("row", "topic", "tokens", "probability", "selected"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and decision for every row of ``documents``."""
    sample = calibrated_sample(read_table(spark, data_dir, "documents"))
    return sample.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability", "selected")

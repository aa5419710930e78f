"""Document quality from text statistics, with site and path rates behind it.

A logistic model over text statistics gives each document's own evidence.  The
share of good documents of each site, and of each path within it, is a prior that
is shrunk toward the level above (path to site, site to all documents), so a site
with few documents says little and a large one much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.llm import shingles as sh
from cradle.llm.rows import at_most, id_or_last, keyed
from cradle.session import broadcast_if_small, read_table, work_path, write_table

MOST_TRAINING_ROWS = 20_000
MOST_STRENGTH = 1e9  # documents' worth of belief in the rate of the level above, where groups do not differ
LEAST_QUALITY = 0.5

_BYTES = {
    "letters": [*range(65, 91), *range(97, 123)], "digits": [*range(48, 58)], "upper": [*range(65, 91)], "white": [32, *range(9, 14)],
    "lines": [10], "stops": [*b".,;:?!'\"()-"], "other_letters": [*range(128, 256)],
}
STATISTICS = (*_BYTES, "symbols", "log_words", "word_length", "distinct_words", "distinct_runs", "repeats")
_SCHEMA = "doc_id bigint, id bigint, key bigint, site string, path string, statistics array<double>"


def text_statistics(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index of the first text, texts x STATISTICS) for runs of whole texts."""
    for start, data, offsets in sh.groups(texts):
        size = np.maximum(np.diff(offsets), 1)
        words, first = sh.word_hashes(data, offsets)
        count = np.diff(first)
        shares = []
        for members in _BYTES.values():
            chosen = np.zeros(256, bool)
            chosen[members] = True
            below = np.concatenate([[0], np.cumsum(chosen[data])])
            shares.append((below[offsets[1:]] - below[offsets[:-1]]) / size)
        symbols = 1 - shares[0] - shares[1] - shares[3] - shares[5] - shares[6]
        same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[:len(words) + 1]
        runs, first_run = sh.shingles(words, first)
        some = np.maximum(count, 1)
        yield start, np.column_stack([
            *shares, symbols, np.log1p(count), np.minimum(np.diff(offsets) / some, 50) / 10,
            np.diff(sh.distinct(words, first)[1]) / some ** 0.8, np.diff(sh.distinct(runs, first_run)[1]) / np.maximum(np.diff(first_run), 1),
            (same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])]) / some])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _SCHEMA.split(", ")]
    for batch in batches:
        for start, x in text_statistics(batch.column("text")):
            own = batch.slice(start, len(x))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([*(own.column(c) for c in names[:-1]), lists], names)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic model, by Newton's method."""
    middle, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    w, penalty = np.zeros(z.shape[1]), np.diag([ridge] * x.shape[1] + [1e-6])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1] / spread, float(w[-1] - (w[:-1] / spread) @ middle)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(within: float, between: float, groups: int, spread: float) -> float:
    """How many documents the rate of the level above is worth to each group.

    ``between`` is the weighted sum of squares of ``groups`` free group means around it,
    ``within`` the variance of single documents.  What the means differ by beyond chance is
    the variance of groups; the more they differ, the less they take from above.
    """
    variance = (between - groups * within) / spread if spread > 0 else 0.0
    return min(max(within / variance, 1e-3), MOST_STRENGTH) if variance > 0 else MOST_STRENGTH


def shrunk_rates(counts: DataFrame) -> DataFrame:
    """``site, path, site_rate, path_rate`` from ``site, path, n, good, squares``.

    ``good`` sums the documents' probabilities and ``squares`` their squares.  Sites are
    drawn toward the rate of all documents and paths toward that of their site, as much as
    the differences found between sites and between paths of one site suggest.
    """
    sites = counts.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    total = sites.agg(F.sum("site_n").alias("n"), F.sum("site_good").alias("good"), F.count("*").alias("sites"), F.sum(F.pow("site_n", F.lit(2.0))).alias("squared")).first()
    if not total.n:
        return counts.select("site", "path", F.lit(0.0).alias("site_rate"), F.lit(0.0).alias("path_rate"))
    rate = total.good / total.n
    means = {"path": F.col("good") / F.col("n"), "site": F.col("site_good") / F.col("site_n")}
    both = counts.join(broadcast_if_small(sites, 500_000), "site")
    found = both.agg(
        F.count("*").alias("paths"), F.sum(F.col("squares") - F.col("good") * means["path"]).alias("within"),
        F.sum(F.col("n") * F.pow(means["path"] - means["site"], F.lit(2.0))).alias("of_paths"), F.sum(F.col("n") * F.pow(means["site"] - rate, F.lit(2.0))).alias("of_sites"),
        F.sum(F.col("n") * F.col("n") / F.col("site_n")).alias("squared")).first()
    within = max(found.within, 0.0) / max(total.n - found.paths, 1)
    site_strength = _strength(within, found.of_sites, total.sites - 1, total.n - total.squared / total.n)
    path_strength = _strength(within, found.of_paths, found.paths - total.sites, total.n - found.squared)
    site_rate = (F.col("site_good") + site_strength * rate) / (F.col("site_n") + site_strength)
    return both.withColumn("site_rate", site_rate).select("site", "path", "site_rate", ((F.col("good") + path_strength * F.col("site_rate")) / (F.col("n") + path_strength)).alias("path_rate"))


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang") -> DataFrame:
    """Probability that each row of ``docs`` (``doc_id``, ``text``) is of good quality.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) may cover some documents; the model is
    fitted on at most about ``MOST_TRAINING_ROWS`` of them, chosen by a hash of doc_id.
    Without labels of both kinds the evidence is neutral and all documents stay.

    Returns per row ``doc_id``, ``evidence`` (log-odds from the text alone),
    ``site_rate``, ``path_rate`` (shrunk shares of good documents), ``quality``,
    ``kept`` (``quality`` at least ``LEAST_QUALITY``) and ``id, key``.  NULL and empty
    texts are scored as texts without words; missing sites and paths count as
    categories of their own.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), id_or_last().alias("id"), F.xxhash64("text").alias("key"),
                        *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(a) for c, a in ((site, "site"), (path, "path"))), "text")
    measured = write_table(texts.mapInArrow(_measure, _SCHEMA), work_path(docs.sparkSession, "quality"))
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    sample = measured.join(F.broadcast(at_most(known, MOST_TRAINING_ROWS, "doc_id")), "doc_id").select("statistics", "good").toPandas()
    weights, intercept, base = np.zeros(len(STATISTICS)), 0.0, 0.5
    if sample["good"].nunique() == 2:
        weights, intercept = fit_logistic(np.stack(sample["statistics"]), sample["good"].to_numpy(float))
        base = float(sample["good"].mean())
    odds = sum((F.col("statistics")[i] * float(w) for i, w in enumerate(weights)), F.lit(intercept))
    scored = measured.withColumn("odds", odds).withColumn("good", 1 / (1 + F.exp(-F.col("odds"))))

    counts = scored.groupBy("site", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum(F.col("good") * F.col("good")).alias("squares"))
    rates = write_table(shrunk_rates(write_table(counts, work_path(docs.sparkSession, "counts"))), work_path(docs.sparkSession, "rates"))
    evidence = F.col("odds") - _logit(F.lit(base))
    quality = 1 / (1 + F.exp(-(evidence + _logit(F.col("path_rate")))))
    return (scored.join(broadcast_if_small(rates, 500_000), ["site", "path"]).withColumn("quality", quality)
            .select("doc_id", evidence.alias("evidence"), "site_rate", "path_rate", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"), "id", "key"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows judged to be of low quality."""
    bad = score_quality(docs, labels).where("not kept").select("id", "key").distinct()
    return keyed(docs).join(bad, ["id", "key"], "left_anti").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).drop("id", "key")

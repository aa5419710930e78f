"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the unlabelled texts hold toxic ones too,
so their loss as harmless texts is corrected by the share of toxic texts (the class
prior) and the corrected part is kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.llm import shingles as sh
from cradle.llm.rows import at_most
from cradle.session import read_table

MOST_TOXIC, MOST_UNLABELLED = 8_000, 12_000
MOST_WORDS = 400
LEAST_Z = 5.0  # standard errors by which its share among toxic texts must be higher
LEAST_SHARE = 0.015  # of toxic texts that must hold a feature; rarer ones mark single texts and their copies
BUCKET_BITS = 22
BEGINNINGS = (4, 5, 6)  # bytes of a word that count as features too, so that inflected forms share one
TOXIC_FROM = 0.7
_GAPS = np.zeros(256, bool)  # words are runs of ASCII letters, digits and non-ASCII bytes
_GAPS[[b for b in range(128) if not chr(b).isalnum()]] = True


def held_out() -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word buckets, offsets) for runs of whole texts."""
    for start, data, offsets in sh.groups(texts):
        words, first = sh.word_hashes(data, offsets, _GAPS, BEGINNINGS)
        yield start, (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), first


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, buckets, first in word_buckets(batch.column("text")):
            own, first = sh.distinct(buckets, first)
            words = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(own.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(start, len(words)), words], ["toxic", "words"])


def _telling_words(words: np.ndarray, in_toxic: np.ndarray, n_toxic: int, n_rest: int) -> np.ndarray:
    """Buckets clearly more common in toxic than in unlabelled texts, most telling first.

    ``words`` holds the distinct buckets of every text, ``in_toxic`` marks those of toxic ones.
    """
    toxic = np.bincount(words[in_toxic], minlength=1 << BUCKET_BITS)
    common = np.flatnonzero(toxic >= max(4, LEAST_SHARE * n_toxic))
    toxic, rest = toxic[common], np.bincount(words[~in_toxic], minlength=1 << BUCKET_BITS)[common]
    share = (toxic + rest + 1) / (n_toxic + n_rest + 2)
    z = (toxic / n_toxic - rest / n_rest) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_rest))
    telling = (z > LEAST_Z) & (toxic / n_toxic > 2 * (rest / n_rest))
    return common[telling][np.argsort(-z[telling], kind="stable")][:MOST_WORDS]


def fit_non_negative(x: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model under the non-negative risk estimate."""
    w = np.zeros(x.shape[1] + 1, np.float32)
    w[-1] = np.log(prior / (1 - prior)) - 1
    z = np.column_stack([x, np.ones(len(x), x.dtype)])
    pos, unl = z[toxic], z[~toxic]
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        odds = pos @ w, unl @ w
        p, u = (1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in odds)
        as_harmless = np.logaddexp(0, odds[1]).mean() - prior * np.logaddexp(0, odds[0]).mean()
        harmless = unl.T @ u / len(unl) - prior * (pos.T @ p) / len(pos)
        if as_harmless >= 0:
            slope = prior * (pos.T @ (p - 1)) / len(pos) + harmless
        else:
            slope = -harmless  # undo what overfits the unlabelled texts
        slope[:-1] += ridge * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


def _scorer(buckets: np.ndarray, weights: np.ndarray, intercept: float) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[buckets] = weights
        for batch in batches:
            for start, words, first in word_buckets(batch.column("text")):
                telling = np.flatnonzero(table[words])
                text = np.searchsorted(first, telling, "right") - 1
                found = np.unique(np.column_stack([text, words[telling]]), axis=0)
                total = np.bincount(found[:, 0], table[found[:, 1]], len(first) - 1) + intercept
                ids = batch.column("doc_id").slice(start, len(total))
                yield pa.RecordBatch.from_arrays([ids, batch.column("held_out").slice(start, len(total)), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                                 ["doc_id", "held_out", "score"])
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) from 0 to 1 by its words alone.

    Learns from at most about ``MOST_TOXIC`` documents that ``labels`` (``doc_id``,
    ``toxic``) confirms as toxic and ``MOST_UNLABELLED`` of all documents taken as
    unlabelled, none of them held out.
    ``prior`` is the share of toxic texts; by default that among learnable labels.

    Returns per row ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``TOXIC_FROM``).  NULL and empty texts get the score of a text without telling
    words; without toxic examples every text gets the prior, or 0.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(share if prior is None else prior, 1e-4), 0.9)
    toxic = at_most(known.where("toxic = 1"), MOST_TOXIC, "doc_id")
    learnable = docs.where(~held_out()).select("doc_id", "text")
    confirmed = learnable.join(F.broadcast(toxic), "doc_id").select("text", F.lit(True).alias("toxic"))
    rest = at_most(learnable.select("doc_id"), MOST_UNLABELLED, "doc_id").distinct()
    others = learnable.join(F.broadcast(rest), "doc_id", "left_semi").select("text", F.lit(False).alias("toxic"))
    sample = confirmed.union(others).mapInArrow(_bags, "toxic boolean, words array<int>").toArrow()

    buckets, weights, intercept = np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior))) if share else -30.0
    is_toxic = np.array(sample.column("toxic").to_pylist(), bool)
    if is_toxic.any() and not is_toxic.all():
        lists = sample.column("words").combine_chunks()
        words = lists.flatten().to_numpy()
        text = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
        buckets = _telling_words(words, is_toxic[text], is_toxic.sum(), (~is_toxic).sum())
        column = np.full(1 << BUCKET_BITS, -1, np.int32)
        column[buckets] = np.arange(len(buckets))
        column = column[words]
        x = np.zeros((len(lists), len(buckets)), np.float32)
        x[text[column >= 0], column[column >= 0]] = 1
        weights, intercept = fit_non_negative(x, is_toxic, prior)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out().alias("held_out"), "text")
    scored = texts.mapInArrow(_scorer(buckets, weights, intercept), "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

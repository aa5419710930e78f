"""Language of web pages, from their text, markup, address and site together.

A word model, counted over all labelled documents, gives each page a likelihood per
language.  What pages of a language declare in their markup, which address suffixes
they have and which languages a site publishes in are then counted over all pages by
grouping; the four are multiplied by Bayes' rule.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.llm import shingles as sh
from cradle.session import broadcast_if_small, read_table, work_path, write_table

BUCKET_BITS = 15
MOST_LANGUAGES = 500  # bounds the word model: as many columns of 2**BUCKET_BITS counts
OTHER = "und"  # stands for all languages but the most frequent ones, where there are more
TEXT_WORDS = 40.0  # a text weighs at most as much as so many independent words
SITE_STRENGTH, DOMAIN_STRENGTH = 5.0, 20.0
SIGNAL_STRENGTH = 10.0
_GAPS = np.zeros(256, bool)  # words are runs of ASCII letters and non-ASCII bytes
_GAPS[[b for b in range(128) if not chr(b).isalpha()]] = True
_OPENING = re.compile(r"<(?:(!--)|(script|style|nav)\b)?", re.IGNORECASE)
_CLOSING = {"!--": re.compile("-->"), "": re.compile(">")} | {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("script", "style", "nav")}
# The domain that a host belongs to: its last two labels, or three where the last two are a common suffix.
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}|[^.]+))$"


def page_text(page: str | None) -> str:
    """Visible text of an HTML page, without navigation.

    What is never closed hides only its own tag.  A closing mark that was once looked for
    in vain is not looked for again, so the time grows with the length of the page alone.
    """
    page, parts, at, missing = page or "", [], 0, set()
    while opening := _OPENING.search(page, at):
        for kind in ((opening[1] or opening[2] or "").lower(), ""):
            end = None if kind in missing else _CLOSING[kind].search(page, opening.end())
            if end:
                break
            missing.add(kind)
        if not end:
            break
        parts.append(page[at:opening.start()])
        at = end.end()
    return html.unescape(" ".join([*parts, page[at:]]))


def _buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start, data, offsets in sh.groups(texts):
        words, first = sh.word_hashes(data, offsets, _GAPS)
        yield start, (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for start, words, first in _buckets(batch.column("text")):
            of_word = np.repeat(langs[start:start + len(first) - 1], np.diff(first))
            for lang in set(of_word):
                counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                counts[lang] += np.bincount(words[of_word == lang], minlength=1 << BUCKET_BITS)
    for lang, count in counts.items():
        bucket = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bucket), pa.string()), pa.array(bucket), pa.array(count[bucket])], ["lang", "bucket", "n"])


def word_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (``text``, ``lang``) and log shares of word buckets in each."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES + 1).select("lang").collect()
    if len(frequent) > MOST_LANGUAGES:
        own = F.col("lang").isin([r.lang for r in frequent[:MOST_LANGUAGES - 1]])
        labelled = labelled.withColumn("lang", F.when(own, F.col("lang")).otherwise(OTHER))
    counts = labelled.mapInArrow(_count_words, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()  # at most languages x buckets rows, however large the corpus
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    table[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32).T.copy()


def _likelihoods(model: np.ndarray) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_text(page.as_py()) for page in batch.column("html")], pa.large_string())
            for start, words, first in _buckets(texts):
                total = np.vstack([np.zeros(model.shape[1]), np.cumsum(model[words], axis=0, dtype=float)])
                count = np.diff(first)[:, None]
                mean = (total[first[1:]] - total[first[:-1]]) / np.maximum(count, 1)
                odds = mean * np.minimum(count, TEXT_WORDS)
                p = np.exp(odds - odds.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                own = batch.slice(start, len(p))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, p.size + 1, p.shape[1], dtype=np.int32)), pa.array(p.ravel()))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in ("page_id", "declared", "host")), lists], ["page_id", "declared", "host", "text_p"])
    return score


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Language of every row of ``pages`` (``page_id, url, html``).

    ``docs`` (``text``, ``lang``) teaches the word model.  Returns per row ``page_id``,
    ``lang``, ``probability``, ``text_lang`` (by the text alone), ``declared`` (from the
    markup) and ``host``.  Missing markup, addresses and texts are categories of their
    own, so such pages rest on the other signals.  Languages that are equally likely go
    by their names.  Where ``docs`` has more than ``MOST_LANGUAGES``, the rarest are one
    language, ``OTHER``.  Without labelled documents the language is NULL.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-zA-Z]+)""", 1))
    sites = pages.select(F.col("page_id").cast("bigint").alias("page_id"), declared.alias("declared"), host.alias("host"), "html")
    languages, model = word_model(docs)
    if not languages:
        empty = F.lit(None).cast("string")
        return sites.select("page_id", empty.alias("lang"), F.lit(None).cast("double").alias("probability"), empty.alias("text_lang"), "declared", "host")
    read = sites.mapInArrow(_likelihoods(model), "page_id bigint, declared string, host string, text_p array<double>")
    read = read.withColumns({"suffix": F.substring_index("host", ".", -1), "domain": F.coalesce(F.nullif(F.regexp_extract("host", _DOMAIN, 1), F.lit("")), F.col("host"))})
    read = write_table(read, work_path(pages.sparkSession, "languages"))

    n = range(len(languages))
    sums = [F.sum(F.col("text_p")[i]).alias(f"p{i}") for i in n]
    every = F.array(*(F.col(f"p{i}") for i in n))

    def grouped(*keys: str) -> DataFrame:
        return read.groupBy(*keys).agg(*sums).select(*keys, every.alias("-".join(keys[-1:]) + "_n"))

    total = read.agg(*sums).select(every.alias("all_n"))

    def shrunk(own: str, strength: float, above: Column) -> Column:
        """Shares of the languages in a group, drawn toward those of the level above."""
        size = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, above, lambda x, up: (x + strength * up) / (size + strength))

    share = F.transform("all_n", lambda x: x / F.aggregate("all_n", F.lit(0.0), lambda a, y: a + y))
    hosts = grouped("domain", "host").join(grouped("domain"), "domain").crossJoin(F.broadcast(total))
    hosts = hosts.select("host", share.alias("share"), "domain_n", "host_n").withColumn("domain_p", shrunk("domain_n", DOMAIN_STRENGTH, F.col("share")))
    hosts = hosts.select("host", shrunk("host_n", SITE_STRENGTH, F.col("domain_p")).alias("prior"))

    def signal(name: str) -> DataFrame:
        """How much likelier each language makes this value than pages in general do."""
        table = grouped(name).crossJoin(F.broadcast(total)).withColumn("share", share)
        return table.select(name, F.zip_with(shrunk(f"{name}_n", SIGNAL_STRENGTH, F.col("share")), "share", lambda x, up: x / (up + 1e-12)).alias(f"{name}_r"))

    fused = read
    for table, key in ((hosts, "host"), (signal("declared"), "declared"), (signal("suffix"), "suffix")):
        fused = fused.join(broadcast_if_small(write_table(table, work_path(pages.sparkSession, f"languages-{key}")), 200_000), key)
    scores = F.array(*((F.col("text_p")[i] + 1e-9) * F.col("prior")[i] * F.col("declared_r")[i] * F.col("suffix_r")[i] for i in n))
    names = F.array(*map(F.lit, languages))
    best = fused.withColumn("scores", scores).withColumn("top", F.array_max("scores"))
    return best.select(
        "page_id", names[F.array_position("scores", F.col("top")).cast("int") - 1].alias("lang"),
        (F.col("top") / F.aggregate("scores", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
        names[F.array_position("text_p", F.array_max("text_p")).cast("int") - 1].alias("text_lang"), "declared", "host")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``pages``, learned from ``documents``."""
    return identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))

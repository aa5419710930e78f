"""Benchmark passages in a corpus, found with a positional inverted index.

The index holds a posting (term, document, position) for every corpus word that
occurs in the benchmark.  For each window of 13 benchmark words the postings of its
rarest term, moved back by the term's offset, name the alignments of the item with a
document where the window can occur.  The postings of all other terms are then
intersected with these alignments alone; runs of matching positions are the passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.llm.rows import id_or_last, keyed
from cradle.session import broadcast_if_small, read_table, work_path, write_table

WINDOW = 13
HIT_SHARE = 20  # contaminated when a document has a hit word among every so many
NEAR_PERCENT = 80
# Words are runs of ASCII letters, digits and non-ASCII characters.  Java looks characters listed
# one by one up in a table, about 25 times as fast as ranges.
_WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOC, _LINE = ["id", "key"], ["id", "key", "item", "shift"]
_STRETCH = 256  # words; an alignment meets only the postings of the stretches that it covers


def _words(text: str = "text") -> Column:
    return F.regexp_extract_all(F.col(text), F.lit(_WORD), F.lit(0))


def _terms(benchmark: DataFrame) -> DataFrame:
    """``item, item_id, n_item, place, term`` for every word of every item."""
    items = benchmark.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("string").alias("item_id"), _words().alias("words")).distinct()
    return items.select("item", "item_id", F.size("words").alias("n_item"), F.posexplode("words").alias("place", "word")).withColumn(
        "term", F.translate("word", _UPPER, _LOWER)).drop("word")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``id, key, at, term`` of the words of ``docs`` that occur in ``terms``."""
    words = docs.select(id_or_last().alias("id"), F.xxhash64("text").alias("key"), F.posexplode(_words()).alias("at", "word"))
    # Lower-casing all letters is quick and finds a superset; A-Z alone decide.
    known = broadcast_if_small(terms.select("term", F.lower("term").alias("low")).distinct(), 500_000)
    postings = words.join(known, F.lower("word") == F.col("low")).where(F.translate("word", _UPPER, _LOWER) == F.col("term"))
    return postings.select("id", "key", "at", "term")


def _anchors(terms: DataFrame, index: DataFrame) -> DataFrame:
    """The rarest term of every window, as ``item, place, term``; no row for a window with a word the corpus lacks."""
    found = terms.join(index.groupBy("term").agg(F.count("*").alias("n")), "term", "left").fillna(0, ["n"])
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, WINDOW - 1)
    rarest = found.select("item", "place", "n_item", F.min(F.struct("n", "place", "term")).over(ahead).alias("best"))
    return rarest.where(f"place <= greatest(n_item - {WINDOW}, 0) and best.n > 0").select("item", "n_item", "best.place", "best.term").distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Runs of words of ``benchmark`` items (``item_id, text``) in ``docs`` (``doc_id, text``).

    Returns ``id, key`` (the document), ``item_id``, ``start`` (word of the document,
    from 0), ``length`` (words), ``exact`` (at least one whole window: 13 consecutive
    words, or all of a shorter item) and ``near`` (the item's words at their places
    around this run, gaps allowed, make up ``NEAR_PERCENT`` of it).  A run that is
    neither is left out.  Near matches are sought where some window's rarest term
    agrees.  Texts that are NULL or have no words match nothing; equal documents are
    reported once.
    """
    path = work_path(docs.sparkSession, "passages")
    terms = write_table(_terms(benchmark), f"{path}/terms")
    index = write_table(build_index(docs, terms), f"{path}/index")
    anchors = broadcast_if_small(write_table(_anchors(terms, index), f"{path}/anchors"), 500_000)
    lines = write_table(index.join(anchors, "term").select("id", "key", "item", "n_item", (F.col("at") - F.col("place")).alias("shift")).distinct(), f"{path}/lines")
    covered = F.expr(f"sequence(floor(shift / {_STRETCH}), floor((shift + n_item - 1) / {_STRETCH}))")
    lines = lines.select(*_LINE, F.explode(covered).alias("stretch"))
    # Every posting that an alignment covers, at the place it would have in the item.
    near = index.withColumn("stretch", F.floor(F.col("at") / _STRETCH))
    points = near.join(broadcast_if_small(lines, 700_000), [*_DOC, "stretch"]).withColumn("place", F.col("at") - F.col("shift"))
    points = points.join(broadcast_if_small(terms, 500_000), ["item", "place", "term"]).select(*_LINE, "item_id", "n_item", "at").distinct()
    along = Window.partitionBy(*_LINE).orderBy("at")
    runs = points.withColumn("run", F.col("at") - F.row_number().over(along)).groupBy(*_LINE, "item_id", "n_item", "run").agg(
        F.min("at").alias("start"), F.count("*").alias("length"))
    agreed = F.sum("length").over(Window.partitionBy(*_LINE))
    runs = runs.withColumns({"exact": F.expr(f"length >= least({WINDOW}, n_item)"), "near": agreed * 100 >= F.col("n_item") * NEAR_PERCENT})
    return runs.where("exact or near").select("id", "key", "item_id", "start", "length", "exact", "near")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document of ``docs`` is benchmark text.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    window of any item), ``n_items`` (items with such windows), ``items_sha256`` (hash
    of their sorted ids, comma-joined), ``contaminated`` (a twentieth of the words or
    more are hit), ``n_near_items`` (items found at least nearly whole), and ``id, key``.
    """
    found = write_table(find_passages(docs, benchmark), work_path(docs.sparkSession, "contamination"))
    words = found.where("exact").select("id", "key", F.explode(F.expr("sequence(start, start + length - 1)")).alias("at")).distinct()
    hits = words.groupBy(*_DOC).agg(F.count("*").alias("n_hit"))
    items = found.groupBy(*_DOC).agg(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
                                     F.count_distinct(F.when(F.col("near"), F.col("item_id"))).alias("n_near_items"))
    own = docs.select("doc_id", id_or_last().alias("id"), F.xxhash64("text").alias("key"),
                      F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    joined = own.join(broadcast_if_small(items.join(hits, _DOC, "left"), 500_000), _DOC, "left").fillna(0, ["n_hit", "n_near_items"])
    names = F.coalesce(F.array_join("items", ","), F.lit(""))
    return joined.select("doc_id", "n_words", "n_hit", F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                         F.expr(f"n_hit > 0 and {HIT_SHARE} * n_hit >= n_words").alias("contaminated"), "n_near_items", "id", "key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated rows."""
    found = contamination(docs, benchmark).where("contaminated").select(*_DOC).distinct()
    return keyed(docs).join(broadcast_if_small(found, 500_000), _DOC, "left_anti").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every row of ``documents``."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("id", "key")

"""Near-duplicate texts by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, the smallest
and the largest, so half the hash evaluations of plain MinHash are needed.  Four
values, each from another permutation, make a band; texts that share a band are
compared.  With 36 bands a pair at similarity 0.75 is missed about once in a
million, and every pair found is confirmed on its full shingle sets.

Before that, odd sketches rule pairs out without loss: each shingle flips one bit of its
set's sketch, so two sketches never differ in more bits than the sets in shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.llm import shingles as sh
from cradle.llm.components import connected_components
from cradle.llm.rows import LAST_ID, id_or_last, keyed
from cradle.session import broadcast_if_small, read_table, work_path, write_table

BAND_ROWS = 4
BANDS = 36
LEAST_PERCENT = 75
SKETCH_WORDS = 32  # of 64 bits

_SIGNATURES = "doc_id bigint, text_key bigint, n_shingles bigint, f1 bigint, f2 bigint, bands array<bigint>, sketch array<bigint>"
_SETS = "id bigint, key bigint, shingles array<bigint>"


def min_max_bands(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band keys (texts x BANDS) of non-empty shingle sets."""
    rng = np.random.Generator(np.random.PCG64(11))
    factors = rng.integers(1, 1 << 63, BANDS // 2 * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(first) - 1, BANDS), np.uint64)
    for i, factor in enumerate(factors):
        band, place = divmod(i, BAND_ROWS)
        hashed = sh.mix(sets * factor)
        for side, extreme in enumerate((np.minimum, np.maximum)):
            keys[:, 2 * band + side] += extreme.reduceat(hashed, first[:-1]) * factors[place]
    return sh.mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketches(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sketches (texts x SKETCH_WORDS): bit b is set when an odd number of shingles hash to b."""
    bits = SKETCH_WORDS * 64
    place = (sets % np.uint64(bits)).astype(np.int64)
    parts = [np.empty((0, SKETCH_WORDS), np.int64)]
    for at in range(0, len(first) - 1, 512):
        edges = first[at:at + 513]
        text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        counts = np.bincount(text * bits + place[edges[0]:edges[-1]], minlength=(len(edges) - 1) * bits)
        parts.append(np.packbits((counts & 1).astype(bool)).view(np.int64).reshape(-1, SKETCH_WORDS))
    return np.concatenate(parts)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _SIGNATURES.split(", ")]
    for batch in batches:
        for start, sets, first in sh.shingle_sets(batch.column("text")):
            sizes = np.diff(first)
            full = sizes > 0
            bands = np.empty((0, BANDS), np.int64)
            if full.any():
                bands = min_max_bands(sets, np.concatenate([first[:-1][full], [len(sets)]]))
            ids = batch.slice(start, len(sizes))
            yield pa.RecordBatch.from_arrays(
                [ids.column("doc_id"), ids.column("text_key"), pa.array(sizes), *map(pa.array, sh.fingerprints(sets, first)),
                 _lists(bands.ravel(), np.concatenate([[0], np.cumsum(full * BANDS)])),
                 _lists(odd_sketches(sets, first).ravel(), np.arange(len(first)) * SKETCH_WORDS)], names)


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, sets, first in sh.shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, len(first) - 1), pa.array(sh.fingerprints(sets, first)[0]),
                 _lists(sets.view(np.int64), first)], ["id", "key", "shingles"])


def _may_match(a: str, b: str) -> str:
    """False only where sizes (``{a}n``) or sketches (``{a}sketch``) prove two sets too different."""
    bits = " + ".join(f"bit_count({a}sketch[{i}] ^ {b}sketch[{i}])" for i in range(SKETCH_WORDS))
    return f"100 * least({a}n, {b}n) >= {LEAST_PERCENT} * greatest({a}n, {b}n) and {100 + LEAST_PERCENT} * ({bits}) <= {100 - LEAST_PERCENT} * ({a}n + {b}n)"


def _confirm(pairs: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    nodes = write_table(pairs.select("a").union(pairs.select("b")).distinct(), f"{path}/nodes").toDF("node")
    wanted = broadcast_if_small(nodes.select("node.id").distinct(), 500_000)
    texts = docs.select(id_or_last().alias("id"), "text").join(wanted, "id", "left_semi")
    sets = texts.mapInArrow(_shingle_rows, _SETS).select(F.struct("id", "key").alias("node"), "shingles")
    sets = write_table(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]), f"{path}/sets")
    both = (pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
            .withColumn("common", F.size(F.array_intersect("sa", "sb"))))
    return write_table(both.where(f"100 * common >= {LEAST_PERCENT} * (size(sa) + size(sb) - common)").select("a", "b"), f"{path}/links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) that are linked by near copies.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (distinct five-word
    runs), ``component_id`` (smallest doc_id reachable over links), ``kept``
    (``doc_id = component_id``), ``text_key`` (``xxhash64(text)``) and ``group_key``, which
    with component_id names a group also where doc_ids are missing or repeated.

    Texts of fewer than five words have one shingle, their whole sequence.  NULL,
    empty and blank texts have none and stay alone.  A NULL doc_id counts as
    larger than any other; rows that share a doc_id are told apart by their text.
    Other columns are ignored.

    Equal shingle sets become one class first.  In each band every class is then
    compared with the smallest one only; the pairs left are those between classes
    that these links do not connect already, so a large group of near copies costs
    one comparison per member and band, and no link between groups is lost.
    """
    path = work_path(docs.sparkSession, "near_duplicates")
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    signed = write_table(keyed.mapInArrow(_sign, _SIGNATURES), f"{path}/signatures")
    classes = write_table(
        signed.where("n_shingles > 0").groupBy("f1", "f2")
        .agg(F.min(id_or_last()).alias("id"), F.max("n_shingles").alias("n"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"))
        .select("f1", "f2", F.struct("id", F.col("f1").alias("key")).alias("node"), "n", "bands", "sketch"), f"{path}/classes")

    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    shared = broadcast_if_small(write_table(shared, f"{path}/shared"), 500_000)
    members = banded.join(shared, "band").select("band", "first", "node")
    members = write_table(members.join(classes.select("node", "n", "sketch"), "node"), f"{path}/members")
    firsts = members.where("node = first").select("band", F.col("n").alias("first_n"), F.col("sketch").alias("first_sketch"))
    pairs = members.where("node <> first").join(firsts, "band").where(_may_match("", "first_"))
    pairs = write_table(pairs.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), f"{path}/pairs")
    links = _confirm(pairs, docs, f"{path}/first")
    groups = write_table(connected_components(links), f"{path}/groups")

    grouped = members.join(groups, "node", "left").select("band", "node", "n", "sketch", F.coalesce("component", "node").alias("c"))
    open_bands = grouped.groupBy("band").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low <> high").select("band")
    grouped = write_table(grouped.join(open_bands, "band", "left_semi"), f"{path}/open")
    other = grouped.toDF("band", "b", "b_n", "b_sketch", "b_c")
    rest = grouped.toDF("band", "a", "a_n", "a_sketch", "a_c").join(other, "band").where("a < b and a_c <> b_c").where(_may_match("a_", "b_"))
    rest = write_table(rest.select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti"), f"{path}/rest")
    links = links.union(_confirm(rest, docs, f"{path}/second"))
    groups = connected_components(links)

    named = classes.join(groups, "node", "left").select("f1", "f2", F.coalesce("component", "node").alias("node")).select("f1", "f2", F.col("node.id").alias("component"), F.col("node.key").alias("group_key"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.nullif("component", F.lit(LAST_ID)))
    return (signed.join(named, ["f1", "f2"], "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key", "group_key"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of near copies, with all its columns.

    Blank texts belong to no group and all stay; rows equal in doc_id and text are
    copies, of which one stays.
    """
    rows = near_duplicates(docs).select(id_or_last().alias("id"), F.col("text_key").alias("key"), F.expr("n_shingles = 0").alias("blank"), "component_id", "group_key")
    firsts = rows.where("not blank").groupBy("component_id", "group_key").agg(F.min(F.struct("id", "key")).alias("first")).select("first.*", F.lit(False).alias("blank"))
    found = firsts.union(rows.where("blank").select("id", "key", "blank").distinct())
    copies = Window.partitionBy("id", "key").orderBy("id")
    return (keyed(docs).join(found, ["id", "key"]).withColumn("copy", F.row_number().over(copies))
            .where("blank or copy = 1").select("row.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

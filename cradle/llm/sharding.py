"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and numbered.  A row's number,
plus an offset below 1 that a hash gives its source, divided by the source's size is its
place between 0 and 1.  In the order of these places the sources are interleaved in
proportion, and the offsets spread sources of few rows evenly, so any stretch of that
order, and with it every shard, has the mixture of the whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.llm.rows import id_or_last, keyed
from cradle.session import read_table, work_path, write_table

ROWS_PER_SLICE = 50_000


def _numbered(rows: DataFrame, slices: list[str], order: list[str], group: list[str]) -> DataFrame:
    """Number the rows of each ``group`` from 0 as column ``n``, and count them as ``total``.

    ``slices`` are the group's columns and then ``slice``, which cuts a group in the
    order of its rows.  Only a slice is sorted in one task; the numbers at which the
    slices begin come from their counts.
    """
    before = Window.partitionBy(*group).orderBy("slice")
    counts = rows.groupBy(*slices).agg(F.count("*").alias("size_of_slice"))
    counts = counts.select(*slices, (F.sum("size_of_slice").over(before) - F.col("size_of_slice")).alias("begin"),
                           F.sum("size_of_slice").over(Window.partitionBy(*group)).alias("total"))
    place = F.row_number().over(Window.partitionBy(*slices).orderBy(*order)) - 1
    return rows.join(counts, slices).withColumn("n", F.col("begin") + place).drop("begin", "slice")


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Deal the rows of ``docs`` (``doc_id``, ``text``, ``source``) into ``shards`` shards.

    Returns a row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    one), ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from 0 without
    gaps), and ``id`` and ``key``, by which :func:`shard_documents` finds the row.
    Row counts of shards differ by one at most.  The order depends on doc_id, text and
    seed; equal rows take neighbouring places of their source in any order.  Rows
    without a source form one of their own; a missing text counts as empty.
    """
    path = work_path(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = write_table(docs.select(
        "doc_id", id_or_last().alias("id"), F.xxhash64("text").alias("key"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("h")), f"{path}/rows")
    total = rows.count()
    bits = max(1, math.ceil(math.log2(max(total, 1) / ROWS_PER_SLICE + 1)))
    sliced = rows.withColumn("slice", F.shiftrightunsigned("h", 64 - bits))
    ranked = _numbered(sliced, ["stratum", "slice"], ["h", "id", "key"], ["stratum"])
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 32) / (1 << 32)
    place = (F.col("n") + offset) / F.col("total")
    placed = write_table(ranked.withColumn("place", place).drop("n", "total"), f"{path}/placed")
    placed = placed.withColumns({"slice": F.floor(F.col("place") * (1 << bits)), "all": F.lit(0)})
    dealt = _numbered(placed, ["all", "slice"], ["place", "stratum", "h", "id", "key"], ["all"])
    dealt = dealt.withColumn("shard", F.expr(f"n * {shards} div total"))
    slot = F.expr(f"n - (shard * total + {shards - 1}) div {shards}")
    return dealt.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), slot.alias("slot"), "id", "key")


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """``docs`` with all columns, plus ``shard`` and ``slot`` (replacing columns of these names)."""
    same = Window.partitionBy("id", "key").orderBy("id")
    copy = F.row_number().over(same).alias("copy")  # tells equal rows apart
    dealt = assign_shards(docs, shards, seed).select("id", "key", copy, "shard", "slot")
    rows = keyed(docs).select("id", "key", copy, "row")
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return rows.join(dealt, ["id", "key", "copy"]).select(*own, "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, over 16 shards of equal row counts."""
    dealt = assign_shards(read_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""A key for the rows of a document table, and joins back to whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_ID = (1 << 63) - 1  # stands for a missing doc_id, after all known ids


def id_or_last() -> Column:
    """``doc_id``, or the last id where it is missing."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID))


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """``id`` and ``key`` (a hash of the text), the columns ``more`` and the whole row as struct ``row``.

    Rows with one doc_id and different texts have different keys.  As the row's
    own columns stay inside ``row``, none of their names can clash.
    """
    return docs.select(id_or_last().alias("id"), F.xxhash64("text").alias("key"), *more, F.struct("*").alias("row"))


def chosen(share: float, *keys: Column | str, seed: int = 5) -> Column:
    """True for about ``share`` of all values of ``keys``, the same ones each time.

    The hash has 63 bits, so that even a share of one in many billions keeps its size.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1) < F.lit(hash_limit(share))


def hash_limit(share: float) -> int:
    """How many of the 2**63 hash values make up ``share`` of them."""
    return min(int(share * 2**63), 2**63 - 1)


def at_most(rows: DataFrame, n: int, *keys: Column | str, seed: int = 5) -> DataFrame:
    """All of ``rows``, or about ``n`` of them chosen by a hash of ``keys`` where there are more."""
    share = n / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(chosen(share, *keys, seed=seed))

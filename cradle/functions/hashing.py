"""Seeded hashes of ids, used for reproducible splits and folds.

The hash of an id is the lower-case hex MD5 of ``'<seed>:<decimal id>'``.
Its first eight hex digits, read as an integer, modulo 100 give the id's
bucket.  A bucket depends only on the id and the seed, never on row order or
partitioning, so every run and every engine agrees on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_hex(id_col: Column | str, seed: int = 42) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def hash_bucket(id_col: Column | str, seed: int = 42, modulus: int = 100) -> Column:
    """Integer value of the first eight hex digits of :func:`hash_hex`, mod ``modulus``."""
    prefix = F.substring(hash_hex(id_col, seed), 1, 8)
    return (F.conv(prefix, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")

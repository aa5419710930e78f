"""Reproducible train/test membership from a seeded hash of the id.

Hash mode puts an id in the test set when its bucket is below the test
percentage.  Exact mode orders all ids by their full hash (then the id) and
takes the first ``ceil(fraction * n)``.  A grouped split keeps the rows of a group
together and every label's share.  None of them depends on row order or
partitioning; ``randomSplit`` is avoided because it does.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradle.functions.hashing import hash_bucket, hash_hex
from cradle.operators.ids import dense_index
from cradle.sources.sinks import write_and_read


def with_hash_split(df: DataFrame, id_col: str, seed: int = 42, test_pct: int = 30,
                    bucket: str = "bucket", flag: str = "is_test") -> DataFrame:
    """Add ``bucket`` (0-99) and ``flag`` (bucket < test_pct)."""
    return df.withColumn(bucket, hash_bucket(id_col, seed)).withColumn(flag, F.col(bucket) < test_pct)


def with_fold(df: DataFrame, id_col: str, n_folds: int = 5, seed: int = 42, fold: str = "fold") -> DataFrame:
    """Add ``fold`` = floor(bucket * n_folds / 100), so folds are equal bucket ranges."""
    return df.withColumn(fold, F.floor(hash_bucket(id_col, seed) * n_folds / 100).cast("int"))


def exact_test_flags(ids: DataFrame, id_col: str, seed: int = 42, test_fraction: float = 0.3,
                     flag: str = "is_test_exact") -> DataFrame:
    """``id_col, flag`` for distinct ids: the first ceil(fraction * n) in hash order are test.

    The order is global, so it is computed with :func:`dense_index`, which
    sorts with range partitioning and numbers rows from per-partition counts;
    no window runs over all rows.
    """
    keyed = ids.select(id_col).distinct().withColumn("_h", hash_hex(id_col, seed))
    ranked = dense_index(keyed, [F.col("_h"), F.col(id_col)], "_pos")
    n = ranked.count()
    cut = math.ceil(test_fraction * n)
    return ranked.select(id_col, (F.col("_pos") < F.lit(cut)).alias(flag))


def groups_to_take(strata: list[tuple[dict[str, int], int]], fraction: float) -> list[int]:
    """How many groups of each make-up to take, so that every label gets its share of rows.

    ``strata`` lists make-ups (rows per label) and how many groups have each.  Mixed and
    large groups are placed first, those of one label even out what it still lacks.  Each
    time the number is taken that leaves the smallest error: in rows of each label, as a
    part of the largest group, and in groups, as a part of a fiftieth of them all.
    """
    rows_off = max((sum(made.values()) for made, _ in strata), default=1) ** -2
    groups_off = (0.02 * sum(n for _, n in strata) + 1) ** -2
    order = sorted(range(len(strata)), key=lambda s: (len(strata[s][0]) == 1, -sum(strata[s][0].values()), sorted(strata[s][0].items())))
    taken, owed, groups_owed = [0] * len(strata), dict.fromkeys((label for made, _ in strata for label in made), 0.0), 0.0
    for s in order:
        made, n = strata[s]
        for label, rows in made.items():
            owed[label] += fraction * n * rows
        groups_owed += fraction * n
        pull = sum(owed[label] * rows for label, rows in made.items()) * rows_off + groups_owed * groups_off
        take = round(pull / (sum(rows * rows for rows in made.values()) * rows_off + groups_off))
        taken[s] = min(max(take, 0), n)
        for label, rows in made.items():
            owed[label] -= taken[s] * rows
        groups_owed -= taken[s]
    return taken


def with_grouped_split(df: DataFrame, group_col: str, label_col: str, path: str, seed: int = 42, fraction: float = 0.3, flag: str = "is_test") -> DataFrame:
    """Add ``flag``: about ``fraction`` of the rows of every label, and no group on both sides.

    Groups are counted by make-up (how many rows of each label), and of each make-up the
    first ones in hash order are taken.  Only the list of make-ups passes through the
    driver; it grows with their variety, not with the data.  Rows without a group are one
    group.  Intermediate tables are written under ``path``.
    """
    parts = df.groupBy(group_col, F.col(label_col).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy(group_col).agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.coalesce("label", F.lit("")), "n"))))).alias("made"))
    placed = write_and_read(dense_index(groups.withColumn("_h", hash_hex(group_col, seed)), [F.col("made"), F.col("_h"), F.col(group_col)], "place"), f"{path}/groups")
    strata = placed.groupBy("made").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).orderBy("made").collect()
    taken = groups_to_take([(json.loads(s.made), s.n) for s in strata], fraction)
    limits = df.sparkSession.createDataFrame([(s.made, s.first + take) for s, take in zip(strata, taken)], "made string, limit long")
    flags = write_and_read(placed.join(F.broadcast(limits), "made").select(F.col(group_col).alias("_group"), (F.col("place") < F.col("limit")).alias(flag)), f"{path}/flags")
    return df.join(flags, df[group_col].eqNullSafe(flags["_group"])).drop("_group")

"""How far two tables differ in the values that they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradle.session import broadcast_if_small, work_path
from cradle.sources.sinks import write_and_read


def value_distance(compared: DataFrame, reference: DataFrame, keys: list[str], value: str, by: list[str]) -> DataFrame:
    """Half the sum of absolute differences between two distributions of ``value``.

    One distance for each value of ``by`` and ``keys`` in ``compared``; the reference has
    a distribution for each value of ``keys``.  Returns ``*by, *keys, n_rows, distance``:
    0 for equal shares, 1 for no common value, NULL without reference rows.  NULL is a
    value like any other, and values that only one side has count in full.

    Both sides are counted first, so rows of one very common value never meet.  The counts
    of the reference are written and read back: they are needed several times, and finding
    them may take parsing all of it.
    """
    own = compared.groupBy(*by, *keys, value).agg(F.count("*").alias("n"))
    there = reference.groupBy(*keys, value).agg(F.count("*").alias("reference_n"))
    there = write_and_read(there, work_path(reference.sparkSession, "reference_counts"))
    totals = broadcast_if_small(there.groupBy(*keys).agg(F.sum("reference_n").alias("reference_rows")))
    there = broadcast_if_small(there).alias("r")
    same = F.col(f"o.{value}").eqNullSafe(F.col(f"r.{value}"))
    for key in keys:
        same = same & (F.col(f"o.{key}") == F.col(f"r.{key}"))
    sizes = own.groupBy(*by, *keys).agg(F.sum("n").alias("n_rows"))
    met = own.alias("o").join(there, same, "left").select(*(f"o.{c}" for c in (*by, *keys)), "n", F.coalesce("reference_n", F.lit(0)).alias("reference_n"))
    met = met.join(sizes, [*by, *keys]).join(totals, keys, "left")
    # What the two have in common, in whole numbers, so that equal shares give exactly 0.
    common = F.sum(F.least(F.col("n").cast("double") * F.col("reference_rows"), F.col("reference_n").cast("double") * F.col("n_rows")))
    return met.groupBy(*by, *keys, "n_rows", "reference_rows").agg(common.alias("common")).select(
        *by, *keys, "n_rows", (1 - F.col("common") / (F.col("n_rows").cast("double") * F.col("reference_rows"))).alias("distance"))

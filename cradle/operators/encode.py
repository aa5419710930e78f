"""Ordinal encoding of categorical columns with a kept dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cradle.session import BROADCAST_ROW_LIMIT, broadcast_if_small, has_at_most


def category_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, code`` for every distinct non-NULL value of each column.

    A value's code is its 0-based position among the column's distinct values
    sorted by code point, so codes depend only on which values occur.  The
    distinct step is a partial aggregation; the ranking window is per column
    over its distinct values only.
    """
    cells = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ])).alias("c")
    ).select("c.column_name", "c.value").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return cells.withColumn("code", (F.row_number().over(w) - 1).cast("bigint"))


def encode_columns(df: DataFrame, dictionary: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each column by its code; ``columns`` maps input column to output name.

    Each lookup is a join on (value) against that column's slice of the
    dictionary, broadcast when the slice is small.  A value missing from the
    dictionary gives a NULL code.
    """
    out = df
    # One count decides for every slice when the slices together are small.
    all_small = has_at_most(dictionary.filter(F.col("column_name").isin(list(columns))), BROADCAST_ROW_LIMIT)
    for col, target in columns.items():
        part = dictionary.filter(F.col("column_name") == col).select(
            F.col("value").alias(f"_v_{col}"), F.col("code").alias(f"_c_{col}")
        )
        part = F.broadcast(part) if all_small else broadcast_if_small(part)
        out = (
            out.join(part, F.col(col) == F.col(f"_v_{col}"), "left")
            .drop(f"_v_{col}")
            .drop(col)
            .withColumnRenamed(f"_c_{col}", target)
        )
    return out


def decode_column(df: DataFrame, dictionary: DataFrame, column_name: str, code_col: str,
                  out_col: str) -> DataFrame:
    """Map codes in ``code_col`` back to the text of ``column_name``."""
    part = dictionary.filter(F.col("column_name") == column_name).select(
        F.col("code").alias("_code"), F.col("value").alias(out_col)
    )
    return df.join(broadcast_if_small(part), F.col(code_col) == F.col("_code"), "left").drop("_code")

"""Canonical attribute values and lookups against them.

The attribute domain table lists, for each attribute (and ``class``), its
canonical values.  It does not grow with the data, and every lookup against
it is planned as a broadcast hash join after a bounded size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradle.functions.text import clean_value
from cradle.session import BROADCAST_ROW_LIMIT, has_at_most

# The eight application attributes, in file and feature order.
ATTRIBUTES = ("parents", "has_nurs", "form", "children", "housing", "finance", "social", "health")
# Name of the class column in the domain table and in intake files.
CLASS_NAME = "class"


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if has_at_most(df, BROADCAST_ROW_LIMIT) else df


def canonicalize(df: DataFrame, domain: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each column by its canonical value, or NULL.

    ``columns`` maps a column of ``df`` to the attribute name in ``domain``.
    A value is trimmed of white space (including U+00A0) and lower-cased; if
    the result is a value of that attribute it is kept, otherwise (junk,
    empty, NULL) the column becomes NULL.
    """
    dom = domain.select("attr_name", "value").distinct()
    dom = _small(dom)
    out = df
    for col, attr in columns.items():
        key = f"_k_{col}"
        hit = f"_v_{col}"
        values = dom.filter(F.col("attr_name") == attr).select(F.col("value").alias(hit))
        out = (
            out.withColumn(key, clean_value(col))
            .join(values, F.col(key) == F.col(hit), "left")
            .withColumn(col, F.col(hit))
            .drop(key, hit)
        )
    return out


def value_quality(df: DataFrame, domain: DataFrame, columns: dict[str, str],
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Classify every stored value as canonical, repaired, junk or null.

    Returns one row per column (and per value of the ``by`` columns):
    ``*by, attr_name, n_rows, n_canonical, n_repaired, n_junk, n_null``.  The
    table is unpivoted to (attribute, value) and each value looked up twice in
    the broadcast domain: as stored and cleaned.
    """
    dom = _small(domain.select("attr_name", "value").distinct())
    stack = df.select(
        *by,
        F.explode(
            F.array(*[
                F.struct(F.lit(attr).alias("attr_name"), F.col(col).alias("raw"))
                for col, attr in columns.items()
            ])
        ).alias("c")
    ).select(*by, "c.attr_name", "c.raw")
    exact = dom.select(F.col("attr_name").alias("_a1"), F.col("value").alias("_exact"))
    fixed = dom.select(F.col("attr_name").alias("_a2"), F.col("value").alias("_fixed"))
    tagged = (
        stack.join(exact, (F.col("attr_name") == F.col("_a1")) & (F.col("raw") == F.col("_exact")), "left")
        .join(fixed, (F.col("attr_name") == F.col("_a2")) & (clean_value("raw") == F.col("_fixed")), "left")
    )
    return tagged.groupBy(*by, "attr_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_exact").isNotNull()).alias("n_canonical"),
        F.count_if(F.col("_exact").isNull() & F.col("_fixed").isNotNull()).alias("n_repaired"),
        F.count_if(F.col("raw").isNotNull() & F.col("_fixed").isNull()).alias("n_junk"),
        F.count_if(F.col("raw").isNull()).alias("n_null"),
    )

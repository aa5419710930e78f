"""Keep one current row per entity from a table of revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_rows(
    df: DataFrame,
    key: str = "app_id",
    version: str = "revision",
    count_name: str | None = "n_revisions",
) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.

    The choice does not depend on arrival order, so loading revisions late,
    twice or in any batching gives the same table.  Exact repeats of a row
    collapse into one.  With ``count_name`` set, the number of distinct
    versions seen for the key is added.

    Rows are combined map-side (``max_by``) before the only shuffle, by
    ``key``, so an entity with very many rows never lands in one task as raw
    rows.  The versions of a key, a handful of numbers, are gathered in the
    same aggregate.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(*others), F.col(version)).alias("_current")]
    if count_name:
        aggs.append(F.size(F.collect_set(version)).alias(count_name))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_current.{c}").alias(c) for c in others]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


def merge_current(current: DataFrame | None, changes: DataFrame, key: str = "app_id",
                  version: str = "revision") -> DataFrame:
    """Merge ``changes`` into a table of current rows.

    The table has one row per ``key`` with the columns of ``changes`` and
    ``versions``, the distinct versions seen so far; ``current`` is None at
    first.  Merging the same rows again, or in another order, changes nothing.
    """
    rows = changes.withColumn("versions", F.array_compact(F.array(version)))
    if current is not None:
        rows = current.select(*rows.columns).union(rows)
    others = [c for c in changes.columns if c != key]
    merged = rows.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col(version)).alias("_current"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("versions")))).alias("versions"),
    )
    return merged.select(key, *[F.col(f"_current.{c}").alias(c) for c in others], "versions")


def out_of_order_revisions(df: DataFrame, key: str = "app_id", version: str = "revision",
                           loaded: str = "loaded_at") -> DataFrame:
    """Revisions that loaded before some lower revision of the same key.

    Returns ``key, version, loaded, prev_<loaded>`` where the last column is
    the latest load time among lower revisions.  A per-key window is used;
    keys hold a handful of revisions each, after exact repeats are dropped.
    """
    from pyspark.sql import Window

    rows = df.select(key, version, loaded).distinct()
    w = (Window.partitionBy(key).orderBy(version)
         .rangeBetween(Window.unboundedPreceding, -1))
    prev = f"prev_{loaded}"
    return (
        rows.withColumn(prev, F.max(loaded).over(w))
        .filter(F.col(loaded) < F.col(prev))
        .select(key, version, loaded, prev)
    )

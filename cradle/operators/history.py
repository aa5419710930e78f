"""What was known when: which revision and which decision of a case stood at the start of each month.

A revision is known once it is loaded, a decision once it is taken, and both may come
late.  Each pair of them is therefore known for a span of months, from the first month
that begins after both to the first that begins after something newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_month(instant: Column | str) -> Column:
    """First day of the first month that begins after ``instant``."""
    return F.add_months(F.trunc(instant, "month"), 1)


def known_labels(revisions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Labels as they were known, as ``app_id, revision, label, begin, end``.

    ``revisions`` has ``app_id, revision, loaded_at``, ``decisions`` has ``app_id,
    revision, decision, decided_at``; repeated rows count once.  At the start of a month
    the highest revision loaded before it stands, with its latest decision taken before
    it.  ``begin`` is the first such month and ``end`` the first that no longer is one
    (NULL: still known so).  A reopened case (a NULL decision) and a revision without
    decisions have no label.  The windows run over the few entries of one case.

    Revisions and decisions meet as they lie; only the revisions that a newer one replaced
    are dealt out again, to say when that was.
    """
    newer = Window.partitionBy("app_id").orderBy(F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    loaded = revisions.where("app_id is not null and revision is not null").groupBy("app_id", "revision").agg(F.min(next_month("loaded_at")).alias("begin"))
    replaced = loaded.withColumn("end", F.min("begin").over(newer)).where("end is not null").select("app_id", "revision", "end")
    later = Window.partitionBy("app_id", "revision").orderBy("decided_at", "decision")
    entries = decisions.select("app_id", "revision", "decision", "decided_at").distinct().select(
        "app_id", "revision", F.col("decision").alias("label"), next_month("decided_at").alias("since"), F.lead(next_month("decided_at")).over(later).alias("until"))
    both = loaded.join(entries.where("label is not null"), ["app_id", "revision"]).join(replaced, ["app_id", "revision"], "left").select(
        "app_id", "revision", "label", F.greatest("begin", "since").alias("begin"), F.least("end", "until").alias("end"))
    return both.where("end is null or begin < end")


def changes(spans: DataFrame) -> DataFrame:
    """Two rows per span: ``change`` is 1 in the ``month`` in which it begins and -1 in that in which it ends."""
    ends = F.array(F.struct(F.col("begin").alias("month"), F.lit(1).alias("change")), F.struct(F.col("end").alias("month"), F.lit(-1).alias("change")))
    others = [c for c in spans.columns if c not in ("begin", "end")]
    return spans.select(*others, F.inline(ends)).where("month is not null")


def value_changes(spans: DataFrame) -> DataFrame:
    """The :func:`changes` of all spans summed up, as ``month, label, attr_idx, attr_value, change``.

    ``spans`` has ``label, features, begin, end``.  Missing values are counted too, so the
    changes at any one place of ``features`` add up to those of the label.  The result has
    a row for each value, not for each case, so hardly anything is left to shuffle.
    """
    cells = changes(spans).select("month", "label", "change", F.posexplode("features").alias("attr_idx", "attr_value"))
    return cells.groupBy("month", "label", "attr_idx", "attr_value").agg(F.sum("change").alias("change")).where("change <> 0")

"""Naive Bayes counts over current revisions, kept up to date from a stream.

Each micro-batch is merged into a stored table of current revisions, which also
keeps the revision that the batch replaced.  Every cell (and the class) of a replaced
revision counts -1, of a new one +1; lower or repeated revisions change nothing.  The
changes are added to the counts that the micro-batch before stored.  Both tables are
stored as versions under the number of the batch, so one that is repeated after a stop
counts once.  The newest version of the counts is the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.session import broadcast_if_small
from cradle.sources.versions import VersionedTable

CELL = ["label", "attr_idx", "attr_value"]
# attr_idx of the rows that change a class count.
CLASS_ROW = -1


def _cells(rows: DataFrame, sign: int) -> DataFrame:
    """One row for the class of each labelled row and one for each of its values, counting ``sign``."""
    values = F.concat(F.array(F.lit(None).cast("string")), "features")
    cells = rows.where("label is not null").select("label", F.posexplode(values).alias("place", "attr_value"))
    cells = cells.select("label", (F.col("place") + CLASS_ROW).alias("attr_idx"), "attr_value", F.lit(sign).cast("long").alias("n"))
    return cells.where((F.col("attr_idx") == CLASS_ROW) | F.col("attr_value").isNotNull())


def _merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """``app_id, revision, label, features`` of every current revision, and ``replaced``, the stored one it was compared with."""
    row = F.struct("revision", "label", "features").alias("row")
    rows = batch.select("app_id", row, F.lit(False).alias("stored"))
    if stored is not None:
        rows = rows.union(stored.select("app_id", row, F.lit(True)))
    newest = F.max_by("row", F.struct("row.revision", "stored")).alias("row")
    replaced = F.max_by("row", F.when(F.col("stored"), F.lit(1))).alias("replaced")
    return rows.groupBy("app_id").agg(newest, replaced).select("app_id", "row.*", "replaced")


def start_counts(revisions: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the counting query over ``app_id, revision, label, features`` rows."""
    current, counts = (VersionedTable(revisions.sparkSession, f"{table_dir}/{name}") for name in ("current", "counts"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merged = current.write(_merge(current.read(before=batch_id), batch), batch_id)
        changed = merged.where("replaced is null or replaced.revision < revision")
        changes = _cells(changed, 1).union(_cells(changed.where("replaced is not null").select("replaced.*"), -1))
        stored = counts.read(before=batch_id)
        if stored is not None:
            changes = changes.union(stored.select(*changes.columns))
        counts.write(changes.groupBy(*CELL).agg(F.sum("n").alias("n")), batch_id)

    # The folder's own name keeps a checkpoint apart from one that belongs to tables of another layout.
    writer = revisions.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint_dir}/current")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``label, attr_idx, attr_value, attr_count, class_count`` as the newest micro-batch left them."""
    counts = VersionedTable(spark, f"{table_dir}/counts").read()
    classes = counts.filter(F.col("attr_idx") == CLASS_ROW).select("label", F.col("n").alias("class_count"))
    cells = counts.filter((F.col("attr_idx") != CLASS_ROW) & (F.col("n") > 0))
    return cells.join(broadcast_if_small(classes), "label").select(
        "label", "attr_idx", "attr_value", F.col("n").alias("attr_count"), "class_count"
    )

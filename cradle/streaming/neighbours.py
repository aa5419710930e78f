"""The nearest neighbours of fixed queries, kept up to date while training points arrive.

A point that is not among a query's k nearest now can never be among them later, as
further points only push others out.  So each micro-batch searches the new points alone
and merges what it finds with the k neighbours stored for every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cradle.operators import knn
from cradle.sources.versions import VersionedTable


def start_neighbours(points: DataFrame, prepare, queries: DataFrame, dim: int, k: int, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True):
    """Start keeping ``query_id, train_id, label, distance, rank``; returns the running query.

    ``prepare`` turns the rows of a micro-batch into training rows ``id, features,
    label``.  Every micro-batch stores a version of the table under its own number, made
    from the version before it, so one that is repeated after a crash adds nothing twice.
    """
    table = VersionedTable(points.sparkSession, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = prepare(batch).persist()
        found = knn.nearest(new, queries, dim, k)
        stored = table.read(before=batch_id)
        if stored is not None:
            found = knn.rank_neighbours(found.unionByName(stored).drop("rank"), k)
        table.write(found, batch_id)
        new.unpersist()

    writer = points.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Keep the highest version of every key from a stream of revisions.

Each micro-batch is merged into a stored table of current rows, in which a lower or
repeated version never replaces a higher one, whatever the arrival order.  The table is
all the state there is: reading it costs the same after any number of batches, and a
batch repeated after a stop is merged into the version before it, as the first time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cradle.operators.current import current_rows
from cradle.sources.versions import VersionedTable


def start_upsert(stream: DataFrame, key: str, version: str, columns: list[str], table_dir: str,
                 checkpoint_dir: str, available_now: bool = True, query_name: str | None = None,
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start the upsert into the :class:`VersionedTable` at ``table_dir``; returns the running query.

    ``finish`` turns the newest rows of a micro-batch, one per key, into those to be
    stored, still with ``key`` and ``version``; as it gets a plain table, it may join and
    aggregate freely.
    """
    table = VersionedTable(stream.sparkSession, table_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = current_rows(batch.select(key, version, *columns), key, version, None)
        rows = finish(rows) if finish else rows
        stored = table.read(before=batch_id)
        if stored is not None:
            rows = current_rows(stored.unionByName(rows), key, version, None)
        table.write(rows, batch_id)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

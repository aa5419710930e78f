"""k-nearest-neighbour votes as they stood when they were asked for.

A training point is known to a query if it was collected before the query was made.
One search serves both votes: each block of training points passes by in order of time, and
a query keeps its ``k`` nearest of those it knew beside its ``k`` nearest of all.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradle.operators import knn
from cradle.session import work_path, write_table

# Microseconds that stand for an unknown time: such a point is never known, such a query knew nothing.
_NEVER, _ALWAYS = 2 ** 63 - 1, -2 ** 63
# Queries whose neighbours are handed on at once.
_PART = 10_000
_SCHEMA = "query_id bigint, train_id bigint, label string, distance double, known boolean, n_known bigint"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _searcher(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, train in knn.blocks(batches):
            ids, asked = queries["id"].to_numpy(), queries["time"].to_numpy()
            vectors = knn.matrix(queries["features"].combine_chunks())
            now, then, n_known = knn.Nearest(vectors, k), knn.Nearest(vectors, k, asked), np.zeros(len(ids), np.int64)
            for rows in knn.gathered(train):
                points = rows["id"].to_numpy(), rows["label"].to_numpy(zero_copy_only=False), knn.matrix(rows["features"])
                times = rows["time"].to_numpy()
                now.offer(*points)
                then.offer(*points, times)
                n_known += np.searchsorted(times, asked)
            for best, known in ((now, False), (then, True)):
                for start in range(0, len(ids), _PART):
                    part = slice(start, start + _PART)
                    at, place = np.nonzero(~np.isnan(best.far[part]))
                    # The number of points known in this block stands beside the nearest of them, so that a sum counts it once.
                    counted = np.where(place == 0, n_known[part][at], 0) if known else np.zeros(len(at), np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": ids[part][at], "train_id": best.ids[part][at, place], "label": pa.array(best.labels[part][at, place], pa.string()),
                        "distance": best.far[part][at, place], "known": np.full(len(at), known), "n_known": counted,
                    })
    return search


def replay(train: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, n_known, predicted_then, predicted_now`` for every query.

    ``train`` has ``id, features, label, collected_at``, ``queries`` has ``id, features,
    requested_at``.  A point collected at the very instant of a query is not known to it.
    With fewer than ``k`` known points all of them vote; with none ``predicted_then`` is
    NULL.  A point without a time counts as not known, a query without one knew nothing.
    """
    path = work_path(train.sparkSession, "replay")
    points = train.select("id", "features", "label", F.coalesce(F.unix_micros(F.col("collected_at").cast("timestamp")), F.lit(_NEVER)).alias("time"))
    asked = queries.select("id", "features", F.coalesce(F.unix_micros(F.col("requested_at").cast("timestamp")), F.lit(_ALWAYS)).alias("time"))
    sizes = train.sparkSession.createDataFrame([(0, points.count(), asked.count())], "cell int, n_train long, n_query long")
    pairs = knn.in_blocks(points.withColumn("cell", F.lit(0)), asked.withColumn("cell", F.lit(0)), sizes, 2 * k, "time")
    near = write_table(pairs.mapInArrow(_searcher(k), _SCHEMA), f"{path}/near")

    def vote(candidates: DataFrame, name: str) -> DataFrame:
        return knn.majority(knn.vote_counts(knn.rank_neighbours(candidates, k))).select("query_id", F.col("predicted_class").alias(name))

    n_known = near.groupBy("query_id").agg(F.sum("n_known").alias("n_known"))
    found = queries.select(F.col("id").alias("query_id")).join(n_known, "query_id", "left")
    found = found.join(vote(near.where("known"), "predicted_then"), "query_id", "left").join(vote(near.where("not known"), "predicted_now"), "query_id", "left")
    return found.select("query_id", F.coalesce("n_known", F.lit(0)).alias("n_known"), "predicted_then", "predicted_now")

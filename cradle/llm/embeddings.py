"""Near-duplicate vectors: spherical k-means cells, compared in blocks.

Every vector lives in the cell of its nearest centroid and visits all other cells that
can hold a partner.  A cell's own vectors are compared with all that live there or
visit, in blocks of bounded size whose cosines are matrix products.  Blocks return
counts of links and a spanning forest of what is linked inside them, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.llm.components import connected_components
from cradle.session import read_table, work_path, write_table

LEAST_COSINE = 0.9
TRAINING_VECTORS = 20_000
VECTORS_PER_CELL = 4_000
MOST_CELLS = 2_000
BLOCK = 8_000
_TILE = 500  # rows of a block whose cosines are held at once
_LAST_ID = (1 << 63) - 1


def unit_rows(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def spherical_k_means(x: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centroids (unit length) that the rows of ``x`` are closest to by cosine."""
    rng = np.random.Generator(np.random.PCG64(seed))
    centroids = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        cell = np.argmax(x @ centroids.T, axis=1)
        order = np.argsort(cell, kind="stable")
        used, begins = np.unique(cell[order], return_index=True)
        sums = np.add.reduceat(x[order], begins, axis=0)
        length = np.linalg.norm(sums, axis=1)
        centroids = centroids.copy()
        centroids[used[length > 0]] = (sums / np.maximum(length, 1e-12)[:, None])[length > 0]
    return centroids


def _may_hold_partners(near: np.ndarray, home: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Which cells (columns) can hold a vector linked to each row; ``near`` has the cosines to all centroids.

    A vector y lives in cell c only if it is no closer to the centroid h of x's own cell,
    so y(c - h) >= 0.  Among all y with a cosine of ``LEAST_COSINE`` or more to x, the
    largest y(c - h) is that of x, times this cosine, plus the part of c - h that is
    orthogonal to x, times its sine.
    """
    along = near - near[np.arange(len(near)), home][:, None]
    across = np.sqrt(np.maximum(2 - 2 * between[home] - along ** 2, 0))
    return LEAST_COSINE * along + math.sqrt(1 - LEAST_COSINE ** 2) * across >= -1e-6


def _assigner(centroids: np.ndarray) -> Callable:
    between, number = centroids @ centroids.T, np.arange(len(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                near = unit_rows(part.column("embedding")) @ centroids.T
                home = np.argmax(near, axis=1)
                # Of two cells only one sends its vectors to the other, so that no pair meets twice.
                sends = ((home[:, None] + number) % 2 == 1) == (home[:, None] < number)
                visits = _may_hold_partners(near, home, between) & sends
                visits[np.arange(len(home)), home] = False
                firsts = np.concatenate([[0], np.cumsum(visits.sum(axis=1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(firsts), pa.array(np.nonzero(visits)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("node", "copies", "embedding")), pa.array(home.astype(np.int32)), lists],
                                                 ["node", "copies", "embedding", "home", "visits"])
    return assign


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges (row, column) that connect what the boolean matrix connects."""
    rows_left, columns_left = linked.any(axis=1), linked.any(axis=0)
    for first in np.flatnonzero(rows_left):
        if not rows_left[first]:
            continue
        rows_left[first] = False
        stack = [first]
        while stack:
            row = stack.pop()
            columns = np.flatnonzero(linked[row] & columns_left)
            columns_left[columns] = False
            for column in columns:
                yield row, column
                more = np.flatnonzero(linked[:, column] & rows_left)
                rows_left[more] = False
                for other in more:
                    yield other, column
                stack.extend(more)


def _compare(block: pa.Table) -> pa.Table:
    """Links between a cell's own vectors and one block of all vectors in the cell."""
    own, all_in = block.filter(pc.field("own")), block.filter(~pc.field("own"))
    nodes = others = links = np.empty(0, np.int64)
    if len(own) and len(all_in):
        x, y = (unit_rows(part["embedding"].combine_chunks()) for part in (own, all_in))
        a, b = own["node"].to_numpy(), all_in["node"].to_numpy()
        copies_a, copies_b = own["copies"].to_numpy().astype(float), all_in["copies"].to_numpy().astype(float)
        linked = np.empty((len(a), len(b)), bool)
        for at in range(0, len(a), _TILE):
            np.greater_equal(x[at:at + _TILE] @ y.T, LEAST_COSINE, out=linked[at:at + _TILE])
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        linked[i, j] = False
        links_a, links_b = np.zeros(len(a)), np.zeros(len(b))
        some = np.flatnonzero(linked.any(axis=1))
        for at in range(0, len(some), _TILE):
            rows = some[at:at + _TILE]
            tile = linked[rows].astype(float)
            links_a[rows] = tile @ copies_b
            links_b += copies_a[rows] @ tile
        links_b[~all_in["visitor"].to_numpy()] = 0  # vectors at home are counted from both sides
        edges = np.array(list(_forest(linked)), int).reshape(-1, 2)
        nodes, others = np.concatenate([a, b, a[edges[:, 0]]]), np.concatenate([a, b, b[edges[:, 1]]])
        links = np.concatenate([links_a, links_b, np.zeros(len(edges))]).astype(np.int64)
    useful = (links > 0) | (nodes != others)
    return pa.table({"a": nodes[useful], "b": others[useful], "links": links[useful]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is 0.9 or more.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable over links) and ``kept`` (``vec_id =
    component_id``).  Vectors that are NULL, empty, zero or hold a NULL or non-finite
    number are linked with nothing; vectors of different lengths are never linked.
    Equal vectors become one before the search and each counts; a NULL vec_id comes
    after all others.

    The centroids are fitted on about ``TRAINING_VECTORS`` vectors; all are searched,
    and no link is missed.  How many comparisons the cells save depends on the data:
    vectors without any clusters are nearly all compared with each other.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "vectors")
    given = vectors.schema["embedding"].dataType.simpleString()
    kind = given if given == "array<float>" else "array<double>"
    usable = F.expr("coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0), false)")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, F.col("embedding").cast(kind)).alias("embedding"))
    rows = rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    rows = write_table(rows, f"{path}/rows")
    classes = rows.where("node is not null").groupBy("node").agg(
        F.min(F.coalesce("vec_id", F.lit(_LAST_ID))).alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    classes = write_table(classes, f"{path}/classes")

    found = []
    for row in classes.groupBy(F.size("embedding").alias("length")).count().collect():  # the few lengths that vectors have
        same = classes.where(F.size("embedding") == row["length"])
        share = min(1.0, TRAINING_VECTORS / row["count"])
        sample = same.where(F.pmod("node", F.lit(1_000_000)) < math.ceil(share * 1_000_000)).select("embedding").toArrow()
        x = unit_rows(sample.column("embedding").combine_chunks())
        cells = max(1, min(math.ceil(row["count"] / VECTORS_PER_CELL), MOST_CELLS, len(x) // 4))
        assigned = same.select("node", "copies", "embedding").mapInArrow(
            _assigner(spherical_k_means(x, cells)), f"node bigint, copies bigint, embedding {kind}, home int, visits array<int>")
        found.append(_links_in_cells(write_table(assigned, f"{path}/assigned-{row['length']}")))
    links = spark.createDataFrame([], "a bigint, b bigint, links bigint")
    for part in found:
        links = links.union(part)
    links = write_table(links, f"{path}/links")

    counts = links.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("a <> b").select("a", "b"))
    named = classes.select("node", "id", "copies").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("id").alias("lowest"))
    named = named.join(lowest, "component").join(counts, "node", "left").select(
        "node", F.nullif("lowest", F.lit(_LAST_ID)).alias("lowest"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("lowest"))
    return (rows.join(named, "node", "left").withColumn("component_id", component)
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _links_in_cells(assigned: DataFrame) -> DataFrame:
    """Compare each cell's own vectors with all in it, cut into blocks by their number."""
    columns = ["node", "copies", "embedding"]
    at_home = assigned.select(F.col("home").alias("cell"), *columns, F.lit(False).alias("visitor"))
    spread = at_home.union(assigned.select(F.explode("visits").alias("cell"), *columns, F.lit(True)))
    sizes = assigned.select(F.explode(F.concat(F.array("home"), "visits")).alias("cell"), "home").groupBy("cell").agg(
        F.ceil(F.count_if(F.col("cell") == F.col("home")) / BLOCK).cast("int").alias("own_blocks"), F.ceil(F.count("*") / BLOCK).cast("int").alias("all_blocks"))
    sizes = F.broadcast(sizes.where("own_blocks > 0"))  # at most MOST_CELLS rows
    own = at_home.join(sizes, "cell").select("cell", *columns, "visitor", F.lit(True).alias("own"), F.expr("pmod(node, own_blocks)").alias("i"), F.explode(F.expr("sequence(0, all_blocks - 1)")).alias("j"))
    all_in = spread.join(sizes, "cell").select("cell", *columns, "visitor", F.lit(False).alias("own"), F.explode(F.expr("sequence(0, own_blocks - 1)")).alias("i"), F.expr("pmod(node, all_blocks)").alias("j"))
    own, all_in = (part.withColumns({"i": F.col("i").cast("int"), "j": F.col("j").cast("int")}) for part in (own, all_in))
    return own.unionByName(all_in).groupBy("cell", "i", "j").applyInArrow(_compare, "a bigint, b bigint, links bigint")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))

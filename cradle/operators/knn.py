"""Exact k-nearest-neighbour search and voting.

Inputs are a training table ``id, features, label`` and a query table
``id, features``, where ``features`` is an ``array<double>`` of a fixed
dimension.  Neighbours of a query are ranked by Euclidean distance, then by
training id, so the result is a total order that does not depend on row order
or partitioning.  Repeated training vectors each vote.  The label with the
most votes wins; among labels tied on votes, the one whose best neighbour
ranks first.

Two exact search strategies give identical results:

* ``sql``: pair queries with training rows (the smaller side broadcast when
  its size is proven small, a cartesian product of partitions otherwise),
  compute the distance as generated code, and keep ranks 1..k with one
  window.  Spark plans that window as a partial group limit before the
  shuffle, so only k rows per query and partition move.
* ``blocked``: cut both sides into blocks and search every pair of a training
  block and a query block in one task, which holds the queries and streams the
  training rows past them.  Training rows are cut into tiles that lie close
  together, and a query passes over the tiles that are too far away.  In the
  others, a matrix product in single precision rules out all rows that are surely
  farther than a query's k nearest so far; the few left get their exact distance.  A final window merges the candidates.  Both sides
  are copied a few times, whatever their size, and neither has to fit in one
  task or on the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cradle.functions.vectors import euclidean_distance
from cradle.session import broadcast_if_small, work_path, write_table

# Above this many query-training pairs the blocked strategy is used.
SQL_PAIR_LIMIT = 4_000_000
# Largest side of a pairing in SQL that is sent to every task.
BROADCAST_ROWS = 200_000
# Most rows of a training block, which is streamed, and of a query block, which a task holds in memory.
TRAIN_BLOCK_ROWS = 4_000_000
QUERY_BLOCK_ROWS = 800_000
MIN_BLOCK_ROWS = 1_000
# Largest number of distances held at once (keeps buffers in cache), and of candidates before they are merged.
CHUNK_CELLS = 524_288
MOST_CANDIDATES = 2_000_000
# Training rows that are offered at once, rows of a tile of them, and vectors that are compared with all tiles at once.
OFFERED_ROWS = 250_000
TILE_ROWS = 1_024
TILED_VECTORS = 8_192
# Training rows that give a query its first bound.
_FIRST_ROWS = 1_024
# How often the centres of tiles are moved, and the rows for each centre that they are moved by.
_CENTRE_MOVES = 3
_ROWS_OF_CENTRE = 64

# The block search runs in Python workers; ship this module's code with the
# task instead of requiring the library to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOUR_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("train_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")


def _flat(df: DataFrame, dim: int, prefix: str, keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.get(F.col("features"), i).alias(f"{prefix}{i}") for i in range(dim)])


def pair_distances(train: DataFrame, queries: DataFrame, dim: int, n_train: int | None = None,
                   n_query: int | None = None) -> DataFrame:
    """Every (query, training row) pair: ``query_id, train_id, label, distance``.

    Row counts that the caller knows are not taken again.
    """
    t = _flat(train.select(F.col("id").alias("train_id"), "label", "features"), dim, "_t", ["train_id", "label"])
    q = _flat(queries.select(F.col("id").alias("query_id"), "features"), dim, "_q", ["query_id"])
    dist = euclidean_distance([F.col(f"_t{i}") for i in range(dim)], [F.col(f"_q{i}") for i in range(dim)])
    if (queries.count() if n_query is None else n_query) <= BROADCAST_ROWS:
        pairs = t.crossJoin(F.broadcast(q))
    elif (train.count() if n_train is None else n_train) <= BROADCAST_ROWS:
        pairs = q.crossJoin(F.broadcast(t))
    else:
        pairs = t.crossJoin(q)
    return pairs.select("query_id", "train_id", "label", dist.alias("distance"))


def rank_neighbours(candidates: DataFrame, k: int, partition: list[str] | None = None) -> DataFrame:
    """Keep ranks 1..k per query (and per ``partition`` columns), by distance then train id."""
    _check_k(k)
    keys = ["query_id"] + (partition or [])
    w = Window.partitionBy(*keys).orderBy("distance", "train_id")
    return candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def select_nearest(far: np.ndarray, k: int, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` smallest entries of each row, smallest first, ties by column.

    With ``allowed``, a mask of the same shape, only its entries count; a row may then have fewer.
    """
    k = min(k, far.shape[1])
    if allowed is not None:
        far = np.where(allowed, far, np.inf)
    near = far <= np.partition(far, k - 1, axis=1)[:, k - 1:k]
    rows, cols = np.nonzero(near if allowed is None else near & allowed)
    order = np.lexsort((cols, far[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    first = np.searchsorted(rows, np.arange(len(far)))
    keep = np.arange(len(rows)) - first[rows] < k
    return rows[keep], cols[keep]


def matrix(features: pa.Array) -> np.ndarray:
    """Vectors of one length, none of them NULL, as the rows of a matrix."""
    return features.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(features), -1)


def strings(values: pa.Array) -> np.ndarray:
    """The strings as objects, one for all equal ones: kept by very many rows, copies would fill the memory."""
    coded = values.dictionary_encode(null_encoding="encode")
    return coded.dictionary.to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the centre nearest to each point, up to rounding."""
    half, factors, cell = (centres * centres).sum(axis=1).astype(np.float32) / 2, centres.T.astype(np.float32), np.empty(len(points), np.int64)
    step = max(1, CHUNK_CELLS // len(centres))
    for start in range(0, len(points), step):
        cell[start:start + step] = (half - points[start:start + step].astype(np.float32) @ factors).argmin(axis=1)
    return cell


def tiles(points: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of ``points``, the cuts that part it into tiles of about ``rows`` lying close together, and the centre of each tile.

    Every point goes to its nearest centre.  Centres start at evenly spaced points and move to the
    middle of those around them a few times.
    """
    n = -(-len(points) // rows)
    centres = points[np.linspace(0, len(points) - 1, n).astype(int)]
    some = points[::max(1, len(points) // (_ROWS_OF_CENTRE * n))]
    for _ in range(_CENTRE_MOVES):
        cell = nearest_centre(some, centres)
        size = np.bincount(cell, minlength=n)[:, None]
        sums = np.stack([np.bincount(cell, x, n) for x in some.T], axis=1)
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    cell = nearest_centre(points, centres)
    order = np.argsort(cell, kind="stable")
    cell = cell[order]
    begin = np.searchsorted(cell, np.arange(n + 1))
    # A centre may draw very many points, such as copies of one vector: they make several tiles.
    starts = [at for first, end in zip(begin, begin[1:]) for at in range(first, end, 2 * rows)]
    return order, np.array([*starts, len(points)]), centres[cell[starts]]


class Edges:
    """How near the rows of each tile can be to a vector, judged by the tile that is at hand for the vector.

    On the line from the centre at hand to the centre of a tile, the tile's rows begin at some edge.
    A vector that lies before the edge is at least that far from all of them.
    """

    def __init__(self, points: np.ndarray, cuts: np.ndarray, centres: np.ndarray):
        self.centres, self.half = centres, (centres * centres).sum(axis=1) / 2
        self.length = np.sqrt(sum((x[:, None] - x) ** 2 for x in centres.T))
        # Directions between centres that all but coincide are lost in rounding: such tiles are never ruled out.
        self.length[self.length <= 1e-6 * np.sqrt(2 * self.half.max())] = np.inf
        self.edges = np.empty(self.length.shape)
        for tile, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            along = points[begin:end] @ centres.T
            self.edges[:, tile] = (along[:, tile:tile + 1] - along).min(axis=0)

    def gaps(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tile at hand for each vector, and the square of the least distance of every tile (rows) to every vector (columns)."""
        along = self.centres @ vectors.T
        home = (self.half[:, None] - along).argmin(axis=0)
        gaps = self.edges[home].T - along + along[home, np.arange(len(vectors))]
        gaps /= self.length[home].T
        return home, np.square(np.maximum(gaps, 0, out=gaps), out=gaps)


def _few_true(flags: np.ndarray, n: int) -> np.ndarray:
    """Positions of the true ones among the first ``n`` flags; ``flags`` has at least 7 more, which may be cleared.

    Eight flags are looked at together, which is many times faster where few are true.
    """
    end = n + -n % 8
    flags[n:end] = False
    at = (8 * np.flatnonzero(flags[:end].view(np.uint64))[:, None] + np.arange(8)).ravel()
    return at[flags[at]]


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in larger batches: more rows at once make smaller tiles."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= OFFERED_ROWS:
            yield pa.concat_batches(held)
            held, n = [], 0
    if held:
        yield pa.concat_batches(held)


class Nearest:
    """The ``k`` nearest of all training rows offered so far to each of some vectors.

    ``far``, ``ids`` and ``labels`` hold them, nearest first, ties by id; ``far`` is NaN
    where a vector has fewer.  With ``asked``, ascending times of the vectors, a training
    row counts only for vectors asked after the time of the row.
    """

    def __init__(self, vectors: np.ndarray, k: int, asked: np.ndarray | None = None):
        self.vectors, self.k, self.asked = vectors, k, asked
        n, dim = vectors.shape
        self.far, self.ids, self.labels = np.full((n, k), np.nan), np.zeros((n, k), np.int64), np.full((n, k), None, object)
        # Distances are compared from the middle of the vectors, where single precision is finest.
        self.middle = vectors.mean(axis=0) if n else np.zeros(dim)
        with np.errstate(over="ignore"):
            moved = vectors - self.middle
            self.square = np.einsum("ij,ij->i", moved, moved)
            self.factors = np.ones((n, dim + 1), np.float32)
            self.factors[:, :-1] = np.multiply(moved, -2, out=moved)

    def offer(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, times: np.ndarray | None = None) -> None:
        """Compare all vectors with some training rows; ``times`` of the rows go with ``asked``.

        Many rows are cut into tiles that lie close together.  A vector then passes over every tile
        that begins farther away than the vector's k nearest so far.
        """
        if not len(ids) or not len(self.vectors):
            return
        first = 0 if times is None else int(np.searchsorted(self.asked, times.min(), side="right"))
        with np.errstate(over="ignore", invalid="ignore"):
            moved = points - self.middle
            square = (moved * moved).sum(axis=1)
            # Single precision errs by less than this share of the largest squares that take part.
            error = 4 * (points.shape[1] + 4) * 2.0 ** -24
            widest = np.sqrt(self.square) + np.sqrt(square.max()) + 2.0 ** -26 * max(np.abs(points).max(), np.abs(self.middle).max())
        sure = np.max(widest) < 1e15  # else single precision may overflow: every row gets its exact distance
        cuts = np.array([0, len(ids)])
        if sure and min(len(ids), len(self.vectors) - first) > 2 * TILE_ROWS:
            order, cuts, centres = tiles(moved, TILE_ROWS)
            ids, labels, points, moved, square = ids[order], labels[order], points[order], moved[order], square[order]
            times = None if times is None else times[order]
            edges = Edges(moved, cuts, centres)
        with np.errstate(over="ignore", invalid="ignore"):
            factors = np.vstack([moved.T, square]).astype(np.float32)
        n_tiles = len(cuts) - 1
        # Written anew for every product, as fresh memory costs more than the product itself.
        products = np.empty(max(CHUNK_CELLS, int(np.diff(cuts).max())) if sure else 0, np.float32)
        is_near = np.zeros(len(products) + 8, bool)
        found, n_found = [], 0

        def limits(some: np.ndarray) -> np.ndarray:
            """Squares of the distances within which a row may be new among the nearest; NaN where any may."""
            with np.errstate(over="ignore"):
                limit = self.far[some, -1] ** 2
                return limit + error * (widest[some] ** 2 + limit) + 1e-35

        def merge() -> None:
            nonlocal found, n_found
            if found:
                self._merge(found, ids, labels, points, times)
            found, n_found = [], 0

        def compare(vectors: np.ndarray, tile: int) -> None:
            step = max(1, CHUNK_CELLS // int(cuts[tile + 1] - cuts[tile]))
            for start in range(0, len(vectors), step):
                compare_few(vectors[start:start + step], cuts[tile], cuts[tile + 1])

        def compare_few(some: np.ndarray, begin: int, end: int) -> None:
            nonlocal n_found
            if sure:
                size = len(some), end - begin
                near = np.matmul(self.factors[some], factors[:, begin:end], out=products[:size[0] * size[1]].reshape(size))
                most = (limits(some) - self.square[some]).astype(np.float32)
                new = np.flatnonzero(np.isnan(most))
                if len(new):
                    slack = error * widest[some[new]] ** 2 + 1e-35
                    most[new] = self._first_bound(near[new], some[new], slack, None if times is None else times[begin:end])
                np.less_equal(near, most[:, None], out=is_near[:near.size].reshape(size))
                rows, columns = np.divmod(_few_true(is_near, near.size), end - begin)
            else:
                rows, columns = (part.ravel() for part in np.mgrid[:len(some), :end - begin])
            if len(rows):
                found.append((some[rows], columns + begin))
                n_found += len(rows)
            if n_found > MOST_CANDIDATES:
                merge()

        if n_tiles == 1:
            compare(np.arange(first, len(self.vectors)), 0)
        for start in range(first, len(self.vectors) if n_tiles > 1 else first, TILED_VECTORS):
            some = np.arange(start, min(start + TILED_VECTORS, len(self.vectors)))
            home, gaps = edges.gaps(self.factors[some, :-1].astype(float) / -2)
            new = np.flatnonzero(np.isnan(self.far[some, -1]))
            if len(new):
                # The tile at hand first: its rows bound what the others can add.
                for tile in np.unique(home[new]):
                    compare(some[new[home[new] == tile]], tile)
                merge()
                gaps[home[new], new] = np.inf
            limit = limits(some)
            limit = np.where(np.isnan(limit), np.finfo(float).max, limit)
            for tile in range(n_tiles):
                near = np.flatnonzero(gaps[tile] <= limit)
                if len(near):
                    compare(some[near], tile)
            merge()
        merge()

    def _first_bound(self, near: np.ndarray, rows: np.ndarray, slack: np.ndarray, times: np.ndarray | None) -> np.ndarray:
        """A bound for vectors that have fewer than ``k`` neighbours yet: the k-th distance among the first rows."""
        few = near[:, :_FIRST_ROWS]
        if few.shape[1] < self.k:
            return np.full(len(rows), np.inf, np.float32)
        bound = np.partition(few, self.k - 1, axis=1)[:, self.k - 1] + 2 * slack
        return bound if times is None else np.where(self.asked[rows] > times[:_FIRST_ROWS].max(), bound, np.inf)

    def _merge(self, found: list, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, times: np.ndarray | None) -> None:
        rows, columns = (np.concatenate(part) for part in zip(*found))
        if times is not None:
            known = times[columns] < self.asked[rows]
            rows, columns = rows[known], columns[known]
        # Squares are summed position by position, as the SQL strategy does, for bit-identical distances.
        far = np.zeros(len(rows))
        with np.errstate(over="ignore"):
            for i in range(points.shape[1]):
                far += (points[columns, i] - self.vectors[rows, i]) ** 2
        far = np.sqrt(far)
        last, last_id = self.far[rows, -1], self.ids[rows, -1]
        enter = np.isnan(last) | (far < last) | (far == last) & (ids[columns] < last_id)
        rows, columns, far = rows[enter], columns[enter], far[enter]
        changed, place = np.unique(rows, return_inverse=True)
        place = np.concatenate([np.repeat(np.arange(len(changed)), self.k), place])
        far = np.concatenate([self.far[changed].ravel(), far])
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        all_labels = np.concatenate([self.labels[changed].ravel(), labels[columns]])
        order = np.lexsort((all_ids, far, place))
        begin = np.searchsorted(place[order], np.arange(len(changed)))
        best = order[begin[:, None] + np.arange(self.k)]
        self.far[changed], self.ids[changed], self.labels[changed] = far[best], all_ids[best], all_labels[best]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[pa.RecordBatch]]]:
    """Queries and training rows of every block pair of :func:`in_blocks`; the training rows must be used up before the next pair."""
    def parts() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            pair, trains = batch["pair"].to_numpy(), batch["trains"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(pair) != 0) | (trains[1:] != trains[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(pair)]):
                if end > start:
                    yield pair[start], trains[start], batch.slice(start, end - start)

    rest = parts()
    part = next(rest, None)
    while part:
        pair, queries = part[0], []
        while part and part[0] == pair and not part[1]:
            queries.append(part[2])
            part = next(rest, None)

        def training() -> Iterator[pa.RecordBatch]:
            nonlocal part
            while part and part[0] == pair and part[1]:
                yield part[2]
                part = next(rest, None)

        train = training()
        if queries:
            yield pa.Table.from_batches(queries), train
        for _ in train:  # rows that no query asks for
            pass


def block_search(k: int, dim: int, cell: pa.DataType | None = None) -> Callable:
    """Function for ``mapInArrow`` over :func:`in_blocks`: the k nearest of each query within a block pair, with the ``cell`` if its type is given."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, train in blocks(batches):
            ids, cells = queries["id"].to_numpy(), queries["cell"]
            best = Nearest(matrix(queries["features"].combine_chunks()), k)
            for rows in gathered(train):
                best.offer(rows["id"].to_numpy(), strings(rows["label"]), matrix(rows["features"]))
            for start in range(0, len(ids), MIN_BLOCK_ROWS * 10):
                part = slice(start, start + MIN_BLOCK_ROWS * 10)
                at, place = np.nonzero(~np.isnan(best.far[part]))
                columns = {
                    "query_id": pa.array(ids[part][at]), "train_id": pa.array(best.ids[part][at, place]),
                    "label": pa.array(best.labels[part][at, place], pa.string()), "distance": pa.array(best.far[part][at, place]),
                }
                if cell is not None:
                    columns["cell"] = pa.array([cells[0].as_py()] * len(at), cell)
                yield pa.RecordBatch.from_pydict(columns)
    return search


def in_blocks(train: DataFrame, queries: DataFrame, sizes: DataFrame, k: int, order: str | None = None) -> DataFrame:
    """Every pair of a training block and a query block of the same ``cell``, each in one partition, queries first.

    ``sizes`` tells the rows of each cell: ``cell, n_train, n_query``.  Large cells are cut
    so that all cores have work, into as few blocks as that takes, because every row is
    copied to each block of the other side.  Rows of a block are sorted by ``order``.
    """
    n_train, n_query = F.col("n_train"), F.col("n_query")
    wanted = 2 * train.sparkSession.sparkContext.defaultParallelism
    share = F.col("n_train").cast("double") * n_query
    total = sizes.agg(F.sum(share)).first()[0] or 1.0
    tasks = F.ceil(share * wanted / total)
    # A query moves once to every training block, and k candidates of it move on from there.
    even = F.round(F.sqrt(tasks * n_query * (1 + k / 4) / n_train))
    query_blocks = F.greatest(F.lit(1), F.ceil(n_query / QUERY_BLOCK_ROWS), F.least(even, tasks, F.ceil(n_query / MIN_BLOCK_ROWS)))
    cut = sizes.where("n_train > 0 and n_query > 0").withColumn("qbn", query_blocks.cast("int"))
    train_blocks = F.greatest(F.ceil(n_train / TRAIN_BLOCK_ROWS), F.least(F.ceil(tasks / F.col("qbn")), F.ceil(n_train / MIN_BLOCK_ROWS)))
    cut = cut.withColumn("tbn", train_blocks.cast("int"))
    # One row per cell, so this window is short.
    before = F.sum(F.col("tbn") * F.col("qbn")).over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = cut.select("cell", "tbn", "qbn", (before - F.col("tbn") * F.col("qbn")).alias("first"))
    n_pairs = cut.agg(F.max(F.col("first") + F.col("tbn") * F.col("qbn"))).first()[0] or 1
    cut = broadcast_if_small(cut)

    def spread(rows: DataFrame, own: str, other: str, pair: str, label) -> DataFrame:
        placed = rows.join(cut, "cell").withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        more = [order] if order else []
        return placed.select(F.expr(f"first + {pair}").alias("pair"), F.lit(own == "tbn").alias("trains"), "id", label.alias("label"), "features", "cell", *more)

    both = spread(train, "tbn", "qbn", "own * qbn + other", F.col("label")).unionByName(
        spread(queries, "qbn", "tbn", "other * qbn + own", F.lit(None).cast("string")))
    n_parts = int(min(n_pairs, max(wanted, 2_000)))
    placed = both.repartitionById(n_parts, F.pmod(F.col("pair"), F.lit(n_parts)).cast("int"))
    return placed.sortWithinPartitions("pair", "trains", *([order] if order else []))


def grouped_candidates(train: DataFrame, queries: DataFrame, dim: int, k: int) -> DataFrame:
    """Per query and cell, the k nearest training rows of that cell, with the ``cell``.

    ``train`` has ``id, label, features, cell``; ``queries`` has ``id,
    features, cell`` with one row per cell to search.  Each cell is cut into
    training and query blocks according to its own sizes.
    """
    t_size = train.groupBy("cell").agg(F.count(F.lit(1)).alias("n_train"))
    q_size = queries.groupBy("cell").agg(F.count(F.lit(1)).alias("n_query"))
    sizes = write_table(t_size.join(q_size, "cell"), work_path(train.sparkSession, "cell_sizes"))
    cell = train.schema["cell"].dataType
    found = in_blocks(train.select("id", "label", "features", "cell"), queries.select("id", "features", "cell"), sizes, k)
    schema = T.StructType([*NEIGHBOUR_SCHEMA, T.StructField("cell", cell)])
    return found.mapInArrow(block_search(k, dim, to_arrow_type(cell)), schema)


def nearest(train: DataFrame, queries: DataFrame, dim: int, k: int, method: str = "auto",
            n_train: int | None = None) -> DataFrame:
    """``query_id, train_id, label, distance, rank`` for ranks 1..min(k, n_train).

    Pass ``n_train``, the number of training rows, where it is known already.
    """
    _check_k(k)
    if method not in ("auto", "sql", "blocked"):
        raise ValueError(f"unknown method {method!r}")
    n_train = train.count() if n_train is None else n_train
    n_query = queries.count()
    if method == "sql" or method == "auto" and n_train * n_query <= SQL_PAIR_LIMIT:
        return rank_neighbours(pair_distances(train, queries, dim, n_train, n_query), k)
    sizes = train.sparkSession.createDataFrame([(0, n_train, n_query)], "cell int, n_train long, n_query long")
    one = F.lit(0).alias("cell")
    found = in_blocks(train.select("id", "label", "features", one), queries.select("id", "features", one), sizes, k)
    return rank_neighbours(found.mapInArrow(block_search(k, dim), NEIGHBOUR_SCHEMA), k)


def shard_topk(train: DataFrame, queries: DataFrame, dim: int, k: int, shard_col: str = "shard",
               method: str = "auto") -> DataFrame:
    """Per query and training shard, ranks 1..k: ``query_id, shard, train_id, label, distance, rank``.

    ``train`` must carry ``shard_col``; rows without a shard are in none.  The
    union over shards always contains each query's global k nearest.
    """
    _check_k(k)
    if method not in ("auto", "sql", "blocked"):
        raise ValueError(f"unknown method {method!r}")
    t = train.select("id", "label", "features", F.col(shard_col).alias("cell")).filter(F.col("cell").isNotNull())
    n_train, n_query = t.count(), queries.count()
    if method == "sql" or method == "auto" and n_train * n_query <= SQL_PAIR_LIMIT:
        tagged = t.select("id", F.struct("label", "cell").alias("label"), "features")
        pairs = pair_distances(tagged, queries, dim, n_train, n_query).select(
            "query_id", F.col("label.cell").alias("shard"), "train_id", F.col("label.label").alias("label"), "distance")
        return rank_neighbours(pairs, k, ["shard"])
    cells = broadcast_if_small(t.select(F.col("cell").alias("cell")).distinct())  # a column apart from that of ``t``
    found = grouped_candidates(t, queries.select("id", "features").crossJoin(cells), dim, k)
    return rank_neighbours(found.withColumnRenamed("cell", "shard"), k, ["shard"])


def vote_counts(neighbours: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """``query_id, label, vote_count, best_rank`` per query and label among the neighbours."""
    keys = ["query_id"] + (extra_keys or []) + ["label"]
    return neighbours.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vote_count"), F.min("rank").cast("int").alias("best_rank")
    )


def majority(votes: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """``query_id, predicted_class, vote_count``: most votes, then lowest best rank."""
    keys = ["query_id"] + (extra_keys or [])
    best = votes.groupBy(*keys).agg(
        F.min_by(F.struct("label", "vote_count"), F.struct(-F.col("vote_count"), F.col("best_rank"))).alias("b")
    )
    return best.select(*keys, F.col("b.label").alias("predicted_class"), F.col("b.vote_count").alias("vote_count"))


def collapse_training(train: DataFrame, k: int) -> DataFrame:
    """Keep at most k rows per distinct vector: those with the smallest ids.

    Rows with equal vectors are at equal distance from every query, so only
    the k smallest ids among them can ever be among a query's k nearest.  On
    small categorical code spaces this bounds the training side by
    k * (number of distinct vectors), whatever the table size.  The window is
    planned with a partial group limit, so a very common vector is cut down
    map-side before its rows are shuffled.
    """
    w = Window.partitionBy("features").orderBy("id")
    return train.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def classify(train: DataFrame, queries: DataFrame, dim: int, k: int, method: str = "auto",
             collapse: bool = False, n_train: int | None = None) -> DataFrame:
    """``query_id, predicted_class, vote_count`` for every query.

    ``n_train`` saves counting the training rows where their number is known.

    With ``collapse`` the training side is cut to k rows per distinct vector
    and neighbours are found once per distinct query vector, then joined back
    to the queries (exact; worthwhile when vectors repeat, as with codes).
    """
    _check_k(k)
    if collapse:
        train = collapse_training(train, k)
        path = work_path(queries.sparkSession, "vector_votes")
        # One query per distinct vector, named by the smallest query id holding it.
        vectors = write_table(queries.groupBy(F.col("features").alias("_qv")).agg(F.min("id").alias("_vid")), f"{path}/vectors")
        neigh = nearest(train, vectors.select(F.col("_vid").alias("id"), F.col("_qv").alias("features")),
                        dim, k, method)
        pred = majority(vote_counts(neigh)).withColumnRenamed("query_id", "_vid")
        # Read from files, the votes are sent to every task or, if there are too many, joined by
        # a shuffle in which Spark can split a vector that very many queries share.
        votes = broadcast_if_small(write_table(vectors.join(pred, "_vid").drop("_vid"), f"{path}/votes"))
        return queries.join(votes, queries["features"] == votes["_qv"]).select(
            F.col("id").alias("query_id"), "predicted_class", "vote_count")
    neigh = nearest(train, queries, dim, k, method, n_train)
    return majority(vote_counts(neigh))

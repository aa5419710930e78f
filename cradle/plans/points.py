"""Jobs over labelled feature points, query vectors and embeddings: k-NN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.functions.vectors import vector_problem
from cradle.operators import approx_knn, knn
from cradle.operators.cell_knn import label_audit
from cradle.operators.condense import condense
from cradle.operators.familiarity import familiarity
from cradle.operators.replay import replay
from cradle.operators.split import with_hash_split
from cradle.plans.common import BUCKET_SQL
from cradle.session import work_path
from cradle.sources.points import FEATURE_DIM, point_problem, quarantined_points, query_vectors, training_points
from cradle.sources.sinks import write_and_read
from cradle.sources.tables import read_table

# Neighbours that vote, unless a job says otherwise.
DEFAULT_K = 5
# Largest k tried by the k sweep.
SWEEP_MAX_K = 15


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_points(read_table(spark, data_dir, "feature_points"))


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_vectors(read_table(spark, data_dir, "query_points"))


def example_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing feature points as a typed table; failing ones are written to quarantine."""
    points = read_table(spark, data_dir, "feature_points")
    bad = points.select(F.col("point_id").alias("id"), point_problem(points).alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    write_and_read(bad, work_path(spark, "feature_point_quarantine", data_dir))
    return training_points(points).select(
        "id", F.size("features").cast("int").alias("n_features"),
        F.get(F.col("features"), 0).alias("first_feature"), "label",
    )


def vector_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing feature point or query point with its first failing check."""
    return quarantined_points(read_table(spark, data_dir, "feature_points"),
                              read_table(spark, data_dir, "query_points"))


def knn_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of every valid query to every valid labelled point."""
    return knn.pair_distances(_train(spark, data_dir), _queries(spark, data_dir), FEATURE_DIM)


def knn_shard_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, the five nearest points within each of eight shards (point_id mod 8)."""
    train = _train(spark, data_dir).withColumn("shard", F.pmod(F.col("id"), F.lit(8)).cast("int"))
    return knn.shard_topk(train, _queries(spark, data_dir), FEATURE_DIM, DEFAULT_K).select(
        "query_id", "shard", "train_id", "label", "distance", F.col("rank").cast("int").alias("rank")
    )


def _neighbours(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return knn.nearest(_train(spark, data_dir), _queries(spark, data_dir), FEATURE_DIM, k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest labelled points of every valid query, ranked."""
    return _neighbours(spark, data_dir, DEFAULT_K).select("query_id", "train_id", "label", "distance", "rank")


def knn_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes and best rank per query and label among the five nearest."""
    return knn.vote_counts(_neighbours(spark, data_dir, DEFAULT_K))


def knn_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority of the four nearest; ties to the label with the nearer neighbour."""
    return knn.majority(knn.vote_counts(_neighbours(spark, data_dir, 4)))


def knn_vote_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries whose five-neighbour vote ties, with the resolution and a fifth-distance tie flag."""
    six = _neighbours(spark, data_dir, DEFAULT_K + 1)
    five = six.filter(F.col("rank") <= DEFAULT_K)
    votes = knn.vote_counts(five)
    top = votes.groupBy("query_id").agg(
        F.max("vote_count").alias("top_votes"),
        F.min_by("label", F.struct(-F.col("vote_count"), F.col("best_rank"))).alias("predicted_class"),
    )
    tied = votes.join(top, "query_id").filter(F.col("vote_count") == F.col("top_votes")).groupBy(
        "query_id", "top_votes", "predicted_class"
    ).agg(F.count(F.lit(1)).cast("int").alias("n_tied_labels")).filter(F.col("n_tied_labels") >= 2)
    edge = six.groupBy("query_id").agg(
        F.coalesce(
            F.max(F.when(F.col("rank") == DEFAULT_K + 1, F.col("distance")))
            == F.max(F.when(F.col("rank") == DEFAULT_K, F.col("distance"))),
            F.lit(False),
        ).alias("fifth_distance_tied")
    )
    return tied.join(edge, "query_id").select(
        "query_id", "top_votes", "n_tied_labels", "predicted_class", "fifth_distance_tied"
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-neighbour prediction for every valid query; writes quarantine and predictions."""
    write_and_read(
        quarantined_points(read_table(spark, data_dir, "feature_points"),
                           read_table(spark, data_dir, "query_points")),
        work_path(spark, "vector_quarantine", data_dir),
    )
    pred = knn.classify(_train(spark, data_dir), _queries(spark, data_dir), FEATURE_DIM, DEFAULT_K)
    return write_and_read(pred.select("query_id", "predicted_class"), work_path(spark, "knn_predictions", data_dir))


def knn_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points that their own nearest neighbours contradict, to be checked by hand."""
    return label_audit(_train(spark, data_dir), FEATURE_DIM, DEFAULT_K).withColumnRenamed("id", "point_id")


def knn_unfamiliar_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each query lies outside the labelled points, beside the class that they vote for."""
    return familiarity(_train(spark, data_dir), _queries(spark, data_dir), FEATURE_DIM, DEFAULT_K)


def knn_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every classification request answered from the points known at its time, beside today's answer."""
    train = training_points(read_table(spark, data_dir, "feature_points"), FEATURE_DIM, "collected_at")
    asked = query_vectors(read_table(spark, data_dir, "query_points"), FEATURE_DIM, "requested_at")
    return replay(train, asked, DEFAULT_K)


def knn_condensed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled points that mark the borders between classes; they are written with their vectors for later searches."""
    kept = write_and_read(condense(_train(spark, data_dir), FEATURE_DIM), work_path(spark, "condensed_points", data_dir))
    return kept.select(F.col("id").alias("point_id"), "label", "round")


def _holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = with_hash_split(_train(spark, data_dir), "id")
    return rows.filter(~F.col("is_test")).drop("bucket", "is_test"), rows.filter(F.col("is_test"))


def knn_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of five-neighbour votes on a seeded 30% hold-out of the labelled points."""
    train, test = _holdout(spark, data_dir)
    pred = knn.classify(train, test.select("id", "features"), FEATURE_DIM, DEFAULT_K)
    scored = test.select(F.col("id").alias("query_id"), "label").join(pred, "query_id", "left")
    n_train = train.groupBy().agg(F.count(F.lit(1)).alias("n_train"))
    acc = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.coalesce(F.col("label") == F.col("predicted_class"), F.lit(False))).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")))
    return n_train.crossJoin(acc)


def k_sweep(train: DataFrame, test: DataFrame, dim: int, max_k: int = SWEEP_MAX_K) -> DataFrame:
    """Hold-out accuracy for every k from 1 to ``max_k``, from one ``max_k``-neighbour search.

    ``test`` holds ``id, features, label``; rows whose ``features`` is NULL
    get no prediction and count as wrong for every k.
    """
    searchable = test.filter(F.col("features").isNotNull()).select("id", "features")
    neigh = knn.nearest(train, searchable, dim, max_k)
    ks = neigh.select("query_id", "label", "rank", F.explode(F.sequence(F.col("rank").cast("int"),
                                                                          F.lit(max_k))).alias("k"))
    votes = ks.groupBy("query_id", "k", "label").agg(
        F.count(F.lit(1)).alias("vote_count"), F.min("rank").alias("best_rank")
    )
    pred = knn.majority(votes, ["k"])
    truth = test.select(F.col("id").alias("query_id"), F.col("label").alias("truth"))
    grid = truth.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_k))))
    scored = grid.join(pred, ["query_id", "k"], "left")
    return scored.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.coalesce(F.col("truth") == F.col("predicted_class"), F.lit(False))).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")))


def knn_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy for every k from 1 to 15, from one 15-neighbour search."""
    train, test = _holdout(spark, data_dir)
    return k_sweep(train, test.select("id", "features", "label"), FEATURE_DIM)


def knn_approx_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest labelled points per valid query (exact distances, probed cells only)."""
    near = approx_knn.approx_nearest(_train(spark, data_dir), _queries(spark, data_dir), FEATURE_DIM, DEFAULT_K)
    return near.select("query_id", "train_id", "label", "distance")


def knn_approx_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five-neighbour label for every valid query vector."""
    pred = approx_knn.approx_classify(_train(spark, data_dir), _queries(spark, data_dir), FEATURE_DIM, DEFAULT_K)
    return pred.select("query_id", "predicted_class")


# Dimension of the stored embeddings.
EMBEDDING_DIM = 64


def _embedding_holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training side (usable vector and label) and test side (``features`` NULL when unusable)."""
    emb = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("features"),
        F.col("label").cast("string").alias("label"),
    )
    rows = with_hash_split(emb, "id").withColumn("_bad", vector_problem("features", EMBEDDING_DIM))
    train = rows.filter(~F.col("is_test") & F.col("_bad").isNull() & F.col("label").isNotNull()).select(
        "id", "features", "label")
    test = rows.filter(F.col("is_test")).select(
        "id", F.when(F.col("_bad").isNull(), F.col("features")).alias("features"), "label")
    return train, test


def knn_embeddings_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-neighbour predictions for a 30% hash hold-out of the embeddings.

    Embeddings whose vector is missing, of the wrong length or not finite
    (or, for training, whose label is missing) do not take part in the
    search; a test row without a usable vector gets no prediction.
    """
    train, test = _embedding_holdout(spark, data_dir)
    pred = knn.classify(train, test.filter(F.col("features").isNotNull()).select("id", "features"), EMBEDDING_DIM,
                        DEFAULT_K)
    return test.select("id", "label").join(pred.select(F.col("query_id").alias("id"), "predicted_class"), "id",
                                           "left").select(
        "id", "label", "predicted_class",
        F.coalesce(F.col("label") == F.col("predicted_class"), F.lit(False)).alias("correct"),
    )


def knn_embeddings_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy on the embeddings for every k from 1 to 15.

    Same split and vector checks as the embedding hold-out; test rows without
    a usable vector count in ``n_test`` and are never correct.
    """
    train, test = _embedding_holdout(spark, data_dir)
    return k_sweep(train, test, EMBEDDING_DIM)


# --- DuckDB reference SQL ---------------------------------------------------

_VALID = """(features IS NOT NULL AND len(features) = 16
   AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)"""

POINTS_SQL = """
tr AS MATERIALIZED (SELECT point_id AS id, CAST(features AS DOUBLE[]) AS vec, CAST(label AS VARCHAR) AS label
       FROM feature_points WHERE label IS NOT NULL AND """ + _VALID + """),
qs AS MATERIALIZED (SELECT query_id AS id, CAST(features AS DOUBLE[]) AS vec FROM query_points WHERE """ + _VALID + """),
pairs AS (SELECT qs.id AS query_id, tr.id AS train_id, tr.label, list_distance(qs.vec, tr.vec) AS distance
          FROM qs, tr),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, train_id) AS INTEGER) AS rank
           FROM pairs)"""

EXAMPLE_TABLE_SQL = """
SELECT point_id AS id, CAST(len(features) AS INTEGER) AS n_features, CAST(features[1] AS DOUBLE) AS first_feature,
       CAST(label AS VARCHAR) AS label
FROM feature_points WHERE label IS NOT NULL AND """ + _VALID

_REASON = """CASE WHEN features IS NULL THEN 'null_vector' WHEN len(features) <> 16 THEN 'wrong_length'
   WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'bad_element' {extra} END"""

VECTOR_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT 'feature_points' AS source, point_id AS id, """ + _REASON.format(
    extra="WHEN label IS NULL THEN 'null_label'") + """ AS reason FROM feature_points
  UNION ALL
  SELECT 'query_points', query_id, """ + _REASON.format(extra="") + """ FROM query_points)
WHERE reason IS NOT NULL"""

KNN_DISTANCES_SQL = "WITH " + POINTS_SQL + """
SELECT query_id, train_id, label, distance FROM pairs"""

KNN_NEIGHBORS_SQL = "WITH " + POINTS_SQL + """
SELECT query_id, train_id, label, distance, rank FROM ranked WHERE rank <= 5"""

KNN_SHARD_TOPK_SQL = "WITH " + POINTS_SQL + """,
sh AS (SELECT *, CAST(train_id % 8 AS INTEGER) AS shard FROM pairs),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id, shard ORDER BY distance, train_id) AS INTEGER) AS rank
      FROM sh)
SELECT query_id, shard, train_id, label, distance, rank FROM r WHERE rank <= 5"""

_VOTES = """votes AS (SELECT query_id, label, count(*) AS vote_count, CAST(min(rank) AS INTEGER) AS best_rank
          FROM ranked WHERE rank <= {k} GROUP BY query_id, label)"""

KNN_VOTE_COUNTS_SQL = "WITH " + POINTS_SQL + ",\n" + _VOTES.format(k=5) + """
SELECT query_id, label, vote_count, best_rank FROM votes"""

KNN_MAJORITY_VOTE_SQL = "WITH " + POINTS_SQL + ",\n" + _VOTES.format(k=4) + """
SELECT query_id, arg_min(label, (-vote_count, best_rank)) AS predicted_class, max(vote_count) AS vote_count
FROM votes GROUP BY query_id"""

KNN_VOTE_TIES_SQL = "WITH " + POINTS_SQL + ",\n" + _VOTES.format(k=5) + """,
top AS (SELECT query_id, max(vote_count) AS top_votes, arg_min(label, (-vote_count, best_rank)) AS predicted_class
        FROM votes GROUP BY query_id),
t AS (SELECT v.query_id, top.top_votes, top.predicted_class, CAST(count(*) AS INTEGER) AS n_tied_labels
      FROM votes v JOIN top USING (query_id) WHERE v.vote_count = top.top_votes
      GROUP BY v.query_id, top.top_votes, top.predicted_class HAVING count(*) >= 2),
edge AS (SELECT query_id, coalesce(max(distance) FILTER (WHERE rank = 6) = max(distance) FILTER (WHERE rank = 5), false)
           AS fifth_distance_tied FROM ranked WHERE rank <= 6 GROUP BY query_id)
SELECT query_id, top_votes, n_tied_labels, predicted_class, fifth_distance_tied FROM t JOIN edge USING (query_id)"""

KNN_CLASSIFY_SQL = "WITH " + POINTS_SQL + ",\n" + _VOTES.format(k=5) + """
SELECT query_id, arg_min(label, (-vote_count, best_rank)) AS predicted_class FROM votes GROUP BY query_id"""

_HOLDOUT = """
pts AS (SELECT point_id AS id, CAST(features AS DOUBLE[]) AS vec, CAST(label AS VARCHAR) AS label,
        """ + BUCKET_SQL.format(id="point_id") + """ < 30 AS is_test
        FROM feature_points WHERE label IS NOT NULL AND """ + _VALID + """),
pairs AS (SELECT q.id AS query_id, t.id AS train_id, t.label, q.label AS truth, list_distance(q.vec, t.vec) AS distance
          FROM pts q, pts t WHERE q.is_test AND NOT t.is_test),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, train_id) AS rank FROM pairs
           QUALIFY rank <= 15)"""

KNN_HOLDOUT_ACCURACY_SQL = "WITH " + _HOLDOUT + """,
votes AS (SELECT query_id, label, count(*) AS vc, min(rank) AS br FROM ranked WHERE rank <= 5 GROUP BY ALL),
pred AS (SELECT query_id, arg_min(label, (-vc, br)) AS p FROM votes GROUP BY query_id)
SELECT (SELECT count(*) FROM pts WHERE NOT is_test) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE p = label) AS n_correct,
       CAST(count(*) FILTER (WHERE p = label) AS DOUBLE) / nullif(count(*), 0) AS accuracy
FROM pts LEFT JOIN pred ON pred.query_id = pts.id WHERE is_test"""

KNN_K_SWEEP_SQL = "WITH " + _HOLDOUT + """,
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 16)),
votes AS (SELECT ks.k, query_id, label, count(*) AS vc, min(rank) AS br FROM ranked JOIN ks ON rank <= ks.k
          GROUP BY ALL),
pred AS (SELECT k, query_id, arg_min(label, (-vc, br)) AS p FROM votes GROUP BY k, query_id)
SELECT ks.k, count(*) AS n_test, count(*) FILTER (WHERE p = label) AS n_correct,
       CAST(count(*) FILTER (WHERE p = label) AS DOUBLE) / nullif(count(*), 0) AS accuracy
FROM pts CROSS JOIN ks LEFT JOIN pred ON pred.query_id = pts.id AND pred.k = ks.k WHERE is_test GROUP BY ks.k"""

KNN_EMBEDDINGS_HOLDOUT_SQL = """
WITH e AS (SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS vec, CAST(label AS VARCHAR) AS label,
           """ + BUCKET_SQL.format(id="vec_id") + """ < 30 AS is_test,
           coalesce(len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0,
                    false) AS ok
           FROM embeddings),
tr AS MATERIALIZED (SELECT * FROM e WHERE NOT is_test AND ok AND label IS NOT NULL),
qs AS MATERIALIZED (SELECT * FROM e WHERE is_test AND ok),
pairs AS (SELECT q.id AS qid, t.id AS tid, t.label, list_distance(q.vec, t.vec) AS d FROM qs q, tr t),
nn AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d, tid) AS rk FROM pairs QUALIFY rk <= 5),
votes AS (SELECT qid, label, count(*) AS vc, min(rk) AS br FROM nn GROUP BY ALL),
pred AS (SELECT qid, arg_min(label, (-vc, br)) AS p FROM votes GROUP BY qid)
SELECT e.id, e.label, pred.p AS predicted_class, coalesce(pred.p = e.label, false) AS correct
FROM e LEFT JOIN pred ON pred.qid = e.id WHERE e.is_test"""

KNN_EMBEDDINGS_K_SWEEP_SQL = """
WITH e AS (SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS vec, CAST(label AS VARCHAR) AS label,
           """ + BUCKET_SQL.format(id="vec_id") + """ < 30 AS is_test,
           coalesce(len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0,
                    false) AS ok
           FROM embeddings),
tr AS MATERIALIZED (SELECT * FROM e WHERE NOT is_test AND ok AND label IS NOT NULL),
qs AS MATERIALIZED (SELECT * FROM e WHERE is_test AND ok),
pairs AS (SELECT q.id AS qid, t.id AS tid, t.label, list_distance(q.vec, t.vec) AS d FROM qs q, tr t),
nn AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d, tid) AS rk FROM pairs QUALIFY rk <= 15),
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 16)),
votes AS (SELECT ks.k, qid, label, count(*) AS vc, min(rk) AS br FROM nn JOIN ks ON rk <= ks.k GROUP BY ALL),
pred AS (SELECT k, qid, arg_min(label, (-vc, br)) AS p FROM votes GROUP BY k, qid)
SELECT ks.k, count(*) AS n_test, count(*) FILTER (WHERE p = e.label) AS n_correct,
       CAST(count(*) FILTER (WHERE p = e.label) AS DOUBLE) / nullif(count(*), 0) AS accuracy
FROM e CROSS JOIN ks LEFT JOIN pred ON pred.qid = e.id AND pred.k = ks.k WHERE e.is_test GROUP BY ks.k"""

KNN_LABEL_AUDIT_SQL = """
WITH p AS MATERIALIZED (SELECT point_id, label, features AS f FROM feature_points
  WHERE len(features) = 16 AND label IS NOT NULL AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 16),
near AS (SELECT a.point_id, b.label, row_number() OVER (PARTITION BY a.point_id ORDER BY list_distance(a.f, b.f), b.point_id) AS rank
         FROM p a JOIN p b ON a.f <> b.f QUALIFY rank <= 5),
votes AS (SELECT point_id, label, count(*) AS n, min(rank) AS best FROM near GROUP BY ALL),
won AS (SELECT point_id, arg_min(label, (-n, best)) AS suggested, max(n) AS suggested_votes FROM votes GROUP BY point_id)
SELECT p.point_id, p.label, suggested, coalesce(votes.n, 0) AS own_votes, suggested_votes
FROM p JOIN won USING (point_id) LEFT JOIN votes ON votes.point_id = p.point_id AND votes.label = p.label
WHERE suggested <> p.label"""

KNN_UNFAMILIAR_QUERIES_SQL = "WITH " + POINTS_SQL + ",\n" + _VOTES.format(k=5) + """,
pred AS (SELECT query_id, arg_min(label, (-vote_count, best_rank)) AS predicted_class FROM votes GROUP BY query_id),
own AS (SELECT a.id, list_distance(a.vec, b.vec) AS reach FROM tr a JOIN tr b ON a.id <> b.id
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY list_distance(a.vec, b.vec), b.id) = 5),
asked AS (SELECT query_id, distance AS reach FROM ranked WHERE rank = 5 AND EXISTS (SELECT 1 FROM own))
SELECT qs.id AS query_id, predicted_class, asked.reach,
       CASE WHEN asked.reach IS NOT NULL THEN (SELECT count(*) FROM own WHERE own.reach >= asked.reach) / (SELECT count(*) FROM own) END AS familiarity
FROM qs LEFT JOIN pred ON pred.query_id = qs.id LEFT JOIN asked ON asked.query_id = qs.id"""

KNN_REQUEST_REPLAY_SQL = "WITH " + POINTS_SQL + """,
dated AS (SELECT ranked.*, collected_at < requested_at AS known FROM ranked
          JOIN feature_points ON point_id = train_id JOIN query_points USING (query_id)),
known AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS place FROM dated WHERE known),
votes AS (SELECT query_id, 'then' AS day, label, count(*) AS n, min(place) AS best FROM known WHERE place <= 5 GROUP BY ALL
          UNION ALL SELECT query_id, 'now', label, count(*), min(rank) FROM dated WHERE rank <= 5 GROUP BY ALL),
won AS (SELECT query_id, day, arg_min(label, (-n, best)) AS label FROM votes GROUP BY ALL)
SELECT qs.id AS query_id, (SELECT count(*) FROM known WHERE known.query_id = qs.id) AS n_known,
       (SELECT label FROM won WHERE won.query_id = qs.id AND day = 'then') AS predicted_then,
       (SELECT label FROM won WHERE won.query_id = qs.id AND day = 'now') AS predicted_now
FROM qs"""

"""Results known in advance on the shared sample tables."""

import os

from pyspark.sql import functions as F

from cradle.plans import bayes, points


def test_embedding_holdout_counts(spark, sf_small):
    out = points.knn_embeddings_holdout(spark, sf_small)
    assert out.count() == 147
    assert out.filter(F.col("correct")).count() == 17


def test_orders_holdout_counts(spark, sf_small):
    out = bayes.nb_orders_holdout(spark, sf_small)
    assert out.count() == 451
    assert out.filter(F.col("label") == F.col("predicted_class")).count() == 158


def test_test_data_dir_layout():
    for folder in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], folder))

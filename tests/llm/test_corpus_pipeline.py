"""The whole pipeline on the smallest tables."""

import corpus_pipeline


def test_stages_pass_on_documents_and_end_in_shards(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = corpus_pipeline.run(spark, sf_small)
    assert found.columns == [*docs.columns, "shard", "slot"]
    rows = found.collect()
    assert 0 < len(rows) < docs.count()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)

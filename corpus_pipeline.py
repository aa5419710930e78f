"""From raw documents to training shards.

Documents of low quality go, one document of each group of near copies stays,
benchmark text is removed, the rest is sampled to the target mixture and dealt into
shards.  Every stage works on all that the one before it kept; all but the last return
the columns of ``documents``, the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cradle.llm.decontaminate import drop_contaminated
from cradle.llm.minhash import drop_near_duplicates
from cradle.llm.mixing import calibrated_sample
from cradle.llm.quality import drop_low_quality
from cradle.llm.sharding import shard_documents
from cradle.session import read_table, work_path, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sample_to_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return calibrated_sample(docs).where("selected").select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixture", sample_to_mixture),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    path = work_path(spark, "corpus", sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{path}/{number}")
    return docs

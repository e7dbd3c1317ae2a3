"""The corpus pipeline: from raw documents to shuffled training shards.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables.  Its result is written and read again before
the next stage, so a lost executor never repeats the work of earlier stages.
Each run starts with the first stage and writes new folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.llm import decontamination, mixing, near_dedup, sharding, toxicity
from matchform.llm.common import read_table
from matchform.session import saved


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model fitted on the labelled ones takes for toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics are represented more evenly."""
    return mixing.draw_mixture(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all documents into shards of equal size; adds each document's shard and slot."""
    return sharding.into_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs

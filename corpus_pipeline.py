"""From raw documents to training shards.

Toxic documents go first, so that they never stand for a group of near copies; then one
document of each group stays, documents that repeat a benchmark go, the sources are mixed to
their target weights, and the result is dealt into shards of equal bytes.

Each stage takes (spark, docs, root) and returns a DataFrame. Its result is written as a
table and read back before the next stage starts, so a lost executor never repeats an earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import decontaminate, mixing, sharding, simhash, toxicity
from sluice.llm.text import documents
from sluice.session import stored
from sluice.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the stored labels does not reject."""
    return toxicity.drop_toxic(docs, toxicity.labelled_model(spark, root, docs.select("doc_id", "text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no passage of the stored benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.take_mix(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their size, shard and slot."""
    return sharding.shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, root)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)

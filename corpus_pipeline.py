"""From crawled documents to training shards.

Each stage takes the documents that the stage before it kept. Between stages
they are written as Parquet to the shared folder that ``spark.checkpoint.dir``
names, so a lost executor costs one stage's tasks at most.

1. ``toxicity`` drops documents that a classifier learned from labels rejects.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``decontamination`` drops documents that hold benchmark passages.
4. ``mixture`` takes sources in proportion to weights, some documents more than once.
5. ``shards`` places documents in shards that all hold the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, mixing, sharding, similarity, toxicity
from loglens.llm.filtering import without
from loglens.llm.queries import count_words, table
from loglens.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    weights = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, weights).where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Near copies share four fifths of their five-word shingles. Documents
    without words or without an id all stay.
    """
    copies = similarity.group_similar(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id")
    return without(docs, copies.checkpoint(), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words in a row of any benchmark item."""
    found = decontamination.find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hit_spans") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mixture of all sources by weight; a document may come up to three times."""
    return mixing.mix_sources(docs, count_words(F.col("text"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it."""
    return sharding.interleave_into_shards(docs, 40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""From raw documents to token files: the corpus pipeline.

Each stage gets the documents that the one before it kept, as a Parquet table,
and returns those it keeps with their columns unchanged. The last stage returns
each document's place in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fracstat.llm.contamination import without_contaminated
from fracstat.llm.mixing import mixed_documents
from fracstat.llm.near_copies import without_near_copies
from fracstat.llm.store import written
from fracstat.llm.tokens import tokenized
from fracstat.llm.toxicity import without_toxic
from fracstat.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier trained on ``labels`` finds toxic."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of ``benchmark``."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return every document's place in them."""
    return tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs

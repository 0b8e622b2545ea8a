"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes the documents that the one before kept and returns documents; the last
writes token files and returns their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.llm.common import read_table, stored
from wordtally.llm.decontamination import without_leaks
from wordtally.llm.mixing import mixed_corpus
from wordtally.llm.near_duplicates import without_near_duplicates
from wordtally.llm.quality import good_documents
from wordtally.llm.token_files import token_corpus


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labels table."""
    return good_documents(docs, read_table(spark, root, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mixed_corpus(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the mix as token files; return where each document's ids are."""
    return token_corpus(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored for the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)

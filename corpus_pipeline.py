"""Preparation of a text corpus for training, from raw documents to token ids.

Each stage takes (spark, docs, folder), with the columns of ``documents`` in docs,
and works on all that the stage before it kept. The last stage returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensecov.llm.bpe import encode_documents
from sensecov.llm.exact_dedup import drop_exact_copies
from sensecov.llm.mixing import mix_sources
from sensecov.llm.quality import keep_good_documents
from sensecov.llm.shared import read_table, written
from sensecov.llm.simhash import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated and thinned so that the sources meet their weights."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return encode_documents(docs).select("doc_id", "ids")


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs

"""The corpus operators applied to a folder of Parquet tables, one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.llm.bpe import encode_documents
from sensecov.llm.divergence import source_divergence
from sensecov.llm.exact_dedup import mark_exact_copies
from sensecov.llm.language_id import identify_languages
from sensecov.llm.line_dedup import repeated_runs
from sensecov.llm.main_text import main_texts
from sensecov.llm.mixing import copy_counts
from sensecov.llm.paragraph_dedup import repeated_paragraphs
from sensecov.llm.phrases import collocations
from sensecov.llm.quality import judge_documents
from sensecov.llm.shared import read_table
from sensecov.llm.simhash import near_duplicates
from sensecov.llm.surrogates import replace_personal_data


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return mark_exact_copies(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of sources weighted 5, 2, 1 in turn."""
    return copy_counts(read_table(spark, folder, "documents"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language and the verdict of the quality rules for each document."""
    return judge_documents(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text they decode to."""
    encoded = encode_documents(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines to delete from documents because their run occurs earlier in the corpus."""
    return repeated_runs(read_table(spark, folder, "documents"))


def near_duplicate_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs to remove because a similar one stands earlier in the corpus."""
    return repeated_paragraphs(read_table(spark, folder, "documents"))


def personal_data_surrogates(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Documents with personal data replaced. Whoever knows the key can tell which surrogate an entity got."""
    return replace_personal_data(read_table(spark, folder, "documents"), key)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of two to four words in each language."""
    return collocations(read_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source differs from other sources and from its language."""
    return source_divergence(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, as a network trained on labelled documents names it."""
    return identify_languages(read_table(spark, folder, "documents"))

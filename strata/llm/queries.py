"""The operators applied to whole tables: each query takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontaminate import find_contamination
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.html_text import extract_main_text
from strata.llm.jaccard_join import near_duplicate_components
from strata.llm.language_id import languages_of_documents
from strata.llm.license_scan import scan_licenses
from strata.llm.metric_tree import nearest_embeddings
from strata.llm.mixing import mix_sources
from strata.llm.ngram_trie import language_model_scores
from strata.llm.token_counts import count_tokens


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays after exact deduplication."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter the mix of sources."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_components(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on the labelled ones."""
    return languages_of_documents(_table(spark, tables_dir, "documents"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return language_model_scores(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of word pieces of every document."""
    return count_tokens(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all others, of every embedding whose id is divisible by 50."""
    return nearest_embeddings(_table(spark, tables_dir, "embeddings"))

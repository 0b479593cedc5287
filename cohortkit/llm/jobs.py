"""One job per question about a text collection: `job(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import align, bilinear, bpe, decontaminate, html_text, jaccard, language, licences, lines, merkle, nbsvm, quality, substrings
from cohortkit.sources.tables import read_table


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), rank_file())


def licence_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licences.licence_passages(read_table(spark, tables_dir, "documents"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language.language_predictions(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return substrings.kept_digests(read_table(spark, tables_dir, "documents"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.line_dedup(read_table(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jaccard.linked_documents(read_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bilinear.text_scores(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nbsvm.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def proof_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merkle.proof_digests(read_table(spark, tables_dir, "documents"))


def alignment_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align.alignment_digests(read_table(spark, tables_dir, "documents"), *files)

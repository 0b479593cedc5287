"""From raw documents to training tokens, stage by stage.

Every stage takes all documents that the one before it kept. `run` writes each stage's result as
Parquet in the session's checkpoint folder and reads it again, so a lost executor or a failed stage
costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import bpe, decontaminate, jaccard, language, lines
from cohortkit.llm.jobs import rank_file
from cohortkit.runtime import work_dir
from cohortkit.sources.tables import read_table

#: Documents are near copies if they share this many percent of all their runs of five words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language of the labelled documents."""
    model = language.train(docs)
    return docs.withColumn("_found", language.identify(model, "text")).where(~F.col("_found.rejected")).drop("_found")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of a document that an earlier one has, and drop documents of which nothing is left."""
    found = lines.drop_repeated_lines(docs)
    left = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return left.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    groups = jaccard.linked_documents(docs, NEAR_WORDS, NEAR_PERCENT)
    copies = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, and whether they decode to the very same bytes."""
    tokens = bpe.with_tokens(docs, bpe.Tokenizer(spark, rank_file()))
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return tokens.withColumns({"n_tokens": F.size("token_ids"), "lossless": same}).drop("decoded")


STAGES = [
    ("language ID", known_language),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_test_items),
    ("byte-level BPE encoding and decoding", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`."""
    root, docs = work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/stage-{number}")
        docs = spark.read.parquet(f"{root}/stage-{number}")
    return docs

"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before it kept, written as a table
and read again, and all but the last return documents with the same columns.

Documents are told apart by all their columns, so those without an id and
different ones that share an id are each judged on their own. Rows equal in all
columns are copies. An empty table passes through every stage. Very long texts
are worked on whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.decontamination import contaminated
from pedalflow.llm.mixing import mixed
from pedalflow.llm.near_duplicates import near_duplicates
from pedalflow.llm.quality import judge_quality
from pedalflow.llm.scratch import saved
from pedalflow.llm.token_files import default_tokenizer, tokenized
from pedalflow.storage import read_input


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number made from all their columns in place of their id."""
    return docs.withColumn("doc_id", F.xxhash64(*docs.columns))


def _matching(docs: DataFrame, numbers: DataFrame, how: str) -> DataFrame:
    """The documents whose number is (left_semi) or is not (left_anti) among `numbers`."""
    found = numbers.select(F.col("doc_id").alias("number")).distinct()
    return docs.join(found, F.xxhash64(*docs.columns) == F.col("number"), how)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept; texts without words (null, empty, blank) go."""
    return _matching(docs, judge_quality(_numbered(docs)).where("kept"), "left_semi")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies; texts without words are copies only of equal rows."""
    copies = near_duplicates(_numbered(docs)).where("not kept")
    return _matching(docs, copies, "left_anti").dropDuplicates()


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages; texts without words have none, and repeated rows stay."""
    leaks = contaminated(_numbered(docs), read_input(spark, data_dir, "benchmark"))
    return _matching(docs, saved(leaks.select("doc_id").distinct(), "leaks"), "left_anti")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the target weights, repeated where a source has too few.

    Texts without words have no size, so the mix takes none of them.
    """
    return mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The contents of the token files written from the mix: one row per document, repeats included."""
    return tokenized(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token files", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

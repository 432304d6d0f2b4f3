"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote, so a stage can be run again by
itself. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge.llm.common import fold, stored, table, tokenizer_file
from roadgauge.llm.language import UNKNOWN, identify_language, learn_profiles
from roadgauge.llm.line_dedup import remove_repeated_lines
from roadgauge.llm.near_duplicates import find_near_duplicates
from roadgauge.llm.packing import pack_documents
from roadgauge.llm.surrogates import replace_personal_data


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`docs` with n_chars, where the table has it, brought up to date."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text has a language and set `lang` to it; without any labelled text all with a letter stay."""
    profiles = learn_profiles(docs.where(fold(F.col("doc_id")) != 0))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, profiles).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand earlier in the corpus, and documents of which nothing is left."""
    found = remove_repeated_lines(docs)
    return _with_length(found.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, and one row of each document."""
    return find_near_duplicates(docs).where("is_first").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return _with_length(replace_personal_data(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`, each written to the shared scratch folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

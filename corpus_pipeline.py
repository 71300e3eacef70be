"""A training corpus from raw documents: filtered, deduplicated, cleaned of test data and secrets, packed.

Every stage takes (spark, docs, data_dir) and works on what the one before it kept.  ``data_dir``
holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.llm import secrets
from repopulse.llm.decontaminate import drop_contaminated
from repopulse.llm.jobs import table, tokenizer_file
from repopulse.llm.packing import pack_documents
from repopulse.llm.simhash import keep_one_of_each_group
from repopulse.llm.toxicity import drop_toxic, train_toxicity
from repopulse.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, train_toxicity(docs, table(spark, data_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def remove_test_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.mask_secrets(docs, secrets.train_random_strings(secrets.labelled_strings(docs)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_test_data),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs, folder = table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

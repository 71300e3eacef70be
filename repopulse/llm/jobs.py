"""Each operator applied to the tables of a data folder, as ``(spark, data_dir)`` functions.

``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet datasets.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import chat, secrets
from repopulse.llm.decontaminate import benchmark_overlap
from repopulse.llm.main_text import extract_main_text, train_tag_weights
from repopulse.llm.merkle import build_manifest, climb_to_root, row_digest
from repopulse.llm.packing import pack_documents
from repopulse.llm.quality import judge_quality
from repopulse.llm.simhash import near_duplicate_groups
from repopulse.llm.token_files import build_index, write_token_files
from repopulse.llm.tokenizing import read_tokenizer
from repopulse.llm.toxicity import score_documents, train_toxicity
from repopulse.llm.url_filter import UrlRule, judge_urls
from repopulse.llm.warc import read_archive, write_archive
from repopulse.session import new_run_dir

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = score_documents(docs, train_toxicity(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def warc_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and described as read back from them."""
    path = new_run_dir(spark, "warc")
    write_archive(table(spark, data_dir, "pages"), path)
    records, _ = read_archive(spark, path)
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned text, read back from the formatted text."""
    read = (chat.format_turns(chat.turns_from_rows(conversations))
            .withColumn("turns", chat.parse_formatted(F.col("formatted")))
            .withColumn("learned", chat.learned_text(F.col("formatted"), F.col("loss_spans"))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
  SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text))
         AS turns_sha256,
       coalesce(sum(length(text)) FILTER (role = 'assistant'), 0)::BIGINT AS loss_chars,
       sha256(coalesce(string_agg(text, '' ORDER BY turn NULLS FIRST, role, text)
         FILTER (role = 'assistant'), '')) AS loss_sha256
FROM turns GROUP BY conv_id
"""


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens written to binary files, indexed, and described from the files."""
    path = new_run_dir(spark, "tokens")
    width = write_token_files(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path + "/data")
    build_index(spark, path + "/data", width).write.parquet(path + "/index")
    return spark.read.parquet(path + "/index").select("doc_id", "start", "n_tokens", "ids_crc32", "file", "position",
                                                      "bytes")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is good enough to keep."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train_random_strings(secrets.labelled_strings(docs)))
    return found.select(
        "doc_id", *[secrets.count_kind(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(secrets.spans_as_text(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.spans_as_text(F.col("secret_spans")).alias("spans"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = benchmark_overlap(table(spark, data_dir, "documents").select("doc_id", "text"),
                              table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), "overlap.contaminated")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def verify_documents(docs: DataFrame, found_text: Column) -> DataFrame:
    """Pin every document in a Merkle manifest, then verify the texts that a later reading found.

    One row per document: its leaf, the tops of its source and of all documents, the digest of its
    proof, the top that ``found_text`` leads to, and whether that is the pinned one.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    path = new_run_dir(docs.sparkSession, "manifest")
    build_manifest(docs.select(F.col("source").alias("group"), F.col("doc_id").alias("row_id"),
                               row_digest(*fields, F.col("text")).alias("leaf"),
                               row_digest(*fields, found_text).alias("found")), path)
    return climb_to_root(docs.sparkSession, path).select(
        F.col("row_id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, with tag weights learnt from the pages that label theirs."""
    pages = table(spark, data_dir, "pages")
    return (pages.withColumn("text", extract_main_text(F.col("html"), train_tag_weights(pages)))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))

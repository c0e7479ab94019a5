"""The corpus operators as jobs over stored tables.

Each job takes a Spark session and the folder of the tables (``documents``,
``labels``), applies one operator to the whole table and returns a digest of
its result: ids, counts and checksums rather than texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, mixing, near_dup, ngram_join, packing, pii, quality, secrets, token_files, toxicity
from ledgerlens.llm.shared import stored_table
from ledgerlens.sinks.tables import shared_folder

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.with_secrets(stored_table(spark, folder, "documents").select("doc_id", "text"))
    return secrets.span_digest(found, "secrets", secrets.FORM_KINDS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.with_personal_data(stored_table(spark, folder, "documents"))
    return secrets.span_digest(found, "personal", pii.FORM_KINDS)


def compressed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files and checks them by reading them back."""
    path = f"{shared_folder(spark, 'corpus')}/token-files-{uuid.uuid4().hex}"
    token_files.write_tokens(stored_table(spark, folder, "documents"), path, vocabulary_path())
    return token_files.read_tokens(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_copies(stored_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document."""
    return mixing.taken_words(stored_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.packed(stored_table(spark, folder, "documents"), vocabulary_path(), with_ids=False)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether it passes the quality rules."""
    found = quality.judged(stored_table(spark, folder, "documents").select("doc_id", "text"))
    base = "exists(failed, r -> r IN ('length', 'repeated_words'))"
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.selectExpr("doc_id", *measures, f"{base} AS base_failed", "kept", "failed")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of those that aren't held out."""
    held_out = F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 <=> 2")
    docs = stored_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, stored_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs, model)
    predicted = F.expr("CAST(score >= 0.3 AS INT)")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "offending")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_dup.near_duplicates(stored_table(spark, folder, "documents"))


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same three-word phrases that every document belongs to."""
    return ngram_join.ngram_groups(stored_table(spark, folder, "documents"))

"""Corpus jobs over stored tables: each takes (spark, folder of tables) and returns its whole result.

Token jobs read the tokenizer files in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.llm.alignment import align_tokens
from kerf.llm.filter_audit import audit_filters
from kerf.llm.fingerprints import compare_with_edits
from kerf.llm.language import identify_language, train_language_model
from kerf.llm.near_duplicates import link_near_duplicates
from kerf.llm.packing import pack_documents
from kerf.llm.pair_merges import token_digests
from kerf.llm.pseudo_likelihood import score_documents
from kerf.llm.quality import apply_quality_rules
from kerf.llm.repeated_lines import delete_repeated_lines
from kerf.llm.repeated_text import cut_repeated_text
from kerf.llm.token_files import store_tokens
from kerf.llm.vectors import link_near_vectors
from kerf.session import shared_dir
from kerf.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of the documents, by their id, that language models never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    shared_dir(spark)
    return read_table(spark, tables, "documents")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = _documents(spark, tables)
    return identify_language(docs, train_language_model(docs.where(~held_out())), held_out())


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How usual each document's wording is in this corpus."""
    return score_documents(_documents(spark, tables))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return link_near_duplicates(_documents(spark, tables), percent=85)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules use."""
    return apply_quality_rules(_documents(spark, tables))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document goes in training sequences of 1024 tokens."""
    return pack_documents(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    return store_tokens(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's word-level tokens and of the text decoded from them."""
    return token_digests(_documents(spark, tables), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    shared_dir(spark)
    return link_near_vectors(read_table(spark, tables, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the runs of lines that an earlier place has already."""
    return delete_repeated_lines(_documents(spark, tables))


def repeated_text_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur anywhere else."""
    cut = cut_repeated_text(_documents(spark, tables))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how they follow when half of a text is replaced."""
    return compare_with_edits(_documents(spark, tables))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, with a digest of the groups."""
    aligned = align_tokens(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five document filters removes in every order of them, by language."""
    return audit_filters(_documents(spark, tables), read_table(spark, tables, "labels"))

"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, tables), reads all that the stage before it
kept, and returns a table; every stage but the last returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.llm.language import UNDETERMINED, identify_language, train_language_model
from kerf.llm.near_duplicates import link_near_duplicates
from kerf.llm.packing import pack_documents
from kerf.llm.queries import held_out, tokenizer_file
from kerf.llm.repeated_lines import delete_repeated_lines
from kerf.llm.repeated_text import cut_repeated_text
from kerf.session import new_location, shared_dir
from kerf.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A document whose most likely language is less likely than this belongs to none.
LEAST_SCORE = 0.5


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Documents with new texts (doc_id, new); those without any text are left out."""
    changed = docs.select("doc_id", "lang", "source").join(texts.where("new <> ''"), "doc_id")
    return changed.select("doc_id", F.col("new").alias("text"), "lang", "source", F.length("new").cast("long").alias("n_chars"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents with letters whose language the model recognises."""
    shared_dir(spark)
    model = train_language_model(docs.where(~held_out()))
    found = identify_language(docs, model)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)
    if not model.languages:  # without labels, only texts without letters are no language
        known = F.col("text").rlike(r"\p{L}")
        return docs.where(known).select(*COLUMNS)
    return docs.join(found.where(known).select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Delete runs of lines that an earlier document has already."""
    shared_dir(spark)
    return _with_text(docs, delete_repeated_lines(docs).select("doc_id", F.col("text").alias("new")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    shared_dir(spark)
    return docs.join(link_near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut out long strings that other places have too; characters cut in two go as well."""
    shared_dir(spark)
    cut = cut_repeated_text(docs)
    text = F.col("kept").cast("string")
    whole = F.regexp_replace(F.make_valid_utf8(text), "\ufffd", "")
    return _with_text(docs, cut.select("doc_id", F.when(F.col("n_removed") == 0, text).otherwise(whole).alias("new")))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into training sequences."""
    shared_dir(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the stored documents, each from what the one before it wrote."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = new_location(spark, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

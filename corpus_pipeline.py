"""A corpus pipeline: from raw documents to packed training sequences.

Every stage takes what the one before kept, written as Parquet. All but the
last return the columns of ``documents``.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.bpe import read_tokenizer
from tenderlens.llm.common import free_name, read_table, stored
from tenderlens.llm.exact_dedup import drop_exact_copies
from tenderlens.llm.language_id import UNKNOWN, language_of, learn_languages
from tenderlens.llm.near_dedup import drop_near_duplicates
from tenderlens.llm.packing import pack_documents
from tenderlens.llm.suffix_dedup import cut_repeats

# Part of a text's words that must be in one language.
MIN_LANGUAGE_SHARE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without words and texts in which no language has a good share of the words.

    Null and empty texts have no words. Ids are not read, and repeated rows are judged alike.
    """
    judged = free_name(docs, "language")
    found = docs.withColumn(judged, language_of(F.col("text"), learn_languages(docs), spark))
    known = (F.col(f"{judged}.lang_pred") != UNKNOWN) & (F.col(f"{judged}.score") >= MIN_LANGUAGE_SHARE)
    return found.where(known).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of identical texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too, and count the characters anew."""
    cut = cut_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; intermediate tables go to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs

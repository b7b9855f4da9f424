"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last return the `documents` schema, with `n_chars` recomputed where the text has changed; extra
columns are dropped. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from shiftledger.llm.frames import store
from shiftledger.llm.near_duplicates import drop_near_duplicates
from shiftledger.llm.packing import tokenize_and_chunk, pack_pieces
from shiftledger.llm.passages import remove_repeated_passages
from shiftledger.llm.personal_data import find_personal_data, mask_text
from shiftledger.llm.quality import fit_quality_model, evaluate_quality
from shiftledger.llm.queries import END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from shiftledger.llm.tables import DOCUMENTS, LABELS, get_tokenizer_path
from shiftledger.queries.context import read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality rules calibrated on the labels in `sf_dir`. Null and empty texts are dropped."""
    model = fit_quality_model(docs, read(spark, sf_dir, LABELS))
    return DOCUMENTS.conform(evaluate_quality(docs, model).filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% similarity on five-word shingles, keeping the lowest id.

    Texts without words and rows with a null id are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(DOCUMENTS.conform(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier document, and drop fully removed documents.

    Null and empty texts and rows with a null id are unchanged. Duplicate rows get the same removals.
    """
    is_modified = col("removed_words") > 0
    cleaned_df = _update_char_count(
        remove_repeated_passages(DOCUMENTS.conform(docs)), is_modified
    )
    return DOCUMENTS.conform(cleaned_df.filter(~is_modified | col("text").rlike(r"\S")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped, and null text stays null."""
    masked_df = find_personal_data(docs).withColumn(
        "text", mask_text(col("text"), col("spans"))
    )
    return DOCUMENTS.conform(_update_char_count(masked_df, size("spans") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token `ids`, checksum, sequence and offset.

    Every row is packed; a null or empty text yields only the end-of-text token.
    """
    chunks_df = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared checkpoint folder as Parquet."""
    docs = read(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame, is_modified: Column) -> DataFrame:
    return docs.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    )

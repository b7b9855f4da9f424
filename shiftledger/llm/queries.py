"""Queries that run each corpus operator with its production parameters over the full tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from shiftledger.llm.decontamination import find_contamination
from shiftledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from shiftledger.llm.packing import tokenize_and_chunk, pack_pieces
from shiftledger.llm.passages import remove_repeated_passages
from shiftledger.llm.personal_data import (
    BASE_RECOGNIZERS,
    RECOGNIZERS,
    Recognizer,
    find_personal_data,
)
from shiftledger.llm.piece_codec import round_trip_pieces
from shiftledger.llm.quality import fit_quality_model, evaluate_quality
from shiftledger.llm.sharding import shuffle_into_shards, write_shards
from shiftledger.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    get_tokenizer_path,
)
from shiftledger.llm.token_counts import count_tokens
from shiftledger.llm.top_k import quantize, top_k_search
from shiftledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    learn_url_templates,
    url_path,
)
from shiftledger.queries.context import read
from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.scratch import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85)
QUERY_STRIDE = 50
QUANTIZATION_SCALE = 256
NEIGHBOURS = 5
SHARDS = 40
RECORD_HEADER_BYTES = 16
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether it matches the original."""
    tokenized = round_trip_pieces(
        read(spark, data_dir, DOCUMENTS), get_tokenizer_path(PIECE_MODEL)
    )
    is_lossless = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("ids").cast("bigint")
    return tokenized.select(
        "doc_id",
        "ids",
        n_tokens.alias("n_tokens"),
        "decoded",
        is_lossless.alias("round_trip"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    docs = read(spark, data_dir, DOCUMENTS)
    scored_docs = evaluate_quality(
        docs, fit_quality_model(docs, read(spark, data_dir, LABELS))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_docs.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by rule, falling back to its path template.

    A page takes the label of the document whose id is the last segment of its path. It is good if that
    document is of good quality and not toxic.
    """
    pages = read(spark, data_dir, PAGES)
    is_good = F.min((col("quality") > 0) & ~col("toxic").eqNullSafe(1)).alias("good")
    labels = read(spark, data_dir, LABELS).groupBy("doc_id").agg(is_good).dropna()
    doc_id = regexp_extract(
        url_path(col("url")), r"/([0-9]++)(?:\.\w++|/)?\z", 1
    ).try_cast("bigint")
    tree = learn_url_templates(
        lookup_join(pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"])
    )
    classified_pages = filter_urls(pages, tree, URL_RULES)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs = read(spark, data_dir, DOCUMENTS)
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(
        read(spark, data_dir, DOCUMENTS), NEAR_DUPLICATE_CONFIG
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, excluding itself."""
    vectors = quantize(read(spark, data_dir, EMBEDDINGS), QUANTIZATION_SCALE)
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the base recognizers' spans."""
    return find_personal_data(read(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(
            size(_spans_of_kind(recognizer.kind))
            .cast("bigint")
            .alias(f"n_{recognizer.kind}")
            for recognizer in BASE_RECOGNIZERS
        ),
        sha2(_format_spans(BASE_RECOGNIZERS), 256).alias("base_sha256"),
        _format_spans(RECOGNIZERS).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    return count_tokens(
        read(spark, data_dir, DOCUMENTS), get_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards balanced by row count and return each document's shard and slot, read back from the files."""
    sharded = shuffle_into_shards(read(spark, data_dir, DOCUMENTS), SHARDS)
    return write_shards(sharded, f"{scratch_folder(spark)}/shards").select(
        "doc_id",
        (_text_bytes() + RECORD_HEADER_BYTES).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and return each cleaned text with the removed ranges."""
    cleaned = remove_repeated_passages(read(spark, data_dir, DOCUMENTS))
    return cleaned.select("doc_id", "text", "removed_words", "passages")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    overlaps = find_contamination(
        read(spark, data_dir, DOCUMENTS), read(spark, data_dir, BENCHMARK)
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(
        array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def _spans_of_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span["kind"] == kind)


def _format_spans(recognizers: Sequence[Recognizer]) -> Column:
    """Format the given recognizers' spans as a comma-separated string, grouped by kind and ordered by start."""
    by_kind = concat(
        *map(
            _spans_of_kind, dict.fromkeys(recognizer.kind for recognizer in recognizers)
        )
    )
    return array_join(
        transform(by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )

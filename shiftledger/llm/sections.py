"""Split the corpus into numbered sections of word hashes, so a single long identifies any word's position.

A global position is a section id followed by a 16-bit offset within the section. Section ids are assigned
in document id order, so a lower position is earlier in the corpus. Long texts are split into overlapping
sections, which bounds the amount of data aggregated for any one section.

Each section reserves ids in proportion to its word count. A *block*, the positions that share their high
32 bits, therefore holds at most about a million words, regardless of how the stored table is later partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

from shiftledger.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    get_shuffle_partitions,
    store,
    deduplicate_documents,
)
from shiftledger.llm.tasks import ship_library, iter_slices
from shiftledger.llm.words import (
    TokenizedTexts,
    to_binary_array,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)

POSITION_BITS = 16
# Leave half of the offsets unused so that positions in different sections are never close together.
WORDS_PER_SECTION = 1 << (POSITION_BITS - 1)
# Word hashes are truncated to this type.
WORD_DTYPE = np.dtype("<u4")
BLOCK_WORDS = 1 << 20

_WORDS_PER_SECTION_ID = BLOCK_WORDS >> (32 - POSITION_BITS)
# Size of each partition's section id range. The partition count is capped so that every position fits in a long.
_IDS_PER_PARTITION = 1 << 30
_MAX_PARTITIONS = (1 << (63 - POSITION_BITS)) // _IDS_PER_PARTITION
_PARTITION_ROWS = 1 << 18


def split_into_sections(docs: DataFrame, shortest: int, overlap: int) -> DataFrame:
    """Materialize `(section, doc_id, text_hash, first_word, n_words, words)` for texts of at least `shortest` words.

    ASCII letters are lowercased before hashing. Rows with a null id are dropped, and the rest are deduplicated.
    """
    doc_ids = docs.select("doc_id")
    n_partitions = min(
        max(get_shuffle_partitions(docs), doc_ids.count() // _PARTITION_ROWS),
        _MAX_PARTITIONS,
    )
    texts = select_keyed_texts(
        deduplicate_documents(docs.select("doc_id", "text").dropna(), doc_ids)
    )
    sorted_texts = texts.repartitionByRange(
        n_partitions, *DOCUMENT_KEY
    ).sortWithinPartitions(*DOCUMENT_KEY)
    ship_library(docs.sparkSession)
    schema = "section bigint, doc_id bigint, text_hash bigint, first_word bigint, n_words bigint, words binary"
    return store(
        sorted_texts.mapInArrow(partial(_split_batches, shortest, overlap), schema)
    )


def section_of(position: Column | str) -> Column:
    """Return the id of the section that contains a global position."""
    return shiftright(position, POSITION_BITS)


def _split_batches(
    shortest: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_id = next_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
    stride = WORDS_PER_SECTION - overlap
    for rows in (
        batch_slice for batch in batches for batch_slice in iter_slices(batch)
    ):
        words = TokenizedTexts.of(rows["text"])
        n_sections = np.where(
            words.counts >= shortest,
            np.maximum(-((overlap - words.counts) // stride), 1),
            0,
        )
        text_indices = offsets_to_group_ids(counts_to_offsets(n_sections))
        first_word = stride * concat_ranges(np.zeros_like(n_sections), n_sections)
        n_words = np.minimum(words.counts[text_indices] - first_word, WORDS_PER_SECTION)
        hashes = words.hashes(fold_case=True).astype(WORD_DTYPE)[
            concat_ranges(words.bounds[text_indices] + first_word, n_words)
        ]

        section_ids = next_id + counts_to_offsets(n_words // _WORDS_PER_SECTION_ID + 1)
        next_id = section_ids[-1]
        if next_id > base_id + _IDS_PER_PARTITION:
            raise OverflowError(
                "a partition holds too many words; raise spark.sql.shuffle.partitions"
            )
        key_cols = {
            name: rows[name].take(text_indices).cast(pa.int64())
            for name in DOCUMENT_KEY
        }
        packed_hashes = to_binary_array(hashes, counts_to_offsets(n_words)).cast(
            pa.binary()
        )
        value_cols = {
            "first_word": first_word,
            "n_words": n_words,
            "words": packed_hashes,
        }
        yield pa.record_batch({"section": section_ids[:-1], **key_cols, **value_cols})

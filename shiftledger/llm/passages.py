"""Remove passages that duplicate text in an earlier document, exactly or with small edits.

1. Every word n-gram is a seed, with n small enough that the allowed edits always leave one intact.
2. Each seed is joined only to its first occurrence, so a passage shared by a million documents yields
   a million matches rather than all pairs. Adjacent matches are merged into runs (`seed_join`).
3. The runs between a section of text and one source are chained (`chaining`). So far, positions are shuffled, not text.
4. The words along each chain are fetched and aligned (`alignment`).
5. If no passage covers a run, its first occurrence may be just a fragment. Longer keys are then used to find
   later sources (`shadows`), whose runs are chained and aligned in the same way.

Afterwards, no sequence of `min_words` consecutive words is left intact in two documents. An edited copy is missed
only if texts before its source contain nearly all its seeds and all its longer keys, but not the passage itself.
"""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    element_at,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    substring,
)

from shiftledger.llm.alignment import align_chain
from shiftledger.llm.chaining import chain_anchors, count_covered_words
from shiftledger.llm.frames import (
    DOCUMENT_KEY,
    unique_column_name,
    store,
    stores_result,
    text_hash,
    with_struct_fields,
)
from shiftledger.llm.passage_rules import PassageRules
from shiftledger.llm.runs import RUNS_TYPE, Runs
from shiftledger.llm.sections import (
    POSITION_BITS,
    WORD_DTYPE,
    split_into_sections,
    section_of,
)
from shiftledger.llm.seed_join import repeated_runs
from shiftledger.llm.shadows import find_shadowed_runs
from shiftledger.llm.tasks import sliced_map, sliced_udf
from shiftledger.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
)

_PASSAGES_TYPE = "array<struct<start: int, end: int, source_id: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove from each `text` the passages that also occur in a document with a lower id.

    Adds `removed_words` and `passages`: the `(start, end, source_id)` of each removed span, in code points of
    the original text. Existing columns with those names are overwritten. Whitespace around a removed span and
    repeats within one document are preserved. Null and short texts, and rows with a null id, are returned unchanged;
    very long texts are searched in full; empty input gives empty output. Rows that share an id are each processed
    by their own text, and never count as duplicates of one another.
    """
    cuts_col = unique_column_name(docs, "cuts")
    cuts = struct(
        *DOCUMENT_KEY, collect_set(struct("start", "end", "source_id")).alias("ranges")
    ).alias(cuts_col)
    by_document = (
        find_repeated_passages(docs, rules)
        .groupBy(DOCUMENT_KEY)
        .agg(cuts)
        .select(cuts_col)
    )
    same_document = (col("doc_id") == col(cuts_col)["doc_id"]) & (
        text_hash() == col(cuts_col)["text_hash"]
    )
    with_cuts = docs.join(by_document.hint("shuffle_hash"), same_document, "left")
    remove_udf = sliced_udf(
        docs.sparkSession,
        _remove_passages_batch,
        f"text string, removed_words bigint, passages {_PASSAGES_TYPE}",
    )
    return with_struct_fields(
        with_cuts, remove_udf("text", col(cuts_col)["ranges"])
    ).drop(cuts_col)


@stores_result
def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return the word ranges that repeat a document with a lower id: `(doc_id, text_hash, start, end, source_id)`.

    Ranges may overlap. `text_hash` is the `xxhash64` of the text that contains them.
    """
    sections = split_into_sections(docs, rules.shortest_source, 2 * rules.reach)
    runs = repeated_runs(sections, rules.sure_run)
    first_pass = _aligned(_build_chains(runs, rules), sections, rules)
    second_pass = _aligned(
        _build_chains(
            find_shadowed_runs(runs, first_pass.select("place", "n_words"), rules),
            rules,
        ),
        sections,
        rules,
    )
    end = (col("start") + col("n_words")).alias("end")
    return first_pass.union(second_pass).select(
        *DOCUMENT_KEY, "start", end, "source_id"
    )


def _build_chains(runs: DataFrame, rules: PassageRules) -> DataFrame:
    """Materialize `(chain, anchors)`: the id and runs of each chain with enough seed coverage to be significant."""
    chains = sliced_map(
        runs.select("runs"), partial(_chain_runs, rules), f"anchors {RUNS_TYPE}"
    )
    return store(chains.withColumn("chain", monotonically_increasing_id()))


def _aligned(chains: DataFrame, sections: DataFrame, rules: PassageRules) -> DataFrame:
    """Align the chains and return the passages found: `(doc_id, text_hash, source_id, start, place, n_words)`."""

    def build_request(side: str, anchors: Column) -> Column:
        first = col("anchors")[0][side]
        last = element_at("anchors", -1)
        begin = greatest(
            first - rules.reach, shiftleft(section_of(first), POSITION_BITS)
        )
        size = last[side] + last["length"] + rules.sure_run + rules.reach - begin
        return struct(
            begin.alias("begin"),
            size.cast("int").alias("size"),
            anchors.alias("anchors"),
        )

    # Fetch both sides in one join and regroup by chain, which spreads the copies of a hot source across partitions.
    sides = array(
        build_request("place", col("anchors")), build_request("source", lit(None))
    )
    requests = chains.select("chain", inline(sides))
    position = (col("begin") % (1 << POSITION_BITS)).cast("int")
    words = substring(
        "words", WORD_DTYPE.itemsize * position + 1, WORD_DTYPE.itemsize * col("size")
    ).alias("words")
    excerpt = struct(
        *DOCUMENT_KEY,
        "begin",
        (col("first_word") + position).alias("start"),
        words,
        "anchors",
    )
    excerpts = sections.join(requests, col("section") == section_of("begin")).select(
        "chain", excerpt.alias("excerpt")
    )
    # Excerpt structs sort by `doc_id` first, and the source never has the higher id.
    pairs = excerpts.groupBy("chain").agg(
        F.max("excerpt").alias("own"), F.min("excerpt").alias("source")
    )

    align_udf = sliced_udf(
        chains.sparkSession,
        partial(_align_chains, rules),
        "array<struct<offset: int, n_words: int>>",
    )
    source_columns = (
        col("source")[name].alias(f"source_{name}")
        for name in ("doc_id", "begin", "words")
    )
    cross_doc_pairs = pairs.select("own.*", *source_columns).filter(
        "doc_id > source_doc_id"
    )
    passages = cross_doc_pairs.select(
        "*",
        inline(align_udf("anchors", "begin", "words", "source_begin", "source_words")),
    )
    columns = (
        "source_doc_id AS source_id",
        "start + offset AS start",
        "begin + offset AS place",
        "n_words",
    )
    return store(passages.selectExpr(*DOCUMENT_KEY, *columns))


def _chain_runs(rules: PassageRules, rows: pa.RecordBatch) -> list[pa.Array]:
    seed_words = rules.sure_run
    max_gap = rules.reach
    min_coverage = rules.evidence
    # A run long enough to be a passage by itself needs no chaining, so such runs can be dropped if others cover them.
    runs = Runs.of_lists(rows["runs"]).united().thinned(rules.window_seeds)
    run_indices, cluster_sizes = runs.clusters(seed_words, max_gap, min_coverage)
    anchors = zip(*(field.tolist() for field in runs.take(run_indices)), strict=True)
    chains = [
        chain
        for size in cluster_sizes.tolist()
        for chain in chain_anchors(list(islice(anchors, size)), max_gap)
        if count_covered_words(chain, seed_words) >= min_coverage
    ]
    chained = Runs(
        *np.array([anchor for chain in chains for anchor in chain], np.int64)
        .reshape(-1, 3)
        .T
    )
    return [
        to_list_array(
            to_struct_array(**chained._asdict()),
            counts_to_offsets([len(chain) for chain in chains]),
        )
    ]


def _align_chains(
    rules: PassageRules, *columns: pa.Array
) -> list[list[tuple[int, int]]]:
    results = []
    for runs, begin, words, source_begin, source in zip(
        *(column.to_pylist() for column in columns), strict=True
    ):
        chain = [
            (run["place"] - begin, run["source"] - source_begin, run["length"])
            for run in runs
        ]
        passages = align_chain(
            np.frombuffer(words, WORD_DTYPE).tolist(),
            np.frombuffer(source, WORD_DTYPE).tolist(),
            chain,
            rules,
        )
        results.append(
            [(passage.start, passage.end - passage.start) for passage in passages]
        )
    return results


def _remove_passages_batch(texts: pa.Array, cuts: pa.Array) -> list[tuple]:
    return [
        _remove_word_ranges(text, ranges) if text and ranges else (text, 0, [])
        for text, ranges in zip(texts.to_pylist(), cuts.to_pylist(), strict=True)
    ]


def _remove_word_ranges(text: str, ranges: list[dict]) -> tuple[str, int, list[tuple]]:
    """Remove the word ranges from the text. Overlapping or adjacent ranges are merged, keeping the lowest source id."""
    words = TokenizedTexts.of(pa.array([text]))
    merged: list[list[int]] = []
    for start, end, source in sorted(
        (r["start"], min(r["end"], len(words.starts)), r["source_id"]) for r in ranges
    ):
        if merged and start <= merged[-1][1]:
            merged[-1][1:] = max(merged[-1][1], end), min(merged[-1][2], source)
        elif start < end:
            merged.append([start, end, source])
    offsets = np.array(
        [
            offset
            for start, end, _ in merged
            for offset in (words.starts[start], words.ends[end - 1])
        ],
        int,
    )
    offsets = (
        offsets - np.searchsorted(np.flatnonzero((words.data & 0xC0) == 0x80), offsets)
    ).tolist()
    starts, ends = offsets[::2], offsets[1::2]
    remaining_text = "".join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )
    passages = list(zip(starts, ends, (source for *_, source in merged), strict=True))
    return remaining_text, sum(end - start for start, end, _ in merged), passages

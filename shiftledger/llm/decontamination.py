"""Detect documents that contain benchmark passages, using a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A document span
matches the window if enough shingles appear at those offsets. The default requires all of them (exact match).

1. Scan the corpus once, keeping the shingles that may occur in the benchmark. This uses a fixed-size Bloom
   filter, so no text is shuffled and the broadcast size does not grow with either input.
2. Rank each window's shingles by ascending corpus frequency. If up to `m` may be missing, at least one of
   the first `m + 1` must match, so only that prefix is joined to the corpus.
3. Derive a candidate start position from each match, and check that the window fits within the document.
4. Verify each candidate by looking up all of the window's shingles at their expected positions.

Only Spark expressions and joins are used, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    asc_nulls_first,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftledger.llm.arrays import integer_divide
from shiftledger.llm.frames import (
    DOCUMENT_KEY,
    fold_case,
    unique_column_name,
    store,
    stores_result,
    text_hash,
)

# A word is a run of characters other than ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
_BITS_PER_SHINGLE = 3
_CANDIDATE_KEY = ["serial", "window", "start"]


@dataclass(frozen=True)
class OverlapRules:
    """Settings for contamination detection. Matching is case-insensitive for ASCII letters.

    Attributes:
        window_words: Number of consecutive words per window. A shorter item forms a single window.
        shingle_words: Number of words per shingle. A shorter window forms a single shingle. Every occurrence
            in the corpus is materialized, so short shingles can produce a very large number of rows.
        percent: Percentage of a window's shingles that must match. Values below 100 allow word substitutions.
        filter_slots: Maximum number of 64-bit rows in the broadcast Bloom filter. The filter stays selective up
            to about eight benchmark shingles per slot, and never affects the result.
    """

    window_words: int = 10
    shingle_words: int = 5
    percent: int = 100
    filter_slots: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, hits, item_ids, contaminated)` for each input row.

    `benchmark` has the columns `item_id` and `text`. `hits` holds the `(start, end)` word spans covered by
    matching windows, and `n_hit` counts the words in them. `item_ids` holds the sorted, distinct ids of the
    items with a matching window. Items with a null id contribute hits but are not listed.

    In both inputs, null and empty texts have no words, and long texts are never truncated. Rows with a null
    or duplicate id are evaluated independently. Extra columns are ignored regardless of their names.
    Empty `docs` produces no rows, and an empty benchmark leaves every document uncontaminated.
    """
    return _build_contamination_report(docs, benchmark, rules).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    key_name = unique_column_name(docs, "dropped")
    flagged = (
        _build_contamination_report(docs, benchmark, rules)
        .filter("contaminated")
        .select(struct(DOCUMENT_KEY).alias(key_name))
    )
    return docs.join(
        store(flagged.distinct()),
        struct("doc_id", text_hash()) == col(key_name),
        "left_anti",
    )


@stores_result
def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    item_windows = store(_build_item_windows(benchmark, rules.window_words))
    windows = store(
        item_windows.select("words")
        .distinct()
        .withColumn("window", monotonically_increasing_id())
    )
    window_shingles = store(_explode_window_shingles(windows, rules))
    doc_shingles = store(_scan_document_shingles(docs, window_shingles, rules))
    postings = doc_shingles.dropna(subset="shingle").select(
        "serial", "n_words", "position", "shingle"
    )

    matches = store(
        _verified(
            _find_candidate_matches(
                postings, _select_prefix_shingles(window_shingles, postings)
            ),
            window_shingles,
            postings,
        )
    )
    window_items = item_windows.join(windows, "words").select("window", "item_id")
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    matched_items = (
        matches.select("serial", "window")
        .join(window_items, "window")
        .groupBy("serial")
        .agg(item_ids)
    )

    report = (
        doc_shingles.filter("opens")
        .join(_merge_hit_spans(matches), "serial", "left")
        .join(matched_items, "serial", "left")
    )
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("hits", "item_ids")}
    )
    n_hit = aggregate(
        "hits",
        lit(0).cast("bigint"),
        lambda total, hit: total + hit["end"] - hit["start"],
    )
    columns = col("n_words").cast("bigint"), n_hit.alias("n_hit"), "hits", "item_ids"
    return report.select(
        *DOCUMENT_KEY, *columns, (F.size("hits") > 0).alias("contaminated")
    )


def _tokenize_words() -> Column:
    return regexp_extract_all(
        fold_case(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0
    ).alias("words")


def _word_ngrams(words: str, width: Column) -> Column:
    """Return all n-grams of length `width`. The `words` array must have at least `width` elements."""
    return transform(
        sequence(lit(1), F.size(words) - width + 1),
        lambda start: F.slice(words, start, width),
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return `(item_id, words)` for each distinct window of each benchmark item."""
    items = benchmark.select("item_id", _tokenize_words()).filter(F.size("words") > 0)
    windows = explode(_word_ngrams("words", least(F.size("words"), lit(window_words))))
    return items.select("item_id", windows.alias("words")).distinct()


def _explode_window_shingles(windows: DataFrame, rules: OverlapRules) -> DataFrame:
    """Return each `shingle` with its `offset` and `width`, and its window's `size` and allowed misses (`spare`)."""
    size = F.size("words")
    width = least(size, lit(rules.shingle_words))
    max_missing = integer_divide((size - width + 1) * (100 - rules.percent), 100)
    shingles = posexplode(_word_ngrams("words", width)).alias("offset", "shingle")
    window_shingles = windows.select(
        "window",
        size.alias("size"),
        width.alias("width"),
        max_missing.alias("spare"),
        shingles,
    )
    return window_shingles.withColumn("shingle", array_join("shingle", " "))


def _scan_document_shingles(
    docs: DataFrame, window_shingles: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Return each `shingle` that passes the Bloom filter with its `position`, and one `opens` row per document.

    `serial` uniquely identifies each input row. It is stable only after the result is materialized.
    """
    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    ) or [1]
    tokenized = docs.select(
        "doc_id",
        text_hash(),
        monotonically_increasing_id().alias("serial"),
        _tokenize_words(),
    )
    n_words = F.size("words")
    shifted_words = (
        F.slice("words", shift + 1, n_words).alias(f"word_{shift}")
        for shift in range(widths[-1])
    )
    exploded_ngrams = posexplode_outer(arrays_zip(*shifted_words)).alias(
        "position", "run"
    )
    ngrams = tokenized.select(
        *DOCUMENT_KEY, "serial", n_words.alias("n_words"), exploded_ngrams
    )
    ngrams = ngrams.withColumn(
        "width", explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    )
    tokens = (
        when(col("width") > shift, col(f"run.word_{shift}"))
        for shift in range(widths[-1])
    )
    shingles = ngrams.withColumn("shingle", concat_ws(" ", *tokens)).withColumn(
        "hash", xxhash64("shingle")
    )

    slot = pmod(shiftright("hash", 6 * _BITS_PER_SHINGLE), lit(rules.filter_slots))
    hash_bits = (
        expr(f"shiftleft(1L, int(shiftright(hash, {6 * n}) & 63))")
        for n in range(_BITS_PER_SHINGLE)
    )
    bitmask = reduce(Column.bitwiseOR, hash_bits)
    hashes = window_shingles.select(xxhash64("shingle").alias("hash"))
    bloom_filter = broadcast(
        hashes.groupBy(slot.alias("slot")).agg(bit_or(bitmask).alias("set_bits"))
    )

    is_complete = col("position") + col("width") <= col("n_words")
    shingle = when(
        (col("set_bits").bitwiseAND(bitmask) == bitmask) & is_complete, col("shingle")
    )
    is_first_row = (coalesce("position", lit(0)) == 0) & (col("width") == widths[0])
    probed = shingles.join(bloom_filter, slot == col("slot"), "left").withColumns(
        {"shingle": shingle, "opens": is_first_row}
    )
    filtered = probed.filter("opens OR shingle IS NOT NULL")
    return filtered.select(
        *DOCUMENT_KEY, "serial", "n_words", "position", "shingle", "opens"
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select the `spare + 1` rarest shingles of each window, then drop those absent from the corpus."""
    with_frequency = window_shingles.join(
        postings.groupBy("shingle").count(), "shingle", "left"
    )
    rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("count"), "offset")
    )
    return with_frequency.withColumn("rank", rank).filter(
        "rank <= spare + 1 AND count > 0"
    )


def _find_candidate_matches(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the window start positions implied by prefix matches, where the window fits in the document."""
    candidates = postings.join(prefixes, "shingle").withColumn(
        "start", col("position") - col("offset")
    )
    is_long_enough = col("n_words") >= col("size")
    is_in_bounds = col("start").between(0, col("n_words") - col("size"))
    return (
        candidates.filter(is_long_enough & is_in_bounds)
        .select(_CANDIDATE_KEY)
        .distinct()
    )


def _verified(
    candidates: DataFrame, window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Keep the candidates with at most `spare` missing shingles, and add their `end` position."""
    expected = candidates.join(window_shingles, "window").withColumn(
        "position", col("start") + col("offset")
    )
    joined = expected.join(postings, ["serial", "position", "shingle"], "left")
    missing_counts = joined.groupBy(*_CANDIDATE_KEY, "size", "spare").agg(
        count_if(isnull("n_words")).alias("missing")
    )
    return missing_counts.filter("missing <= spare").selectExpr(
        *_CANDIDATE_KEY, "start + size AS end"
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into `(serial, hits)`. A document has at most one span per word."""
    longest_spans = matches.groupBy("serial", "start").agg(F.max("end").alias("end"))
    window_spec = Window.partitionBy("serial").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = longest_spans.withColumn(
        "begins", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("hit", count_if("begins").over(window_spec))
    merged = numbered.groupBy("serial", "hit").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("serial").agg(
        sort_array(collect_list(struct("start", "end"))).alias("hits")
    )

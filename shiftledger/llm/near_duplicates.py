"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are deduplicated to one representative. Edges connect sets, not ids.
2. LSH banding assigns the representatives to buckets. Each member of a bucket is compared, on the full
   sets, with one hub: the member with the most bucket collisions. That takes one comparison per member,
   regardless of bucket size, and connects most of any cluster of near-duplicates.
3. Members of a bucket that are still in different components may also be similar. Prefix filtering avoids
   an all-pairs comparison: two sets can reach the threshold only if they share one of their rarest
   shingles, so a join on those finds every remaining edge, and compares only across components.
4. Pages generated from one template have no rare shingles. While the estimated cost of the prefix join is
   high and their components keep merging, they are first compared with resampled hubs in narrower buckets.

Before two sets are fetched, their `parity` sketches give an upper bound on their overlap, with no false negatives.
Buckets and shingles are only aggregated or joined, so no task has to hold all the members of one in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftledger.llm.arrays import let, integer_divide
from shiftledger.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    get_shuffle_partitions,
    unique_column_name,
    store,
    stores_result,
    text_hash,
    prefilter_texts,
    with_struct_fields,
    deduplicate_documents,
)
from shiftledger.llm.parity import (
    difference_lower_bound,
    group_difference_lower_bound,
    sketch_columns,
    parity_sketches,
    shared_bit_aggregates,
)
from shiftledger.llm.superminhash import (
    band_keys,
    shingle_sets,
    compute_signatures,
    max_band_size,
)
from shiftledger.llm.tasks import sliced_udf
from shiftledger.llm.union_find import find_connected_components, with_component
from shiftledger.llm.words import to_list_array, to_struct_array
from shiftledger.scaling.joins import with_join_hint, lookup_join

# These affect performance only, never the result. A round of hub resampling costs about MAX_COMPARISONS comparisons
# per entry of the prefix join. Rounds repeat while each leaves at most SLOWEST_PROGRESS of the comparisons.
MAX_COMPARISONS, SLOWEST_PROGRESS = 512, 0.75
# If the prefix join yields more candidates per set than this, verify the closest first, which may prune the rest.
MAX_CANDIDATES = 2
# Target rows per salt in the prefix join. One task compares them with all other rows that have the same shingle.
STRIPE_ROWS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: The minimum Jaccard similarity of two documents' shingle sets, as a percentage.
        shingle_words: The number of words per shingle. A shorter text is one shingle.
        signature_size: The number of hash values in a signature.
        miss_rate: The accepted probability that two documents exactly at the threshold share no bucket. It
            falls steeply as similarity increases. There are no false positives.
    """

    percent: int = 80
    shingle_words: int = 5
    signature_size: int = 256
    miss_rate: float = 1e-5
    seed: int = 0

    def is_reached(self, overlap, first_size, second_size):
        """Return whether sets with this overlap and these sizes meet the threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (first_size + second_size - overlap)


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `(doc_id, n_shingles, component_id, kept)` for each input row.

    `component_id` is the lowest id in the connected component, and that document is `kept`. A text
    without words matches nothing. Neither does a row with a null id, which is kept with a null
    `component_id`. Rows that share an id are each matched by their own text, so the id merges no components.
    Very long texts are compared in full, other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, likeness).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the lowest id in each near-duplicate cluster, with all its columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    components = _assign_components(docs, likeness)
    key_col = unique_column_name(docs, "dropped")
    duplicates = with_join_hint(
        components.filter(~col("kept"))
        .select(struct(DOCUMENT_KEY).alias(key_col))
        .distinct()
    )
    same_document = (col("doc_id") == col(key_col)["doc_id"]) & (
        text_hash() == col(key_col)["text_hash"]
    )
    remaining = docs.join(duplicates, same_document, "left_anti")
    return deduplicate_documents(remaining, components.filter("kept").select("doc_id"))


@stores_result
def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the rows of `group_near_duplicates`, each with its `text_hash`."""
    return_type = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketch = sliced_udf(
        docs.sparkSession, partial(_compute_sketches, likeness), return_type, 1 << 19
    )("text")
    sketches = with_struct_fields(select_keyed_texts(docs), sketch).drop("text")
    # Materialize so that the generated ids are stable across task retries.
    sketches = store(sketches.withColumn("serial", monotonically_increasing_id()))
    by_set = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    ).groupBy("fingerprint")
    set_id = F.min("serial").alias("set_id")

    members = _bucket_members(by_set.agg(set_id, first("buckets").alias("buckets")))
    doc_keys = sketches.select(*DOCUMENT_KEY, col("serial").alias("set_id"))
    candidate_keys = store(doc_keys.join(members.select("set_id").distinct(), "set_id"))
    texts = (
        select_keyed_texts(prefilter_texts(docs, candidate_keys))
        .join(candidate_keys, DOCUMENT_KEY)
        .distinct()
    )
    return_type = "size bigint, parity array<bigint>, shingles array<bigint>"
    shingled = sliced_udf(
        docs.sparkSession, partial(_compute_shingle_records, likeness), return_type
    )("text")
    contents = store(with_struct_fields(texts, shingled).drop(*DOCUMENT_KEY, "text"))
    components = _cluster_similar_sets(
        members, sketches.selectExpr("serial AS set_id", "buckets"), contents, likeness
    )

    sets = with_component(
        by_set.agg(set_id, F.min("doc_id").alias("first_id")), components, "set_id"
    )
    min_ids = sets.groupBy("component_id").agg(F.min("first_id").alias("lowest_id"))
    canonical_ids = lookup_join(sets, min_ids, ["component_id"]).select(
        "fingerprint", "lowest_id"
    )
    component = when(col("doc_id").isNotNull(), coalesce("lowest_id", "doc_id"))
    is_kept = component.eqNullSafe(col("doc_id"))
    labeled = lookup_join(sketches, canonical_ids, ["fingerprint"])
    return labeled.select(
        *DOCUMENT_KEY,
        "n_shingles",
        component.alias("component_id"),
        is_kept.alias("kept"),
    )


def _cluster_similar_sets(
    members: DataFrame,
    set_buckets: DataFrame,
    contents: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return `(high, low)`, mapping each matched bucket member to the lowest set id in its component."""

    def verify_and_merge(components: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = _verified(pairs, contents, likeness)
        return (
            components
            if edges.isEmpty()
            else find_connected_components(components.unionByName(edges))
        )

    hub_pairs = store(_with_hubs(members).filter(col("set_id") != col("hub")))
    components = find_connected_components(
        _verified(_filter_by_sketch(hub_pairs, contents, likeness), contents, likeness)
    )
    comparison_limit = float("inf")
    for salt in count():
        unresolved = store(
            contents.join(_find_unresolved_sets(hub_pairs, components), "set_id")
        )
        entries = _select_prefix_shingles(unresolved, likeness)
        n_entries, n_comparisons = _estimate_join_cost(entries)
        if not n_comparisons:
            return components
        if not MAX_COMPARISONS * n_entries < n_comparisons <= comparison_limit:
            break
        components = verify_and_merge(
            components,
            _filter_by_sketch(
                _resample_hub_pairs(set_buckets.join(unresolved, "set_id"), salt),
                contents,
                likeness,
            ),
        )
        comparison_limit = SLOWEST_PROGRESS * n_comparisons

    pairs = store(_find_prefix_candidates(entries, likeness))
    if pairs.count() > MAX_CANDIDATES * unresolved.count():
        components = verify_and_merge(components, _select_closest_pairs(pairs))
        pairs = _filter_cross_group_pairs(pairs, components)
    return verify_and_merge(components, pairs)


def _select_closest_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that have the smallest `difference` for either of their two sets."""
    endpoints = pairs.withColumn("end", explode(array("set_id", "other_id")))
    closest = endpoints.groupBy("end").agg(
        F.min(struct("difference", "set_id", "other_id")).alias("best")
    )
    return closest.select("best.*").distinct()


def _filter_cross_group_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs whose sets are in different components."""
    labeled = with_component(pairs, components, "set_id").withColumnRenamed(
        "component_id", "own_component"
    )
    return (
        with_component(labeled, components, "other_id")
        .filter("component_id != own_component")
        .select(*pairs.columns)
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return `(bucket, set_id, bucket_size)` for the buckets with more than one member."""
    members = representatives.select(explode("buckets").alias("bucket"), "set_id")
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("set_id").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return store(lookup_join(members, sizes, ["bucket"], "inner"))


def _with_hubs(members: DataFrame) -> DataFrame:
    """Return `(bucket, set_id, hub)`. The hub is the member with the most bucket collisions, a proxy for centrality."""
    scores = members.groupBy("set_id").agg((-F.sum("bucket_size")).alias("remoteness"))
    hub = F.min(struct("remoteness", "set_id"))["set_id"]
    hubs = members.join(scores, "set_id").groupBy("bucket").agg(hub.alias("hub"))
    return lookup_join(members.drop("bucket_size"), hubs, ["bucket"], "inner")


def _resample_hub_pairs(sets: DataFrame, salt: int) -> DataFrame:
    """Return cross-component `(set_id, hub)` pairs from buckets of 2 to 16 bands. `salt` seeds the bands and hubs."""

    def build_bucket_key(_: Column, index: Column) -> Column:
        samples = sequence(lit(1), F.pow(2, 1 + index % 4).cast("int"))
        bands = transform(
            samples,
            lambda sample: pmod(F.hash(lit(salt), index, sample), F.size("buckets")),
        )
        return xxhash64(transform(bands, lambda band: get("buckets", band)))

    members = store(
        sets.select(
            "set_id",
            "component_id",
            explode(transform("buckets", build_bucket_key)).alias("bucket"),
        )
    )
    sampled_hub = F.min(struct(xxhash64("bucket", "set_id"), "set_id", "component_id"))
    hubs = (
        members.groupBy("bucket")
        .agg(sampled_hub.alias("drawn"), _has_multiple_groups().alias("mixed"))
        .filter("mixed")
    )
    pairs = lookup_join(members, hubs, ["bucket"], "inner").filter(
        col("component_id") != col("drawn.component_id")
    )
    return pairs.select("set_id", col("drawn.set_id").alias("hub"))


def _filter_by_sketch(
    hub_pairs: DataFrame, contents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct set-hub pairs `(set_id, other_id)` whose sketches do not rule out a match."""
    pairs = hub_pairs.select("set_id", col("hub").alias("other_id")).distinct()
    with_sketches = _join_pair_sets(
        pairs, contents.select("set_id", "size", *sketch_columns("parity"))
    )
    return with_sketches.filter(
        _can_meet_threshold(difference_lower_bound(), likeness)
    ).select(*pairs.columns)


def _verified(
    pairs: DataFrame, contents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Verify distinct pairs `(set_id, other_id)` by exact Jaccard similarity and return matches as edges `(high, low)`."""
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("bigint")
    is_match = let(
        overlap,
        lambda n_shared: likeness.is_reached(n_shared, col("size"), col("other_size")),
    )
    endpoints = greatest("set_id", "other_id").alias("high"), least(
        "set_id", "other_id"
    ).alias("low")
    return store(
        _join_pair_sets(pairs, contents.select("set_id", "size", "shingles"))
        .filter(is_match)
        .select(*endpoints)
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the columns of both sets to each pair. `other_id` is joined last to avoid shuffling copies of a hot set."""
    return pairs.join(sets, "set_id").join(_with_other_prefix(sets), "other_id")


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    """Rename columns to `other_*` for the second set of a pair, except for the join key `shingle`."""
    renames = {
        name: f"other_{name.removeprefix('set_')}"
        for name in rows.columns
        if name != "shingle"
    }
    return rows.withColumnsRenamed(renames)


def _can_meet_threshold(min_difference: Column, likeness: SimilarityConfig) -> Column:
    """Return whether sets of `size` and `other_size` can match, given a lower bound on their symmetric difference."""
    size = col("size")
    other_size = col("other_size")
    return likeness.is_reached(
        integer_divide(size + other_size - min_difference, 2), size, other_size
    )


def _find_unresolved_sets(hub_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return `(set_id, component_id)` for sets that share a bucket with another component, ignoring the bucket's hub."""
    labeled = with_component(hub_pairs, components, "set_id")
    mixed_buckets = (
        labeled.groupBy("bucket")
        .agg(_has_multiple_groups().alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(labeled, mixed_buckets, ["bucket"], "left_semi")
        .select("set_id", "component_id")
        .distinct()
    )


def _estimate_join_cost(entries: DataFrame) -> tuple[float, float]:
    """Count the entries, and the pairs of entries that have the same shingle and different components."""
    size = col("count").cast("double")
    n_pairs = (F.sum(size) * F.sum(size) - F.sum(size * size)) / 2
    by_shingle = entries.groupBy("shingle", "component_id").count().groupBy("shingle")
    totals = (
        by_shingle.agg(F.sum(size).alias("size"), n_pairs.alias("pairs"))
        .agg(F.sum("size"), F.sum("pairs"))
        .first()
    )
    return totals[0] or 0, totals[1] or 0


def _has_multiple_groups() -> Column:
    return F.min("component_id") != F.max("component_id")


def _find_prefix_candidates(
    entries: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return distinct cross-component candidates `(set_id, other_id, difference)`, including every true match.

    With shingles ordered from rare to common, the overlap of two sets is bounded by `remain`: the number of
    shingles in each from their first shared one on. Members of a component with the same shingle, `remain` and
    size are tested together, using the bits on which all their sketches agree, so a large component costs no more
    than a few of its members. Every bound is a join condition, so pairs that fail one are never emitted.
    """
    class_keys = ["shingle", "component_id", "size", "remain"]
    other_class_keys = _with_other_prefix(entries.select(class_keys)).columns
    classes = entries.groupBy(class_keys).agg(*shared_bit_aggregates("parity"))
    size = col("size")
    other_size = col("other_size")
    smaller = classes.filter(likeness.is_reached(col("remain"), size, size))
    matches = _salted_join(smaller, _with_other_prefix(classes)).filter(
        (col("component_id") != col("other_component_id"))
        & (
            (size < other_size)
            | ((size == other_size) & (col("component_id") < col("other_component_id")))
        )
        & likeness.is_reached(least("remain", "other_remain"), size, other_size)
        & _can_meet_threshold(group_difference_lower_bound(), likeness)
    )
    # Materialize to give this join its own codegen stage, which stays small enough to be JIT-compiled.
    matches = store(matches.select(*class_keys, *other_class_keys[1:]))
    members = entries.select(*class_keys, "set_id", *sketch_columns("parity"))
    pairs = matches.join(members, class_keys).join(
        _with_other_prefix(members), other_class_keys
    )
    bounded = pairs.withColumn("difference", difference_lower_bound())
    return (
        bounded.filter(_can_meet_threshold(col("difference"), likeness))
        .select("set_id", "other_id", "difference")
        .distinct()
    )


def _salted_join(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    """Join on `shingle`, salting hot keys in `rows` and replicating the matching `other_rows` for each salt.

    The partition count is fixed because the work grows faster than the byte size Spark would use to size tasks.
    """
    salt_counts = rows.groupBy("shingle").agg(
        ceil(F.count("*") / STRIPE_ROWS).alias("stripes")
    )
    hot_keys = with_join_hint(store(salt_counts.filter("stripes > 1")))
    n_salts = coalesce("stripes", lit(1))
    join_keys = ["shingle", "stripe"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hot_keys, "shingle", "left")
            .withColumn("stripe", salt)
            .drop("stripes")
        )
        return salted.repartition(get_shuffle_partitions(df), *join_keys).hint("merge")

    left = salt_and_repartition(
        rows, pmod(xxhash64("component_id", "size", "remain"), n_salts) + 1
    )
    return left.join(
        salt_and_repartition(other_rows, explode(sequence(lit(1), n_salts))), join_keys
    )


def _select_prefix_shingles(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a match in another component."""
    elements = sets.select(
        "set_id", "component_id", "size", explode("shingles").alias("shingle")
    )
    frequencies = elements.groupBy("shingle").agg(
        F.count("*").alias("holders"), _has_multiple_groups().alias("shared")
    )
    rank = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("holders"), "shingle")
    )
    ranked = lookup_join(
        elements, frequencies.filter("shared"), ["shingle"], "inner"
    ).withColumn("remain", rank.cast("long"))
    prefixes = ranked.filter(
        likeness.is_reached(col("remain"), col("remain"), col("size"))
    )
    return store(
        prefixes.drop("holders", "shared").join(
            sets.select("set_id", "parity"), "set_id"
        )
    )


def _compute_sketches(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, likeness.shingle_words)
    band_size = max_band_size(
        likeness.signature_size, likeness.percent / 100, likeness.miss_rate
    )
    keys = band_keys(
        compute_signatures(shingles, offsets, likeness.signature_size, likeness.seed),
        band_size,
    )
    fingerprints = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    buckets = to_list_array(keys.reshape(-1), np.arange(len(offsets)) * keys.shape[1])
    return to_struct_array(
        n_shingles=np.diff(offsets), fingerprint=pa.array(fingerprints), buckets=buckets
    )


def _compute_shingle_records(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, likeness.shingle_words)
    shingle_lists = to_list_array(shingles.view(np.int64), offsets)
    return to_struct_array(
        size=np.diff(offsets),
        parity=parity_sketches(shingles, offsets),
        shingles=shingle_lists,
    )

"""URL filtering with static rules and a learned per-host tree of path templates. Uses only Spark expressions.

Paths are first normalized into shapes: numbers become `{n}` and hexadecimal ids become `{id}`. The tree
is then built top-down from the distinct shapes and their counts. A branch stays literal only if it is
frequent and its labels differ significantly from its siblings'. All other siblings are merged into a
`*` wildcard, along with their subtrees. A template is rejected if its purity (the fraction of labelled
pages that are good) is too low. Purity is smoothed towards the rest of the host, which is in turn
smoothed towards all labelled pages.

A URL is classified by traversing its host's tree, following literal branches where they match and `*`
otherwise, so the templates also cover unseen paths.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from shiftledger.llm.frames import unique_column_name, store
from shiftledger.scaling.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    "(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
)
_COUNT_COLUMNS = ("urls", "labelled", "good")
_NODE_KEY = ["host", "template"]
_BRANCH_KEY = [*_NODE_KEY, "segment"]


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, such as `example.org/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """A learned tree of URL path templates.

    Attributes:
        branches: `(host, template, segment, name)` of the literal branches, for each level that has any.
        templates: `(host, template, purity)` for each node where a training path ended.
        hosts: `(host, host_purity)`, the fallback for a host's unseen templates.
        base_purity: The fraction of all labelled pages that are good, the fallback for unseen hosts.
        levels: The maximum number of segments a path is split into.
    """

    branches: Mapping[int, DataFrame]
    templates: DataFrame
    hosts: DataFrame
    base_purity: float
    levels: int


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def learn_url_templates(
    pages: DataFrame,
    min_urls: int = 5,
    z_threshold: float = 2.58,
    smoothing: float = 5.0,
    max_depth: int = 8,
) -> TemplateTree:
    """Build the template tree from `(url, good)` rows; `good` is null for unlabelled pages.

    Args:
        min_urls: The minimum number of URLs a segment needs to stay literal.
        z_threshold: The z-score above which a branch's purity differs significantly from its siblings'.
        smoothing: The weight of the prior, as a pseudo-count of labelled pages.
        max_depth: The maximum tree depth. At the last level, the rest of the path is one segment.
    """
    url = col("url")
    shapes = pages.groupBy(
        url_host(url).alias("host"), _normalize_path(url_path(url)).alias("shape")
    ).agg(
        count("*").alias("urls"),
        count("good").alias("labelled"),
        count_if("good").alias("good"),
    )
    shapes = store(shapes.withColumn("template", lit("")))
    segments = split("shape", "/", max_depth)
    depth, num_labelled, num_good = shapes.agg(
        F.max(size(segments)), F.sum("labelled"), F.sum("good")
    ).first()
    branches = {}
    for level in range(depth or 0):
        shapes = shapes.withColumn("segment", get(segments, level))
        if not (
            literal_branches := store(
                _find_literal_branches(shapes, min_urls, z_threshold)
            )
        ).isEmpty():
            branches[level] = literal_branches
        shapes = (
            store(_extend_templates(shapes, literal_branches))
            if level in branches
            else _extend_templates(shapes, None)
        )
    base_purity = num_good / num_labelled if num_labelled else 1.0
    return TemplateTree(
        branches,
        *_compute_purities(shapes, base_purity, smoothing),
        base_purity,
        max_depth,
    )


def filter_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    min_purity: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` columns based on each row's `url`.

    The longest matching rule applies, with ties going to the first. If no rule matches, a URL is blocked
    when its template's purity is below `min_purity`. Null and malformed URLs get an empty host and path
    and are classified as usual. Long URLs are not truncated, duplicate rows are preserved, empty input
    gives empty output, and existing columns with the same names are overwritten.
    """
    leaf_col = unique_column_name(pages, "leaf")
    leaf = col(leaf_col)
    host = col("host")
    path = col("path")
    parsed_df = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    # Both join sides come directly from a shuffle, so adaptive query execution can split skewed partitions.
    shapes = parsed_df.select("host", _normalize_path(path).alias("shape")).distinct()
    leaves = _match_templates(shapes, tree).select(struct("*").alias(leaf_col))
    matched_df = parsed_df.join(
        leaves,
        (leaf["host"] == host) & (leaf["shape"] == _normalize_path(path)),
        "left",
    )

    matched_rule = lit(None).cast("struct<name: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.name))):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = when(is_match, rule_struct).otherwise(matched_rule)
    purity = coalesce(leaf["purity"], lit(tree.base_purity))
    verdict = coalesce(
        matched_rule["verdict"], when(purity < min_purity, BLOCK).otherwise(ALLOW)
    )
    new_columns = {
        "rule": matched_rule["name"],
        "verdict": verdict,
        "template": leaf["template"],
        "purity": purity,
    }
    return matched_df.withColumns(new_columns).drop(leaf_col)


def _normalize_path(path: Column) -> Column:
    """Strip leading and trailing slashes, and replace hexadecimal ids and numbers with placeholders."""
    return regexp_replace(
        regexp_replace(btrim(path, lit("/")), _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _find_literal_branches(
    shapes: DataFrame, min_urls: int, z_threshold: float
) -> DataFrame:
    """Return the branches that keep their literal `segment` instead of merging into the wildcard."""
    branches = _sum_counts(shapes.filter(col("segment") != ""), _BRANCH_KEY)
    frequent_branches = lookup_join(
        branches.filter(col("urls") >= min_urls),
        _sum_counts(branches, _NODE_KEY, "all_"),
        _NODE_KEY,
    )

    # Two-proportion z-test of a branch against its combined siblings; undefined if either has no labels.
    labelled = col("labelled")
    sibling_labelled = col("all_labelled") - col("labelled")
    pooled_purity = try_divide("all_good", "all_labelled")
    purity_diff = try_divide("good", labelled) - try_divide(
        col("all_good") - col("good"), sibling_labelled
    )
    variance = (
        pooled_purity
        * (1 - pooled_purity)
        * (try_divide(lit(1), labelled) + try_divide(lit(1), sibling_labelled))
    )
    return frequent_branches.filter(
        purity_diff * purity_diff > z_threshold**2 * variance
    ).select(*_BRANCH_KEY, col("segment").alias("name"))


def _extend_templates(
    shapes: DataFrame, literal_branches: DataFrame | None
) -> DataFrame:
    """Append the shape's `segment` to each template if it matches a literal branch, and `*` otherwise."""
    matched_df = (
        shapes.withColumn("name", lit(None))
        if literal_branches is None
        else lookup_join(shapes, literal_branches, _BRANCH_KEY)
    )
    next_segment = when(col("segment") == "", "").when(
        col("segment").isNotNull(), coalesce("name", lit("*"))
    )
    return matched_df.withColumn(
        "template", concat_ws("/", "template", next_segment)
    ).drop("segment", "name")


def _match_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Match each shape to its template in the tree, returning `(host, shape, template, purity)`."""
    shapes = shapes.withColumn("template", lit(""))
    segments = split("shape", "/", tree.levels)
    for level in range(tree.levels):
        shapes = _extend_templates(
            shapes.withColumn("segment", get(segments, level)), tree.branches.get(level)
        )
    scored_df = lookup_join(
        lookup_join(shapes, tree.templates, _NODE_KEY), tree.hosts, ["host"]
    )
    purity = coalesce("purity", "host_purity", lit(tree.base_purity))
    return scored_df.select("host", "shape", "template", purity.alias("purity"))


def _compute_purities(
    shapes: DataFrame, base_purity: float, smoothing: float
) -> tuple[DataFrame, DataFrame]:
    """Compute the smoothed fraction of good pages per template and per host."""

    def smooth_purity(good: Column, labelled: Column, prior: Column) -> Column:
        return (good + smoothing * prior) / (labelled + smoothing)

    templates = store(_sum_counts(shapes, _NODE_KEY))
    hosts = _sum_counts(templates, ["host"], "all_")
    good, labelled, all_good, all_labelled = map(
        col, ("good", "labelled", "all_good", "all_labelled")
    )
    host_prior = smooth_purity(
        all_good - good, all_labelled - labelled, lit(base_purity)
    )
    return (
        lookup_join(templates, hosts, ["host"]).select(
            *_NODE_KEY, smooth_purity(good, labelled, host_prior).alias("purity")
        ),
        hosts.select(
            "host",
            smooth_purity(all_good, all_labelled, lit(base_purity)).alias(
                "host_purity"
            ),
        ),
    )

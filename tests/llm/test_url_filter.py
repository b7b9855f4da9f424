"""Test URL rules and the template tree against reference implementations and on synthetic crawls."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shiftledger.llm import queries
from shiftledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    learn_url_templates,
)
from tests.llm.support import uses_python_worker, with_conflicting_columns, write_corpus
from tests.support import make_df, collect_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://Example.ORG",
    "http://example.org?x=/es/",
    "http://a.example.org/es/#top",
    "http://notexample.org/es/7",
    "http://example.org/en/12\n",
    "http://example.org/EN/1",
    "x://org/",
    "http://É.com/de/http://b.org/",
    "http://a.com:80/fr/",
    "http://a.com/fr/" + "9" * 30,
    "http://deep.net" + "/a//" * 5000,
]


def _reference_rule_match(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def _split_path(path):
    masked = re.sub(
        "(?<![0-9A-Za-z-])(?=[A-Fa-f-]*[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])",
        "{id}",
        path.strip("/"),
    )
    return re.sub("[0-9]+", "{n}", masked).split("/", 7)


def _differs_significantly(group, others):
    group, others = (
        [good for _, good in pages if good is not None] for pages in (group, others)
    )
    if not group or not others:
        return False
    pooled = sum(group + others) / len(group + others)
    diff = sum(group) / len(group) - sum(others) / len(others)
    return diff**2 > 2.58**2 * pooled * (1 - pooled) * (
        1 / len(group) + 1 / len(others)
    )


def _build_tree_node(pages):
    """Build a node from `(segments, good)` pairs: the labels of paths ending here, and the child nodes by name."""
    descendants = [page for page in pages if page[0]]
    children = defaultdict(list)
    for segment in {segments[0] for segments, _ in descendants}:
        group = [
            (segments[1:], good)
            for segments, good in descendants
            if segments[0] == segment
        ]
        siblings = [page for page in descendants if page[0][0] not in ("", segment)]
        children[
            (
                segment
                if not segment
                or (len(group) >= 5 and _differs_significantly(group, siblings))
                else "*"
            )
        ] += group
    labels = [good for segments, good in pages if not segments and good is not None]
    return labels, {name: _build_tree_node(group) for name, group in children.items()}


def _build_reference_tree(pages):
    """Fit a tree on `(url, good)` pairs and return a function that maps any URL to its template and purity."""
    by_host = defaultdict(list)
    for url, good in pages:
        host, path, _ = _reference_rule_match(url)
        by_host[host].append((_split_path(path), good))
    trees = {host: _build_tree_node(group) for host, group in by_host.items()}
    labels = [g for _, g in pages if g is not None]
    base_rate = sum(labels) / len(labels) if labels else 1

    def score_url(url):
        host, path, _ = _reference_rule_match(url)
        (node_labels, children), template = trees.get(host, ([], {})), ""
        for segment in _split_path(path):
            name = segment if not segment or segment in children else "*"
            (node_labels, children), template = (
                children.get(name, ([], {})),
                f"{template}/{name}",
            )
        host_labels = [good for _, good in by_host[host] if good is not None]
        prior = (sum(host_labels) - sum(node_labels) + 5 * base_rate) / (
            len(host_labels) - len(node_labels) + 5
        )
        return template, (sum(node_labels) + 5 * prior) / (len(node_labels) + 5)

    return score_url


@pytest.mark.parametrize("urls", ["supplied", EDGE_CASE_URLS, []])
def test_hosts_paths_rules_and_templates_match_reference(
    spark, data_dir, tmp_path, urls
):
    corpus_dir = (
        data_dir
        if urls == "supplied"
        else write_corpus(tmp_path, pages=enumerate(urls))
    )
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    verdicts = queries.url_verdicts(spark, corpus_dir)
    assert not uses_python_worker(verdicts)
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    is_good = {
        row["doc_id"]: row["quality"] > 0 and row["toxic"] != 1 for row in labels
    }
    id_matches = (
        re.search(r"/([0-9]+)(?:\.\w+|/)?\Z", _reference_rule_match(page["url"])[1])
        for page in pages
    )
    score_url = _build_reference_tree(
        [
            (page["url"], match and is_good.get(int(match[1])))
            for page, match in zip(pages, id_matches)
        ]
    )
    for page, (page_id, host, path, name, verdict, template, purity) in zip(
        pages, collect_rows(verdicts), strict=True
    ):
        *url_parts, rule = _reference_rule_match(page["url"])
        assert (page_id, host, path, name) == (
            page["page_id"],
            *url_parts,
            rule and rule.name,
        )
        assert (template, purity) == pytest.approx(score_url(page["url"]))
        assert verdict == (rule.verdict if rule else BLOCK if purity < 0.5 else ALLOW)


def test_unseen_path_scores_match_reference(spark):
    rng = random.Random(1)

    def generate_page(rare_segments):
        host = rng.choice(["a.net", "b.net", "c.net"])
        path = rng.choices(
            ["docs", "docs", "ads", "ads", "news", "7", "", rng.choice(rare_segments)],
            k=rng.randrange(4),
        )
        good = rng.random() < (0.1 if "ads" in path[:2] or host == "c.net" else 0.9)
        return f"https://{host}/{'/'.join(path)}", rng.choice([good, good, None])

    crawl = [generate_page("ghijklmnop") for _ in range(900)] + [
        (f"https://bad.net/g{'p' * n}", False) for n in range(40)
    ]
    urls = {generate_page("wxyz")[0] for _ in range(300)} | {
        "https://bad.net/zz",
        "https://a.net/b/c/d/e",
        "https://new.net/x",
    }
    tree = learn_url_templates(make_df(spark, "url string, good boolean", crawl))
    scored_df = filter_urls(make_df(spark, "url string", zip(urls)), tree)
    score_url = _build_reference_tree(crawl)
    results = {
        url: rest
        for url, *rest in collect_rows(
            scored_df, "url", "verdict", "template", "purity"
        )
    }
    assert results["https://bad.net/zz"][:2] == [BLOCK, "/*"] and len(tree.branches) > 1
    assert all(tuple(results[url][1:]) == pytest.approx(score_url(url)) for url in urls)


def test_templates_generalise_merge_and_block_bad_urls(spark):
    names = [first + second for first in "ghijklmn" for second in "pqrst"]
    url_patterns = {
        "shop.net/news/{number}.html": ("/*/*", True),
        "shop.net/blog/{name}": ("/*/*", True),
        "wiki.net/{name}": ("/*", True),
        "wiki.net/{name}/{number}": ("/*/*", True),
        "forum.net/{name}/posts": ("/*/posts", True),
        "forum.net/{name}/login": ("/*/login", False),
        "mixed.net/docs/{name}": ("/docs/*", True),
        "mixed.net/tag-{number}/": ("/tag-{n}", False),
        "mixed.net/{number:04d}abcdef-abcdef": ("/{id}", False),
        "spam.net/{name}": ("/*", False),
    }
    pages = [
        (
            f"https://{pattern.format(name=name, number=number)}",
            good if number % 2 else None,
            template,
            good,
        )
        for pattern, (template, good) in url_patterns.items()
        for number, name in enumerate(names)
    ]
    # A single bad URL is not enough to block a template, and an unlabelled template falls back to its host's prior.
    pages += [
        ("https://small.net/a", False, "/*", True),
        ("https://spam.net/a/b", None, "/*/*", False),
    ] * 2
    pages_df = make_df(
        spark, "url string, good boolean, expected string, allowed boolean", pages
    )
    tree = learn_url_templates(
        with_conflicting_columns(pages_df, "host", "shape", "template", "urls"),
        smoothing=20.0,
    )

    scored_df = filter_urls(
        with_conflicting_columns(pages_df, "host", "leaf", "shape", "verdict"), tree
    )
    assert collect_rows(scored_df, "url", "template", "verdict") == sorted(
        (url, template, ALLOW if good else BLOCK) for url, _, template, good in pages
    )
    assert {"leaf", "shape"} <= set(scored_df.columns)

    other_urls_df = make_df(
        spark, "url string", [("https://new.net/",), (f"https://spam.net/{names[0]}",)]
    )
    assert collect_rows(
        filter_urls(other_urls_df, tree, [UrlRule(ALLOW, "spam.net")]),
        "rule",
        "verdict",
    ) == [
        ("spam.net/", ALLOW),
        (None, ALLOW),
    ]

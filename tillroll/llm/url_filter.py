"""Page filtering based on URL allow/block rules and host reputation in the link graph."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import ascii_lower, null_to_empty
from tillroll.llm.joins import lookup_join
from tillroll.llm.link_graph import compute_host_reputation

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COMMENT_SCRIPT_OR_STYLE = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)"
_ANCHOR = r"(?i)<a\s[^<>]*+"
_LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]++)"""
_NOFOLLOW_REL = r"""(?i)\srel\s*+=\s*+(?:["'][^"']*)?\b(?:nofollow|ugc|sponsored)\b"""


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame,
    links: DataFrame | None = None,
    max_distrust: float = 0.05,
) -> DataFrame:
    """Allow or block each row of `pages` (page_id, url, html) by rule, falling back to reputation.

    A host is blocked if it is a blocked seed, or if its distrust exceeds both `max_distrust` and
    its trust. See `compute_host_reputation` for these scores and for `seeds` and `links`. By
    default, links are extracted from the pages. Returns `page_id`, `host`, `path`, `rule`,
    `verdict`, `trust` and `distrust`.

    A URL that is null or lacks `://` has an empty host and path, and is allowed like any unknown
    host. Null html has no links. Rows with null or duplicate ids each get a verdict. Other columns
    are ignored.
    """
    reputation = compute_host_reputation(
        extract_host_links(pages) if links is None else links, seeds
    )
    blocklist = (
        seeds.filter("NOT trusted")
        .select("host", F.lit(True).alias("listed"))
        .distinct()
    )
    host_lookup = reputation.join(blocklist, "host", "left").filter("host != ''")
    enriched = lookup_join(match_rules(pages, rules), host_lookup, ["host"], "left")
    is_blocked_host = F.col("listed") | (
        F.col("distrust") > F.greatest("trust", F.lit(max_distrust))
    )
    return enriched.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(is_blocked_host, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page's `page_id`, `host` and `path`, with the matching `rule` and its `verdict`.

    Both are null if no rule matches. The longest match wins, with ties broken by rule order.
    """
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_urls = pages.select(
        "page_id",
        _extract_host("url").alias("host"),
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2).alias("path"),
    )
    return parsed_urls.withColumn("fitting", best_match).select(
        "page_id", "host", "path", "fitting.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the `source` and `target` host of each page's links to other hosts.

    Links in comments and scripts, and those marked nofollow, ugc or sponsored, are excluded.
    """
    anchors = F.regexp_extract_all(
        F.regexp_replace("html", _COMMENT_SCRIPT_OR_STYLE, ""), F.lit(_ANCHOR), 0
    )
    outbound = F.filter(
        anchors, lambda tag: tag.contains("//") & ~tag.rlike(_NOFOLLOW_REL)
    )
    targets = F.transform(
        outbound, lambda tag: ascii_lower(F.regexp_extract(tag, _LINKED_HOST, 1))
    )
    links = pages.select(
        _extract_host("url").alias("source"),
        F.explode(F.array_distinct(targets)).alias("target"),
    )
    return links.filter("source != '' AND target != '' AND source != target")


def seeds_from_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    min_margin: int = 3,
) -> DataFrame:
    """Derive seeds (`host`, `trusted`) for a crawl that has no curated host list.

    A host is trusted if its rule-allowed pages outnumber its other pages by at least `min_margin`.
    It is blocked if its rule-blocked pages do, or if its name contains one of `blocked_words`.
    """
    hosts = (
        match_rules(pages, rules)
        .filter("host != ''")
        .groupBy("host")
        .agg(
            *(
                (
                    2 * F.count_if(F.col("verdict") == verdict) - F.count("*")
                    >= min_margin
                ).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
    )
    is_blocked = F.col(BLOCK)
    if blocked_words:
        word_pattern = "|".join(map(re.escape, blocked_words))
        is_blocked |= F.col("host").rlike(f"(?<![a-z])(?:{word_pattern})(?![a-z])")
    return hosts.filter(F.col(ALLOW) | is_blocked).select(
        "host", (~is_blocked).alias("trusted")
    )


def _extract_host(url_col: str) -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty(url_col), _HOST_AND_PATH, 1))

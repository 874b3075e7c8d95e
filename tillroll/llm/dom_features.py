"""DOM node features for the content model, based on markup and subtree text distribution."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Sequence

from tillroll.llm.dom import CHROME, HEADER, MAIN, TEXT_TAG, Node

_RATIO_BIN_EDGES = (0.001, 0.1, 0.3, 0.5, 0.7, 0.9, 0.999)
_LANDMARK_TAGS = ("aside", "footer", "nav")


def node_features(nodes: Sequence[Node]) -> list[tuple]:
    """Return a tuple of categorical feature values for each node."""
    total_chars = subtree_sums(nodes, [len(node.text) for node in nodes])
    non_link_chars = subtree_sums(
        nodes, [len(node.text) - node.link_chars for node in nodes]
    )
    hints = trusted_hints(nodes)
    in_boilerplate = propagate_flags(nodes, [hint == CHROME for hint in hints])
    in_main = propagate_flags(nodes, [hint == MAIN for hint in hints])
    in_header = propagate_flags(nodes, [hint == HEADER for hint in hints])
    is_candidate = [
        not boilerplate and (main or not header)
        for boilerplate, main, header in zip(
            in_boilerplate, in_main, in_header, strict=True
        )
    ]

    def sum_excluding_boilerplate(values: list[int]) -> list[int]:
        return subtree_sums(
            nodes, [value * flag for value, flag in zip(values, is_candidate)]
        )

    content_chars = sum_excluding_boilerplate(
        [len(node.text) - node.link_chars for node in nodes]
    )
    title_counts = sum_excluding_boilerplate(
        [node.tag == "h1" and size > 0 for node, size in zip(nodes, non_link_chars)]
    )
    article_counts = sum_excluding_boilerplate(
        [node.tag == "article" for node in nodes]
    )
    main_counts = sum_excluding_boilerplate([hint == MAIN for hint in hints])
    title_index = next(
        (i for i, node in enumerate(nodes) if node.tag == "h1" and title_counts[i]),
        None,
    )
    max_child_chars = [0] * len(nodes)
    paragraph_counts = [0] * len(nodes)
    for i, node in enumerate(nodes[1:], start=1):
        max_child_chars[node.parent] = max(
            max_child_chars[node.parent], content_chars[i]
        )
        paragraph_counts[node.parent] += (
            node.tag in ("p", TEXT_TAG) and non_link_chars[i] > 0
        )

    features = []
    for i, node in enumerate(nodes):
        hint, is_text = hints[i], node.tag == TEXT_TAG
        link_density_bin = _bin_ratio(
            total_chars[i] - non_link_chars[i], total_chars[i]
        )
        page_share_bin = _bin_ratio(content_chars[i], content_chars[0])
        title_relation = (
            None
            if title_index is None
            else "holds" if title_counts[i] else i >= title_index
        )
        has_children = i + 1 < len(nodes) and nodes[i + 1].parent == i
        first_child_tag = nodes[i + 1].tag if has_children else None
        features.append(
            (
                node.tag,
                hint,
                (is_text, link_density_bin),
                (node.tag, link_density_bin >= 6),
                (is_text, min(total_chars[i].bit_length() + 1, 12) // 2),
                (is_text, page_share_bin),
                (
                    is_text,
                    _bin_ratio(content_chars[i], content_chars[max(node.parent, 0)]),
                    bool(main_counts[0]),
                ),
                (
                    _bin_ratio(max_child_chars[i], content_chars[i]),
                    page_share_bin >= 4,
                    hint == MAIN,
                ),
                (hint, title_relation, node.tag == "h1"),
                (min(paragraph_counts[i], 4), title_relation == "holds"),
                (bool(main_counts[0]), in_main[i], main_counts[i] > (hint == MAIN)),
                (node.tag, first_child_tag, title_relation),
                (
                    min(article_counts[0], 2),
                    min(article_counts[i], 2),
                    node.tag == "article",
                ),
            )
        )
    return features


def trusted_hints(nodes: Sequence[Node]) -> list[str]:
    """Return node hints, overriding misleading ones on article wrappers, such as `has-sidebar`."""
    non_link_chars = subtree_sums(
        nodes, [len(node.text) - node.link_chars for node in nodes]
    )
    main_counts = subtree_sums(nodes, [node.tag == "main" for node in nodes])
    title_counts = subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    paragraph_counts = subtree_sums(nodes, [node.tag == "p" for node in nodes])
    hints = [node.hint for node in nodes]
    for i, node in enumerate(nodes):
        if node.hint in (CHROME, HEADER) and node.tag not in _LANDMARK_TAGS:
            if main_counts[i] or (
                title_counts[i]
                and paragraph_counts[i]
                and 2 * non_link_chars[i] > non_link_chars[0]
            ):
                hints[i] = MAIN if node.tag in ("article", "main") else ""
    return hints


def subtree_sums(nodes: Sequence[Node], values: Sequence[int]) -> list[int]:
    """Return the sum of `values` over each node and all its descendants."""
    sums = list(map(int, values))
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def propagate_flags(nodes: Sequence[Node], flags: Sequence[bool]) -> list[bool]:
    """Return whether the flag is set on each node or any of its ancestors."""
    propagated = list(flags)
    for i in range(1, len(nodes)):
        propagated[i] |= propagated[nodes[i].parent]
    return propagated


def _bin_ratio(numerator: int, denominator: int) -> int:
    return bisect(_RATIO_BIN_EDGES, numerator / denominator) if denominator else -1

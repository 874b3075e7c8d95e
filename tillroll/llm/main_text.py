"""Extract a page's main text with a conditional random field (CRF) over its DOM blocks.

Each node has one of three states: frame (an ancestor of the article), content or boilerplate.
Pairwise potentials couple each node's state to its parent's, so a one-word paragraph inside the
article is kept, while a long comment inside a boilerplate section is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.columns import with_struct_fields
from tillroll.llm.dom import CHROME, Node, parse_page
from tillroll.llm.dom_features import (
    propagate_flags,
    node_features,
    subtree_sums,
    trusted_hints,
)
from tillroll.llm.tree_crf import Forest, TreeCrf

FRAME, CONTENT, BOILERPLATE = range(3)

# A child's state must equal its parent's state or come later in the order above.
_ALLOWED_TRANSITIONS = np.triu(np.ones((3, 3), bool))
_BLOCK_SEPARATOR = "\n\n"


def fit_content_model(labelled_pages: Iterable[tuple[str, str]]) -> TreeCrf:
    """Fit the model on (html, main text) pairs, where blank lines separate the text's blocks."""
    pages, states = [], []
    for html, main_text in labelled_pages:
        pages.append(parse_page(html))
        states += _label_node_states(
            pages[-1], set(main_text.split(_BLOCK_SEPARATOR)) - {""}
        )
    if not pages:
        raise ValueError("the content model needs labelled pages")
    return TreeCrf.fit(_build_forest(pages), np.array(states), _ALLOWED_TRANSITIONS)


def sample_self_labelled_pages(
    pages: DataFrame, max_pages: int = 200, max_page_bytes: int = 200_000
) -> list[tuple[str, str]]:
    """Return (html, main text) pairs for a bounded sample of pages with a single `<article>`."""
    candidates = pages.select(F.make_valid_utf8("html").alias("html")).filter(
        F.col("html").contains("<article") & (F.octet_length("html") <= max_page_bytes)
    )
    # Downsample by hash first so that each task does not send a full-size sample.
    sample_key = F.pmod(F.xxhash64("html"), F.lit(1 << 52)) / (1 << 52)
    n_candidates = candidates.select(F.approx_count_distinct(sample_key)).first()[0]
    sampled = candidates.filter(sample_key * n_candidates < 2 * max_pages).distinct()
    labelled_pages = []
    for (html,) in sampled.orderBy(sample_key).limit(max_pages).collect():
        nodes = parse_page(html)
        chrome_mask = propagate_flags(
            nodes, [hint == CHROME for hint in trusted_hints(nodes)]
        )
        article_mask = [
            node.tag == "article" and not in_chrome
            for node, in_chrome in zip(nodes, chrome_mask)
        ]
        if sum(article_mask) == 1:
            flagged = zip(nodes, propagate_flags(nodes, article_mask), chrome_mask)
            blocks = [
                node.text
                for node, in_article, in_chrome in flagged
                if node.text and in_article and not in_chrome
            ]
            labelled_pages.append((html, _BLOCK_SEPARATOR.join(blocks)))
    return labelled_pages


def extract_main_text(
    pages: DataFrame,
    model: TreeCrf,
    min_probability: float = 0.5,
    html_col: str = "html",
) -> DataFrame:
    """Add `text`, the blocks of the full page classified as content, and its length `n_chars`.

    Blocks stay in document order and are separated by a blank line. No shuffle is required.

    Null or empty HTML and pages without an article produce an empty string. Rows are processed
    independently, including duplicates. Existing `text` and `n_chars` columns are replaced, and all
    other columns pass through.
    """

    def extract_batch(html_batch: pa.Array) -> Iterator[tuple]:
        trees = [parse_page(html) for html in html_batch.to_pylist()]
        is_content = iter(
            (
                model.marginals(_build_forest(trees))[:, CONTENT] >= min_probability
            ).tolist()
        )
        for nodes in trees:
            text = _BLOCK_SEPARATOR.join(
                node.text for node in nodes if next(is_content) and node.text
            )
            yield text, len(text)

    return with_struct_fields(
        pages, map_texts(html_col, "text string, n_chars long", extract_batch)
    )


def _build_forest(pages: Iterable[Sequence[Node]]) -> Forest:
    return Forest.of(
        ([node.parent for node in nodes], node_features(nodes)) for nodes in pages
    )


def _label_node_states(nodes: Sequence[Node], content_blocks: set[str]) -> list[int]:
    """Label each node. Ancestors of the smallest element containing all content are frames."""
    content_counts = subtree_sums(nodes, _label_content_leaves(nodes, content_blocks))
    states = [CONTENT if count else BOILERPLATE for count in content_counts]
    for node, count in zip(nodes[1:], content_counts[1:], strict=True):
        if (
            count == content_counts[0] > 0
            and not node.text
            and node.tag not in ("p", "h1")
        ):
            states[node.parent] = FRAME
    return states


def _label_content_leaves(
    nodes: Sequence[Node], content_blocks: set[str]
) -> list[bool]:
    """Flag leaves that match a content block, excluding duplicates in menus or adverts."""
    chrome_mask = propagate_flags(
        nodes, [hint == CHROME for hint in trusted_hints(nodes)]
    )
    non_chrome_texts = {
        node.text for node, in_chrome in zip(nodes, chrome_mask) if not in_chrome
    }
    return [
        node.text in content_blocks
        and not (in_chrome and node.text in non_chrome_texts)
        for node, in_chrome in zip(nodes, chrome_mask)
    ]

"""Parse an HTML page into a tree of block elements, with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

TEXT_TAG = "#text"
CHROME, HEADER, MAIN = "chrome", "header", "main"

# HTML block elements, headings, void elements, and elements that never contain prose.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe label noembed noframes noscript object script select
    style svg template textarea title video""".split()
)
# The open elements that a start tag closes, innermost first. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
    **dict.fromkeys(["tbody", "tfoot"], ["td", "th", "tr", "thead", "tbody"]),
    **dict.fromkeys(_HEADING_TAGS, sorted(_HEADING_TAGS)),
}

# Keywords in tags, roles, classes and IDs that suggest boilerplate or main content.
_ADVERT_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts publicidad publicite
    werbung""".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs byline comentarios comment commentaires commentlist
    comments complementary consent contentinfo cookie cookiebanner cookiebar cookies copyright
    dialog disclaimer discussion disqus foot footer form gdpr kommentare legal login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popular popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subnav subscribe tags toolbar topbar topnav trending widget""".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Words after these qualifiers describe a state or topic, as in "has-comments" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element or text node. `parent` is an index into the page's node list."""

    parent: int
    tag: str
    hint: str = ""
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    muted: bool = False
    linked: bool = False


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Tolerates any malformed markup.

    Character references are decoded, and whitespace within a text node is collapsed. Scripts,
    styles, form controls, hidden elements, inline ads, and a truncated tag or comment at the end
    of the page produce no text.
    """
    builder = _TreeBuilder()
    # The standard parser raises on unknown marked sections and on very long numeric references.
    builder.feed(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html).replace("<![", "<! [")
    )
    # Closing the parser would treat incomplete markup as text and take quadratic time.
    if not _MARKUP_START.match(builder.rawdata):
        builder.close()
    builder.end_run()
    return _collapse_wrappers(builder.nodes)


def _collapse_wrappers(nodes: list[Node]) -> list[Node]:
    """Remove unhinted divs that only wrap another div, so nesting depth alone is not a signal."""
    child_counts = Counter(node.parent for node in nodes)
    wrappers = {
        node.parent
        for node in nodes
        if node.tag == "div" and child_counts[node.parent] == 1
    }
    retained_nodes, index_map = [], {-1: -1}
    for i, node in enumerate(nodes):
        node.parent = index_map[node.parent]
        if i in wrappers and node.tag == "div" and not node.hint:
            index_map[i] = node.parent
        else:
            index_map[i] = len(retained_nodes)
            retained_nodes.append(node)
    return retained_nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_TAGS or "-" in tag and self._block_tag() != "p"
        if is_block:
            self._close_implied(tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        if tag == "a" == self._open[-1].tag:
            self.handle_endtag(tag)
        parent, attributes = self._open[-1], dict(attrs)
        words = _extract_role_words(tag, attributes)
        is_inline_advert = not is_block and not words.isdisjoint(_ADVERT_WORDS)
        is_ignored = (
            parent.muted
            or tag in _IGNORED_TAGS
            or is_inline_advert
            or _is_hidden(attributes)
        )
        hint = CHROME if attributes.get("aria-hidden") == "true" else _infer_hint(words)
        block_index = parent.block
        if is_block:
            block_index = len(self.nodes)
            self.nodes.append(Node(parent.block, tag, hint))
        is_link = tag == "a" and "href" in attributes or not is_block and hint == CHROME
        self._open.append(
            _OpenElement(tag, block_index, is_ignored, parent.linked or is_link)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._block_tag() in _HEADING_TAGS:
            tag = self._block_tag()
        if not self._open_tags[tag]:
            # As in a browser, an unmatched </br> is a line break and </p> an empty paragraph.
            if tag == "br":
                self.handle_data(" ")
            elif tag == "p" and not self._open[-1].muted:
                self.end_run()
            return
        while True:
            if (
                self._open[-1].block != self._open[-2].block
                and not self._open[-1].muted
            ):
                self.end_run()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.muted:
            self._run.append(data)
            self._run_link_chars += len(data.strip()) if parent.linked else 0

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._run_link_chars, len(text))
            self.nodes.append(
                Node(self._open[-1].block, TEXT_TAG, "", text, link_chars)
            )
        self._run, self._run_link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        parent = self._open[-1]
        # Blocks inside a form control or script fallback do not close the enclosing paragraph.
        if parent.muted and any(
            self._open_tags[ignored_tag] for ignored_tag in _IGNORED_TAGS
        ):
            return
        if not parent.muted:
            self.end_run()
        for implied_tag in ["p", *_IMPLIED_END_TAGS.get(tag, ())]:
            if self._block_tag() == implied_tag:
                self.handle_endtag(implied_tag)

    def _block_tag(self) -> str:
        return self.nodes[self._open[-1].block].tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )


def _extract_role_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    # A heading's ID is usually a slug of its text, like "related-work", and does not signal a role.
    role_attributes = [
        "class",
        "role",
        "itemprop",
        *([] if tag in _HEADING_TAGS else ["id"]),
    ]
    names = [tag, *(attributes.get(name) or "" for name in role_attributes)]
    # Likewise, a label longer than two words describes the content rather than the role.
    if len((label := attributes.get("aria-label") or "").split()) <= 2:
        names.append(label)
    return {
        word for name in " ".join(names).split() for word in _split_name_words(name)
    }


def _split_name_words(name: str) -> Iterator[str]:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    # Utility classes such as "text-center" only affect styling.
    if len(words) > 1 and words[0] == "text":
        del words[0]
    return takewhile(lambda word: word not in _QUALIFIERS, words)


def _infer_hint(words: set[str]) -> str:
    for hint, keywords in (
        (CHROME, _BOILERPLATE_WORDS),
        (HEADER, _HEADER_WORDS),
        (MAIN, _CONTENT_WORDS),
    ):
        if not words.isdisjoint(keywords):
            return hint
    return ""

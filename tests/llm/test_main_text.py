"""Test article extraction on synthetic pages that are not in the model's training data."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import TABLE_SCHEMAS, prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tillroll.llm import queries
from tillroll.llm.dom import parse_page
from tillroll.llm.dom_features import node_features
from tillroll.llm.main_text import extract_main_text, fit_content_model
from tillroll.llm.starter_pages import generate_starter_pages
from tillroll.llm.tree_crf import Forest

ONE = prose(1, 70)
TWO = prose(2, 50)
NOISE = prose(3, 25)
ARTICLE_HTML = (
    f"<h1>Fish &amp; chips</h1><p>{ONE}</p><p>Yes.</p><h2>More</h2><p>{TWO}</p>"
)
ARTICLE_TEXT = f"Fish & chips\n\n{ONE}\n\nYes.\n\nMore\n\n{TWO}"
UNCLOSED_TAGS_HTML = ARTICLE_HTML.replace("</p>", "<br>").replace("<p>", "<p><b>")
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)

LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section class=comments><article><p>{NOISE * 20}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>""",
    "named": f"""<div id=cookieBar>{NOISE}</div><div class="page has-sidebar"><div class=topnav>
        {MENU_HTML}</div><div class=post-content>{ARTICLE_HTML}</div><div id=sidebar>{NOISE}</div></div>""",
    "unmarked": f"""<div class=x1>{MENU_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div>
        <div class=x4><h3>Popular</h3>{MENU_HTML}</div></div><div class=x5>All rights reserved.</div>""",
    "unmarked comments": f"""<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>2 replies</h3>
        {f"<div><div><a href=/u>someone</a></div><p>{NOISE}</p></div>" * 2}</div>""",
    "title above": f"<nav>{MENU_HTML}</nav>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}</article>",
    "unmarked replies": f"""<main><article>{ARTICLE_HTML}</article><section><h2>Replies</h2>
        {f"<div><b>someone</b><p>{NOISE}</p></div>" * 2}</section></main>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Copyright</table>",
    "all in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{NOISE}</footer></form>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f"""<div class=ad-slot>{NOISE}</div><form><label>Mail</label><button>Go</button></form>
        <p hidden>{NOISE}</p><script>w("<p>x</p>")</script><aside>{NOISE}</aside><h2>""",
    )
    + f"<div class=share>{MENU_HTML}</div><div id=comments><p>{NOISE * 9}</p></div></article>",
    "unclosed": f"<nav>{MENU_HTML}</nav><article>{UNCLOSED_TAGS_HTML}",
    "topics as classes": f"""<nav>{MENU_HTML}</nav><article class="post tag-social category-legal">
        {ARTICLE_HTML}</article><div id=comments><p>{NOISE * 30}</p></div>""",
    "states as classes": f"""<nav>{MENU_HTML}</nav><div class="post has-comments no-ads">{ARTICLE_HTML}</div>
        <div id=comments><p>{NOISE * 30}</p></div>""",
    "styles as classes": f"""<div class=text-center><p>{NOISE}</p></div><nav>{MENU_HTML}</nav>
        <div>{ARTICLE_HTML}</div><div class=text-muted>All rights reserved.</div>""",
    "inline adverts": f"""<article>{ARTICLE_HTML.replace("Yes.", "Yes.<span class=ad>Buy</span>")}
        <ins class=adsbygoogle>{NOISE}</ins></article>""",
    "marked for screen readers": f"""<article>{ARTICLE_HTML}<div aria-hidden=true>{NOISE}</div>
        <div aria-label=Advertisement><p>{NOISE}</p></div></article>""",
    "other names": f"""<article>{ARTICLE_HTML}<ol class=commentlist><li><p>{NOISE}</ol>
        <div class=kommentare><p>{NOISE}</div><div><label>Mail</label><input></div></article>""",
    "unclosed link": f"<div><a href=/>Home<a href=/b>Shop</a><article>{ARTICLE_HTML}</article></div>",
    "cut short": f'<article>{ARTICLE_HTML}<a href="/next',
}


@pytest.fixture(scope="module")
def model():
    return fit_content_model(generate_starter_pages())


def extract_texts(spark, model, pages):
    pages_df = make_df(
        spark, [(n, None, page) for n, page in enumerate(pages)], TABLE_SCHEMAS["pages"]
    )
    return [row.text for row in sorted(extract_main_text(pages_df, model).collect())]


def test_extracts_only_article_text_from_common_layouts(spark, model):
    actual = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_extracts_most_blocks_correctly_from_held_out_pages(spark, model):
    pages, texts = zip(*generate_starter_pages(300, seed=1))
    expected, actual = (
        {block for text in page_texts for block in text.split("\n\n")}
        for page_texts in (texts, extract_texts(spark, model, pages))
    )
    assert len(expected & actual) > 0.97 * len(expected | actual)


def test_model_learns_from_custom_labels(spark):
    def make_page(seed):
        return f"<div><p>{prose(seed)}<pre>{prose(seed + 200)}</pre><p>{prose(seed + 99)}</div>"

    def make_text(seed):
        return f"{prose(seed)}\n\n{prose(seed + 99)}"

    no_code_model = fit_content_model(
        [(make_page(seed), make_text(seed)) for seed in range(1, 20)]
    )
    assert extract_texts(spark, no_code_model, [make_page(50)]) == [make_text(50)]


def test_extracts_text_from_edge_case_rows(spark, model):
    paragraphs = [prose(seed, 12) for seed in range(20_000)]
    cases = [
        *(
            (page, "")
            for page in (
                None,
                "",
                "<p> </p>",
                f"<nav>{MENU_HTML}</nav><footer>x</footer>",
            )
        ),
        *[
            (
                "<p>a&lt;b &#x1F600;\n\t un<i>bro</i>ken<br>line</p>",
                "a<b 😀 unbroken line",
            )
        ]
        * 2,
        ("<div>" * 5000 + ARTICLE_HTML, ARTICLE_TEXT),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = make_df(
        spark, [(None, None, page) for page, _ in cases], TABLE_SCHEMAS["pages"]
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "n_chars"), model
    )
    assert_rows_equal(
        result_df.select("text", "n_chars", "row"),
        [(t, len(t), "row") for _, t in cases],
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("one</p>two", ["one", "two"]),
        ("<p>one</br>two<br/>three", ["one two three"]),
        ("<h1>one</h2>two", ["one", "two"]),
        ("<p>fish &amp", ["fish &"]),
        ("<p>1 < 2 <", ["1 < 2 <"]),
    ],
)
def test_parses_malformed_markup_like_a_browser(markup, blocks):
    assert [node.text for node in parse_page(markup) if node.text] == blocks


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", '<a b="', "</"])
def test_ignores_long_unterminated_trailing_markup(unfinished):
    assert [
        node.text for node in parse_page("one" + unfinished * 50_000) if node.text
    ] == ["one"]


HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <div </div> <svg> <a-b> <br/> <![x <!-- &#99 hidden > x".split()
)


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "9" * 5000])).map("".join))
def test_arbitrary_markup_parses_to_a_tree(markup):
    nodes = parse_page(markup)
    assert all(node.parent < index for index, node in enumerate(nodes))
    assert len(node_features(nodes)) == len(nodes)


def test_message_passing_matches_brute_force_marginals():
    parents = [-1, 0, 0, 1, 1, 4]
    log_potentials = np.random.default_rng(0).normal(size=(6, 3, 3))
    expected = np.zeros((6, 3, 3))
    for states in product(range(3), repeat=6):
        edges = range(6), [(*states, 0)[parent] for parent in parents], states
        expected[edges] += np.exp(log_potentials[edges].sum())
    forest = Forest.of([(parents, [()] * 6)] * 2)
    actual = forest.edge_marginals(np.concatenate([log_potentials] * 2))
    assert actual == pytest.approx(np.concatenate([expected / expected[0].sum()] * 2))


def test_extracts_exact_article_text_from_sample(spark, sample):
    def extract_article(page):
        parts = re.split("<h1>|<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = queries.read_table(spark, sample, "pages").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, sample), expected)

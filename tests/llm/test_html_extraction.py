"""Tests for main text extraction from synthetic HTML pages, both per page and by host-level consensus."""

import html
import re

import pytest

from gradeworks.llm import queries
from gradeworks.llm.html_blocks import Page
from gradeworks.llm.html_extraction import extract_main_text, select_content_paths
from tests.llm.samples import with_conflicting_columns
from tests.support.frames import assert_rows, make_df, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LONG_TEXT = "Many words of a long side text. " * 30


def own_text(markup):
    page = Page(markup)
    return page.text(page.best()) if page.best() else ""


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("plain  text\n", "plain text"),
        (
            "<p>un<b>bro</b>ken<br>line<p>next &amp;amp; &#233;&lt;p&gt; &copy",
            "unbroken line next &amp; é<p> ©",
        ),
        (
            "<P title='a>b'>1 < 2<!-- <p>no --></P><script>s='</p>'</SCRIPT ><style>p{}</style>",
            "1 < 2",
        ),
        (
            "<title>no</title><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div>e",
            "a b c d e",
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p>Body</article>",
            "Title Body",
        ),
        (
            f"<main><p>Body<div class='top-ad'>{LONG_TEXT}</div><p>more<form>{LONG_TEXT}</form></main>",
            "Body more",
        ),
        (
            f"<article>Body</article><section id=userComments><article>{LONG_TEXT}</article></section>",
            "Body",
        ),
        (
            f"<div class='has-sidebar'><p>Body</p><aside>{LONG_TEXT}</aside></div><footer>{LONG_TEXT}</footer>",
            "Body",
        ),
        (
            f"<div role=dialog>{LONG_TEXT}</div><p hidden>no<p style='display: none'>no<p>Body",
            "Body",
        ),
        (
            f"<div><a href=x>{LONG_TEXT}</a></div><div><p>Body with <a href=y>a link</a></div>",
            "Body with a link",
        ),
        (f"<form>{LONG_TEXT}<article>Body</article></form>", "Body"),
        (f"<div class=content-sidebar-wrap><main>Body</main>{LONG_TEXT}</div>", "Body"),
        ("<nav>only a menu</nav><p> <!-- never closed", ""),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert own_text(markup) == expected


def test_merges_body_split_by_ads():
    parts = f"<div class=story-text>{LONG_TEXT}</div><div class=ad>Buy</div><h2>Later</h2><div class=story-text>End.</div>"
    assert (
        own_text(f"<div>{parts}<div class=z>Side.</div></div>")
        == f"{LONG_TEXT}Later End."
    )


@pytest.mark.parametrize("box", ["div class=row", "article class=post"])
def test_does_not_merge_sibling_layout_containers_or_articles(box):
    tag = box.split()[0]
    assert (
        own_text(f"<{box}>{LONG_TEXT}</{tag}><{box}>Something else.</{tag}>")
        == LONG_TEXT.strip()
    )


@pytest.mark.parametrize(
    "template, opening",
    [
        (
            "<div class=post><h1>Title</h1><p>Lead.<div class=z>Side.</div><div class=entry>{}</div>",
            "Title Lead. ",
        ),
        (
            "<main><div><h1>Title</h1></div><div><div class=entry>{}</div></div></main>",
            "Title ",
        ),
        ("<h1>Site</h1><main><div class=entry>{}</div></main>", ""),
        (
            "<main><h1>Section</h1><div class=entry><h1>Title</h1>{}</div></main>",
            "Title ",
        ),
    ],
)
def test_includes_article_headline_before_body(template, opening):
    assert own_text(template.format(LONG_TEXT)) == opening + LONG_TEXT.strip()


@pytest.mark.parametrize(
    "flood", ["<div>", "<b>", "<", "<a x='", "</p>", "<p><b>", "&#"]
)
def test_parses_repeated_malformed_markup_in_linear_time(flood):
    assert own_text("<article>Body</article><nav>" + flood * 100_000) == "Body"


def test_host_consensus_overrides_page_heuristic(spark, tiny_limits):
    def make_page(page_id, article, sidebar):
        return f"<div class='w'><div class='k{page_id} b'><p>{article}</div><div class='z'><p>{sidebar}</div></div>"

    misleading_html = make_page(9, "Short.", LONG_TEXT)
    rows = [
        (
            page_id,
            f"https://www.a.example/{page_id}",
            make_page(page_id, LONG_TEXT, "Side."),
        )
        for page_id in range(5)
    ]
    rows += [
        (5, "HTTP://user@A.example:80", misleading_html),
        (6, "https://b.example/", misleading_html),
        (7, None, misleading_html),
    ]
    rows += [(8, "https://a.example/", "<section>Another template</section>")]
    pages = make_df(spark, rows, PAGES_SCHEMA)
    assert_rows(select_content_paths(pages), [("a.example", ["body>div.w>div.b.k0"])])
    expected = dict.fromkeys(range(8), LONG_TEXT.strip()) | {
        5: "Short.",
        8: "Another template",
    }
    assert_rows(extract_main_text(pages).select("page_id", "text"), expected.items())


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "no url", "<p>a")] * 2,
        (3, "//h", "<p>b " * 100_000),
    ]
    result = extract_main_text(
        with_conflicting_columns(
            make_df(spark, rows, PAGES_SCHEMA), "text", "paths", "path"
        )
    )
    expected = [(None, ""), (1, ""), (2, "a"), (2, "a"), (3, " ".join("b" * 100_000))]
    assert_rows(
        result.select("page_id", "text", "host"), [(*row, "extra") for row in expected]
    )
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()


def test_query_matches_reference_on_sample_data(spark, small_dir):
    expected = []
    for page in read_table_rows(small_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.html_extraction(spark, small_dir), expected)

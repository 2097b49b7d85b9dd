"""Tests that articles are extracted in full without boilerplate. All pages built here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm import queries
from tallyline.llm.html_extraction import extract_main_text
from tallyline.llm.page_layout import PageLayout
from tests.llm.support import collect_by_id, read_sample_rows

STORY_HTML = "<h1>Title</h1><p>The body of the story.</p>"
STORY_TEXT = "Title The body of the story."


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return [
        row.text
        for _, row in sorted(
            collect_by_id(extract_main_text(pages_df), "page_id").items()
        )
    ]


@pytest.mark.parametrize(
    "source, text",
    [
        ("", ""),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="endless reference"),
        ("a < b &amp; c&nbsp;&#x263A; &lt;p&gt; &am", "a < b & c ☺ <p> &am"),
        (
            "<P>un<B>broken<br>line<p>next</b>\n\t one<ul><li>a<li>b</ul>",
            "unbroken line next one a b",
        ),
        (
            '<p title="a > b">x<script>"</p><p>no"</script><!-- <p>no -->y<style>p{}</style>',
            "xy",
        ),
        (
            "<p>kept</div></span> too<p hidden>no<p style='display: none'>no<p>cut <a href='",
            "kept too cut",
        ),
        (
            f"<header><h1>Site</h1></header><nav>Menu</nav>{STORY_HTML}<aside>Side</aside><footer>End",
            STORY_TEXT,
        ),
        (
            f"<div id=cookie-bar>OK?</div>{STORY_HTML}<div class='x comments'><p>First!</p></div>",
            STORY_TEXT,
        ),
        (
            f"<p>Notice</p><article>{STORY_HTML}<div class=ad>Buy</div><form>Mail</form></article>",
            STORY_TEXT,
        ),
        (
            f"<article>{STORY_HTML}<article>A comment</article></article><article>Teaser</article>",
            STORY_TEXT,
        ),
        (
            "<article><header><h1>Title</h1></header>The body of the story.</article>",
            STORY_TEXT,
        ),
        (
            f"<div id=site-header><h1>Site</h1></div><header class=entry-header>{STORY_HTML}",
            STORY_TEXT,
        ),
        (
            f"<body class=sidebar><form><div class=nav-wrap>{STORY_HTML}</div></form></body>",
            STORY_TEXT,
        ),
        (
            f"<div>{STORY_HTML}<ul><li><a>More</a><li><a>Links</a></ul></div><div>Weather</div>",
            STORY_TEXT,
        ),
    ],
)
def test_extracts_main_text_without_template(source, text):
    assert PageLayout(source).main_text(()) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</i>", "<a x='", "<!--", "<", "<p><span>", "<script "]
)
def test_parses_large_amounts_of_unclosed_markup(piece):
    assert PageLayout("start " + piece * 50_000).main_text(()).startswith("start")


@given(
    st.lists(
        st.sampled_from("< > / ' = ! p h1 article main a li &".split())
        | st.text(max_size=3)
    )
)
def test_arbitrary_input_yields_whitespace_normalized_text(fragments):
    layout = PageLayout("".join(fragments))
    text = layout.main_text(layout.subtrees())
    assert text == " ".join(text.split())


def test_removes_unlabelled_blocks_only_when_repeated_on_same_host(spark):
    def build_page(page_id):
        return (
            f"<div class=x{page_id}>Welcome to <b>our</b> site</div><h1>Title {page_id}</h1>"
            f"<p>Story <b>our</b> {page_id}</p><div>Offer {page_id % 2}</div>"
            f"<div><h3>Readers say</h3><div>Opinion {page_id}</div></div><p>All rights reserved</p>"
        )

    pages = [
        (f"https://{'A' if n % 2 else 'a'}.example/{n}", build_page(n))
        for n in range(8)
    ]
    pages += [
        ("http://b.example", build_page(0)),
        (None, build_page(0)),
        ("no url", build_page(0)),
        ("//a.example", None),
    ]
    full_text = "Welcome to our site Title 0 Story our 0 Offer 0 Readers say Opinion 0 All rights reserved"
    assert extract_texts(spark, pages) == [
        f"Title {n} Story our {n}" for n in range(8)
    ] + [full_text] * 3 + [""]


def test_duplicate_articles_and_shared_paragraphs_are_not_boilerplate(spark):
    duplicates = [
        ("http://a.example", f"<!-- {n} --><div>{STORY_HTML}</div>") for n in range(9)
    ]
    articles = [
        STORY_HTML if n < 4 else f"<h1>T{n}</h1><p>Own {n}</p>" for n in range(9)
    ]
    near_duplicates = [
        ("http://b.example", f"<div>{article}</div><aside>{n}</aside>")
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, duplicates + near_duplicates) == [STORY_TEXT] * 13 + [
        f"T{n} Own {n}" for n in range(4, 9)
    ]


def test_extracts_articles_from_sample_pages(spark, large_tables):
    actual = collect_by_id(queries.page_texts(spark, large_tables), "page_id")
    for page in read_sample_rows(large_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected_text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.pop(page["page_id"])[1:] == (
            page["url"],
            expected_text,
            len(expected_text),
        )
    assert not actual

"""Test main-text extraction on synthetic HTML pages built around a known article."""

import html
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from civicflow.llm.main_text import extract_main_text, extract_page_text
from civicflow.llm.queries import page_texts
from tests.llm.corpora import generate_text, table, with_conflicting_columns

BLOCKS = [
    "A headline",
    *(" ".join(generate_text(n, 60).split()) for n in range(3)),
    "So.",
    "The end.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>\n" for block in BLOCKS[1:]
)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
HTML_FRAGMENTS = "< > </ <! <![ -- &# ; 9 x p a div td nav class = ' <p> <a>"

# Reader comments and notices are synthetic test data.
COMMENT_HTML = f"<p>{generate_text(9, 400)}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"<footer>Posted today</footer></article><section class='comments'><article>{COMMENT_HTML}</article>"
    "</section></main><aside>Elsewhere</aside><footer>© Site</footer>",
    "named boxes": f"<div id='topMenu'>Home</div><div class='cookie-notice'>{generate_text(8)}</div>"
    f"<div class='post has-comments'>{ARTICLE_HTML}</div><div id='comments'>{COMMENT_HTML}</div>",
    "nameless boxes": f"<div class='a'><ul>{NAV_LINKS_HTML}</ul></div><div class='b'>Sale ends soon</div>"
    f"<div class='c'>{ARTICLE_HTML}</div><div class='d'><p>About us, in brief</p></div>Imprint",
    "teasers": f"<div class='story'>{ARTICLE_HTML}</div><article><h3>Next week</h3>More news</article>",
    "main part": f"<div>{COMMENT_HTML}</div><main>{ARTICLE_HTML}</main>",
    "table": f"<table><tr><td class='l'><ul>{NAV_LINKS_HTML}</ul>Weather: fine<td class='r'>{ARTICLE_HTML}</table>",
    "all in a form": f"<form><div class='sidebar-layout'>{ARTICLE_HTML}<div role='navigation'>Next</div>"
    "</div><form><label>Search</label><input><button>Go</button></form></form>",
    "interrupted": "<div class='story'>"
    + "<div class='ad'>Buy now</div><script>let p = '</p>';</script><!-- <p>old</p> -->".join(
        f"<div class='part'>{block}<span hidden>secret</span></div>" for block in BLOCKS
    )
    + "</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout: str):
    page = f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a &amp;lt;\n\t b&nbsp;&#x1F600; <b>c</b>d</p>", "a &lt; b 😀 cd"),
        ("<p><b>one<br><p>two<ul><li>three<li>four</ul>", "one\ntwo\nthree\nfour"),
        (
            "<p title='a > b'>1 < 2, see <a href='/'>this</a></p></div>",
            "1 < 2, see this",
        ),
        ("<article><header><h1>Title</h1>By me</header><p>Hi.</article>", "Title\nHi."),
        (
            "<h2 id='related'>Related</h2><pre><i class='comment'># one</i></pre>",
            "Related\n# one",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav>only furniture</nav><script>never closed", ""),
    ],
)
def test_extracts_text_from_small_pages(page: str, text: str):
    assert extract_page_text(page) == text


def test_keeps_short_block_between_long_text_blocks():
    divs = zip("abcde", ["Top", BLOCKS[1], "A caption", BLOCKS[2], "Bottom"])
    page = "".join(f"<div class='{css_class}'>{text}</div>" for css_class, text in divs)
    assert extract_page_text(page) == f"{BLOCKS[1]}\nA caption\n{BLOCKS[2]}"


@pytest.mark.parametrize(
    "teaser",
    ["<h1>Next week</h1>More news", generate_text(7, 70)],
    ids=["headline", "a quarter"],
)
def test_teaser_does_not_replace_main_content(teaser: str):
    story_html = f"<div class='story'>{ARTICLE_HTML}</div>"
    teaser_html = f"<article>{teaser}</article>"
    for page in (story_html + teaser_html, teaser_html + story_html):
        assert "\n".join(BLOCKS) in extract_page_text(page)


@pytest.mark.parametrize("tag", ["article", "main"])
def test_ignores_semantic_tag_with_little_text(tag: str):
    assert extract_page_text(
        f"<{tag}><h1>Welcome</h1></{tag}><div>{ARTICLE_HTML}</div>"
    ) == "\n".join(BLOCKS)


def test_trims_boilerplate_inside_article_but_keeps_headline():
    divs = zip("abcd", ["Top", *ARTICLE_HTML.split("</h1>"), "Bottom"])
    page = "".join(f"<div class='{css_class}'>{text}</div>" for css_class, text in divs)
    assert extract_page_text(f"<article>{page}</article>") == "\n".join(BLOCKS)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " ", "9" * 5000])))
def test_malformed_html_yields_normalized_lines(fragments: list[str]):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--x", '<a b="', "</", "<script ", "<p class=aaaa"]
)
def test_unclosed_markup_does_not_take_quadratic_time(unclosed: str):
    assert extract_page_text(f"<p>Text</p>{unclosed * 200_000}") == "Text"


def test_handles_edge_case_rows(spark: SparkSession):
    long_text = "\n".join(f"Paragraph {n}." for n in range(20_000))
    long_page = "<div>" + long_text.replace("\n", "<div>")
    rows = [(1, None, None), (2, "u", ""), (2, "u", ""), (None, "v", long_page)]
    column_types = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "text": pa.int32(),
    }
    actual = extract_main_text(
        with_conflicting_columns(table(spark, rows, **column_types))
    ).collect()
    assert actual == [(1, None, ""), (2, "u", ""), (2, "u", ""), (None, "v", long_text)]
    assert extract_main_text(table(spark, [], **column_types)).collect() == []


def test_page_texts_query_on_sample_data(spark: SparkSession, sample_data: Path):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = sample_data / "sf0.01"
    assert set(page_texts(spark, str(data_dir)).collect()) == {
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in pq.read_table(data_dir / "pages.parquet").to_pylist()
    }

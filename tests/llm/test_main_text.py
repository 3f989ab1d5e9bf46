"""Round-trip tests for main-text extraction: articles embedded in page layouts must be extracted intact."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobtrail.llm import jobs
from jobtrail.llm.main_text import extract_main_text, extract_main_blocks
from jobtrail.llm.tables import read_table
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_df

ARTICLE_PARAGRAPHS = [
    f"Paragraph {n} goes on, and on, with enough words to be taken for prose by any reader."
    for n in range(4)
]
A, B, C, D = (f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
ARTICLE_HTML = A + B + C + D
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A link to another story, with a long title, number {n}</a>'
    for n in range(9)
)
COMMENT_HTML = "<p>" + "I disagree, strongly, at length, " * 40 + "</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Legal</footer>",
    "nameless": f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Printed today</div>",
    "longer comments": f'<div class="post">{ARTICLE_HTML}</div><div id="userComments"><article>{COMMENT_HTML}</article></div>',
    "comments by their heading": f"<div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3><div>{COMMENT_HTML}</div></div>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{COMMENT_HTML}</article></section></article>",
    "nameless neighbours": f"<p>We use cookies.</p><div><h1>{ARTICLE_PARAGRAPHS[0]}</h1>{B}{C}{D}</div><div>{A}{B}</div>",
    "furniture inside": f'<article>{A}<div class="ad-slot">Buy</div>{B}<aside>{COMMENT_HTML}</aside>{C}<ul>{LINKS_HTML}</ul>'
    f'<form><p>Sign up</p></form><p hidden>x</p><p style="display: none">x</p>{D}</article>',
    "split by an advert": f'<div class="part">{A}{B}{C}</div><div class="promo">Buy</div><div class="part">{D}</div>',
    "nested sections": f"<div><section><div>{A}{B}{C}</div></section><section><div>{D}</div></section></div>",
    "loose siblings": f"<div>{A}<div>{B}{C}</div>{D}</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{'<br><br>'.join(ARTICLE_PARAGRAPHS)}<tr><td>Imprint</table>",
    "wrapped in a form": f'<body class="has-sidebar"><form><div class="with-nav"><main>{ARTICLE_HTML}</main></div></form>',
    "wrapped without a landmark": f'<form><div class="layout-sidebar"><div id="content">{ARTICLE_HTML}</div></div></form>',
    "named for its layout": f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "unclosed": "<DIV CLASS=story>"
    + "".join(f"<P><b>{paragraph}" for paragraph in ARTICLE_PARAGRAPHS),
    "unseen text": f'<script>"<p>x</p>"</script><!-- <p>y</p> --><div title="a>b">{ARTICLE_HTML}<style>p{{}}</style></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == ARTICLE_PARAGRAPHS


def test_handles_inline_markup_html_entities_and_short_blocks():
    page = "<article><h1>T</h1><p>un<i>broken</i> &amp;lt; a < b&nbsp;\n &#x1F600; <a href=x>link</a><ul><li>1<li>2"
    assert extract_main_blocks(page) == [
        "T",
        "unbroken &lt; a < b \U0001f600 link",
        "1",
        "2",
    ]


def test_selects_first_article_on_tie():
    assert extract_main_blocks("<article>one</article><article>two</article>") == [
        "one"
    ]


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</p>", "<a href='", "<", "<!--", "<li>x", "&#1", "9"]
)
def test_repetitive_input_avoids_stack_overflow_and_quadratic_runtime(unit):
    assert extract_main_blocks("<p>text</p>&#" + unit * 30_000)[0] == "text"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &#x;!-",
                "a",
                "p",
                "li",
                "td",
                "div",
                "nav",
                "script",
                "article",
                "h1",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(parts):
    assert all(
        block and block == block.strip()
        for block in extract_main_blocks("".join(parts))
    )


def test_page_articles_extracts_every_sample_article(spark, sample_dir):
    expected = []
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_sorted_tuples(jobs.page_articles(spark, sample_dir)) == sorted(expected)


def test_handles_edge_case_pages_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<nav>only a menu</nav>"),
        (3, "a<p>b"),
        (3, "a<p>b"),
        (4, "long " * 400_000),
    ]
    result_df = extract_main_text(
        make_df(spark, "pages", rows).withColumn("text", lit(7))
    ).select("page_id", "text")
    assert to_sorted_tuples(result_df) == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "a\nb"),
        (3, "a\nb"),
        (4, rows[-1][1].strip()),
    ]

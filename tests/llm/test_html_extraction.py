"""Tests for main-text extraction from HTML. All pages and user comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sprintloom.llm.html_extraction import extract_main_text, extract_page_text
from sprintloom.llm.queries import page_main_text
from tests.llm.corpora import make_documents_df
from tests.support import sort_rows, collect_sorted_rows

FIRST_PARAGRAPH = "The harbour reopened on Monday, three weeks after the storm. Fishers, who had waited, went out at dawn."
SECOND_PARAGRAPH = "Repairs cost less than feared, the council said. More work, mainly on the pier, follows in spring."
COMMENT = "I was there, and it was much worse than this says. Nobody asked us, as usual; nobody ever does."
LINKS = "<a href=/>Home</a> <a href=/news>News, sport, weather</a>"
BODY = f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}<h2>Costs</h2><ul><li>Pier<li>Wall</ul><p>Yes.<p>{SECOND_PARAGRAPH}</p>"
EXPECTED_ARTICLE = "\n\n".join(
    ["Harbour", FIRST_PARAGRAPH, "Costs", "Pier", "Wall", "Yes.", SECOND_PARAGRAPH]
)

LAYOUTS = {
    "declared by tags": f"""<header><h1>Daily</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <aside><p>{COMMENT}</aside><form><p>Write to us.<textarea><p>x</textarea></form></article></main>
        <footer><p>{COMMENT}</footer>""",
    "declared by names": f"""<div class="page has-sidebar"><div id=cookieNotice><p>{COMMENT}</div>
        <div class=post>{BODY}<div class="ad-slot">Buy now.</div></div></div><div id=comments><p>{COMMENT}</div>""",
    "not declared at all": f"""<div class=x>{LINKS}</div><div class=y>We use cookies.</div><div class=z>{BODY}
        <div class=q>Buy now</div><ol><li>{LINKS}</ol></div><div class=w><p>All rights reserved.</div>""",
    "one path for everything": f"<div><p>Welcome</div><div>{BODY}</div><div><p>All rights reserved.</div>",
    "more comments than article": f"<div>{BODY}</div><section>{f'<div><b>Ann</b><p>{COMMENT}</div>' * 9}</section>",
    "comments in the article": f"<article>{BODY}<div><h3>Your say</h3>{f'<article><p>{COMMENT}</article>' * 9}",
    "a layout table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "no wrapper": f"<div>{LINKS}</div>{BODY}<div>All rights reserved.</div>",
    "a heading of its own": "<article>"
    + BODY.replace("<h1>Harbour</h1>", "<header><h1>Harbour</h1>By Ann</header>"),
    "unseen parts": f"""<head><title>a<b</title><style>p{{}}</style><script>x="</p><p>no"</script></head>
        <article>{BODY}<!-- <p>no --><p hidden>no<p style="display: none">no<p><svg><text>no</text></svg></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_ARTICLE


def test_includes_lead_and_continuation_but_excludes_trailing_comments():
    page = f"""<div class=a><h1>Daily</h1><ul>{"<li><a href=/>Menu</a>" * 5}</ul></div><div class=b><h1>Harbour</h1>
        <div class=c>{FIRST_PARAGRAPH}</div><div class=d><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div><div class=e>Buy now.</div>
        <div class=f><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div class=g><h3>Your say</h3><p>{COMMENT}<p>{COMMENT}</div></div>"""
    assert extract_page_text(page).split("\n\n") == [
        "Harbour",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_decodes_entities_strips_inline_tags_and_normalizes_whitespace():
    page = "<p title='a>b'> 1 &lt;b&gt;\n\t2 < 3 &amp;amp; &#x1F600;&nbsp;x<B>y</b><a href=z>z</a><br>next<br> <br>new"
    assert extract_page_text(page) == "1 <b> 2 < 3 &amp; 😀 xyz next\n\nnew"


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values()))
            + list("<>'\"=&#/")
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert (
        all(block == " ".join(block.split()) != "" for block in text.split("\n\n"))
        or text == ""
    )


def test_handles_edge_cases_and_long_or_deeply_nested_pages(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS}</nav>", ""),
        (None, "plain", "plain"),
    ]
    cases += [(4, BODY, EXPECTED_ARTICLE)] * 2 + [
        (5, "<div>" * 20_000 + "deep", "deep"),
        (6, f"&#{'9' * 5_000};", "�"),
    ]
    cases.append(
        (7, f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n\n".join([FIRST_PARAGRAPH] * 20_000))
    )
    schema = "page_id bigint, html string, text string"
    extracted_df = extract_main_text(
        make_documents_df(spark, ((*case[:2], "replaced") for case in cases), schema)
    )
    assert collect_sorted_rows(
        extracted_df, "page_id", "html", "text", "n_chars"
    ) == sort_rows((*row, len(row[2])) for row in cases)
    assert extract_main_text(make_documents_df(spark, [], schema)).count() == 0


def test_query_extracts_article_element_from_sample_pages(
    spark, small_dir, sample_rows
):
    expected = []
    for page in sample_rows("pages"):
        paragraphs = re.split(
            "<p>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_main_text(spark, small_dir)) == sorted(expected)

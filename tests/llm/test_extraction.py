"""Test main-text extraction on synthetic pages with various layouts and on the sample pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import assert_rows, documents, generate_text
from tests.support import to_sorted_tuples
from trialframe.llm.extraction import extract_main_text, extract_page_text
from trialframe.llm.reports import main_text_report

BLOCKS = [
    "A headline",
    generate_text(0, 70),
    "A subheading",
    generate_text(1, 45),
    "First point",
    "Second point",
    generate_text(2, 60),
    "End.",
]
ARTICLE = "\n\n".join(BLOCKS)
PARTS = {
    "headline": f"<h1>{BLOCKS[0]}</h1>",
    "body": "<p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><blockquote>{}</blockquote><p>{}</p>".format(
        *BLOCKS[1:]
    ),
    "links": "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 8)}</a>' for i in range(30))
    + "</ul>",
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS[1:]),
    "notice": generate_text("notice", 25),
    "comments": "".join(
        f'<div id="c{i}"><b>Someone</b><p>{generate_text(i, 40)}</p></div>'
        for i in range(25)
    ),
}
LAYOUTS = {
    "semantic tags": "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header>{headline}</header>{body}"
    "<aside>{notice}</aside><footer>{notice}</footer></article><section>{comments}</section></main><div>{notice}</div>",
    "labelled divs": '<div class="page has-sidebar"><div id="cookie-bar">{notice}</div><div class="post">{headline}'
    '<div class="entry-content">{body}<div class="ad-slot">{notice}</div></div>'
    '<div id="comments">{comments}</div></div>',
    "unlabelled divs": '<div class="qa">{links}</div><div class="qb">{notice}</div>'
    '<div class="qc">{headline}{body}</div><div class="qd">{comments}</div><div class="qe"><p>{notice}</p></div>',
    "bare divs": "<div>{links}</div><div><div><p>{notice}</p></div><div>{headline}{body}</div>"
    "<div>{comments}</div></div>",
    "divs for paragraphs": "<div>{links}</div><div>{headline}{divs}</div><div><div>{notice}</div></div>",
    "comments in one block": "<div>{headline}{body}</div><div>"
    + "<p>{notice} {notice}</p>" * 15
    + "</div>",
    "comments as articles": "<article>{headline}{body}<article><p>"
    + "{notice} " * 6
    + "</p></article></article>",
    "labelled header": '<div class="post-header">{headline}</div><div class="text">{body}</div><div>{notice}</div>',
    "numbered classes": '<div class="c1"><p>{notice}</div><div class="c2">{headline}{body}</div><div>{links}',
    "layout classes": '<div class="box"><p>{notice}</div><div class="box">{headline}{body}</div><div>{comments}</div>',
    "layout table": "<table><tr><td>{links}<td>{headline}{body}<td>{notice}</table><center>{notice}</center>",
    "page in a form": "<form><div>{links}</div><div><article>{headline}{body}</article></div><p>{notice}</p></form>",
    "no wrapper": "{links}{headline}{body}<form><p>{notice}</p><button>Send</button></form><p hidden>{notice}</p>",
    "furniture inside": '<article>{headline}<section>{body}</section><div class="x">{links}</div>'
    '<div class="comments"><article>{comments}</article></div></article><div><article><p>{notice}</p></article></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Title</title></head><body>{layout.format(**PARTS)}</body></html>"
    assert extract_page_text(page) == ARTICLE


def test_keeps_body_when_lead_paragraph_is_grouped_with_headline():
    page = f"<div><h1>Title</h1><p>{generate_text(0, 40)}</div><div><p>{generate_text(1, 40)}<p>{generate_text(2, 40)}</div>"
    assert generate_text(1, 40) in extract_page_text(page) and extract_page_text(
        page
    ).startswith("Title")


def test_strips_markup_and_decodes_entities_once():
    page = """<script>var t = "</p><p>no";</script><style>p{}</style><P title="a > b">Fish &amp; chips, &lt;b&gt;
        un<b>bro</b>ken<!-- <p>no</p> -->, <a href=x>a link</a>,<br>1 < 2 &amp;amp; caf&#233;.<br> <br>Next."""
    assert (
        extract_page_text(page)
        == "Fish & chips, <b> unbroken, a link, 1 < 2 &amp; café.\n\nNext."
    )


@pytest.mark.parametrize(
    "broken",
    [
        "<div>",
        "<b>",
        "</i>",
        '<a href="',
        "<!--",
        "<p><span>",
        "<script>",
        "<table><tr><td>",
    ],
)
def test_handles_long_runs_of_malformed_markup(broken):
    assert extract_page_text(f"<p>Text.</p>{broken * 30_000}") == "Text."


def test_handles_edge_case_rows_and_long_pages(spark):
    paragraphs = [generate_text(i, 20) for i in range(10_000)]
    rows = [
        (1, None, ""),
        (None, "", ""),
        (2, "<nav>Menu</nav>", ""),
        (3, "Plain.", "Plain."),
        (3, "Plain.", "Plain."),
    ]
    rows.append((4, "<p>".join(["", *paragraphs]), "\n\n".join(paragraphs)))
    pages = documents(spark, [row[:2] for row in rows]).withColumn("html", col("text"))
    assert_rows(extract_main_text(pages), "doc_id html text", rows)
    assert extract_main_text(pages.filter("doc_id < 0")).collect() == []


def test_report_matches_sample_articles(spark, sample_dir):
    expected = []
    for page_id, url, page in to_sorted_tuples(
        pq.read_table(f"{sample_dir}/pages.parquet")
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(main_text_report(spark, sample_dir)) == expected

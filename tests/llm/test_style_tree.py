"""Tests for main-text extraction on synthetic sites, with and without semantic markup."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from shoalmark.llm.html_pages import parse_page
from shoalmark.llm.queries import page_texts
from shoalmark.llm.style_tree import extract_main_text
from shoalmark.llm.tables import read_table
from tests.llm.corpus import prose
from tests.support import rows

# This markup has no semantic hints, so boilerplate can only be detected by comparing pages.
NON_SEMANTIC_TEMPLATE = """<body><div class="a1">The Daily Shoal, since 1999</div>{optional}
    <div><div class="z"><a href="/1">{teaser}</a> <a href="/2">More</a></div>
      <div class="q{number}"><h1>{title}</h1><div>{first}<div class="k">{advert}</div>{rest}</div></div>
      <div class="r"><div><p>{remark}</p></div></div></div>
    <div class="a2">Page {number}. All views are our own.</div>"""
TABLE_LAYOUT_TEMPLATE = """<table><tr><td>Home | News | Contact<tr><td>Our sponsors<td><h1>{title}</h1>{first}{rest}
    <tr><td>Written by the staff</table>"""
SEMANTIC_TEMPLATE = """<form><header><h1>The Daily Shoal</h1></header><nav>{teaser}</nav>
    <div class="layout has-sidebar"><main>
    <article><header><h1>{title}</h1></header>{first}<div class="ad-slot">{advert}</div>{rest}<footer>{teaser}</footer>
      <section id="readerComments"><article><p>{remark} {remark} {remark}</p></article></section></article></main>
    <aside>{remark}</aside></div><div hidden>{remark}</div></form>"""


def render_page(template: str, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and its expected main text."""
    title, blocks = prose(f"title {page_number}", 5), [
        prose(f"block {page_number} {i}", 40) for i in range(3)
    ]
    blocks += ["A line that many articles end with."] * (page_number % 2)
    parts = {
        "first": f"<p>{blocks[0]}</p>",
        "rest": "".join(f"<p>{block}" for block in blocks[1:]),
        "optional": "<div>We use biscuits. Accept?</div>" * (page_number % 3 == 0),
        "advert": f"Buy {['nets', 'boats'][page_number % 2]} today",
        "teaser": prose(f"teaser {page_number}", 8),
        "remark": prose(f"remark {page_number}", 60),
    }
    return template.format(number=page_number, title=title, **parts), "\n".join(
        [title, *blocks]
    )


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    return [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x41;\n\t c &am</p>", ["a &amp; b éA c &am"]),
        (
            "<p>in<b>li</b>ne<!-- x --><br>next<p><i>open<div>then</div>tail",
            ["inline", "next", "open", "then", "tail"],
        ),
        (
            '<title>t</title><p>one <script>"</p>"</script><style>p{}</style>block</p>',
            ["one block"],
        ),
        (
            "</div></p>stray<ul><li>a<li>b</ul><p style='display: none'>no<p>cut <a hr",
            ["stray", "a", "b", "cut"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("a <![bogus]> b <![CDATA[ c", ["a b"]),
    ],
    ids=["references", "inline", "scripts", "broken", "deep", "declarations"],
)
def test_parse_page_extracts_text_blocks(source, blocks):
    assert [block.text for block in parse_page("site", source)[1]] == blocks


def test_removes_boilerplate_per_site(spark, as_on_a_cluster):
    sites = {
        "mute": (NON_SEMANTIC_TEMPLATE, 24),
        "table": (TABLE_LAYOUT_TEMPLATE, 3),
        "marked": (SEMANTIC_TEMPLATE, 6),
        "single": (SEMANTIC_TEMPLATE, 1),
    }
    pages = [
        (host, *render_page(template, i))
        for host, (template, page_count) in sites.items()
        for i in range(page_count)
    ]
    pages += pages[:1] * 300
    actual = extract_texts(
        spark,
        [
            (f"https://{host}.example.org/{i}", source)
            for i, (host, source, _) in enumerate(pages)
        ],
    )
    assert actual == [text for _, _, text in pages]


def test_preserves_article_when_all_pages_are_near_duplicates(spark):
    source, text = render_page(SEMANTIC_TEMPLATE, 0)
    pages = [
        ("http://copies.example.org/", source.replace("nets", product))
        for product in ("oars", "ropes", "sails")
    ]
    assert extract_texts(spark, pages) == [text] * 3


def test_keeps_article_table_values_and_drops_unmarked_comments_longer_than_article(
    spark,
):
    template = (
        "<div><h1>{title}</h1>{first}{rest}<table><tr><td>Total<td>{number}</table></div><div>"
        + "{remark}" * 3
    )
    pages = [render_page(template, page_number) for page_number in range(8)]
    actual = extract_texts(
        spark, [("http://figures.example.org/", source) for source, _ in pages]
    )
    assert actual == [
        f"{text}\nTotal\n{page_number}" for page_number, (_, text) in enumerate(pages)
    ]


def test_preserves_near_duplicate_and_short_articles_with_one_div_per_paragraph(spark):
    def make_blocks(page_number: int) -> list[str]:
        if page_number < 5:
            return [f"Copy {'abcde'[page_number]}", *map(prose, range(9))]
        return [
            prose(f"title {page_number}", 9),
            *(prose(f"{page_number} {i}", 3) for i in range(1 + page_number % 3)),
        ]

    def render_html(title: str, *paragraphs: str) -> str:
        body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
        return f'<div>Welcome</div><div class="post-header"><h1>{title}</h1></div><div class="b">{body}</div>'

    articles = list(map(make_blocks, range(20)))
    actual = extract_texts(
        spark,
        [("http://divided.example.org/", render_html(*blocks)) for blocks in articles],
    )
    assert actual == list(map("\n".join, articles))


def test_returns_text_for_every_edge_case_page(spark):
    long_text = prose(0, 200_000)
    pages = [
        *[(None, "<p>no host")] * 2,
        ("not a url", None),
        ("//a.org", ""),
        ("//b.org", "<nav>x</nav>"),
    ]
    assert extract_texts(spark, [*pages, ("//c.org", long_text)]) == [
        "no host",
        "no host",
        "",
        "",
        "",
        long_text,
    ]
    assert extract_texts(spark, []) == []


def test_preserves_extra_columns_despite_name_collisions(spark):
    pages_df = spark.createDataFrame(
        [("//a.org", "<p>kept")], "url string, html string"
    )
    pages_df = pages_df.withColumns(
        {name: lit(name) for name in ("text", "layout", "row")}
    )
    assert rows(extract_main_text(pages_df)) == [("//a.org", "layout", "row", "kept")]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(source: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = rows(read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(source), len(extract_article(source)))
        for page_id, url, source in pages
    ]
    assert rows(page_texts(spark, sample_dir)) == expected

"""Tests for main text extraction. All pages built here, including reader comments, are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm import dom, queries
from tabloom.llm.page_layout import Page, StyleTree
from tabloom.llm.style_tree import extract_main_text, extract_host, site_style_trees
from tests.llm.samples import LONG_TEXT, prose
from tests.support import assert_same_rows, column, collect_rows, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_block_texts(markup):
    return [
        block.text
        for block in sorted(
            block for element in dom.parse(markup) for block in element.blocks
        )
    ]


def article(number):
    return [
        prose(1_000 + number, 4),
        *prose(number, 60).split("\n"),
        "A line that ends every article.",
    ]


def make_unlabelled_page(number):
    """Build a page with no semantic tags or class names that identify its boilerplate."""
    title, *paragraphs = article(number)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div>{prose(-1, 200)}</div><div><div class=k3><h2>{title}</h2>{body}<div class=z9>Sign up today!</div></div>"
        f"<div><p>{prose(-2 - number % 2, 30)}</div></div><div>All of this was printed on recycled bits.</div>"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\td<p>&lt;e&gt;&nbsp;&#233;&amp", ["a bc d", "<e> é&"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT >a<!-- <p>b --><style>p{}</style>c<svg/>d',
            ["acd"],
        ),
        (
            '<div>a<p title="1 > 0">b</p>c<br>d < e</div></p></div>f<script>never closed',
            ["a", "b", "c", "d < e", "f"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            '<p>a<span class="ad"><span>b</span>c</span>d<button>e</button><i hidden>f</i>',
            ["ad"],
        ),
        ("<div>" * 5_000 + "deep&#" + "9" * 5_000, ["deep\ufffd"]),
        ("&#" + "0" * 200 + "65;<i class=share-price>9</i>", ["A9"]),
    ],
    ids=["inline", "unshown", "broken", "implied ends", "muted", "extreme", "padded"],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert extract_block_texts(markup) == blocks


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "p",
                "li",
                "div ",
                "a",
                "=",
                '"',
                "<!--",
                "&#",
                "x",
                " ",
                "<h1>",
            ]
        )
    )
)
def test_parser_tolerates_malformed_markup(parts):
    assert all(
        block == block.strip() != "" for block in extract_block_texts("".join(parts))
    )


def test_entropy_alone_removes_boilerplate_and_keeps_repeated_article_paragraph(
    frame, large_lookups
):
    pages = frame(
        PAGES_SCHEMA,
        [(n, f"https://news.example/{n}", make_unlabelled_page(n)) for n in range(40)],
    )
    extracted = extract_main_text(pages, use_hints=False)
    assert column(extracted, "text", "page_id") == [
        "\n".join(article(n)) for n in range(40)
    ]


def test_removes_boilerplate_from_small_section_of_large_host(frame):
    section = [f"<section>{make_unlabelled_page(n)}" for n in range(40)]
    markups = [*section, *(f"<p>Item {n}" for n in range(41_000))]
    pages = frame(
        PAGES_SCHEMA, [(n, "http://a/", page) for n, page in enumerate(markups)]
    )
    extracted = extract_main_text(pages, use_hints=False).filter("page_id < 40")
    assert column(extracted, "text", "page_id") == [
        "\n".join(article(n)) for n in range(40)
    ]


def test_boilerplate_only_page_returns_empty_text(frame):
    markups = [make_unlabelled_page(n) for n in range(20)] + [
        f"<div>{prose(-1, 200)}</div>"
    ]
    pages = frame(
        PAGES_SCHEMA, [(n, "http://a/", page) for n, page in enumerate(markups)]
    )
    assert [
        bool(text) for text in column(extract_main_text(pages), "text", "page_id")
    ] == [True] * 20 + [False]


def test_node_importance_is_style_and_text_entropy_per_host(frame):
    markups = [f"<div>same</div><p>own {n}" + "<p>more" * (n == 0) for n in range(4)]
    pages = frame(
        PAGES_SCHEMA,
        [
            (n, f"http://{host}/", page)
            for host in "ab"
            for n, page in enumerate(markups)
        ],
    )
    nodes = (
        site_style_trees(pages)
        .filter("host = 'a'")
        .select("pages", "styles", "presentation", "content")
    )
    style_entropy = -(0.25 * math.log(0.25, 6) + 0.75 * math.log(0.75, 6))
    expected = [
        (4, 2, style_entropy, None),
        (4, 1, 0.0, 1 - math.log(4, 6)),
        (4, 1, 0.0, 1.0),
    ]
    assert_same_rows(nodes, [dict(zip(nodes.columns, row)) for row in expected])


def test_standalone_page_is_cleaned_using_markup_hints(frame):
    text = prose(1, 12)
    markups = [
        f"<header><h1>Site</h1></header><nav>Home</nav><div id=cookieNotice>Agree</div><main><article><header><h1>Title"
        f"</h1>By nobody</header><p>{text}<aside>Also</aside><form>Vote</form></article><section class=comments><p>"
        f"{prose(2, 90)}</section></main><div>Unnamed box</div><footer>End</footer>",
        f"<form><div class='page has-sidebar'><h1>Title</h1><p>{text}</p><div class=sidebar>More</div></div></form>",
        f"<div><a href=/>Home</a> <a href=/x>News</a></div><section><h1>Title</h1></section><section><p>{text}",
        f"<div><div class=post-header><h2>Title</h2></div><p class=ad9f>{text}<div id=ad1>Buy</div></div><p>Nice one",
    ]
    pages = frame(PAGES_SCHEMA, [(n, None, page) for n, page in enumerate(markups)])
    assert column(extract_main_text(pages), "text", "page_id") == [
        f"Title\n{text}"
    ] * len(markups)


def test_preserves_edge_case_rows(frame):
    schema = f"{PAGES_SCHEMA}, host string, tree string, row string, text int"
    markups = [
        None,
        "",
        "<nav>only a menu</nav>",
        "plain",
        *["<p>repeated"] * 5,
        f"<p>{LONG_TEXT}",
    ]
    pages = frame(
        schema,
        [
            (None, "::no address" * (n % 2), page, "x", "y", "z", n)
            for n, page in enumerate(markups)
        ],
    )
    texts = ["", "", "", "plain", *["repeated"] * 5, " ".join(LONG_TEXT.split())]
    assert_same_rows(
        extract_main_text(pages),
        [row | {"text": text} for row, text in zip(collect_rows(pages), texts)],
    )
    assert not collect_rows(extract_main_text(frame(schema, [])))


def test_preserves_text_when_host_has_only_duplicate_pages(frame):
    pages = frame(
        PAGES_SCHEMA,
        [(1, "http://a/", "<nav>menu</nav><h1>Title</h1><p>Body text")] * 30,
    )
    assert (
        column(extract_main_text(pages), "text", "page_id") == ["Title\nBody text"] * 30
    )


def test_preserves_articles_when_near_duplicates_dominate_host(frame):
    layouts = {
        "declared": "<div class=ad>Offer {n}</div><article>{body}</article>",
        "undeclared": "<div>Offer {n}</div><main>{body}</main>",
        "unmarked": "<div class=ad>Offer {n}</div><div>{body}</div>",
        "stamped": "<div class=k3>{body}</div><div>Saved 2020-01-01 10:00:00.{n}</div>",
    }
    rows, expected = [], []
    for name, layout in layouts.items():
        for article_ids in ([0] * 8, [0] * 190 + list(range(1, 11))):
            for title, *paragraphs in map(article, article_ids):
                body = f"<h1>{title}</h1>" + "".join(
                    f"<p>{paragraph}</p>" for paragraph in paragraphs
                )
                rows.append(
                    (
                        len(rows),
                        f"http://{name}{len(article_ids)}/",
                        layout.format(n=len(rows), body=body),
                    )
                )
                expected.append("\n".join([title, *paragraphs]))
    assert (
        column(extract_main_text(frame(PAGES_SCHEMA, rows)), "text", "page_id")
        == expected
    )


def test_preserves_unique_articles_among_undetected_duplicates(frame):
    texts = [prose(max(n - 189, 0), 300).replace("\n", " ") for n in range(200)]
    pages = frame(
        PAGES_SCHEMA,
        [
            (n, "http://a/", f"<div>Offer {n}</div><div><p>{text}")
            for n, text in enumerate(texts)
        ],
    )
    extracted = column(extract_main_text(pages, use_hints=False), "text", "page_id")
    assert all(text in actual for text, actual in zip(texts, extracted, strict=True))


def test_misleading_boilerplate_hints_do_not_drop_article_text(frame):
    layouts = [
        "<div class='page has-header'><main><article><h1>{0}</h1><p>{1}<p>{2}<p>{3}</article></main></div>",
        "<div class='content has-sidebar'><h2>{0}</h2><p>{1}<p>{2}<p>{3}<div class=sidebar>See also {1}</div></div>",
        "<div class=widget><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div>",
        "<article><header><h1>{0}</h1><p>{1}</header><h2 id=binary-search>{2}</h2><section id=related-work><p>{3}",
        "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<aside>"
        + "<div>" * 300
        + "</div>" * 300
        + "Beside {0}</aside>",
    ]
    rows, expected = [], []
    for number, layout in enumerate(layouts):
        for n, url in enumerate([None, *[f"http://host{number}/"] * 30]):
            parts = [
                prose(f"{n} {index}", n_words).replace("\n", " ")
                for index, n_words in enumerate((4, 30, 3, 40))
            ]
            rows.append(
                (
                    len(rows),
                    url,
                    f"<nav><a href=/>Home</a></nav><footer>Ours</footer>{layout.format(*parts)}",
                )
            )
            expected.append("\n".join(parts))
    assert (
        column(extract_main_text(frame(PAGES_SCHEMA, rows)), "text", "page_id")
        == expected
    )


def test_keeps_boilerplate_when_style_tree_is_missing(frame):
    pages = frame(
        PAGES_SCHEMA,
        [(n, "https://news.example/", make_unlabelled_page(n)) for n in range(40)],
    )
    trees = site_style_trees(pages)
    boilerplate = prose(-1, 200).replace("\n", " ")
    assert not any(
        boilerplate in text
        for text in column(extract_main_text(pages, trees), "text", "page_id")
    )
    assert all(
        boilerplate in text
        for text in column(extract_main_text(pages, trees.limit(0)), "text", "page_id")
    )


def test_selects_first_article_when_scores_tie():
    markup = "<article class=a><p>first</article><article class=b><p>other</article>"
    assert Page(markup, use_hints=True).main_text(StyleTree({}, 0.0), 0.5) == "first"


def test_extract_host_ignores_case_port_and_credentials(frame):
    urls = [
        "HTTPS://u:p@A.Example:80/x@y",
        "a.example/z",
        "//a.example?q",
        "http://[::1]:8/",
        "/path",
        None,
    ]
    hosts = frame("id int, url string", enumerate(urls)).withColumn(
        "host", extract_host()
    )
    assert column(hosts, "host") == [*["a.example"] * 3, "[::1]", None, None]


def extract_marked_articles(data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append(page | {"text": text, "n_chars": len(text)})
    return expected


def test_page_texts_query_returns_exact_article_text(spark, data_dir, small_dir):
    for directory in (data_dir, small_dir):
        assert_same_rows(
            queries.page_texts(spark, directory), extract_marked_articles(directory)
        )


def test_extraction_without_hints_matches_at_least_99_percent_of_articles(
    spark, data_root
):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    text_by_id = dict(
        extract_main_text(pages, use_hints=False).select("page_id", "text").collect()
    )
    matches = [
        text_by_id[page["page_id"]] == page["text"]
        for page in extract_marked_articles(f"{data_root}/sf0.1")
    ]
    assert sum(matches) >= 0.99 * len(matches)

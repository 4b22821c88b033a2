"""Tests for parsing malformed HTML and removing site boilerplate. All pages are synthetic."""

import html
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genemelt.llm import jobs
from genemelt.llm.dom import Page
from genemelt.llm.site_style import extract_main_text, extract_host
from genemelt.operators.joins import BROADCAST_BYTES_SETTING
from genemelt.session import temporary_settings
from tests.compare import to_multiset
from tests.llm.corpus import (
    conflicting_columns_preserved,
    prose,
    add_conflicting_columns,
)

TAG_SOUP = [*"<>/='\" &x", "<p", "</p>", "<li>", "<div ", "</div>", "<a href>", "<!--"]


def generate_sentence(seed, n_words=12):
    return prose(seed, n_words, n_words)


def assert_extracted_text(spark, cases):
    """Assert that the extracted text is correct for each (URL, HTML, expected text) case."""
    pages = spark.createDataFrame(cases, "url string, html string, text string")
    actual = extract_main_text(
        add_conflicting_columns(pages.withColumn("expected", pages.text))
    ).collect()
    assert len(actual) == len(cases) and conflicting_columns_preserved(actual)
    assert [row.text for row in actual] == [row.expected for row in actual]


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        ("<title>t</title><script>x='</p><p>'</SCRIPT ><style>p{}</style>a", ["a"]),
        ("a<!-- <p>b --> c <!-- open", ["a c"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &copy &nope; 1 < 2",
            ["<p> &amp; éé © &nope; 1 < 2"],
        ),
        ("<div title='a > b' x=\"<p>\">c</div></div></span>d", ["c", "d"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e", [*"abcde"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><svg/>d<button>e</button>",
            ["bd"],
        ),
        ("<b><p>a</b>b</p><a href", ["ab"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
    ],
    ids=lambda value: repr(value)[:30],
)
def test_parses_html_into_text_blocks(source, blocks):
    assert [text for _, text in Page(source).blocks] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_parses_tag_soup_into_valid_tree(fragments):
    page = Page("".join(fragments))
    assert all(element.parent < i for i, element in enumerate(page.elements))


def test_removes_repeated_boilerplate_without_markup_hints(spark, any_size):
    def build_page(seed, lines):
        paragraphs = "".join(f"<p>{line}</p>" for line in lines)
        return (
            f"<div class=x><div class=y>Welcome, visitor {seed}! {generate_sentence(-1, 90)}</div>"
            f"<div class=z id=item-{seed}>{paragraphs}<p class=w>Tell a friend.</div></div>"
            f"<div>{generate_sentence(-2)}</div>"
        )

    articles = [
        [generate_sentence(10 * seed + i) for i in range(1 + seed % 3)]
        for seed in range(6)
    ]
    hosts = ["https://a.example", "http://WWW.A.example:80"] * 3
    cases = [
        (f"{hosts[i]}/{i}", build_page(i, lines), "\n".join(lines))
        for i, lines in enumerate(articles)
    ]
    all_blocks = [
        f"Welcome, visitor 0! {generate_sentence(-1, 90)}",
        "Alone",
        "Tell a friend.",
        generate_sentence(-2),
    ]
    assert_extracted_text(
        spark,
        [
            *cases,
            ("https://b.example/", build_page(0, ["Alone"]), "\n".join(all_blocks)),
        ],
    )


def test_distinguishes_elements_without_id_or_class_by_position(spark):
    def build_page(text):
        parts = [
            generate_sentence(-1),
            f"<h1>News</h1><p>{text}",
            generate_sentence(-2),
        ]
        return "".join(f"<div>{part}</div>" for part in parts)

    texts = [generate_sentence(seed) for seed in range(4)]
    assert_extracted_text(
        spark,
        [("http://a.example", build_page(text), f"News\n{text}") for text in texts],
    )


def test_removes_varying_ads_menus_and_comments_and_keeps_full_article(spark, any_size):
    def build_case(seed, site):
        sentences = [generate_sentence(20 * seed + i) for i in range(12)]
        source = f"""<body class="has-sidebar"><header><h1>{sentences[0]}</h1></header>
            <div class="layout with-sidebar"><div><a href=/a>{sentences[1]}</a> | <a href=/b>x</a></div>
            <main><article><header><h1>{sentences[2]}</h1></header><p>{sentences[3]}
            <div class="ad-slot">{sentences[4]}</div><h2>Summary</h2><ul><li>Yes<li>{sentences[10]}</ul>
            <p><a href=/c>{sentences[5]}</a></p><form><label>{sentences[6]}</label></form></article>
            <section id=comments><article><p>{generate_sentence(seed, 300)}</article></section></main>
            <div class=q><p>{sentences[7]}</div><aside>{sentences[8]}</aside></div><footer>{sentences[9]}</footer>"""
        article = [*sentences[2:4], "Summary", "Yes", sentences[10], sentences[5]]
        return f"http://{site}/{seed}", source, "\n".join(article)

    assert_extracted_text(
        spark,
        [
            *(build_case(seed, "a.example") for seed in range(1, 5)),
            build_case(5, "b.example"),
        ],
    )


def test_extracts_text_from_edge_case_pages(spark, any_size):
    article = generate_sentence(1)
    long_text = prose(2, 60_000)
    duplicate_cases = [
        (
            "//same.example",
            f"<nav>{generate_sentence(seed)}</nav><div>{article}<ul>x</div>",
            f"{article}\nx",
        )
        for seed in range(3)
    ]
    cases = [
        *duplicate_cases,
        duplicate_cases[0],
        (None, None, ""),
        (None, "plain é text", "plain é text"),
        ("not a url", "", ""),
        ("http://[a/b]/", "a broken host", "a broken host"),
        ("http://a.example", "<nav>only a menu</nav>", ""),
        (
            "http://b.example",
            f"<form><nav>a menu</nav><main>{article}</main></form>",
            article,
        ),
        ("http://c.example", "<div>" * 5000 + "deep", "deep"),
        ("http://d.example", "<p>" + long_text.replace("\n", "<p>"), long_text),
    ]
    assert_extracted_text(spark, cases)
    assert_extracted_text(spark, [])


def test_avoids_shuffle_when_site_tree_is_small(spark, capsys):
    html_expr = (
        "CONCAT('<div>Welcome, visitor</div><div>', MD5(STRING(id)), '</div>') AS html"
    )
    pages = spark.range(300).selectExpr(
        "MD5(STRING(id)) AS own", "'//a.example' AS url", html_expr
    )
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        actual = extract_main_text(pages)
    actual.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert actual.where("text = own").count() == 300


def test_extracts_host_from_varied_url_formats(spark):
    hosts = {
        "HTTPS://me@WWW.A.example:8/x?y": "a.example",
        "//b#c": "b",
        "http://[::1]/": "[::1]",
    }
    urls = spark.createDataFrame(
        [(url,) for url in [*hosts, "/path", None]], "url string"
    )
    assert [row[0] for row in urls.select(extract_host("url")).collect()] == [
        *hosts.values(),
        "",
        "",
    ]


def test_job_extracts_full_text_of_every_article(spark, corpus_dir):
    def extract_article(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<.*?>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = pd.read_parquet(f"{corpus_dir}/pages.parquet")
    texts = list(map(extract_article, pages.html))
    expected = zip(pages.page_id, pages.url, texts, map(len, texts))
    assert to_multiset(jobs.main_texts(spark, corpus_dir)) == to_multiset(expected)

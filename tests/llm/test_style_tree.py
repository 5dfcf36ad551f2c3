"""Tests that the style tree detects site templates without markup hints, and that hints cover the remaining cases."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.html_tree import parse_page
from skyledger.llm.style_tree import extract_main_text
from skyledger.llm.tables import TABLE_SCHEMAS, read_table
from skyledger.runtime import create_literal_df
from tests.llm.samples import random_words, sample_dir


def make_sentence(seed: int, n_words: int = 30) -> str:
    return " ".join(random_words(n_words, seed))


def extract_marked_article(source: str) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    )
    return "\n\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    pages_df = create_literal_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        TABLE_SCHEMAS["pages"],
    ).coalesce(3)
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<br>e</p>f", ["a bc d e", "f"]),
        (
            "<p>&amp;lt; &eacute;&#233;&#xE9; x&nbsp;y &unknown; 1 < 2",
            ["&lt; ééé x y &unknown; 1 < 2"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>x'</script><!-- <p>c -->kept",
            ["kept"],
        ),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul>",
            ["one", "two", "three", "four"],
        ),
        (
            "<p hidden>no<p>yes<span style='display: none'>no</span><button>no</button>",
            ["yes"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p>d<![odd]>",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["white space", "references", "no text", "unclosed", "hidden", "table", "deep"],
)
def test_parse_page_extracts_text_blocks(source, blocks):
    assert [block.text for block in parse_page(source)[1]] == blocks


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/![]-&#;='\" x1",
                "<p>",
                "</p>",
                "<li",
                "<a href",
                "</a>",
                "<div class",
                "<script>",
            ]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_page("".join(fragments))[1]
    )


def test_entropy_removes_template_without_markup_hints(spark):
    articles = [
        [
            f"Title {make_sentence(n, 3)}",
            make_sentence(100 + n),
            "A line all share.",
            make_sentence(200 + n),
        ]
        for n in range(12)
    ]
    articles += [articles[0]] * 6
    pages = [
        (
            f"https://{'SITE' if n % 2 else 'site'}.example:{80 + n}/{n}",
            f"<div><a href='/'>Home</a> <a href='/{n}'>{make_sentence(300 + n, 2)}</a></div>"
            + "<div>We use biscuits to improve this site.</div>" * (n % 3 == 0)
            + f"<div><div>{''.join(f'<p>{block}</p>' for block in article)}<div>Tell your friends</div></div>"
            f"<div><h3>About us</h3><p>{make_sentence(1, 200)}</p><div>{make_sentence(400 + n, 1)}</div></div></div>"
            f"<div>Seen {n * 37} times since 2001</div>",
        )
        for n, article in enumerate(articles)
    ]
    other_host_page = (
        "https://other.example/",
        "<div>We use biscuits to improve this site.</div>",
    )
    expected = [*map("\n\n".join, articles), "We use biscuits to improve this site."]
    assert (
        extract_texts(spark, [*pages, other_host_page], trust_markup=False) == expected
    )


def test_removes_ads_repeated_only_across_hosts(spark):
    def make_page(host: int, page_index: int) -> tuple[str, str]:
        advert = make_sentence((host + page_index) % 4, 12)
        slogan = make_sentence(10 + (host + page_index) % 4, 12)
        body = f"<div>{advert}</div><div><p>{make_sentence(100 + 3 * host + page_index, 90)}</div>"
        return (
            f"http://h{host}.example/",
            f"{body}<div>{make_sentence(500 + host, 1)} | {slogan}</div>",
        )

    pages = [
        make_page(host, page_index) for host in range(30) for page_index in range(3)
    ]
    assert extract_texts(spark, pages, trust_markup=False) == [
        make_sentence(100 + n, 90) for n in range(90)
    ]


def test_keeps_marked_title_despite_repeated_byline_and_cross_host_duplicates(spark):
    def make_page(seed: int) -> str:
        header = f"<header><h1>{make_sentence(seed, 2)}</h1><div>{make_sentence(1, 40)}</div></header>"
        return f"<article>{header}<p>{make_sentence(seed, 60)}</article><div class=comments>{make_sentence(seed + 99, 900)}</div>"

    seeds = [*range(10, 20), *[5] * 30]
    pages = [
        (f"http://h{max(index, 9)}.example/", make_page(seed))
        for index, seed in enumerate(seeds)
    ]
    assert extract_texts(spark, pages) == [
        f"{make_sentence(seed, 2)}\n\n{make_sentence(seed, 60)}" for seed in seeds
    ]


def test_falls_back_to_markup_for_single_page_and_duplicate_only_sites(
    spark, tiny_limits
):
    semantic_html = """<body class="ad"><header><h1>Site</h1></header><nav>menu</nav><div class="has-sidebar"><article>
        <header><h1>Title</h1><p>byline</p></header><p>One <a href="/x">link</a>.</p><div class="shareBar">share</div>
        <ul><li><a href="/y">item</a></li></ul><aside>aside</aside><form><label>mail</label></form><p>Two.</p></article>
        <section id="comments"><article><p>a reader writes</p></article></section></div><div>stray</div><footer>end"""
    plain_html = f"<ul><li><a href='/a'>first</a></ul><div class='ad'>buy</div><div><p>{make_sentence(1)}</div>"
    duplicate_pages = [(f"http://copies.example/{n}", semantic_html) for n in range(9)]
    actual = extract_texts(
        spark,
        [
            ("http://one.example", semantic_html),
            (None, plain_html),
            (None, plain_html),
            *duplicate_pages,
        ],
    )
    article = "Title\n\nOne link.\n\nitem\n\nTwo."
    assert actual == [article, make_sentence(1), make_sentence(1), *[article] * 9]


def test_preserves_duplicates_with_unique_layout_and_articles_differing_only_in_numbers(
    spark,
):
    def make_case(host: str, seed: int, n_sections: int, tag: str) -> tuple[tuple, str]:
        blocks = [
            f"Result {seed}",
            *(
                f"Game {seed} ended with {section} goals."
                for section in range(n_sections)
            ),
        ]
        body = "".join(f"<div><p>{block}</p></div>" for block in blocks[1:])
        source = f"<div>The home of all results</div><{tag}><h1>{blocks[0]}</h1>{body}<div id=x>Print</div></{tag}>"
        return (f"http://{host}/", source), "\n\n".join(blocks)

    cases = [
        make_case(f"{tag}.example", seed, 2, tag)
        for tag in ("div", "article")
        for seed in range(20)
    ]
    cases += [make_case("article.example", 99, 7, "article")] * 10
    pages, articles = zip(*cases)
    duplicate_page, duplicate_article = make_case("div.example", 99, 7, "div")
    actual = extract_texts(spark, [*pages, duplicate_page, duplicate_page])
    assert actual[:-2] == list(articles) and actual[-1].startswith(duplicate_article)


def test_handles_edge_case_rows_and_long_page(spark):
    paragraphs = [make_sentence(seed) for seed in range(3000)]
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "::", "<nav>only</nav>"),
        (2, "::", "<nav>only</nav>"),
    ]
    pages_df = create_literal_df(
        spark,
        [*rows, (3, "http://a.example", "<p>".join(paragraphs))],
        TABLE_SCHEMAS["pages"],
    )
    conflicting_columns = {name: F.lit(0) for name in ("text", "page", "blocks", "row")}
    result_df = (
        extract_main_text(pages_df.withColumns(conflicting_columns))
        .orderBy("page_id")
        .select("page_id", "url", "text", "page")
    )
    assert result_df.collect() == [
        *((*row[:2], "", 0) for row in rows),
        (3, "http://a.example", "\n\n".join(paragraphs), 0),
    ]
    assert extract_texts(spark, []) == []


def test_query_extracts_sample_articles_exactly(spark):
    pages = read_table(spark, sample_dir("sf0.01"), "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_marked_article(page.html), len(text))
        for page in pages
    ]
    assert sorted(queries.main_texts(spark, sample_dir("sf0.01")).collect()) == sorted(
        expected
    )


def test_entropy_only_extraction_is_accurate_on_larger_sample(spark):
    pages_df = read_table(spark, sample_dir("sf0.1"), "pages")
    actual = extract_main_text(
        pages_df.withColumn("source", F.col("html")), trust_markup=False
    ).collect()
    assert sum(
        page.text == extract_marked_article(page.source) for page in actual
    ) > 0.99 * len(actual)

"""Tests for wrapper induction and article extraction on synthetic sites with several layouts."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlens import session
from playlens.llm.layout import extract_article
from playlens.llm.main_text import extract_main_text, infer_wrappers
from playlens.llm.markup import PageParser
from playlens.llm.wrappers import WrapperNode, generalize, prune
from tests.llm import sites
from tests.llm.corpus import sorted_rows, random_text

PAGE_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{first}
        <div class="ad-slot">{notice}</div>{rest}<form><p>{notice}</p></form></article>
        <section id="comments">{comments}</section></main><aside><p>{teaser}</p></aside><footer>{fixed}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><h1>{title}</h1>
        <div class="text">{first}</div><div class="promo">{teaser}</div><div class="text">{rest}</div>
        <div class="comment-list">{comments}</div><div class="cookie-notice"><p>{fixed}</p></div></div>""",
    "opaque": """<div class="q1">{menu}</div><div class="q2"><p>{fixed}</p></div><div class="q3"><h1>{title}</h1>{first}
        <p class="q4">{notice}</p>{rest}{menu}</div><div class="q5">{comments}</div><div class="q6">{teaser}</div>""",
    "bare": """<div>{menu}</div>{maybe}<div><h1>{title}</h1>{first}{rest}</div><div>{comments}</div>
        <div><p>{fixed}</p></div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{teaser}</table><p>{notice}</form>""",
}


def find_wrapper(*pages: str) -> WrapperNode:
    wrapper, *other_roots = (PageParser().read(page).root for page in pages)
    for root in other_roots:
        generalize(wrapper, root)
    return wrapper


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (["<h1>a</h1>", "<h1>b</h1>"], "<h1>#TEXT</>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#TEXT</>)?<p>#TEXT</>"),
        (["<div>a</div>", "<div>b</div>" * 3], "(<div>#TEXT</>)+"),
        (["<dt>a<dd>b", "<dt>a<dd>b" * 3], "(<dt>#TEXT</><dd>#TEXT</>)+"),
        (["<dt>a<dd>b" * 2, "<dt>a<dd>b<dt>c"], "((<dt>#TEXT</>)?(<dd>#TEXT</>)?)+"),
        (["<dt>a<dd>b" * 2, "<dt>a<dd>b" * 3, ""], "(<dt>#TEXT</><dd>#TEXT</>)*"),
    ],
)
def test_mismatches_generalize_to_text_slots_optionals_and_repeats(pages, pattern):
    assert (
        find_wrapper(*pages).pattern()
        == find_wrapper(*reversed(pages)).pattern()
        == f"<page>{pattern}</>"
    )


def site(layout_name: str, n_pages: int):
    """Yield each page's URL, HTML and expected article. The static boilerplate is longer than most articles."""
    rng = random.Random(layout_name)
    boilerplate = random_text(rng, 300)
    notices = [random_text(rng, 30) for _ in range(3)]
    for page_index in range(n_pages):
        title, blocks = random_text(rng, 6), [
            random_text(rng, rng.randint(20, 70)) for _ in range(rng.randint(1, 7))
        ]
        first, *rest = (
            rng.choice(["<p>{}</p>", "<p>{}</p>", "<ul><li>{}</ul>"]).format(text)
            for text in blocks
        )
        comments = (
            f"<div><p>{random_text(rng, 2)}</p><p>{random_text(rng, 25)}</p></div>"
            for _ in range(rng.randint(0, 6))
        )
        html = LAYOUTS[layout_name].format(
            menu="<ul>"
            + "".join(
                f'<li><a href="/">{random_text(rng, 4)}</a>'
                for _ in range(rng.randint(3, 9))
            )
            + "</ul>",
            title=title,
            first=first,
            rest="".join(rest),
            comments="".join(comments),
            notice=rng.choice(notices),
            maybe=rng.choice(["", f"<div>{notices[0]}</div>"]),
            teaser=random_text(rng, 30),
            fixed=boilerplate,
        )
        yield f"https://{layout_name}.example.com/{page_index}", html, " ".join(
            [title, *blocks]
        )


EDGE_CASE_PAGES = [
    (None, None, ""),
    ("https://semantic.example.com/empty", "", ""),
    ("not a url", "just &lt;text&gt; 1 < 2", "just <text> 1 < 2"),
    (None, "<nav>menu</nav><footer>only furniture</footer>", ""),
    (
        None,
        '<P title="a>b">w<b>ho</b>le&nbsp; caf&eacute;<br>&#x41;&amp;amp;\n</i></div>z',
        "whole café A&amp; z",
    ),
    (
        None,
        '<title>t</title><script>"</p>"</script><!-- <p>no --><p>yes <span hidden>no</span><style>p{',
        "yes",
    ),
    ("//deep.example.com", "<div>" * 5000 + "deep", "deep"),
    ("//long.example.com", "<h2>a</h2><p>b</p>" * 20_000, " ".join(["a b"] * 20_000)),
]


@pytest.fixture(scope="module")
def pages():
    return list(
        enumerate(
            [page for layout_name in LAYOUTS for page in site(layout_name, 40)]
            + EDGE_CASE_PAGES
        )
    )


def assert_articles(spark, pages):
    pages = [*pages, pages[0], (None, pages[1][1])]
    pages_df = spark.createDataFrame(
        [(page_id, url, html) for page_id, (url, html, _) in pages], PAGE_SCHEMA
    )
    result_df = extract_main_text(
        pages_df.withColumns(
            dict.fromkeys(["text", "host", "wrapper", "a.b"], F.lit("extra"))
        )
    )
    assert result_df.columns == [*pages_df.columns, "text", "host", "wrapper", "a.b"]
    expected = sorted_rows(
        (page_id, article, "extra") for page_id, (_, _, article) in pages
    )
    assert (
        sorted_rows(result_df.select("page_id", "text", "host").collect()) == expected
    )


def test_extracts_articles_exactly(spark, pages):
    assert_articles(spark, pages)


def test_extracts_articles_when_wrappers_exceed_broadcast_limit(
    spark, pages, nothing_fits_in_memory
):
    with session.settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "5000"}
    ):
        assert_articles(spark, pages)


def test_template_with_opaque_class_names_requires_wrapper():
    _, pages, articles = zip(*site("opaque", 40))
    wrapper = find_wrapper(*pages[:20])
    parser = PageParser()
    assert [extract_article(parser.read(page), wrapper) for page in pages[20:]] == list(
        articles[20:]
    )
    assert not any(extract_article(parser.read(page)) in articles for page in pages)


@pytest.mark.parametrize("extra", sites.BOILERPLATE_STYLES)
def test_extracts_articles_from_unseen_pages_of_common_layouts(extra):
    parser, exact_matches = PageParser(), []
    for style in (style for style in sites.STYLES if style.extra == extra):
        pages = list(sites.generate_site(style, 16))
        wrapper = find_wrapper(*(html for html, _ in pages[:10]))
        exact_matches += [
            extract_article(parser.read(html), wrapper) == article
            for html, article in pages[10:]
        ]
    assert sum(exact_matches) >= 0.98 * len(exact_matches)


def test_detects_comments_by_byline_without_class_name_or_heading():
    pages, articles = zip(
        *sites.generate_site(
            sites.SiteStyle("opaque", "paragraphs", "inner_comments"), 12
        )
    )
    pages = [page.replace("<h3>Comments</h3>", "") for page in pages]
    wrapper = find_wrapper(*pages)
    assert [
        extract_article(PageParser().read(page), wrapper) for page in pages
    ] == list(articles)


def test_keeps_article_section_titled_comments():
    page = "<article><h1>Syntax</h1><section><h2>Comments</h2><p>They start with a hash.</p></section></article>"
    assert (
        extract_article(PageParser().read(page))
        == "Syntax Comments They start with a hash."
    )


def test_wrapper_is_inferred_from_all_pages_of_host(spark):
    pages_df = spark.createDataFrame(
        [(0, url, html) for url, html, _ in site("bare", 50)], PAGE_SCHEMA
    ).repartition(7)
    ((host, wrapper, n_pages),) = infer_wrappers(pages_df).collect()
    assert (host, WrapperNode.from_list(json.loads(wrapper)).pages, n_pages) == (
        "bare.example.com",
        50,
        50,
    )


def test_prune_bounds_wrapper_size():
    wrapper = find_wrapper(
        *(f'<p>a</p><div class="n{chr(0x4E00 + i)}">b</div>' for i in range(200))
    )
    prune(wrapper, 50)
    assert [node.key for node in wrapper.walk()] == ["page", "p"]


@pytest.mark.parametrize("n_tasks", [1, 20])
def test_template_with_over_a_thousand_nodes_is_not_pruned(spark, n_tasks):
    menu = (
        "<table>"
        + ("<tr>" + '<td><div><a href="/">link</a></div>' * 25) * 25
        + "</table>"
    )
    urls, pages, articles = zip(*site("opaque", 20))
    rows = [
        (page_id, url, menu + html)
        for page_id, (url, html) in enumerate(zip(urls, pages))
    ]
    pages_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n_tasks), PAGE_SCHEMA
    )
    assert [row.text for row in sorted(extract_main_text(pages_df).collect())] == list(
        articles
    )
    wrapper = WrapperNode.from_list(
        json.loads(infer_wrappers(pages_df).first().wrapper)
    )
    assert sum(node.pages == 20 for node in wrapper.walk()) > 1275


def test_counts_rare_node_among_thousands_of_singletons(spark):
    pages = [
        f'<p>a</p><div class="n{chr(0x4E00 + i % 2499)}">b</div>' for i in range(2500)
    ]
    pages_df = spark.createDataFrame(
        [(0, "//example.com", html) for html in pages], PAGE_SCHEMA
    ).coalesce(1)
    wrapper = WrapperNode.from_list(
        json.loads(infer_wrappers(pages_df).first().wrapper)
    )
    assert {node.key: node.pages for node in wrapper.walk()} == {
        "page": 2500,
        "p": 2500,
        "div.n一": 2,
    }


TAG_SOUP = [
    f"<{slash}{tag}>"
    for tag in "div p li a h1 td article nav".split()
    for slash in ("", "/")
] + list('x<>"=&')


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TAG_SOUP), max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_malformed_html_yields_subset_of_page_words(pages):
    wrapper = find_wrapper(*pages)
    for page in map(PageParser().read, pages):
        assert set(extract_article(page, wrapper).split()) <= {
            word for _, text in page.blocks for word in text.split()
        }


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []

"""HTML extraction tests. All pages are synthetic, and some have deliberately malformed markup."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm.page_tree import PageTree
from barmill.llm.style_tree import extract_main_text, html_extraction_query
from barmill.sources.tables import read_table
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_text, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"

HTML_FRAGMENTS = """<p>,</p>,<div>,</div>,<li>,<nav>,</nav>,<span>,</span>,<span class=ad>,<h1>,<svg/>,
    <script>,<!--,-->,<article>,</,<!,<,>,',=,&,x, """.split(
    ","
)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "no markup, a < b &amp; c": "no markup, a < b & c",
    "<p>in<b>line</b>  and\n<a href='>'>linked</a><br>next<p>😀 &#x41;&eacute;&amp;lt;": (
        "inline and linked next 😀 Aé&lt;"
    ),
    "<title>t</title><script>a='</p><p>x'</script><STYLE>p{}</STYLE><!-- <p>c -->kept": "kept",
    "<nav>menu</nav><article></article><footer>end</footer>": "",
    """<header><h1>Site</h1></header><div class="cookie-notice">Cookies</div><p>Stray</p>
       <main><article><header><h1>Title</h1></header><p>One<span class="ad">Buy</span> two
       <form><label>Mail</label></form><ul><li>a<li>b</ul><aside>Also</aside><p hidden>No<p>Three
       </article><section id="comments"><article>Nice</article></section></main>""": (
        "Title One two a b Three"
    ),
    "<form><div class='with-sidebar'><main><p>Wrapped</main></div></form>": "Wrapped",
    "<div><a>Home</a> <a>News</a> <a>Shop</a></div><div><p>A story with <a>a link</a>.</div>": (
        "A story with a link."
    ),
    "<div>" * 3000 + "deep": "deep",
    f"<article>{'<p>again and again' * 20_000}": " ".join(["again and again"] * 20_000),
    f"<p>huge &#{'9' * 5000}; <a href=": "huge �",
}


def texts(spark, pages):
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    results = collect_sorted_rows(
        extract_main_text(
            add_conflicting_columns(pages_df).withColumn("text", pages_df.url)
        )
    )
    assert all(len(text) == n_chars for _, _, text, n_chars in results)
    return [text for _, _, text, _ in results]


def make_non_semantic_page(title, body, teaser):
    """Build a page with no semantic tags or class names to identify its sections."""
    boilerplate = "".join(f"<div>Fixed box {n}</div>" for n in range(5))
    return f"""<body><div class="a">The Daily Example, {"all the news there is " * 30}</div>
        <div class="b"><div><h1>{title}</h1></div><div><p>{body}</p><p>Shared line.</p></div></div>
        <div class="c">{boilerplate}<div>{teaser}</div></div></body>"""


def test_single_page_is_cleaned_using_markup(spark):
    pages = [
        (f"http://host{n}.example/", page) for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert texts(spark, pages) == list(SINGLE_PAGE_CASES.values())


def test_entropy_removes_site_template_without_semantic_markup(spark):
    rng = random.Random(1)
    page_parts = [
        [" ".join(generate_text(rng, n).split()) for n in (4, 40, 5)] for _ in range(30)
    ]
    pages = [
        (f"https://News.example:{n}/{n}", make_non_semantic_page(*parts))
        for n, parts in enumerate(page_parts)
    ]
    *site_texts, other_site_text = texts(
        spark, [*pages, ("http://other.example/", pages[0][1])]
    )
    assert site_texts == [
        f"{title} {body} Shared line." for title, body, _ in page_parts
    ]
    assert "The Daily Example" in other_site_text and "Fixed box" in other_site_text


def test_removes_boilerplate_inside_article(spark):
    page = "<article><p>Story number {} of many.</p><div class='x'>Follow us</div></article>"
    results = texts(spark, [("http://a.example/", page.format(n)) for n in range(8)])
    assert results == [f"Story number {n} of many." for n in range(8)]


def test_keeps_main_text_outside_article_tag_or_inside_page_wide_form(spark):
    rng = random.Random(1)
    teaser = "<article>Read our other story</article>"
    templates = [
        f"<div class='story'>{{}}</div>{teaser}",
        f"<div>The Daily Example</div><div>{{}}</div>{teaser}",
        "<form><div class='content'>{}</div></form>",
        "<form><nav>menu</nav><div>{}</div></form><form>Search</form>",
    ]
    bodies = [" ".join(generate_text(rng, 40).split()) for _ in range(8)]
    pages = [
        (f"http://host{n}.example/", template.format(body))
        for n, template in enumerate(templates)
        for body in bodies
    ]
    *site_texts, single_page_text = texts(
        spark, [*pages, ("http://lone.example/", pages[0][1])]
    )
    assert site_texts == bodies * len(templates)
    assert single_page_text.startswith(bodies[0])


@pytest.mark.parametrize("url", ["http://mirror.example/a", None])
def test_duplicate_pages_keep_article_text(spark, url):
    page = "<nav>menu</nav><article><header><h1>Title</h1></header><div>The story</div></article>"
    assert texts(spark, [(url, page)] * 50) == ["Title The story"] * 50


def test_empty_input_returns_empty_result(spark):
    assert texts(spark, []) == []


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    tree = PageTree("".join(fragments))
    assert len(tree.standings()) == len(tree.nodes)
    assert all(node.parent < index for index, node in enumerate(tree.nodes))


def test_query_extracts_article_from_every_page(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_rows(read_table(spark, sample_dir, "pages"))
    results = collect_sorted_rows(
        html_extraction_query(spark, sample_dir).drop("n_chars")
    )
    assert results == [
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    ]

"""Tests for main text extraction from HTML pages. All pages and sites are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.html_lines import extract_candidate_lines
from meterlake.llm.page_differencing import lcs_line_mask, extract_main_text
from meterlake.llm.queries import page_texts
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    prose,
    collect_records,
    read_sample_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "page_id long, url string, html string"


def longest_common_subsequence_length(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = lengths[i, j] + (left[i] == right[j])
        lengths[i + 1, j + 1] = max(diagonal, lengths[i, j + 1], lengths[i + 1, j])
    return lengths[-1, -1]


def make_plain_page(section, content):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"<div>Welcome to {section}</div><div>{content}</div><div>All rights reserved</div>"


def extract_texts(spark, pages):
    pages_df = table(spark, [(n, *page) for n, page in enumerate(pages)], SCHEMA)
    rows = collect_records(
        extract_main_text(with_clashing_columns(pages_df)), "page_id"
    )
    assert_clashing_columns_preserved(rows)
    assert not any("html" in row for row in rows)
    return [row["text"] for row in rows]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_line_mask_selects_longest_common_subsequence(left, right):
    shared = np.array(left, int)[
        lcs_line_mask(np.array(left, int), np.array(right, int))
    ]
    assert (
        len(shared)
        == longest_common_subsequence_length(left, right)
        == longest_common_subsequence_length(shared, right)
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n\t b&nbsp;c </p><p>d<b>e</b><br>f", "a b c|de|f"),
        ("<P>&lt;b&gt; &amp;amp; &#233;&#x1F600; 1 < 2", "<b> &amp; é😀 1 < 2"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            "ac",
        ),
        ("<p title=\"a > b\">c</p><img alt='>'>d<script>never closed", "c|d"),
        ("<header>h</header><nav>n</nav><aside>s</aside><form>f</form>a<footer>f", "a"),
        (
            '<div class="ad"><div>x</div>y</div><div class="read">a</div><p hidden>b',
            "a",
        ),
        ('<p class=cookie-notice>x<p>a<ul><li class="promo">y<li>b</ul>', "a|b"),
        ("o<article><header><h1>t</h1></header>a<div id=comments><article>c", "t|a"),
        ('<form><div class="with-sidebar"><article><p>a</article></div></form>', "a"),
        ('<div class="sidebar-layout">x<div role="main">a</div></div>', "a"),
        (
            "<div><a href=/>Home</a> | <a href=/b>More</a></div><p>See <a>this</a>",
            "See this",
        ),
        (
            '<svg/><svg width="1"/>a<svg><text>x</text></svg></div></p>b<p class="c',
            "a|b",
        ),
        ("<div>outside</div><article></article>", ""),
    ],
)
def test_extracts_candidate_lines_from_markup(page, expected):
    actual = "|".join(text for text, _ in extract_candidate_lines(page))
    assert actual == expected


def test_removes_boilerplate_shared_with_nearest_url_path(spark, several_partitions):
    urls = [
        f"https://a.test/{section}/{n}"
        for section in ("news", "shop")
        for n in range(6)
    ]
    pages = [(url, make_plain_page(url.split("/")[3], prose(url, 12))) for url in urls]
    singleton_page = ("https://b.test/news/1", make_plain_page("news", "Alone"))
    assert extract_texts(spark, [*pages, singleton_page]) == [
        *(prose(url, 12) for url in urls),
        "Welcome to news Alone All rights reserved",
    ]


def test_preserves_text_of_duplicate_pages_and_shared_article_passages(spark):
    def make_article(content):
        return (
            f"<article><p>Free to reuse.<p>{content}</p><div>Print this</div></article>"
        )

    pages = [
        ("http://a.test/1", make_plain_page("a", prose(1, 12))),
        ("http://a.test/20", make_plain_page("a", prose(2, 12))),
        ("http://A.test/20?again", make_plain_page("a", prose(2, 12))),
        ("http://a.test/21", make_plain_page("a", prose(2, 12))),
        ("http://a.test/3", make_plain_page("a", prose(3, 12))),
        ("http://b.test/1", make_article("First story")),
        ("http://b.test/2", make_article("Second story")),
    ]
    assert extract_texts(spark, pages) == [
        *(prose(n, 12) for n in (1, 2, 2, 2, 3)),
        "Free to reuse. First story",
        "Free to reuse. Second story",
    ]


def test_handles_edge_case_and_long_pages(spark):
    lines = [f"line {n}" for n in range(40_000)]
    pages = [
        (None, None),
        ("http://a.test/0", ""),
        *[("not a url", "<p>Same<p>One"), (None, "<p>Same<p>Two")] * 2,
        ("http://a.test/1", make_plain_page("a", "<p>".join(lines))),
        ("http://a.test/2", make_plain_page("a", "A short story")),
    ]
    expected = ["", "", *["Same One", "Same Two"] * 2, " ".join(lines), "A short story"]
    assert extract_texts(spark, pages) == expected
    assert extract_texts(spark, []) == []


def test_html_column_is_not_shuffled(spark, sample_dir, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    extract_main_text(spark.read.parquet(f"{sample_dir}/pages.parquet")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*|struct\(.*?\) AS row", plan)
    assert any("AS row" in fragment for fragment in shuffle_inputs) and not any(
        "html" in fragment for fragment in shuffle_inputs
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows_by_id = {
        row["page_id"]: row for row in collect_records(page_texts(spark, sample_dir))
    }
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        row = rows_by_id[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )

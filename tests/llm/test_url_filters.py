"""Tests for URL filtering rules and aliases. All sites are synthetic."""

import re
from itertools import pairwise
from urllib.parse import urljoin

from pyspark.sql import functions as F

from meterlake.llm.queries import URL_RULES, url_verdicts
from meterlake.llm.url_filters import (
    extract_aliases,
    apply_url_rules,
    create_rule_table,
)
from meterlake.llm.urls import resolve_link
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_records,
    read_sample_rows,
    table,
    with_clashing_columns,
)


def reference_url_verdict(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, rule, verdict = max(matching_rules, default=(0, None, "allow"))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def apply_url_filters(spark, urls, aliases=(), rules=URL_RULES):
    pages_df = with_clashing_columns(
        table(spark, enumerate(urls), "page_id long, url string")
    )
    aliases_df = table(spark, aliases, "url string, target string")
    return apply_url_rules(pages_df, create_rule_table(spark, rules), aliases_df)


def test_longest_matching_rule_takes_precedence(spark):
    hosts = "com example.com WWW.Example.COM a.www.example.com notexample.com É.net a.net:80 a.org"
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/es/1?a=/fr/",
        "?/en/",
        "#/fr/",
        "/fr/#x",
    ]
    urls = [f"https://{host}{path}" for host in hosts.split() for path in paths]
    urls += [None, None, "", "example.com/en/", "://", "a://b.net/es/://c", urls[3]]
    urls += ["http://" + "a." * 50_000 + "net/fr/" + "x" * 100_000]
    rows = collect_records(apply_url_filters(spark, urls), "page_id")
    for url, row in zip(urls, rows, strict=True):
        assert reference_url_verdict(url).items() <= row.items()
    assert_clashing_columns_preserved(rows)


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark, assert_no_python):
    chain = [f"http://hop{n}.org/" for n in (3, 1, 4, 0, 2)]
    aliases = [
        *pairwise(chain),
        (chain[-1], "http://a.net/es/1"),
        ("http://a.net/es/1", "/de/1"),
    ]
    aliases += [
        ("http://b.org/", "http://b.net/fr/"),
        ("http://b.org/", "http://b.com/"),
    ]
    aliases += [("http://c.org/", "http://d.org/"), ("http://d.org/", "http://c.org/")]
    aliases += [(None, "http://a.net/es/1"), ("http://c.org/", None)]
    expected = {
        "https://HOP3.org#top": ("block", "net/es/"),
        "http://hop3.org/?other": ("allow", None),
        "http://a.net/de/1": ("block", "net/es/"),
        "http://b.org/": ("allow", None),
        "http://b.com/": ("allow", None),
        "http://b.net/fr/": ("block", None),
        "http://c.org/": ("allow", None),
        None: ("allow", None),
    }
    verdicts_df = apply_url_filters(spark, expected, aliases)
    assert {
        row["url"]: (row["verdict"], row["alias_rule"])
        for row in collect_records(verdicts_df)
    } == expected
    assert_no_python(verdicts_df)


def test_handles_malformed_duplicate_and_conflicting_rules(spark):
    rules = [
        ("block", "A.org", None),
        ("block", "a.org", "/x"),
        ("allow", "a.org", "/x"),
    ]
    rules += [("block", None, "/"), ("maybe", "b.org", "/"), rules[0]]
    verdicts_df = apply_url_filters(
        spark, ["http://a.org", "http://a.org/xy", "http://b.org/"], rules=rules
    )
    assert [
        (row["rule"], row["verdict"]) for row in collect_records(verdicts_df, "page_id")
    ] == [
        ("a.org", "block"),
        ("a.org/x", "allow"),
        (None, "allow"),
    ]
    assert collect_records(apply_url_filters(spark, [], rules=[])) == []


def test_extracts_canonical_links_and_meta_refresh_redirects(spark):
    pages = [
        '<link rel="canonical" href="/a?x=1&amp;y=2"><link rel=stylesheet href=/no>',
        "<LINK\nHREF='/b' REL=Canonical />",
        "<meta http-equiv='Refresh' content=\"0; URL='/c'\"><meta http-equiv=refresh content=30>",
        '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>',
        "<p>" * 100_000 + "<link rel=canonical href=/d>",
        None,
    ]
    pages_df = table(spark, [("u", page) for page in pages], "url string, html string")
    aliases_df = extract_aliases(pages_df)
    assert sorted(row.target for row in aliases_df.collect()) == [
        "/a?x=1&y=2",
        "/b",
        "/c",
        "/d",
    ]


def test_link_resolution_matches_urljoin(spark):
    links = [
        "x",
        "./x/",
        "../x?q",
        "../../../x",
        "/x/./y/..",
        "//b.org/x",
        "?q",
        "ftp://c.org/",
    ]
    pairs = [
        (base, link)
        for base in ("http://a.org/p/q/r?s", "http://a.org/")
        for link in links
    ]
    links_df = table(
        spark, [*pairs, ("http://a.org/", "mailto:x")], "base string, link string"
    )
    actual = [
        row[0]
        for row in links_df.select(resolve_link(F.col("base"), F.col("link"))).collect()
    ]
    assert actual == [re.sub(r"^\w+", "", urljoin(*pair)) for pair in pairs] + [None]


def test_verdicts_match_reference_on_sample_data(spark, sample_dir):
    rows_by_id = {
        row["page_id"]: row for row in collect_records(url_verdicts(spark, sample_dir))
    }
    for page in read_sample_rows(sample_dir, "pages"):
        assert (
            reference_url_verdict(page["url"]).items()
            <= rows_by_id[page["page_id"]].items()
        )

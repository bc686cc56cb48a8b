"""Tests for URL rules and their propagation across aliases. All URLs and pages are synthetic."""

import re
from urllib.parse import urldefrag, urljoin

from pyspark.sql.functions import lit

from gleanery.llm.jobs import URL_RULES
from gleanery.llm.url_filter import (
    extract_alias_edges,
    apply_url_rules,
    create_rule_table,
)
from gleanery.llm.urls import alias_links, resolve_url
from tests.llm.corpus import documents
from tests.support import (
    assert_rows,
    evaluate_column_function,
    create_dataframe,
    physical_plan,
)

PAGE_SCHEMA = "url string, html string"


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_applies_longest_rule_matching_host_and_path(spark, either_plan):
    expected = [
        (
            "http://a.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://b.net?to=http://c.net/", "b.net", "", None, "allow"),
        ("http://b.net:80/", "b.net:80", "/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "://É.example.com/de/\nx#/a",
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        *[("http://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow")] * 2,
        *[(url, "", "", None, "allow") for url in (None, "", "a.net/b")],
    ]
    pages_df = documents(spark, [(url, None) for url, *_ in expected], PAGE_SCHEMA)
    assert_rows(
        apply_url_rules(pages_df, create_rule_table(spark, URL_RULES)).drop(
            "html", "inherited_rule"
        ),
        expected,
    )


def test_handles_edge_case_rules_and_very_long_pages(spark):
    rules = [("block", "a.com", "/"), ("allow", "A.com", "/"), ("block", "b.com", None)]
    rules += [("block", None, "/"), (None, "c.com", "/")]
    urls = "http://a.com/", f"http://{'x.' * 50_000}b.com", "http://c.com/"
    pages_df = documents(
        spark, [(url, "<meta <p>text " * 100_000) for url in urls], PAGE_SCHEMA
    )
    result_df = apply_url_rules(
        pages_df,
        create_dataframe(spark, rules, "verdict string, host string, path string"),
    )
    assert_rows(
        result_df.select("rule", "verdict"),
        [("a.com/", "allow"), ("b.com", "block"), (None, "allow")],
    )
    assert_rows(
        apply_url_rules(pages_df, create_rule_table(spark, [])).select("verdict"),
        [("allow",)] * 3,
    )


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark, either_plan):
    non_alias_html = f'<a href="http://bad.net/x"><!-- {make_canonical_link_html("http://bad.net/x")} -->'
    cases = [
        (
            "http://mirror.com/a",
            make_canonical_link_html("https://bad.net/x#top"),
            "block",
            "net/",
        ),
        ("https://mirror.com/a#b", "", "block", "net/"),
        (
            "http://mirror.com/b/c",
            "<META content='0; URL=../a' http-equiv=Refresh>",
            "block",
            "net/",
        ),
        ("http://short.com/1", None, "block", "net/"),
        (
            "http://worse.net/",
            make_canonical_link_html("http://home.com"),
            "block",
            None,
        ),
        ("http://home.com/", make_canonical_link_html("/"), "block", "net/"),
        (
            "http://good.org/fr/a",
            make_canonical_link_html("http://hub.com/"),
            "allow",
            None,
        ),
        (
            "http://spam.net/a",
            make_canonical_link_html("http://hub.com/"),
            "block",
            None,
        ),
        ("http://hub.com/", "", "allow", "org/fr/"),
        ("http://mirror.com/a?page=2", non_alias_html, "allow", None),
        (None, make_canonical_link_html("http://bad.net/x"), "allow", None),
    ]
    redirect_chain = [(f"http://short.com/{n}", str(n + 1)) for n in range(1, 30)] + [
        ("http://short.com/30", "//bad.net/y")
    ]
    pages_df = documents(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    redirects_df = create_dataframe(spark, redirect_chain, "url string, target string")
    result_df = apply_url_rules(
        pages_df, create_rule_table(spark, URL_RULES), redirects_df
    )
    assert_rows(result_df.select("url", "html", "verdict", "inherited_rule"), cases)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        physical_plan(result_df) + physical_plan(extract_alias_edges(pages_df)),
    )


def test_url_resolution_matches_browser_behavior(spark):
    links = [
        "g",
        "./g/",
        "/g",
        "//g/h",
        "?y",
        "#s",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/./h/../i",
        "http://z/",
    ]
    for base_url in "http://a/b/c/d?q", "https://a":
        resolved = evaluate_column_function(
            spark,
            [*links, "mailto:x"],
            lambda link, base_url=base_url: resolve_url(lit(base_url), link),
        )
        assert resolved == {
            link: urldefrag(urljoin(base_url, link)).url for link in links
        } | {"mailto:x": None}


def test_only_canonical_links_and_meta_refreshes_are_aliases(spark):
    expected = {
        "<LINK href=/a?b=1&amp;c=2 REL=canonical>": ["/a?b=1&c=2"],
        "<link\nrel='alternate canonical' href=' /b '/>": ["/b"],
        """<meta http-equiv="refresh" content="5;url='/c'">""": ["/c"],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="canonical.css">': [],
        f"<script>write('{make_canonical_link_html('/d')}')</script>": [],
    }
    assert evaluate_column_function(spark, expected, alias_links) == expected

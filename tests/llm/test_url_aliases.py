"""Tests for URL rules and their propagation across aliases. All sites are fictional."""

import re
from collections import Counter

from pyspark.sql.functions import col, lit, transform

from coinsift.frames import from_rows
from coinsift.llm import jobs
from coinsift.llm.url_aliases import address, extract_declared_aliases, apply_url_rules
from tests.llm.corpus import collect_multiset
from tests.support import collect_by_key, read_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"
COLUMNS = "page_id", "host", "path", "rule", "verdict"


def reference_verdict(page_id, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def canonical(target):
    return f'<link rel="canonical" href="{target}">'


def test_job_applies_longest_matching_rule(spark, source):
    pages = read_table(source, "pages").to_pylist()
    expected = Counter(
        reference_verdict(page["page_id"], page["url"]) for page in pages
    )
    assert collect_multiset(jobs.url_verdicts(spark, source), *COLUMNS) == expected


def test_handles_edge_case_urls_and_rows(large_spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://a.com",
        "http://a.com?x=/en/",
        "x://com/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/#a",
        "http://É.net/fr/",
        "http://badexample.com/en/",
    ]
    urls += [
        "http://b.net/ES/",
        "http://c.net:8/es/",
        "http://d.org/?to=http://example.com/en/",
    ]
    urls += ["http://" + "a." * 5_000 + "net/es/" + "b/" * 5_000, "http://e.net/es/\n"]
    rows = [*enumerate(urls), (3, urls[3]), (None, "http://f.net/fr/")]
    pages_df = from_rows(large_spark, [(*row, None) for row in rows], PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("host", "rule", "address", "is_page")}
    )
    result_df = apply_url_rules(
        pages_df, from_rows(large_spark, jobs.URL_RULES, RULES_SCHEMA)
    )
    assert collect_multiset(result_df, *COLUMNS) == Counter(
        reference_verdict(*row) for row in rows
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(large_spark):
    rules = [
        ("block", "bad.org", "/"),
        ("allow", "good.org", None),
        ("block", None, "/"),
    ]
    rules += [("block", "tie.org", "/"), ("allow", "TIE.org", "/")]
    alias_chain = [
        (n, f"http://hop{n}.org/", canonical(f"//hop{n + 1}.org"))
        for n in range(10, 40)
    ]
    pages = [
        (1, "http://good.org/a", canonical("http://hop10.org/")),
        (2, "http://lender.org/", canonical("http://good.org/b")),
        (3, "https://m.hop12.org/?utm_source=feed#top", None),
        (4, "http://hop12.org/?page=2", None),
        (5, "http://late.org/", "x" * 500_000 + canonical("http://good.org/a")),
        (6, "http://quoted.org/", f"<!-- {canonical('http://bad.org/')} -->"),
        (7, "http://tie.org/", None),
    ]
    redirects = [
        ("http://hop40.org", "http://bad.org/unseen"),
        (None, "http://bad.org/"),
        ("x", None),
    ]
    result_df = apply_url_rules(
        from_rows(large_spark, pages + alias_chain, PAGES_SCHEMA),
        from_rows(large_spark, rules, RULES_SCHEMA),
        from_rows(large_spark, redirects, "source string, target string"),
    )
    blocked = (None, "block", "bad.org/")
    assert collect_by_key(result_df, "page_id", "rule", "verdict", "blocked_by") == {
        1: ("good.org", "allow", None),
        7: ("tie.org/", "allow", None),
        **dict.fromkeys([2, 4, 6], (None, "allow", None)),
        **dict.fromkeys([3, 5, *range(10, 40)], blocked),
    }


def test_blocks_url_variants_even_if_normalized_url_is_absent(spark):
    evasive_urls = [
        "http://a.net:443/es/",
        "http://b.net./es/1",
        "http://me@example.com:80/en/2",
    ]
    evasive_urls += [
        "http://c.net/x/../es/3?q=1",
        "http://d.net//fr/",
        "http://e.net/./fr/x/..",
    ]
    allowed_urls = [
        "http://f.net/x/../esperanto",
        "http://g.net:8080/es/",
        "http://h.net/./es",
    ]
    pages_df = from_rows(
        spark,
        [(*row, None) for row in enumerate(evasive_urls + allowed_urls)],
        PAGES_SCHEMA,
    )
    result_df = apply_url_rules(
        pages_df, from_rows(spark, jobs.URL_RULES, RULES_SCHEMA)
    )
    verdicts = [(None, "block")] * len(evasive_urls) + [(None, "allow")] * len(
        allowed_urls
    )
    assert collect_by_key(result_df, "page_id", "rule", "verdict") == dict(
        enumerate(verdicts)
    )


def test_host_with_many_pages_and_rules_avoids_join_explosion(large_spark):
    ids_df = large_spark.range(30_000)
    pages_df = ids_df.selectExpr(
        "id page_id", "'http://hub.org/' || id || '/a' url", "'' html"
    )
    rules_df = ids_df.selectExpr(
        "'block' verdict", "'hub.org' host", "'/' || id * 3 || '/' path"
    )
    expected = {
        page_id: f"hub.org/{page_id}/" if page_id % 3 == 0 else None
        for page_id in range(30_000)
    }
    assert (
        collect_by_key(apply_url_rules(pages_df, rules_df), "page_id", "rule")
        == expected
    )


def test_declared_aliases_are_resolved_against_page_url(spark):
    cases = {
        "<LINK HREF='../c/./d' REL=Canonical>": ["site.org/c/d?"],
        canonical("/top/"): ["site.org/top?"],
        canonical("?b=2&amp;a=1"): ["site.org/a/b?a=1&b=2"],
        '<meta http-equiv="refresh" content="0; URL=https://other.org:443/">': [
            "other.org?"
        ],
        '<meta http-equiv="refresh" content="30"><link rel="icon" href="/i">': [],
        f"<script>write('{canonical('/no')}')</script>": [],
    }
    pages_df = from_rows(spark, [(html,) for html in cases], "html string")
    aliases = extract_declared_aliases(lit("http://site.org/a/b?q"), col("html"))
    assert collect_by_key(pages_df, "html", transform(aliases, address)) == cases


def test_empty_input_returns_empty_result(spark):
    assert apply_url_rules(
        from_rows(spark, [], PAGES_SCHEMA), from_rows(spark, [], RULES_SCHEMA)
    ).isEmpty()

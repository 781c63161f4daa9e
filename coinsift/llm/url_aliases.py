"""Alias-aware URL filtering, so that a page cannot bypass a rule by using another URL.

Redirects and canonical links identify two URLs as the same page. The connected components of these
links form alias groups, and a block on any member propagates to the whole group. An explicit allow
takes precedence for the URLs it matches but does not propagate, because anyone can point a
canonical link at an allowed page. A URL's normalized form is also an alias, so variants such as
`/x/../` or `:443` cannot bypass a rule either.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    ifnull,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from coinsift.llm.steps import stepwise
from coinsift.operators.components import label_connected_components
from coinsift.operators.skew import join_dimension
from coinsift.sources.scratch import materialize

# Subdomains that by convention redirect to the bare host or declare it canonical.
MIRROR_LABELS = ("www", "m", "amp")

# Query parameters that track a visitor and never change the page.
TRACKING_PARAMETERS = r"utm_\w+|fbclid|gclid|msclkid"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Parts that do not affect host identity: userinfo, a trailing dot and a default port.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::(?:80|443)?)?\z"

# Maximum number of labels in a DNS name, and therefore in a rule's host.
_MAX_LABELS = 127

# Comments and scripts are matched too, so that tags inside them are skipped.
_TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
_CANONICAL = r"""(?is)^<link.*\srel\s*=\s*["']?\s*canonical\b"""
_REFRESH = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^\s"'>]*)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"'>]*)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    host = regexp_extract(ifnull(url, lit("")), _URL_PARTS_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no host."""
    return regexp_extract(ifnull(url, lit("")), _URL_PARTS_PATTERN, 2)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment.isin("", "."), acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(path, "/"), lit(""), apply_segment)


def _normalize_host(url: Column) -> Column:
    return nullif(regexp_replace(url_host(url), _HOST_STRIP_PATTERN, ""), lit(""))


def _normalize_url(url: Column) -> Column:
    """Normalize the host and path of `url` for rule matching; null if already normalized."""
    path = url_path(url)
    trailing_slash = when(path.rlike(r"(^|/\.{0,2})\z"), "/").otherwise("")
    host_and_path = concat(
        _normalize_host(url), _remove_dot_segments(path), trailing_slash
    )
    normalized_url = concat(
        lit("://"), host_and_path, lit("?"), regexp_extract(url, _URL_PARTS_PATTERN, 3)
    )
    return when(host_and_path != concat(url_host(url), path), normalized_url)


def address(url: Column) -> Column:
    """Return a normalized key shared by equivalent forms of `url`; null if it has no host.

    Strips the scheme, userinfo, the host's trailing dot, a default port, dot segments, a trailing
    slash, tracking parameters and the fragment.
    """
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    content_params = F.filter(
        params, lambda param: ~param.rlike(rf"^(({TRACKING_PARAMETERS})=.*)?$")
    )
    query = array_join(array_sort(content_params), "&")
    return concat(
        _normalize_host(url), _remove_dot_segments(url_path(url)), lit("?"), query
    )


def _resolve_href(base_url: Column, href: Column) -> Column:
    root = concat(lit("://"), url_host(base_url))
    path = url_path(base_url)
    prefix = (
        when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(href.startswith("//"), ":")
        .when(href.startswith("/"), root)
        .when(href.startswith("?"), concat(root, path))
        .when(href.startswith("#"), base_url)
        .otherwise(concat(root, regexp_extract(path, r"(?s)^(.*)/", 1), lit("/")))
    )
    return concat(prefix, replace(href, lit("&amp;"), lit("&")))


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""

    def extract_href(tag: Column) -> Column:
        canonical = when(tag.rlike(_CANONICAL), regexp_extract(tag, _HREF, 1))
        return canonical.when(tag.rlike(_REFRESH), regexp_extract(tag, _REFRESH_URL, 1))

    hrefs = transform(regexp_extract_all(html, lit(_TAGS), 1), extract_href)
    return transform(
        F.filter(hrefs, lambda href: href != ""), lambda href: _resolve_href(url, href)
    )


def _extract_url_targets(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return one row per page or redirect, with its `url` and `targets`."""
    targets = extract_declared_aliases(col("url"), col("html")).alias("targets")
    page_targets = pages.select("page_id", lit(True).alias("is_page"), "url", targets)
    if redirects is None:
        return page_targets
    redirect_targets = redirects.toDF("url", "target").select(
        "url", array("target").alias("targets")
    )
    return page_targets.unionByName(redirect_targets, allowMissingColumns=True)


def _get_distinct_urls(url_targets: DataFrame) -> DataFrame:
    """Return the distinct page, redirect and target URLs, in both raw and normalized form."""
    raw_urls = url_targets.select(
        explode(array_prepend(ifnull("targets", array()), col("url")))
    )
    variants = explode(array("url", _normalize_url(col("url")))).alias("url")
    return raw_urls.toDF("url").select(variants).dropna().distinct()


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `allows` flag to each distinct `url`.

    To avoid joining a URL to every rule for its host, its path prefix is looked up once per
    distinct rule prefix length. The URL's own length bounds the number of lookups.
    """
    grouped_rules = rules.dropna(subset=["host", "verdict"]).groupBy(
        translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
        ifnull("path", lit("")).alias("prefix"),
    )
    distinct_rules = grouped_rules.agg(
        bool_or(col("verdict") == "allow").alias("allows")
    )
    prefix_lengths = distinct_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    parsed_urls = urls.select("url", url_host(col("url")), url_path(col("url")))
    depths_expr = f"sequence(1, least(size(split(host, '[.]')), {_MAX_LABELS}))"
    domains_expr = f"explode(transform({depths_expr}, depth -> substring_index(host, '.', -depth))) AS domain"
    url_domains = parsed_urls.toDF("url", "host", "path").selectExpr(
        "url", "path", domains_expr
    )
    url_prefixes = (
        join_dimension(url_domains, prefix_lengths, ["domain"], ["url"], "inner")
        .withColumn(
            "length",
            explode(F.filter("lengths", lambda length: length <= F.length("path"))),
        )
        .select("url", "domain", left("path", "length").alias("prefix"))
    )
    matches = join_dimension(
        url_prefixes, distinct_rules, ["domain", "prefix"], ["url"], "inner"
    )
    rule = concat("domain", "prefix")
    longest = F.max(struct(F.length(rule), "allows", rule.alias("rule"))).alias(
        "longest"
    )
    best_matches = (
        matches.groupBy("url")
        .agg(longest)
        .select("url", "longest.rule", "longest.allows")
    )
    return urls.join(best_matches, "url", "left")


def _build_alias_edges(
    url_targets: DataFrame, urls: DataFrame, mirror_labels: Sequence[str]
) -> DataFrame:
    """Return distinct address pairs (`a`, `b`) linked by a declared alias or mirror subdomain."""
    declared = url_targets.select("url", explode("targets").alias("target"))
    declared = declared.select(address(col("url")), address(col("target")))
    subdomain, bare_address = (get(split("address", r"\.", 2), i) for i in (0, 1))
    mirrors = urls.filter(
        subdomain.isin(*mirror_labels) & bare_address.rlike(r"^[^/?]*\.")
    )
    return (
        declared.union(mirrors.select("address", bare_address))
        .toDF("a", "b")
        .filter("a <> b")
        .distinct()
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirror_labels: Sequence[str] = MIRROR_LABELS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the directly matching `rule` and a `verdict` for each page.

    A rule matches its host and all subdomains by path prefix. The longest match applies, and
    `allow` wins ties. A URL with no matching rule is blocked if a rule blocks any of its aliases,
    crawled or not, with that rule recorded in `blocked_by`; otherwise it is allowed.
    `canonical` is the lexicographically smallest address among the aliases.

    A null URL, or one without `://`, has an empty host and path and no aliases. Null HTML declares
    no aliases, and HTML is searched without truncation. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.

    Args:
        pages: Rows of `page_id`, `url` and `html`.
        rules: Any number of rows of `host`, `path` and `verdict` (`allow` or `block`). A null path
            matches every path, and a rule with a null host or verdict is ignored.
        redirects: Source and target URL pairs, such as a crawler's log of HTTP redirects.
    """
    with stepwise(pages.sparkSession) as scratch:
        url_targets = scratch.hold(_extract_url_targets(pages, redirects))
        distinct_urls = scratch.hold(_get_distinct_urls(url_targets))
        urls = scratch.hold(
            _with_matching_rule(distinct_urls, rules).withColumn(
                "address", address(col("url"))
            )
        )
        links = scratch.hold(_build_alias_edges(url_targets, urls, mirror_labels))

        # Use unique ids rather than hashes, so that a collision cannot block an unrelated URL.
        addresses = links.select(explode(array("a", "b")).alias("address")).distinct()
        nodes = scratch.hold(
            addresses.withColumn("node", monotonically_increasing_id())
        )
        edges = join_dimension(links, nodes.toDF("a", "a_node"), ["a"], ["b"])
        edges = join_dimension(
            edges, nodes.toDF("b", "b_node"), ["b"], ["a"], probe=links
        )
        members = nodes.join(
            label_connected_components(edges.select("a_node", "b_node"), scratch),
            "node",
        )
        members = scratch.hold(members)
        canonical_addresses = members.groupBy("label").agg(
            F.min("address").alias("canonical")
        )
        alias_lookup = join_dimension(
            members, canonical_addresses, ["label"], ["node"]
        ).select("address", "canonical")

        urls = join_dimension(urls, alias_lookup, ["address"], ["url"])
        urls = scratch.hold(
            urls.withColumn("canonical", coalesce("canonical", "address"))
        )
        blocked_groups = urls.filter("NOT allows").groupBy("canonical")
        blocking_rules = blocked_groups.agg(F.min("rule").alias("blocked_by"))
        url_rules = join_dimension(urls, blocking_rules, ["canonical"], ["url"])
        is_allowed = coalesce("allows", isnull("blocked_by"))
        return materialize(
            join_dimension(
                url_targets.filter("is_page").drop("targets"),
                url_rules,
                ["url"],
                ["page_id"],
            ).select(
                "page_id",
                url_host(col("url")).alias("host"),
                url_path(col("url")).alias("path"),
                "rule",
                when(is_allowed, "allow").otherwise("block").alias("verdict"),
                when(~is_allowed, coalesce("rule", "blocked_by")).alias("blocked_by"),
                "canonical",
            )
        )

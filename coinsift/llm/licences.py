"""Licence detection by canonical digest, using only built-in Spark functions.

Copies of a licence differ in case, punctuation, line breaks, list markers, copyright lines, holder
name and spelling. These are normalised away, loosely following the SPDX matching guidelines, and
the SHA-256 of the result is hash-joined to the digests of known licences. Changing any other word
prevents a match.

Each paragraph and line is looked up as well as the full text, to detect notices embedded in longer
documents. Only digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_sort,
    array_union,
    col,
    collect_set,
    explode,
    expr,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    spark_partition_id,
    split,
    transform,
)

from coinsift.llm.columns import text_or_empty
from coinsift.llm.identity import document_key

# Spelling variants that are equivalent in a licence, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Indentation and comment markers.
_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"

# Matches a copyright line. The word must open the text or be followed by a symbol, year or
# placeholder, which excludes lines that only start with it, as in a wrapped "copyright notice".
_COPYRIGHT_NOTICE = r"copyright:?\h*+(?:\(c\)|[©\d<\[{])|©|\(c\)\h*+\d{4}"
_LEADING_COPYRIGHT_NOTICE = r"\A[^\p{L}\p{N}]*+copyright\b(?=.{0,120}$)"
_RIGHTS_RESERVED = rf"\n{_LINE_PREFIX}(?:(?:all )?rights )?reserved"
_COPYRIGHT_LINE = rf"(?m)^(?:{_LINE_PREFIX}(?:{_COPYRIGHT_NOTICE})|{_LEADING_COPYRIGHT_NOTICE}).*(?:{_RIGHTS_RESERVED})?"

# Phrases that surround the copyright holder's name, and the maximum length of that name.
NAME_DELIMITERS = [
    ("neither the name of", "nor the names of"),
    ("software is provided by", "as is and any"),
    ("in no event shall", "be liable for"),
]
_MAX_NAME_LENGTH = 60

# Matches a list item's number or letter after the end of a clause, regardless of line wrapping.
_LIST_MARKER = (
    r"([.:;](?<!\bv\.)\s[^\p{L}\p{N}(]{0,80}+)\(?(?:\d\d?|[a-z]|[ivx]{2,4})[.)](?=\s)"
)

# Matches a short title line, such as "The MIT License (MIT)", when more text follows.
_TITLE = r"^\n*+[^\n]{0,16}license[^\n]{0,8}\n\n++(?=.)"


def _build_name_pattern(prefix: str, suffix: str) -> str:
    prefix, suffix = (phrase.replace(" ", r"\n?") for phrase in (prefix, suffix))
    return rf"({prefix})(?:\n?.){{1,{_MAX_NAME_LENGTH}}}?(?=\n?{suffix})"


def _canonicalize_lines(text: Column) -> Column:
    """Normalise `text` to the letters and digits used for matching, preserving line breaks."""
    lines = lower(regexp_replace(text, r"\r\n?", "\n"))
    stripped = regexp_replace(
        regexp_replace(lines, _COPYRIGHT_LINE, ""), _LIST_MARKER, "$1"
    )
    normalised = regexp_replace(stripped, r"[^\p{L}\p{N}\n&]++", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    for prefix, suffix in NAME_DELIMITERS:
        normalised = regexp_replace(
            normalised, _build_name_pattern(prefix, suffix), "$1"
        )
    return normalised


def _digest(lines: Column) -> Column:
    return sha2(nullif(replace(lines, lit("\n")), lit("")), 256)


def _full_text_digest(lines: Column) -> Column:
    return _digest(regexp_replace(lines, _TITLE, ""))


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the text's canonical form, or null if that form is empty."""
    return _full_text_digest(_canonicalize_lines(text))


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return `doc_id`, `canonical_sha256`, `licence` and all licences `found` for each row.

    `licence` is the full-text match, or null if there is none; if several share a digest, the first
    by name is used. `found` is a sorted, comma-separated list of licences matching the full text or
    any paragraph or line, and is empty if none match. Null or empty texts have no digest, and long
    texts are not truncated. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input returns an empty result.

    Args:
        catalogue: `licence` and `digest`, as returned by `licence_catalogue`. Spark broadcasts it
            if it is within the session's broadcast threshold, and otherwise partitions it by digest.
    """
    lines = col("lines")
    # Group duplicate rows per input partition to avoid skew: no group exceeds one task's input.
    key = document_key().withField("partition", spark_partition_id()).alias("key")
    canonical = docs.select(key, _canonicalize_lines(text_or_empty()).alias("lines"))
    part_digests = transform(
        array_union(split(lines, "\n\n+"), split(lines, "\n")), _digest
    )
    digests = posexplode(array_prepend(part_digests, _full_text_digest(lines))).alias(
        "part", "digest"
    )
    licence_lookup = (
        catalogue.dropna().groupBy("digest").agg(F.min("licence").alias("licence"))
    )
    matched = canonical.select("key", digests).join(licence_lookup, "digest", "left")
    aggregated = (
        matched.filter("part = 0 OR licence IS NOT NULL")
        .groupBy("key")
        .agg(
            expr("count_if(part = 0)").alias("rows"),
            expr("max(if(part = 0, digest, NULL))").alias("canonical_sha256"),
            expr("max(if(part = 0, licence, NULL))").alias("licence"),
            array_join(array_sort(collect_set("licence")), ",").alias("found"),
        )
    )
    exploded = aggregated.withColumn("repeat", explode(sequence(lit(1), "rows")))
    return exploded.select("key.doc_id", "canonical_sha256", "licence", "found")

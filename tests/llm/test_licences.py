"""Test that licence detection ignores formatting but requires matching wording."""

import textwrap
from collections import Counter

from pyspark.sql.functions import isnull, lit, spark_partition_id

from coinsift.frames import from_rows
from coinsift.llm import jobs
from coinsift.llm.licence_catalogue import (
    iter_builtin_texts,
    licence_catalogue,
    read_licence_folder,
)
from coinsift.llm.licences import scan_licences
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, collect_multiset, documents
from tests.support import collect_by_key, read_table


def full_text(licence):
    return max(
        (text for name, text in iter_builtin_texts() if name == licence), key=len
    )


def scan_texts(spark, texts, extra_licences=None):
    scanned = scan_licences(
        documents(spark, enumerate(texts)), licence_catalogue(spark, extra_licences)
    )
    results = collect_by_key(scanned, "doc_id", "licence", "found")
    return [results[doc_id] for doc_id in range(len(texts))]


def test_job_detects_expected_notices_in_sample(spark, source):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            notices[notice] for notice in notices if notice in row["text"].split("\n")
        )
        for row in read_table(source, "documents").to_pylist()
    }
    assert any(expected.values())
    assert (
        collect_by_key(jobs.licence_scan(spark, source), "doc_id", "found") == expected
    )


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    mit = full_text("MIT")
    bsd = full_text("BSD-3-Clause")
    # The copyright holders are fictional.
    variants = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Ada Example\n\n{mit}": "MIT",
        f"© 2031 Example Ltd\r\n{mit.upper().replace('SUBLICENSE', 'SUB-LICENCE')}": "MIT",
        textwrap.indent(textwrap.fill(mit.replace(" and ", " & "), 10), " * "): "MIT",
        f"Copyright 2031 Example Ltd\nAll rights reserved.\n\n{bsd}": "BSD-3-Clause",
        bsd.replace("1. ", "(a) ")
        .replace("2. ", "* ")
        .replace("holder", "owner"): "BSD-3-Clause",
        " ".join(full_text("BSD-2-Clause").split()): "BSD-2-Clause",
    }
    assert scan_texts(spark, list(variants)) == [
        (name, name) for name in variants.values()
    ]


def test_ignores_holder_name_but_rejects_embedded_clause(spark):
    mit = full_text("MIT")
    bsd = " ".join(full_text("BSD-3-Clause").split())
    # The copyright holders are fictional.
    custom_bsd = bsd.replace("the copyright holder nor", "Example Ltd. nor")
    custom_bsd = custom_bsd.replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND")
    custom_bsd = custom_bsd.replace(
        "THE COPYRIGHT HOLDER OR CONTRIBUTORS", "ADA EXAMPLE"
    )
    assert "holder" not in custom_bsd.lower()
    clause = "Example Ltd., to whom every commercial user owes a yearly fee of a thousand coins,"
    variants = {
        custom_bsd: "BSD-3-Clause",
        textwrap.fill(custom_bsd, 25): "BSD-3-Clause",
        f"Copyright 2031 Example Ltd. All\nrights reserved.\n\n{custom_bsd}": "BSD-3-Clause",
        f"Copyright Example Foundation and other contributors\n\n{mit}": "MIT",
        custom_bsd.replace("Example Ltd.", clause): None,
    }
    assert [licence for licence, _ in scan_texts(spark, list(variants))] == list(
        variants.values()
    )


def test_licence_folder_extends_catalogue(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as you like.\n\nBut do it well.\n")
    extra_licences = read_licence_folder(spark, str(tmp_path))
    assert scan_texts(spark, ["DO AS YOU LIKE, but do it well"], extra_licences) == [
        ("Own-1.0", "Own-1.0")
    ]


def test_changed_wording_or_added_clause_does_not_match(spark):
    mit = full_text("MIT")
    texts = [
        mit.replace("free of charge", "for a fee"),
        f"{mit} Not for commercial use.",
    ]
    texts += ["Not released under the MIT License.", "Licensed under CC BY-NC 3.0."]
    assert scan_texts(spark, texts) == [(None, "")] * 4


def test_detects_builtin_and_custom_notices_at_end_of_long_text(large_spark):
    rows = [("Own", "Do as you like."), (None, None)]
    extra_licences = from_rows(large_spark, rows, "licence string, text string")
    text = f"{LONG_TEXT}\nDo as you like!\n\nReleased under the\nMIT licence"
    assert scan_texts(large_spark, [text], extra_licences) == [(None, "MIT,Own")]


def test_preserves_all_edge_case_rows(spark):
    actual = scan_licences(documents(spark, EDGE_CASE_ROWS), licence_catalogue(spark))
    expected = Counter(
        (doc_id, not (text or "").strip(), None, "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(
            actual, "doc_id", isnull("canonical_sha256"), "licence", "found"
        )
        == expected
    )


def test_duplicate_rows_do_not_skew_partitions(large_spark):
    notice = lit("Released under the MIT License.").alias("text")
    docs = large_spark.range(800, numPartitions=8).select(
        lit(1).alias("doc_id"), notice
    )
    actual = scan_licences(docs, licence_catalogue(large_spark))
    assert collect_multiset(actual, "doc_id", "licence") == {(1, "MIT"): 800}
    assert max(collect_multiset(actual, spark_partition_id()).values()) <= 400


def test_builtin_licence_digests_are_unique(spark):
    catalogue = licence_catalogue(spark).dropna()
    assert (
        catalogue.count()
        == catalogue.select("digest").distinct().count()
        == len(list(iter_builtin_texts()))
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, []), licence_catalogue(spark)).isEmpty()

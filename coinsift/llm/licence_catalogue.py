"""Catalogue of known licences: the texts in `licence_texts` and common one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from coinsift.frames import from_rows
from coinsift.llm.licences import canonical_digest

# Full name and versions of each GNU licence, keyed by abbreviation.
_GNU_LICENCES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}

# Creative Commons licence terms and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = [
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
]


def _get_licence_aliases() -> dict[str, list[str]]:
    """Return the names used for each licence in notices, keyed by SPDX identifier."""
    aliases = {
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
        "MPL-2.0": [
            "the Mozilla Public License, Version 2.0",
            "the Mozilla Public License 2.0",
        ],
        "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    }
    for spdx_id in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Zlib"):
        aliases[spdx_id] = [f"the {spdx_id} License"]
    for abbrev, (full_name, versions) in _GNU_LICENCES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases[f"{abbrev}-{version}"] = [
                f"the {full_name}, version {short_version}",
                f"the {abbrev}v{short_version}",
            ]
    for kind in _CC_KINDS:
        terms = "-".join(_CC_TERMS[term] for term in kind.split("-"))
        cc_full_name = f"a Creative Commons {terms} 4.0 International License"
        aliases[f"CC-{kind}-4.0"] = [f"CC {kind} 4.0", cc_full_name]
    return aliases


def iter_builtin_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence identifier, text) for each built-in licence text and notice."""
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        yield file.name.removesuffix(".txt").removesuffix("_header"), file.read_text(
            "utf-8"
        )
    for licence, aliases in _get_licence_aliases().items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for prefix, alias in product(_NOTICE_PREFIXES, aliases):
            yield licence, f"{prefix} {alias}."
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a `licence` and `text` row from each file in `folder`, named by SPDX identifier."""
    licence_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "").alias(
        "licence"
    )
    return spark.read.text(folder, wholetext=True).select(
        licence_id, col("value").alias("text")
    )


def licence_catalogue(
    spark: SparkSession, extra_texts: DataFrame | None = None
) -> DataFrame:
    """Return `licence` and `digest` for built-in texts and any `extra_texts` (`licence`, `text`)."""
    texts = from_rows(spark, iter_builtin_texts(), "licence string, text string")
    if extra_texts is not None:
        texts = texts.union(extra_texts.select(texts.columns))
    return texts.select("licence", canonical_digest(col("text")).alias("digest"))

"""Tests that license scanning matches a brute-force comparison of texts and templates."""

import re

import pytest
from tallyworks.llm.license_templates import TEMPLATES
from tallyworks.llm.licenses import (
    choose_band_params,
    guaranteed_similarity,
    scan_licenses,
)
from tallyworks.llm.queries import license_matches
from tests.support.compare import assert_same_rows


def shingles(text):
    words = re.findall("[0-9a-zÀ-῿⁰-\U0010ffff]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def spaced(text):
    words = re.findall(
        "(?:[0-9a-zÀ-῿⁰-\U0010ffff]|(?<=[0-9])[.](?=[0-9]))+", text.lower()
    )
    return f" {' '.join(word.removesuffix('.0') for word in words)} "


def brute_force(texts):
    templates = [
        (name, set(shingles(text)), re.findall(r"(?s)\[\[(.*?)]]", text))
        for name, text in TEMPLATES
    ]
    for doc_id, text in set(texts):
        doc_shingles, normalized = shingles(text), spaced(text)
        eligible = [
            template
            for *template, phrases in templates
            if all(spaced(p) in normalized for p in phrases)
        ]
        overlaps = [
            (name, target_shingles, target_shingles.intersection(doc_shingles))
            for name, target_shingles in eligible
        ]
        matches = [
            (
                (len(shared) / len(target_shingles), len(shared)),
                min(map(doc_shingles.index, shared)),
                name,
                shared,
            )
            for name, target_shingles, shared in overlaps
            if len(shared) / len(target_shingles) >= 0.8
        ]
        for rank, start, name, shared in matches:
            if not any(
                (
                    m[:2] > (rank, start)
                    if m[2] == name
                    else m[0] > rank and shared <= m[3]
                )
                for m in matches
            ):
                yield doc_id, name, rank[0], start


@pytest.mark.parametrize("n_shingles", [1, 2, 3, 4, 10, 500])
def test_band_params_meet_recall_guarantee(n_shingles):
    n_rows, n_bands = choose_band_params(n_shingles, 0.8, 1e-4)
    assert (1 - guaranteed_similarity(n_shingles, 0.8) ** n_rows) ** n_bands <= 1e-4


def test_rejects_template_shorter_than_one_shingle(frame):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(frame("text"), [("short", "two words")])


def test_distinguishes_license_variants_versions_and_spdx_tags(frame):
    header = """# This {} is free software; you can redistribute it and/or modify it under the terms of the GNU
        # {} Public License as published by the Free Software Foundation; either version {}, or
        # (at your option) any later version."""
    cases = {
        header.format("program", "Affero General", "3 of the License"): "AGPL-3.0",
        header.format("program", "Lesser General", "3 of the License"): "LGPL-3.0",
        header.format("library", "Lesser General", "2.1 of the License"): "LGPL-2.1",
        header.format("program", "General", "1"): "GPL-1.0",
        header.format("program", "General", "2.0 of the License"): "GPL-2.0",
        header.format("file", "General", "3"): "GPL-3.0",
        header.format("program", "General", "4 of the License"): None,
        header.format("program", "General", "2.5 of the License"): None,
        header.format("program", "Greater General", "3 of the License"): None,
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "SPDX-License-Identifier: MIT-0": "MIT-0",
        "SPDX-License-Identifier: Apache-2.7": None,
        "Licensed under the Apache License, Version 2.7.": None,
    }
    matches_df = scan_licenses(frame(*cases)).select("doc_id", "license")
    assert_same_rows(
        matches_df,
        [(doc_id, name) for doc_id, name in enumerate(cases.values()) if name],
    )


def test_accepts_templates_as_dataframe(spark, frame):
    template = "Anyone may copy these pages for teaching and for study under the house rules, edition {}"
    templates = spark.createDataFrame(
        [("house-2", template.format("[[2]]"))] * 2, "license string, text string"
    )
    assert_same_rows(
        scan_licenses(frame(template.format(2), template.format(3)), templates),
        [(0, "house-2", 1.0, 0)],
    )

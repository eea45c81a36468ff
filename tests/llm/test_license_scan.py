"""Tests that license scanning detects injected notices at any position, with no false positives."""

import random

import pyarrow.parquet as pq
import pytest

from lakecull.llm import queries
from lakecull.llm.license_scan import TemplateIndex, compute_num_bands, scan_licenses
from lakecull.llm.license_templates import LicenseTemplate, common_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    apply_random_edits,
    random_words,
    table,
)


def shingles(words):
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.8])
def test_num_bands_is_minimal_for_target_miss_rate(similarity):
    num_bands = compute_num_bands(similarity, 1e-6)
    assert (
        (1 - similarity**2) ** num_bands
        <= 1e-6
        < (1 - similarity**2) ** (num_bands - 1)
    )


def test_retrieval_matches_exact_containment():
    rng = random.Random(0)
    # Synthetic licenses, plus edited copies at varying offsets to cover every window alignment.
    template_words = [
        random_words(rng, length, 10**9) for length in (3, 4, 7, 14, 27, 60, 104, 300)
    ]
    templates = [
        LicenseTemplate(str(i), "permissive", " ".join(words))
        for i, words in enumerate(template_words)
    ]
    copies = [
        apply_random_edits(rng, words, rng.randrange(len(words) // 9 + 2))
        for words in template_words * 25
    ]
    texts = [
        [
            *random_words(rng, rng.randrange(700)),
            *words,
            *random_words(rng, rng.randrange(25)),
        ]
        for words in copies
    ]
    containments = [
        [
            len(shingles(words) & shingles(text)) / len(shingles(words))
            for words in template_words
        ]
        for text in texts
    ]
    expected = [
        [(str(i), score) for i, score in enumerate(scores) if score >= 0.8]
        for scores in containments
    ]
    actual = TemplateIndex(templates, 0.8, 3, 1e-6).notices(
        [" ".join(text).encode() for text in texts]
    )
    assert 50 < sum(map(len, expected)) < len(texts) - 50
    assert [
        [(notice.license, notice.containment) for notice in notices]
        for notices in actual
    ] == expected


@pytest.fixture(scope="module")
def licenses_in():
    index = TemplateIndex(common_licenses(), 0.8, 3, 1e-6)
    return lambda text: [notice.license for notice in index.notices([text.encode()])[0]]


def test_each_common_template_matches_only_its_own_license(licenses_in):
    assert [licenses_in(template.text) for template in common_licenses()] == [
        [template.license] for template in common_licenses()
    ]


def test_edited_full_texts_outrank_similar_and_referenced_licenses(licenses_in):
    rng = random.Random(1)
    full_texts = [
        template for template in common_licenses() if len(template.text) > 5000
    ]
    assert len(full_texts) == 13
    for name, _, text in full_texts:
        # Deliberately truncate the text and corrupt one word in 70.
        words = apply_random_edits(
            rng, text.split()[: -len(text) // 150], len(text.split()) // 70
        )
        assert licenses_in(
            " ".join(["Copyright 2020 Example Ltd. All rights reserved.", *words])
        ) == [name]


# A variant of the BSD license with a fictitious copyright holder.
BSD_VARIANT = """/* Copyright (c) 2015, Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 *  * Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 *  * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 *  * Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products
 *    derived from this software without specific prior written permission."""
GNU_HEADER = "under the GNU {} Public License as published by the Free Software Foundation, either version {}"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (BSD_VARIANT, ["BSD-3-Clause"]),
        (BSD_VARIANT.partition("Neither")[0], ["BSD-2-Clause"]),
        (GNU_HEADER.format("General", "2 of the License"), ["GPL-2.0"]),
        (GNU_HEADER.format("Lesser General", "2.1 of the License"), ["LGPL-2.1"]),
        (GNU_HEADER.format("Library General", "2, or any later version"), ["LGPL-2.0"]),
        (GNU_HEADER.format("General", "7 of the License"), []),
        ("Photo: CC BY-NC 3.0; text: cc-by-nd-4.0", ["CC-BY-NC-3.0", "CC-BY-ND-4.0"]),
        (
            "See https://creativecommons.org/licenses/by-nc-sa/2.5/deed.en",
            ["CC-BY-NC-SA-2.5"],
        ),
        (
            "under the MIT license. " * 2
            + "More text. " * 99
            + "Under the MIT License",
            ["MIT"] * 3,
        ),
    ],
)
def test_detects_notice_variants(licenses_in, text, expected):
    assert licenses_in(text) == expected


def test_ties_break_by_license_name():
    templates = [
        LicenseTemplate(name, "permissive", "use it as you like") for name in "BA"
    ]
    assert TemplateIndex(templates, 0.8, 3, 1e-6).notices([b"Use it as you like."]) == [
        [("A", "permissive", 1, 0, 5)]
    ]


def test_scan_annotates_every_row_with_notices(spark):
    dual_license_text = (
        "Released UNDER the “MIT” license.\n"
        + "word " * 70
        + "©2020 All\nrights—reserved."
    )
    texts = [
        dual_license_text,
        dual_license_text,
        "word " * 200_000 + "CC BY-NC 4.0",
        "all rights are reserved under the license",
        *EDGE_CASE_TEXTS,
    ]
    scanned = scan_licenses(
        with_conflicting_columns(table(spark, ((None, text) for text in texts)))
    ).collect()
    notices = [
        ("MIT", "permissive", 1.0, 1, 5),
        ("LicenseRef-Proprietary", "proprietary", 1.0, 76, 79),
    ]
    assert [row[-3:] for row in scanned] == [
        *[(["LicenseRef-Proprietary", "MIT"], "proprietary", notices)] * 2,
        (
            ["CC-BY-NC-4.0"],
            "non-commercial",
            [("CC-BY-NC-4.0", "non-commercial", 1.0, 200_000, 200_004)],
        ),
        *[([], None, [])] * (len(EDGE_CASE_TEXTS) + 1),
    ]
    assert_conflicting_columns_preserved(scanned)
    assert scan_licenses(table(spark, [])).isEmpty()
    assert (
        scan_licenses(table(spark, [(1, dual_license_text)]), templates=[])
        .first()
        .licenses
        == []
    )


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateIndex([LicenseTemplate("MIT", "permissive", "MIT")], 0.8, 3, 1e-6)


def test_query_detects_license_lines_in_documents(spark, data_dirs):
    license_by_line = {
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-Proprietary",
    }
    expected = {
        row["doc_id"]: sorted(
            name
            for line, name in license_by_line.items()
            if line.lower() in row["text"].lower()
        )
        for row in pq.read_table(
            f"{data_dirs['supplied']}/documents.parquet"
        ).to_pylist()
    }
    assert any(expected.values())
    actual_df = queries.license_notices(spark, data_dirs["supplied"])
    assert dict(actual_df.select("doc_id", "licenses").collect()) == expected

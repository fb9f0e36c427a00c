from __future__ import annotations

import random
import textwrap
from types import SimpleNamespace

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    collect_ordered_column,
    generate_text,
)
from tickframe.llm import licenses, queries
from tickframe.llm.license_templates import TEMPLATES, Template
from tickframe.llm.licenses import find_licenses

MIT = TEMPLATES[0].text


def detect_license_names(spark, texts, **options) -> list[list[str]]:
    notices_per_doc = collect_ordered_column(
        find_licenses(make_documents_df(spark, texts), **options), "licenses"
    )
    return [[notice.license for notice in notices] for notices in notices_per_doc]


@pytest.mark.parametrize("words", [1, 40, 400])
def test_detects_every_template_in_comment_surrounded_by_text(spark, words):
    texts = []
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.text.upper(), 60), " * ")
        texts.append(
            f"{generate_text(seed, words)}\n{comment}\n{generate_text(-seed - 999, words)}"
        )
    assert detect_license_names(spark, texts) == [
        [template.license] for template in TEMPLATES
    ]


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Released under the MIT License.", "MIT"),
        ("All rights reserved.", "LicenseRef-AllRightsReserved"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("Under the GNU General Public License, version 3.", "GPL-3.0"),
    ],
)
def test_detects_short_notice_regardless_of_preceding_text(
    spark, sample_texts, notice, name
):
    texts = [
        text[-size:] for text in sample_texts.values() for size in (400, 900, 1500)
    ]
    texts = [f"{text}\n{notice}" for text in texts]
    notices_per_doc = collect_ordered_column(
        find_licenses(make_documents_df(spark, texts)), "licenses"
    )
    last_notices = [
        [(span.license, span.end) for span in spans[-1:]] for spans in notices_per_doc
    ]
    assert last_notices == [[(name, len(text) - 1)] for text in texts]


def test_exact_wording_disambiguates_similar_notices(spark):
    cases = {
        "Under the GNU General Public Licence, version 2.": ["GPL-2.0"],
        "Under the GNU Lesser General Public License v3.": ["LGPL-3.0"],
        "Under the GNU General Public License, version 7.": [],
        "It is GPLv3.": ["GPL-3.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Creative Commons Attribution Non-Commercial 3.0": ["CC-BY-NC-3.0"],
        "This is not released under the MIT License.": [],
        "MIT License or Apache License 2.0, as you like.": ["MIT", "Apache-2.0"],
        "She lost her driving license and had no permission to drive.": [],
        MIT.replace("hereby granted", "hereby not granted"): [],
        MIT[:200]: [],
        "The samples were handled in a BSL-1 laboratory.": [],
        "Install Apache 2 and restart the web server.": [],
        "In the EPL 2 teams were relegated.": [],
        "This isn't released under the MIT License.": [],
        "They lost their license. MIT researchers were surprised.": [],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: MIT-CMU": [],
        "SPDX-License-Identifier: ISC": ["ISC"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "License: MIT": ["MIT"],
        "Licensed under MIT.": ["MIT"],
        "Mozilla Public License, v. 2.0": ["MPL-2.0"],
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; version 2 "
        "of the License.": ["GPL-2.0"],
    }
    assert dict(zip(cases, detect_license_names(spark, cases))) == cases


def test_compression_savings_break_ties_between_matching_templates(spark, monkeypatch):
    bsd3_text = max((t.text for t in TEMPLATES if t.license == "BSD-3-Clause"), key=len)
    for step in (1, -1):
        assert detect_license_names(
            spark, [bsd3_text], templates=TEMPLATES[::step]
        ) == [["BSD-3-Clause"]]
    monkeypatch.setattr(
        licenses, "_compressor", lambda _: SimpleNamespace(compress=bytes)
    )
    assert detect_license_names(spark, [bsd3_text]) == [["BSD-2-Clause"]]


def test_detected_notices_cover_all_brute_force_matches(spark):
    rng, texts = random.Random(1), []
    tokenized_templates = [
        [word.text for word in licenses._tokenize(template.text)]
        for template in TEMPLATES
    ]

    def requires_exact_match(word: str) -> bool:
        return word in licenses.DECISIVE_WORDS or word[0].isdigit()

    for seed, template_words in enumerate(
        tokenized_templates + [t for t in tokenized_templates if len(t) > 13] * 8
    ):
        edited = [word if rng.random() > 0.04 else "other" for word in template_words]
        second_notice = rng.choice(TEMPLATES).text
        texts.append(
            f"{generate_text(seed, 12)} {' '.join(edited)}. {generate_text(-seed, 3)} {second_notice}"
        )
    notices_per_doc = collect_ordered_column(
        find_licenses(make_documents_df(spark, texts)), "licenses"
    )
    for text, notices in zip(texts, notices_per_doc):
        words, matches = licenses._tokenize(text), []
        for template, template_words in zip(TEMPLATES, tokenized_templates):
            for i in range(len(words) - len(template_words) + 1):
                mismatches = [
                    expected
                    for expected, word in zip(template_words, words[i:])
                    if expected != word.text
                ]
                similarity = (len(template_words) - len(mismatches)) / (
                    len(template_words) + len(mismatches)
                )
                if similarity >= 0.85 and not any(
                    map(requires_exact_match, mismatches)
                ):
                    matches.append(
                        (
                            words[i].start,
                            words[i + len(template_words) - 1].end,
                            template,
                        )
                    )
        for start, end, _ in matches:
            candidates = {
                other.license for a, b, other in matches if a < end and start < b
            }
            assert any(
                n.start < end and start < n.end and n.license in candidates
                for n in notices
            )


def test_notice_reports_span_and_template_diff(spark):
    edited = MIT.replace("any person", "every person")
    [[notice]] = collect_ordered_column(
        find_licenses(make_documents_df(spark, [f"🙂 {edited} More."])), "licenses"
    )
    assert (notice.start, notice.end, notice.category) == (
        2,
        len(edited) + 1,
        "permissive",
    )
    assert notice.differences == ["-any", "+every"]
    assert notice.saved_bytes > 200 and 0.95 < notice.similarity < 1


def test_scans_long_texts_fully_and_reports_each_notice_once(spark):
    texts = [
        f"{generate_text(1, 100_000)} MIT License",
        "MIT License. " * 300,
        f"{MIT}\n" * 20,
        None,
        "",
    ]
    assert detect_license_names(spark, texts) == [
        ["MIT"],
        ["MIT"] * 300,
        ["MIT"] * 20,
        [],
        [],
    ]


def test_custom_templates(spark):
    templates = [
        Template(
            "House-1",
            "restricted",
            "Licensed for classroom teaching within this school.",
        )
    ]
    assert detect_license_names(
        spark, [templates[0].text, "MIT License"], templates=templates
    ) == [["House-1"], []]
    with pytest.raises(ValueError, match="cue"):
        detect_license_names(
            spark, [], templates=[Template("X", "restricted", "Keep it to yourself.")]
        )


def test_license_scan_on_sample_corpus(spark, tables, sample_texts):
    license_by_notice = {
        "GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-AllRightsReserved",
        "CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "MIT License.": "MIT",
        "Apache License, Version 2.0.": "Apache-2.0",
    }
    result = collect_by_id(queries.license_scan(spark, tables))
    for doc_id, text in sample_texts.items():
        expected = ",".join(
            sorted(name for notice, name in license_by_notice.items() if notice in text)
        )
        assert result[doc_id][1:3] == (bool(expected), expected or None)

import math
import re
from itertools import pairwise

import pytest

from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows_equal, final_plan, rows
from tickerloom.llm import queries
from tickerloom.llm.licence_texts import NOTICES
from tickerloom.llm.licences import UNKNOWN, scan_licences, train_licence_model

# Synthetic test statements, all worded differently from the training data. They grant no licence.
STATEMENTS = {
    "The code in this folder is provided under the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
    "software and its associated documentation files, to deal in it.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "See the APACHE LICENSE for details.": "Apache",
    "Covered by version 2 of the GNU General Public License.": "GPL",
    "It falls under the GNU Lesser General Public License v3.": "LGPL",
    "Offered under the GNU Affero General Public License only.": "AGPL",
    "Photo by a friend, CC BY-SA 3.0": "CC-BY-SA",
    "Shared under CC BY-NC 2.5.": "CC-BY-NC",
    "Figure reused (CC BY 4.0).": "CC-BY",
    "Our fork keeps the 3-clause BSD license.": "BSD",
    "© 2020 Example Press. All Rights Reserved.": "proprietary",
    "This work is licensed under the Frobnitz Community License, version 3.": UNKNOWN,
    "The general public may apply for a fishing license.": UNKNOWN,
    "Er fährt mit dem Rad. The Apache helicopter landed at MIT.": UNKNOWN,
    "All seats are reserved, and the rights of guests are protected.": UNKNOWN,
    "The engine grew to 1600 cc by 1975.": UNKNOWN,
    "This code is not released under the MIT License.": UNKNOWN,
    "Our fonts are not licensed under the GNU General Public License.": UNKNOWN,
    "We moved the server from BSD to Apache last winter.": UNKNOWN,
    "Author: A. Nobody | License: MIT | Size: 4 kB": "MIT",
    "The plug-in comes licensed under GPLv3.": "GPL",
}
CORPUS_LINES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General Public License": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


def brute_force(model, text: str) -> list[tuple]:
    """Return (paragraph index, family, probability, confirmed, matches notice) for each finding."""

    def extract_ngrams(segment: str) -> set[str]:
        words = re.findall("[a-z0-9\u00c0-\u024f]+", segment.lower())
        return {*words, *map(" ".join, pairwise(words))} & weights.keys()

    def predict_proba(sentence: str) -> list[float]:
        logits = map(
            sum, zip(model.biases, *map(weights.get, extract_ngrams(sentence)))
        )
        return [1 / (1 + math.exp(-logit)) for logit in logits]

    weights = dict(zip(model.vocabulary, model.weights))
    findings = []
    for index, paragraph in enumerate(
        re.split(r"(?:(?<=[.!?])\n|\n[ \t]*\n)\s*", text)
    ):
        probs, ngrams = map(
            predict_proba, re.split(r"[.!?]\s", paragraph)
        ), extract_ngrams(paragraph)
        max_probs = map(
            max,
            zip(*(p_families for p_unknown, *p_families in probs if p_unknown < 0.5)),
        )
        for family, probability, templates in zip(
            model.families, max_probs, model.templates
        ):
            matches = [
                t
                for t in templates
                if len(ngrams & {*t["pairs"]}) / len(t["pairs"]) >= 0.8
            ]
            if probability >= 0.5:
                matches_notice = any(template["is_notice"] for template in matches)
                findings.append(
                    (index, family, probability, bool(matches), matches_notice)
                )
    return findings


@pytest.fixture(scope="module")
def model(odd_docs):
    return train_licence_model(odd_docs)


def test_classifies_unseen_statements_by_family_or_as_unknown(spark, model):
    texts = [
        f"{prose(n)}\n{statement}\n\n{prose(-n)}"
        for n, statement in enumerate(STATEMENTS)
    ]
    scanned_df = scan_licences(documents(spark, texts), model)
    assert [row[1] for row in rows(scanned_df.drop("findings"))] == list(
        STATEMENTS.values()
    )


def test_findings_match_brute_force(spark, model):
    text = "\n\n".join(
        [*STATEMENTS, prose(1), *(notices[0] for notices in NOTICES.values())]
    )
    findings = scan_licences(documents(spark, [text]), model).selectExpr(
        "inline(findings)"
    )
    assert_rows_equal(findings.drop("text", "resemblance"), brute_force(model, text))


def test_prefers_notice_over_mentions_and_grant_over_rights_reserved(spark, model):
    # Synthetic test statements. They grant no licence.
    mention = "For a library, use the GNU Lesser General Public License instead."
    texts = [
        "\n".join([mention, NOTICES["GPL"][0] + ".", mention]),
        "\n".join([mention, "See also the GNU GPL.", mention]),
        "Copyright 2020 Example Press. All rights reserved.\nReleased under the MIT License.",
    ]
    scanned_df = scan_licences(documents(spark, texts), model)
    assert rows(scanned_df.select("doc_id", "licence")) == [
        (0, "GPL"),
        (1, "LGPL"),
        (2, "MIT"),
    ]


def test_classifies_every_paragraph_of_long_text(spark, model):
    text = (
        f"All rights reserved.\n{LONG_TEXT} Released under the ISC License. {prose(1)}"
    )
    (result,) = scan_licences(documents(spark, [text]), model).collect()
    assert result.families == ["ISC", "proprietary"] and result.probability > 0.9
    findings = [
        (f.paragraph, f.family, f.resemblance, f.confirmed) for f in result.findings
    ]
    assert findings == [(0, "proprietary", 1.0, True), (1, "ISC", 1.0, True)]


def test_detects_all_licences_in_paragraph(spark, model):
    # Synthetic test statements. They grant no licence.
    cases = {
        "Licensed under the MIT License or the Apache License.": ["Apache", "MIT"],
        f"ISC License. {prose(2)} GNU GPL. All rights reserved.": [
            "GPL",
            "ISC",
            "proprietary",
        ],
        "Text under CC BY 4.0, photos under CC BY-SA 4.0.": ["CC-BY", "CC-BY-SA"],
        "Either CC BY-SA or CC BY-NC-ND.": ["CC-BY-NC", "CC-BY-SA"],
        NOTICES["LGPL"][0]: ["LGPL"],
        f"{NOTICES['GPL'][0]}. {NOTICES['LGPL'][0]}.": ["GPL", "LGPL"],
    }
    scanned_df = scan_licences(documents(spark, cases), model).select(
        "doc_id", "families"
    )
    assert [families for _, families in rows(scanned_df)] == list(cases.values())


def test_prediction_without_template_match_stays_unknown(spark, model):
    docs = documents(
        spark, ["Redistribution and use in source and binary forms are permitted."]
    )
    (result,) = scan_licences(docs, model).collect()
    assert [(finding.family, finding.confirmed) for finding in result.findings] == [
        ("BSD", False)
    ]
    assert result[1:4] == (UNKNOWN, None, [])


def test_query_detects_licences_without_shuffle_or_python_udfs(
    spark, medium_dir, large_inputs
):
    expected = [
        (
            doc_id,
            sorted(family for line, family in CORPUS_LINES.items() if line in text),
        )
        for doc_id, text, *_ in rows(queries.read(spark, medium_dir, "documents"))
    ]
    scanned_df = queries.licence_scan(spark, medium_dir).select("doc_id", "families")
    assert rows(scanned_df) == expected and any(families for _, families in expected)
    assert not re.search("Exchange|Python|Pandas|Arrow", final_plan(scanned_df))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    expected = rows((row[0], UNKNOWN, None, [], []) for row in EDGE_CASE_ROWS)
    assert rows(scan_licences(odd_docs, model)) == expected
    assert rows(scan_licences(no_docs, train_licence_model(no_docs))) == []

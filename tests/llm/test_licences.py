"""Tests for licence detection on notices worded differently from the templates. All notices are synthetic."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from marginbook.llm import licences
from marginbook.llm.licence_examples import get_vocabulary_texts
from marginbook.llm.licence_texts import NAME, Template, standard_templates
from tests.building import collect_sorted_rows
from tests.llm.brute_force import little_endian, spark_hash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)

NOTICES = {
    "This library is released under the MIT license, see the file.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy": "MIT",
    "Copyright 2020 Example Inc. LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": "Apache-2.0",
    "The code is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "It is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
    "Our server is licensed under the GNU Affero General Public License version 3": "AGPL-3.0",
    "Photos licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Text licensed under CC BY 3.0.": "CC-BY-3.0",
    "Maps licensed under a Creative Commons Attribution-ShareAlike 4.0 License": "CC-BY-SA-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "© 2021 Example Press. All Rights Reserved": "LicenseRef-Proprietary",
    "(c) Example Inc. All rights reserved. Licensed under the MIT license.": "MIT",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
}
NON_LICENCE_TEXTS = (
    "He studied at MIT and later lost his fishing license.",
    "An Apache village was reserved for all visitors.",
    "The general public is under no obligation to read version 3.",
    "Licensed under the Frobnicator Agreement.",
    "of the",
    "This project is not released under the MIT License.",
    "These fonts aren't licensed under the Apache License, Version 2.0.",
    "This module is released under the Artistic License.",
)
#: Sentence patterns absent from the training data, to be filled with each family's licence names.
UNSEEN_GRANTS = (
    "Our figures are published under the {} license.",
    "The firmware is licensed to you under {}.",
    "Source is available under the terms of the {} licence.",
    "Copyright 2024 Jo Example, released under {}.",
    "Both tools are distributed under a {} license; see COPYING.",
    "This plugin is {} licensed, so feel free to fork it.",
)
UNSEEN_NON_GRANTS = (
    "The manual is not published under the {} license.",
    "We have never distributed it under {}.",
    "Is the {} license a good choice for my thesis?",
    "A short history of {} and its critics.",
)
BSD_TERMS = """Copyright (c) 2015, Example Labs
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

  * Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer.
  * Neither the name of Example Labs nor the names of its contributors may be
    used to endorse or promote products derived from this software without
    specific prior written permission.
"""


@pytest.fixture(scope="module")
def model(spark):
    lines = [generate_text(seed, 25) for seed in range(200)] + [
        "Released under the MIT License."
    ] * 50
    return licences.train(with_clashing_columns(documents(spark, enumerate(lines))))


def embed_in_documents(spark, paragraphs):
    texts = (
        f"{generate_text(1, 30)}.\n{paragraph}\n\n{generate_text(2, 30)}"
        for paragraph in paragraphs
    )
    return documents(spark, enumerate(texts))


def test_detects_and_confirms_unseen_notices(spark, model):
    result_df = licences.detect_licences(embed_in_documents(spark, NOTICES), model)
    rows = collect_sorted_rows(result_df, "doc_id", "licence", "notices")
    assert [licence for _, licence, _ in rows] == list(NOTICES.values())
    assert all(
        [notice.paragraph for notice in notices] == [1] for _, _, notices in rows
    )


def test_detects_correct_licence_for_every_template(spark, model):
    templates = standard_templates()
    notices = [
        f"Licensed under {text}." if kind == NAME else text
        for *_, text, kind in templates
    ]
    result_df = licences.detect_licences(embed_in_documents(spark, notices), model)
    expected = [(doc_id, *template[:2]) for doc_id, template in enumerate(templates)]
    assert collect_sorted_rows(result_df, "doc_id", "family", "licence") == expected


def test_precision_and_recall_on_held_out_wordings(spark, model):
    name_templates = [
        template for template in standard_templates() if template.kind == NAME
    ]
    labels = {
        pattern.format(template.text): (
            template.family if pattern in UNSEEN_GRANTS else "unknown"
        )
        for pattern in (*UNSEEN_GRANTS, *UNSEEN_NON_GRANTS)
        for template in name_templates
    }
    assert not set(labels) & set(get_vocabulary_texts(standard_templates()))
    predictions = collect_sorted_rows(
        licences.detect_licences(documents(spark, enumerate(labels)), model),
        "doc_id",
        "family",
    )
    predicted_counts = Counter(family for _, family in predictions)
    label_counts = Counter(labels.values())
    true_positives = Counter(
        family
        for (_, family), label in zip(predictions, labels.values())
        if family == label
    )
    for counts in (true_positives, predicted_counts, label_counts):
        del counts["unknown"]
    assert true_positives.total() >= 0.9 * max(
        predicted_counts.total(), label_counts.total()
    )


def test_grant_overrides_all_rights_reserved_and_evidence_accumulates(spark, model):
    expected_by_text = {
        BSD_TERMS: "BSD-3-Clause",
        f"The parser is released under the MIT License.\n\n{BSD_TERMS}": "BSD-3-Clause",
        "All rights reserved.\n" * 9 + "MIT licensed.": "MIT",
        "License: ISC\nLicense: MIT": "ISC",
        "License: ISC\nLicense: MIT\nLicense: MIT": "MIT",
    }
    result_df = licences.detect_licences(
        documents(spark, enumerate(expected_by_text)), model
    )
    assert collect_sorted_rows(result_df, "doc_id", "licence") == list(
        enumerate(expected_by_text.values())
    )


def test_probabilities_and_similarities_match_reference_calculation(spark, model):
    result_df = licences.detect_licences(documents(spark, enumerate(NOTICES)), model)
    for text, (notice,) in collect_sorted_rows(result_df, "text", "notices"):
        tokens = re.findall(r"[a-z0-9]+|[:?]", text.lower()) + [""] * (
            not text.endswith(".")
        )
        token_hashes = [spark_hash(token.encode()) for token in tokens]
        bigram_hashes = {
            spark_hash(*map(little_endian, bigram)) for bigram in pairwise(token_hashes)
        }
        weights = model.classifier.weights[
            np.isin(model.features, [*token_hashes, *bigram_hashes])
        ]
        exp_logits = np.exp(model.classifier.bias + weights.round(3).sum(axis=0))
        assert notice.family == model.classes[1 + exp_logits[1:].argmax()]
        assert notice.probability == pytest.approx(
            exp_logits[1:].max() / exp_logits.sum()
        )

        matches = []
        for template in (
            row for row in model.wordings if row["family"] == notice.family
        ):
            overlap = len(bigram_hashes.intersection(template["pairs"]))
            similarity = overlap / min(
                len(template["pairs"]), max(len(bigram_hashes), 8)
            )
            if similarity >= (1 if template["kind"] == NAME else 0.6):
                matches.append((overlap * similarity, similarity, template["licence"]))
        assert (notice.similarity, notice.licence) == max(matches)[1:]


def test_non_licence_text_is_classified_as_unknown(spark, model):
    result_df = licences.detect_licences(
        embed_in_documents(spark, NON_LICENCE_TEXTS), model
    )
    assert collect_sorted_rows(result_df, "family", "licence") == [
        ("unknown", None)
    ] * len(NON_LICENCE_TEXTS)


def test_out_of_vocabulary_paragraph_yields_no_notices(spark, model):
    texts = ["Zwölf Boxkämpfer jagen Viktor.", "Zwölf Boxkämpfer", "世界。", "!!!"]
    result_df = licences.detect_licences(documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(result_df, "notices") == [([],)] * len(texts)


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    scrambled = "Licensed under License Apache, Version 2.0"
    (row,) = licences.detect_licences(
        documents(spark, [(1, scrambled)]), model
    ).collect()
    assert [(notice.family, notice.is_confirmed) for notice in row.notices] == [
        ("Apache", False)
    ]
    assert row.family == "unknown"


def test_handles_edge_case_rows_ties_and_notices_at_end_of_long_text(spark, model):
    text_with_two_notices = f"{EDGE_CASE_DOCUMENTS[-1][1]}.\nReleased under the ISC License.\nAll rights reserved."
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_DOCUMENTS,
                (None, text_with_two_notices),
                (None, text_with_two_notices),
            ],
        )
    )
    result_df = licences.detect_licences(docs, model).selectExpr(
        "family", "size(notices) AS found"
    )
    assert collect_sorted_rows(result_df) == [("ISC", 2)] * 2 + [("unknown", 0)] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_plan_has_no_python_udf_or_shuffle(spark, model):
    docs = spark.range(9).selectExpr("string(id) AS text")
    plan = (
        licences.detect_licences(docs, model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_trains_on_custom_templates_with_empty_corpus(spark):
    template = Template(
        "house", "House-1.0", "Shared under the House Rules for Data, first edition."
    )
    model = licences.train(documents(spark, []), [template])
    assert licences.detect_licences(documents(spark, []), model).isEmpty()
    assert collect_sorted_rows(
        licences.detect_licences(embed_in_documents(spark, [template.text]), model),
        "licence",
    ) == [template[1:2]]

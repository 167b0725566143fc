"""Tests for the license classifier on notices not seen in training. Names and surrounding texts are synthetic."""

import random

import pytest

from marketlake.llm.language import LanguageModel
from marketlake.llm.licenses import LicenseModel, scan_licenses, train_license_model
from marketlake.llm.queries import document_licenses
from tests.compare import query_rows
from tests.llm.corpora import (
    make_documents,
    conflicting_columns_preserved,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

HELD_OUT = {
    "The code in this folder is provided to you under the MIT licence.": ["mit"],
    " * Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software and "
    "associated documentation files, to deal\n * in the Software without restriction, including to sell it": [
        "mit"
    ],
    "Widget is made available under the Apache License (v2).": ["apache"],
    "You may copy Widget under the conditions of the GNU General Public License v2.": [
        "gpl"
    ],
    "Widget is covered by the GNU Lesser General Public License.": ["lgpl"],
    "// SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "Photo by A. Person, CC BY-SA 3.0": ["cc-by-sa"],
    "Shared under Creative Commons Attribution-NonCommercial 3.0 Unported.": [
        "cc-by-nc"
    ],
    "Figure reused under CC BY 4.0": ["cc-by"],
    "(c) 2019 Example Corp. ALL RIGHTS RESERVED": ["proprietary"],
    "Dual licensed: use the MIT License or the Apache License, Version 2.0.": [
        "apache",
        "mit",
    ],
    "He lost his license after racing an Apache helicopter near MIT.": [],
    "Licensed under the Frobnicator Shared Source License.": [],
    "The general public has rights, and some tables are reserved for all.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{random_text(rng, 30)}.\nAll rights reserved.") for n in range(200)
    ] + edge_case_rows(rng)
    return train_license_model(
        with_conflicting_columns(make_documents(spark, rows), "line")
    )


def test_classifies_held_out_notices_and_hard_negatives(spark, model):
    rows = scan_licenses(
        make_documents(spark, list(enumerate(HELD_OUT))), model
    ).collect()
    assert {row.text: row.licenses for row in rows} == HELD_OUT
    assert all(row.license in (row.licenses or ["unknown"]) for row in rows)


def test_locates_notice_at_end_of_long_text_and_labels_edge_cases_unknown(spark, model):
    rng = random.Random(2)
    long_text = (
        "".join(f"{random_text(rng, 40)}.\n" for _ in range(2000))
        + "Released under the ISC License."
    )
    docs = with_conflicting_columns(
        make_documents(spark, [(1, long_text), *edge_case_rows(rng)]),
        "license",
        "findings",
    )
    rows = scan_licenses(docs, model).collect()
    [[finding]] = [row.findings for row in rows if row.doc_id == 1]
    assert (
        finding.paragraph,
        finding.family,
        finding.similarity,
        finding.confirmed,
    ) == (2000, "isc", 1.0, True)
    assert 0.5 < finding.probability < 1
    assert [(row.license, row.findings) for row in rows if row.doc_id != 1] == [
        ("unknown", [])
    ] * (docs.count() - 1)
    assert conflicting_columns_preserved(rows)


def test_saved_model_round_trips_and_cannot_load_as_language_model(
    spark, model, tmp_path
):
    texts = [text.encode() for text in HELD_OUT]
    path = f"{tmp_path}/licenses.npz"
    model.save(spark, path)
    assert LicenseModel.load(spark, path).findings(texts, 0.5, 0.7) == model.findings(
        texts, 0.5, 0.7
    )
    with pytest.raises(ValueError, match="holds no language model"):
        LanguageModel.load(spark, path)


def test_training_on_empty_input_returns_usable_model(spark):
    model = train_license_model(make_documents(spark, []))
    assert scan_licenses(make_documents(spark, []), model).collect() == []
    assert (
        scan_licenses(
            make_documents(spark, [(1, "Released under the MIT License.")]), model
        )
        .first()
        .license
        == "mit"
    )


def test_corpus_licenses_agree_with_keyword_search(spark, large):
    sql = """
        SELECT count(*) FILTER (len(licenses) > 0), count(*) FILTER (licenses <> list_filter([
            if(text LIKE '%Apache License%', 'apache', NULL), if(text LIKE '%CC BY-NC%', 'cc-by-nc', NULL),
            if(text LIKE '%General Public License%', 'gpl', NULL), if(text LIKE '%MIT License%', 'mit', NULL),
            if(text LIKE '%All rights reserved%', 'proprietary', NULL)], lambda name: name IS NOT NULL))
        FROM found JOIN documents USING (doc_id)"""
    [(licensed_count, mismatch_count)] = query_rows(
        large, sql, found=document_licenses(spark, large)
    )
    assert licensed_count > 100 and mismatch_count <= 0.01 * licensed_count

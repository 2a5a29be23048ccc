import json
from dataclasses import asdict

import pytest

from crashline.llm.licenses import LicenseModel, scan_licenses, train_license_model
from crashline.llm.tables import read_documents
from tests.comparing import physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import values

# Synthetic sentences that do not appear in the training examples.
UNSEEN_LICENSE_TEXTS = {
    "This library is free to use under the MIT license": "mit",
    "Copyright 2031 Example Ltd. All rights reserved. Licensed under the Apache License 2.0": "apache",
    "Our code is released under a BSD license.": "bsd",
    "You may copy it under the GNU General Public License v2 or later.": "gpl",
    "The toolkit is covered by the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server is offered under the GNU Affero General Public License.": "agpl",
    "// SPDX-License-Identifier: MPL-2.0": "mpl",
    "Photo by A. Person, licensed under CC BY 2.0": "cc-by",
    "Content is available under CC BY-SA 3.0 unless noted.": "cc-by-sa",
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "© 2031 Example Press. ALL RIGHTS RESERVED": "all-rights-reserved",
    "Released under the Frobnitz License.": "unknown",
    "This work is licensed under the Imaginary Public License, version 9.": "unknown",
    "Er kam mit dem Zug und ging mit ihr ins Kino.": "none",
    "The Apache helicopter was shown to the general public.": "none",
    "We reserved a table for all of them.": "none",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_license_model(read_documents(spark, sample_dir))


def test_classifies_unseen_text_by_license_family_or_as_unknown(spark, model):
    assert (
        dict(
            values(
                scan_licenses(documents(spark, *UNSEEN_LICENSE_TEXTS), model),
                "text",
                "license",
            )
        )
        == UNSEEN_LICENSE_TEXTS
    )


def test_license_grant_overrides_all_rights_reserved_and_notices_record_paragraph(
    spark, model
):
    text = f"All rights reserved.\n{make_prose(1)}\n{make_prose(2)} Released under the MIT License. {make_prose(3)}"
    (row,) = scan_licenses(documents(spark, text), model).collect()
    assert (row.license, row.licenses) == ("mit", ["all-rights-reserved", "mit"])
    assert [(notice.paragraph, notice.similarity) for notice in row.notices] == [
        (0, 1),
        (2, 1),
    ]


def test_prediction_without_template_match_is_unknown(spark, model):
    docs_df = documents(
        spark,
        "Redistribution and use in source and binary forms, with or without modification",
    )
    ((notice,),) = values(scan_licenses(docs_df, model), "notices")
    assert (notice.predicted, notice.family) == (
        "bsd",
        "unknown",
    ) and 0.4 < notice.similarity < 0.8


def test_scans_hard_wrapped_paragraphs_with_model_restored_from_json(spark, model):
    restored_model = LicenseModel(**json.loads(json.dumps(asdict(model))))
    docs_df = documents(
        spark, "Some code.\n\nReleased under the Mozilla\nPublic\nLicense."
    )
    assert values(
        scan_licenses(docs_df, restored_model, paragraph_break=r"\n\s*\n"), "license"
    ) == ["mpl"]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    docs_df = documents(
        spark,
        {},
        (1, ""),
        *[(2, notice)] * 2,
        (3, f"{make_prose(1, 100_000)}\n{notice}"),
    )
    docs_df = with_conflicting_columns(docs_df, "license")
    model = train_license_model(docs_df, max_background_rows=4)
    rows = assert_conflicting_columns_preserved(
        scan_licenses(docs_df, model).orderBy("doc_id")
    )
    assert [row.license for row in rows] == ["none", "none", "mit", "mit", "mit"]
    assert scan_licenses(
        documents(spark), train_license_model(documents(spark))
    ).isEmpty()


def test_sample_licenses_match_keyword_search(spark, sample_dir, model):
    family_by_keyword = {
        "MIT L": "mit",
        "Apache": "apache",
        "GNU G": "gpl",
        "BY-NC": "cc-by-nc",
        "reserved": "all-rights-reserved",
    }
    expected = {
        doc["doc_id"]: sorted(
            {
                family
                for keyword, family in family_by_keyword.items()
                if keyword in doc["text"]
            }
        )
        for doc in read_stored_rows(sample_dir, "documents")
    }
    scanned_df = scan_licenses(read_documents(spark, sample_dir), model)
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in physical_plan(scanned_df)
    rows = scanned_df.select("doc_id", "license", "licenses").collect()
    assert {row.doc_id: row.licenses for row in rows} == expected and any(
        expected.values()
    )
    assert all(row.license != "unknown" for row in rows)

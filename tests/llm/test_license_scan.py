"""Licences that differ by a word, and templates given as a table; the notices are made up for the test."""

import pytest

from doclayers.llm.license_scan import scan_licenses

GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {}General Public License as published by the Free Software Foundation."
)
CASES = {
    "Licensed under the Creative Commons Attribution 4.0 licence.": "cc-by",
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Creative Commons Attribution-Non-Commercial-ShareAlike 3.0": "cc-by-nc-sa",
    "under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "under Creative Commons Attribution-NoDerivs 2.0": "cc-by-nd",
    "CC BY-SA 4.0": "cc-by-sa",
    "CC BY 4.0": "cc-by",
    "CC BY-NC-ND 4.0": "cc-by-nc,cc-by-nc-nd",  # the phrase "cc by nc" always counts
    GPL_HEADER.format(""): "gpl",
    GPL_HEADER.format("Lesser "): "lgpl",
    GPL_HEADER.format("Affero "): "agpl",
    "GNU General Public License and Creative Commons Attribution": "cc-by,gpl",
    "Creative people have common attributions in general public places.": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(CASES)), "doc_id long, text string")


def test_the_most_specific_licence_counts(docs):
    found = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert found == dict(enumerate(CASES.values()))


def test_templates_from_a_table(spark, docs):
    text = " ".join(f"clause{i} of this made-up licence" for i in range(200))
    edited = text.replace("clause50 of", "clause50 and a half of")
    docs = spark.createDataFrame([(1, f"Preface. {edited} The end."), (2, text[: len(text) // 2]), (3, None)], "doc_id long, text string")
    texts = spark.createDataFrame([("made-up", text), ("made-up", text), ("short", "two words"), ("none", None)], "label string, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs, texts=texts).collect()}
    assert {d: r.labels for d, r in rows.items()} == {1: "made-up", 2: "", 3: ""}
    assert 0.9 < rows[1].score < 1 and rows[2].score == 0


def test_empty_table_repeated_rows_and_other_columns(spark, docs):
    assert scan_licenses(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, "CC BY 4.0", 7), (1, "CC BY 4.0", 8), (None, "CC BY-SA 4.0", 9)], "doc_id long, text string, n_words long")
    assert {(r.doc_id, r.n_words, r.labels) for r in scan_licenses(odd).collect()} == {(1, 8, "cc-by"), (None, 5, "cc-by-sa")}

"""Licences found in files, and quality scores that did not see their own labels. All texts here are made up for the tests."""

import pytest

from foldsafe.llm import license_names, quality_scores
from foldsafe.llm.frames import table, written
from foldsafe.operators.metrics import roc_auc
from tests.conftest import assert_same_rows, sf_dir

KNOWN = [("Aber-1.0", "Aber Licence, Version 1.0", "Aber Licence\nVersion 1.0\n1. Keep this notice."), ("Odd-1", "***", "")]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_licences_match_the_sql(spark, scale):
    found = license_names.package_licences(spark, sf_dir(scale))
    assert_same_rows(found, license_names.PACKAGE_LICENCES_SQL, sf_dir(scale), key=["origin", "file_id", "license"])


@pytest.mark.parametrize("content, expected", [
    ("# ABER LICENCE -- version 1.0\r\n# 1) keep\r\n#   this notice", {("Aber-1.0", "text")}),
    ("Aber Licence, Version 1.0. 1. Keep that notice.", {("Aber-1.0", "name")}),
    ("Aber Licence, Version 1.01", set()),
    ("// spdx-license-identifier:(aber-1.0 OR MIT)", {("Aber-1.0", "tag"), ("MIT", "tag")}),
    ("SPDX-License-Identifier: Aber-1.0+ \n Aber-1.0", set()),
    ("SPDX-License-Identifier: Odd-1", {("Odd-1", "tag")}),
    ("*** the MIT License ***", {("MIT", "name")}),
    ("", set()), (None, set()), ("***", set()),
])
def test_evidence_of_a_licence(spark, content, expected):
    known = license_names.known_licences(spark.createDataFrame(KNOWN, "short_id string, name string, text string"))
    files = spark.createDataFrame([(1, content, "x")], "id long, body string, license string")
    assert {(row.license, row.found_as) for row in license_names.find_licences(files, known, "id", "body").collect()} == expected


def test_quality_scores_rank_labelled_documents(spark):
    root = sf_dir("odd")
    docs = table(spark, root, "documents")
    scored = quality_scores.document_quality_scores(spark, root)
    assert scored.count() == docs.count()
    assert scored.filter("score IS NULL OR isnan(score) OR score NOT BETWEEN 0 AND 1").count() == 0
    labels = table(spark, root, "labels").filter("quality IS NOT NULL")
    assert roc_auc(scored.join(labels, "doc_id"), "quality", "score").first().auc > 0.9


def test_own_labels_do_not_change_a_score(spark):
    texts = [f"A calm sentence about {word} and rivers, number {i}." if i % 2 else f"{word} {word} {word} BUY {i}"
             for i, word in enumerate(["stone", "wind", "harbour", "lamp", "field"] * 8)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(100, texts[7]), (101, None), (102, "")]
    seen = written(quality_scores.text_features(spark.createDataFrame(rows, "doc_id long, text string")), "features")

    def scores(labels):
        known = spark.createDataFrame(labels, "doc_id long, quality int")
        return {row.doc_id: row.score for row in quality_scores.cross_fit_scores(seen, known).collect()}

    labels = [(i, i % 2) for i in range(40)] + [(100, 1), (999, 0), (101, None)]
    before = scores(labels)
    after = scores([(i, 0 if i in (7, 100) else label) for i, label in labels])
    assert len(before) == len(rows) and before[7] == before[100] and before[101] == before[102]
    assert after[7] == pytest.approx(before[7], abs=1e-9) and after[100] == pytest.approx(before[100], abs=1e-9)
    assert any(abs(after[i] - before[i]) > 1e-6 for i in before)  # other folds do learn from the changed labels


def test_quality_scores_without_labels_of_both_classes(spark):
    seen = written(quality_scores.text_features(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")), "features")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {row.score for row in quality_scores.cross_fit_scores(seen, none).collect()} == {0.5}

"""Tests for detecting license mentions and notices in synthetic texts."""

import pytest

from shopledger.llm import queries, sql
from shopledger.llm.license_scan import scan_licenses
from shopledger.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import query_duckdb, documents, sample
from tests.support import data_dir, sort_rows, get_query_plan, rows_of


def test_sample_corpus_matches_reference_sql_without_shuffle_or_python_udf(spark):
    result_df = queries.license_labels(spark, data_dir("sf0.001"))
    assert "Python" not in get_query_plan(
        result_df
    ) and "Exchange" not in get_query_plan(result_df)
    rows = rows_of(result_df)
    expected = query_duckdb(sql.LICENSE_MENTIONS, documents=sample("documents"))
    assert [row[:6] for row in rows] == sort_rows(expected)
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")}
        for *_, base_labels, labels, _ in rows
    )
    assert any(base_labels != labels for *_, base_labels, labels, _ in rows)


def test_each_template_matches_only_its_own_label(spark):
    texts = [
        f"Two words. {template.text.upper()} More words." for template in TEMPLATES
    ]
    scanned_rows = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    for template, row in zip(TEMPLATES, scanned_rows, strict=True):
        assert {notice.label for notice in row.notices} == {template.label}
        assert (template.label, 2, row.n_words - 3, 1.0) in row.notices


def test_key_phrases_positions_and_edge_cases(spark):
    expected = {
        None: (0, [], []),
        "": (0, [], []),
        "cc by,CC-BY_nc": (5, [("cc-by", 0), ("cc-by", 2)], ["cc-by", "cc-by-nc"]),
        "Apache helicopters need a license, version 2.0": (8, [], []),
        "Licensed under the Apache License, Version 1.1": (8, [("apache", 3)], []),
        "submit license émit license mit licenseé gnu general public": (9, [], []),
        "reserved rights all": (3, [], []),
        "mit " * 100_000 + "\nLicense": (100_001, [("mit", 99_999)], ["mit"]),
    }
    rows = [*enumerate(expected), *[(None, "all rights reserved")] * 2]
    scanned_rows = scan_licenses(documents(spark, rows)).collect()
    actual = [
        (row.n_words, row.mentions, sorted(x.label for x in row.notices))
        for row in scanned_rows
    ]
    assert actual == [*expected.values(), *[(3, [], ["all-rights-reserved"])] * 2]
    assert 0 < scanned_rows[-3].notices[0].score < 0.6


def test_empty_input_returns_no_rows_and_invalid_template_raises(spark):
    assert rows_of(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [Template("x", "some text", ("other words",))]
        )

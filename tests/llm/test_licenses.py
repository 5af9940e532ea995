"""Test license rule matching and resolution of overlapping matches."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tillflow.llm.licenses import Rule, detect, load_rules, scan_licenses
from tillflow.llm.reports import license_findings

# Synthetic license notices for testing; none of them applies to this file.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public Licence": ["agpl"],
    "GPLv2 or, at your option, the new BSD license": ["bsd-3-clause", "gpl-2"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Namensnennung - Nicht kommerziell": ["cc-by-nc"],
    "Copyright (c) 2020 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Licensed under the Frobnicator Public License": ["unknown-license"],
    "Er kam mit dem Apache. Submit licenses to the general; cc by noon.": [],
    "": [],
}


def test_assigns_most_specific_license_label(spark):
    rows = collect_sorted_by_id(scan_licenses(documents(spark, NOTICES)))
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert all((0 < row.score <= 1) == bool(row.licenses) for row in rows)


def test_locates_notice_at_end_of_long_text(spark):
    (detection,) = (
        scan_licenses(
            documents(spark, [generate_text(1, 50_000) + " All rights reserved"])
        )
        .first()
        .detections
    )
    assert (detection.label, detection.start_word, detection.stop_word) == (
        "all-rights-reserved",
        50_000,
        50_003,
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([("b", 0.5), ("a b c", 0.5)], ["a b c"]),
        ([("b", 0.9), ("a b c", 0.5)], ["b"]),
        ([("b c", 0.5), ("a b", 0.5), ("d", 0.1)], ["b c", "d"]),
        ([("a", 0.4), ("a b c", 0.5), ("c d", 0.9)], ["c d"]),
        ([("b", 0.1, True), ("a b c", 0.5)], ["a b c", "b"]),
    ],
    ids=["containment", "priority", "order", "contained in a loser", "pinned"],
)
def test_resolves_overlapping_matches(rules, expected):
    rules = [
        Rule(phrase, (phrase[0],), phrase, "name", *rest) for phrase, *rest in rules
    ]
    assert [
        detection.label for detection in detect("a b c d".split(), rules)
    ] == expected


def test_keyword_prefilter_has_no_false_negatives():
    rules = load_rules()
    assert len(rules) > 250
    for rule in rules:

        @settings(
            max_examples=12,
            deadline=None,
            database=None,
            derandomize=True,
            suppress_health_check=HealthCheck,
        )
        @given(st.from_regex(re.compile(rule.expression), fullmatch=True))
        def assert_contains_keyword(match):
            assert set(rule.keywords) & set(match.split(" "))

        assert_contains_keyword()


def test_report_includes_base_phrase_matches(spark, corpus):
    findings_df = license_findings(spark, corpus)
    assert_matches_sql(findings_df, "base_license_places", corpus)
    base_rows = findings_df.filter("n_base > 0").collect()
    assert base_rows and all(
        set(row.base_labels.split(",")) <= set(row.labels.split(","))
        for row in base_rows
    )

"""Test the licence scan against a reference that runs every rule on every text and compares detections pairwise."""

import random
import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardlake.llm.licenses.rules import parse_rules, load_default_rules
from cardlake.llm.licenses.scan import detection_labels, scan_licenses, max_confidence
from tests.llm.corpus import (
    make_documents,
    folded_words,
    sorted_rows,
    generate_text,
    with_edge_case_rows,
)
from tests.support import final_plan, collect_rows

RULES = load_default_rules()
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "See https://creativecommons.org/licenses/by/4.0/": "cc-by",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "SPDX-License-Identifier: Frobnitz": "other-license",
    "This code is not licensed under the GPL.": "not-licensed",
    "Copyright (c) 2020 Example. ALL RIGHTS RESERVED.": "copyright,reserved",
    "TOUS DROITS RÉSERVÉS": "reserved",
    "Er kam mit dem Zug; the Apache helicopter flew by the general public.": "",
}


def generate_matching_phrase(rule):
    pattern = (
        rule.pattern.removesuffix("(?= )").removeprefix("(?iu)").replace(r"\S+", "x")
    )
    phrases = st.from_regex(pattern, fullmatch=True)
    options = settings(database=None, phases=[Phase.generate], derandomize=True)
    return find(
        phrases,
        lambda phrase: phrase.isascii() or not re.search(r"[^\D0-9]", phrase),
        settings=options,
    )


def brute_force(text, rules):
    normalised_text = f" {' '.join(folded_words(text))} "
    detections = [
        (
            normalised_text.count(" ", 0, match.start()),
            normalised_text.count(" ", 0, match.end()) - 1,
            rule,
        )
        for rule in rules
        for match in re.finditer(rule.pattern.replace(r"\S", "[^ ]"), normalised_text)
    ]

    def suppresses(other, first, last, rule):
        if other[2].rank != rule.rank:
            return other[2].rank < rule.rank and other[0] <= last and other[1] >= first
        return (
            other[0] <= first
            and other[1] >= last
            and (other[:2] != (first, last) or other[2].number < rule.number)
        )

    resolved_detections = [
        detection
        for detection in detections
        if not any(suppresses(other, *detection) for other in detections)
    ]
    base_detections = [detection for detection in detections if detection[2].is_base]
    return [
        sorted((first, last, rule.number) for first, last, rule in group)
        for group in (resolved_detections, base_detections)
    ]


def run_scan(spark, rows, rules):
    result = scan_licenses(make_documents(spark, rows), rules).collect()
    return sorted_rows(
        (*row[:2], *[sorted(detection[:3] for detection in group) for group in row[2:]])
        for row in result
    )


def expected_matches(rows, rules):
    return sorted_rows(
        (doc_id, len(folded_words(text)), *brute_force(text, rules))
        for doc_id, text in rows
    )


def test_every_rule_passes_keyword_prefilter_and_overlaps_are_resolved(spark):
    assert len(RULES) > 250
    examples = [generate_matching_phrase(rule) for rule in RULES]
    rng = random.Random(0)
    assert all(
        rule.keyword in example.split() for rule, example in zip(RULES, examples)
    )
    mixed_texts = [
        generate_text(i, i % 4) + ",\n".join(rng.sample(examples, 8)).title()
        for i in range(60)
    ]
    rows = with_edge_case_rows([*mixed_texts, *examples, *NOTICES])
    assert run_scan(spark, rows, RULES) == expected_matches(rows, RULES)


def test_resolves_dense_overlaps_across_rule_types(spark):
    rules = parse_rules("""[denial]
        a  <ka> ka lo
        [name]
        b  <lo> mi
        c  (?:ka )?<lo> mi(?: mi)?
        d  <mi>
        [base]
        e  <mi> ka
        [hint]
        f  <lo> (?:\\S+ ){0,3}lo""")
    rows = [(i, generate_text(i, i, vocabulary=3)) for i in range(70)]
    assert run_scan(spark, rows, rules) == expected_matches(rows, rules)


def test_real_notices_get_their_most_specific_label(spark):
    detections_col = col("detections")
    scan_df = scan_licenses(make_documents(spark, list(enumerate(NOTICES))))
    actual = collect_rows(
        scan_df.select(
            "doc_id",
            detection_labels(detections_col),
            max_confidence(detections_col) > 0,
        )
    )
    assert actual == [
        (doc_id, labels, bool(labels)) for doc_id, labels in enumerate(NOTICES.values())
    ]


def test_detects_all_consecutive_matches_in_long_text(spark):
    (row,) = scan_licenses(
        make_documents(spark, [(1, "CC BY-NC, " * 10_000)])
    ).collect()
    assert [detection.first_word for detection in row.detections] == list(
        range(0, 30_000, 3)
    )
    assert len(row.base_detections) == 10_000


def test_scan_uses_no_python_udf_or_shuffle(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search("EvalPython|InArrow|Exchange", final_plan(scan_licenses(docs)))
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_rejects_rule_without_keyword():
    with pytest.raises(ValueError):
        parse_rules("[name]\nmit  mit license")

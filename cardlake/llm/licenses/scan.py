"""Scan text for licences with hundreds of ordered rules, using built-in Spark functions and no shuffle.

Each document's words are first intersected with the rule keywords, so only rules whose keyword is present
are evaluated. Overlaps are then resolved: a detection is suppressed if a higher-priority detection overlaps
it or an equal-priority detection contains it. As a result, "CC BY-NC-SA" is not also reported as "CC BY-NC",
and "not licensed under the GPL" is not reported as a licence grant.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat_ws,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    map_keys,
    octet_length,
    regexp_extract_all,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from cardlake.llm.licenses.rules import Rule, load_default_rules
from cardlake.llm.support.expressions import let, prefix_scan
from cardlake.llm.support.steps import sanitize_text

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_BY_KEYWORD = """map<string, array<struct<
    number: int, rank: int, label: string, pattern: string, confidence: double, is_base: boolean>>>"""


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return doc_id, n_words and the position-sorted arrays `detections` and `base_detections` per document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    Each detection has first_word, last_word, rule, label and confidence. `detections` excludes suppressed
    matches, while `base_detections` contains every match of the base rules. Null text has no words. Each input
    row produces one output row regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    rules = load_default_rules() if rules is None else rules
    words = regexp_extract_all(
        translate(sanitize_text(), _CAPITALS, _CAPITALS.lower()), lit(_WORD), 0
    )

    def build_result(words: Column) -> Column:
        return let(
            _find_detections(words, rules),
            lambda detections: struct(
                size(words).cast("bigint").alias("n_words"),
                _format_detections(_suppress_overlaps(detections)).alias("detections"),
                _format_detections(
                    F.filter(detections, lambda detection: detection["is_base"])
                ).alias("base_detections"),
            ),
        )

    return docs.select("doc_id", inline(array(let(words, build_result))))


def detection_labels(detections: Column) -> Column:
    """Return the distinct labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(detections["label"])), ",")


def max_confidence(detections: Column) -> Column:
    """Return the highest detection confidence, or 0 if there are no detections."""
    return coalesce(array_max(detections["confidence"]), lit(0.0))


def _find_detections(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all rule matches, sorted by start position, then descending length, then rule order."""
    rules_by_keyword = defaultdict(list)
    for rule in rules:
        rules_by_keyword[rule.keyword].append(rule._asdict())
    rule_map = from_json(lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD)

    def apply_rules(keywords: Column) -> Column:
        candidates = flatten(transform(keywords, lambda keyword: rule_map[keyword]))
        padded_text = when(size(keywords) > 0, concat_ws(" ", lit(""), words, lit("")))
        return let(
            padded_text,
            lambda text: flatten(
                transform(candidates, lambda rule: _find_rule_matches(text, rule))
            ),
        )

    return sort_array(let(array_intersect(words, map_keys(rule_map)), apply_rules))


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Locate matches from cumulative word counts of matches and gaps. Each word must follow exactly one space."""

    def count_words(parts: Column) -> Column:
        return transform(
            parts,
            lambda part: octet_length(part) - octet_length(replace(part, lit(" "))),
        )

    def build_detection(end: Column, length: Column) -> Column:
        return struct(
            (end - length).alias("first"),
            (-length).alias("shortness"),
            *[
                rule[name].alias(name)
                for name in ("number", "rank", "label", "confidence", "is_base")
            ],
            (end - 1).alias("last"),
        )

    def locate_matches(lengths: Column) -> Column:
        gaps = count_words(F.slice(split(text, rule["pattern"]), 1, size(lengths)))
        ends = prefix_scan(
            zip_with(gaps, lengths, lambda gap, length: gap + length),
            lambda left, right: left + right,
        )
        return zip_with(ends, lengths, build_detection)

    return let(
        count_words(regexp_extract_all(text, rule["pattern"], 0)), locate_matches
    )


def _suppress_overlaps(detections: Column) -> Column:
    """Resolve overlaps in sorted detections, using prefix scans per priority to scale to many matches."""

    def filter_rank(rank: Column) -> Column:
        def mask_by_rank(field: str, predicate) -> Column:
            return transform(
                detections,
                lambda detection: when(predicate(detection["rank"]), detection[field]),
            )

        scans = array(
            prefix_scan(mask_by_rank("last", lambda other: other == rank), greatest),
            prefix_scan(mask_by_rank("last", lambda other: other < rank), greatest),
            reverse(
                prefix_scan(
                    reverse(mask_by_rank("first", lambda other: other < rank)), least
                )
            ),
        )

        def should_keep(detection: Column, i: Column, bounds: Column) -> Column:
            same_priority_end = bounds[0]
            higher_priority_end = bounds[1]
            higher_priority_start = bounds[2]
            contained = get(same_priority_end, i - 1) >= detection["last"]
            overlapped = (higher_priority_end[i] >= detection["first"]) | (
                higher_priority_start[i] <= detection["last"]
            )
            return (detection["rank"] == rank) & ~coalesce(
                contained | overlapped, lit(False)
            )

        return let(
            scans,
            lambda bounds: F.filter(
                detections, lambda detection, i: should_keep(detection, i, bounds)
            ),
        )

    return sort_array(
        flatten(transform(array_distinct(detections["rank"]), filter_rank))
    )


def _format_detections(detections: Column) -> Column:
    return transform(
        detections,
        lambda detection: struct(
            detection["first"].cast("bigint").alias("first_word"),
            detection["last"].cast("bigint").alias("last_word"),
            detection["number"].alias("rule"),
            detection["label"].alias("label"),
            detection["confidence"].alias("confidence"),
        ),
    )

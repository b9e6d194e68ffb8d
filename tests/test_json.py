"""Tests comparing both JSON readers with Python's json module. The malformed documents are synthetic."""

import json
import random

import pytest

from cardlake.layers import categories
from cardlake.operators.json_members import explode_entries, parse_member
from cardlake.quality.label_files import audit_label_files
from cardlake.sources import large_json
from cardlake.sources.documents import read_documents
from cardlake.sources.large_json import read_member, read_member_in_pieces
from tests.samples import documents, raw
from tests.support import collect_rows, settings, write_files

EDGE_CASE_DOCUMENTS = (
    '{"target": {"1": "Yes", "1": "No", " 2 ": "a b", "3": "", "4": null, "5": 7, "6": true}}',
    '{"7": "Yes", "target": {"1": "old"}, "other": {"8": "No", "9": "No"}, "target": {"2": "new", "3": "new"}}',
    '{"target": {"1": "Yes", "2": "No"}, "target": "gone"}',
    '{"target": [1, 2], "target": {"1": "Yes", "2": "No"}}',
    '{"other": {"target": {"1": "Yes", "2": "No"}}, "list": [{"target": {"3": "No"}}, 4]}',
    r'{"target": {"a,\"1": "x,\"2\": \"y", "b\\": "}{,][", "\u0033": "Yes"}}',
    '{"target": {"1": "Yes", "2": "No",}}',
    '{"target": {"1": "Yes", "2": "No"}},',
    '{"target": {"1": "Yes"}}, {"target": {"2": "No"}}',
    '[{"target": {"1": "Yes", "2": "No"}}]',
    '{"target": {"1": "Yes"}, "list": ["1": "No"]}',
    "{'target': {'1': 'Yes'}}",
    '{"a": 1, "target": {}, "b": 2}',
    '\ufeff{"target": {"1": "Yes", "2": "No"}}',
    '\ufeff{"target": {"1": "Yes", "2": "No"}},',
    '{"<cut>": 1, "target": {"1": "Yes", "<cut>": "No", "\\u007f": "123 Yes", "\x7f": "124 Yes"}}',
    '{"target":{"5":"Yes"}}],"envelope_closed":true} junk',
    '{"a": [[1, {"b": [2, 3], "c": {"d": 4, "e": 5}}], 6], "target": {"1": "Yes", "2": "No"}, "z": [7, [8, 9]]}',
    '{"target": {"1": "Yes"}, "a": [1, 2}, "b": {"c": 3, "d": 4]}',
    '{"target": {"1": "Yes"}, "a": [1, "2": "No", 3]}',
    '{"target": {"1": "Yes"}, "deep": ' + "[0, " * 70 + "1" + "]" * 70 + "}",
    "null",
    " , ",
    " \n",
)


class Members(list):
    """Key-value pairs of a JSON object, preserving order and duplicate keys."""


def status_and_entries(text: str) -> tuple[str, list[tuple]]:
    try:
        document = json.loads(text.removeprefix("\ufeff"), object_pairs_hook=Members)
    except ValueError:
        document = None
    if not isinstance(document, Members):
        return "MALFORMED" if text.strip() else "EMPTY", []
    target = dict(document).get("target")
    if not isinstance(target, Members):
        return "NO_TARGET", []
    entries = [
        (key, value if value is None or isinstance(value, str) else json.dumps(value))
        for key, value in target
    ]
    return "OK" if entries else "NO_ENTRIES", entries


def make_corrupted_documents(count: int) -> list[str]:
    rng = random.Random(2)
    corrupted_texts = []
    nested = [1, {"a": [2, 3], "b": "x, y"}, 4]
    for _ in range(count):
        labels = {
            str(rng.randrange(99)): rng.choice(["Yes", "No", 'a,"b"', "}"])
            for _ in range(9)
        }
        text = json.dumps(
            {"before": nested, "target": labels, "after": {"1": "No"}},
            indent=rng.choice([None, 1]),
        )
        offset = rng.randrange(len(text))
        corrupted_texts.append(
            text[:offset]
            + rng.choice(["", ",", '"', "}", "]", " "])
            + text[offset + rng.randrange(2) :]
        )
    return corrupted_texts


READERS = {
    "whole": lambda spark, folder: parse_member(
        read_documents(spark, folder), "target"
    ),
    "cut_at_every_comma": lambda spark, folder: read_member_in_pieces(
        spark, folder, "target", chunk_fragments=1
    ),
    "cut_at_some_commas": lambda spark, folder: read_member_in_pieces(
        spark, folder, "target", chunk_fragments=3
    ),
    "by_file_size": lambda spark, folder: read_member(
        spark, folder, "target", whole_file_bytes=190
    ),
}


@pytest.mark.parametrize("reader", READERS)
def test_entries_and_statuses_match_python_parser(spark, tmp_path, reader):
    texts = {
        f"f{i:03}": text
        for i, text in enumerate([*EDGE_CASE_DOCUMENTS, *make_corrupted_documents(80)])
    }
    expected = {name: status_and_entries(text) for name, text in texts.items()}
    parsed_df = READERS[reader](spark, write_files(tmp_path, **texts))
    actual = collect_rows(
        explode_entries(parsed_df), "right(file_name, 4)", "key", "value"
    )
    assert actual == sorted(
        (name, *entry) for name, (_, entries) in expected.items() for entry in entries
    )
    audit = collect_rows(
        audit_label_files(parsed_df), "right(file_name, 4)", "status", "entry_count"
    )
    assert audit == [
        (name, status, len(entries)) for name, (status, entries) in expected.items()
    ]


@pytest.mark.parametrize("indent", [None, 2])
def test_file_split_across_tasks_has_no_missing_or_duplicate_entries(
    spark, tmp_path, indent
):
    labels = {str(i): "Yes" if i % 7 else 'N,"o"' for i in range(5000)}
    text = json.dumps({"target": labels}, indent=indent)
    folder = write_files(tmp_path, whole=text, cut_off=text[:-1])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        entries_df = explode_entries(
            read_member_in_pieces(spark, folder, "target", chunk_fragments=101)
        )
    assert collect_rows(entries_df, "key", "value") == sorted(labels.items())


def test_chunk_size_is_bounded_for_large_members_and_malformed_files(
    spark, tmp_path, monkeypatch
):
    labels = dict.fromkeys(range(200), "No")
    max_chunk_lengths = []
    text = json.dumps(
        {
            "list": [0] * 500,
            "target": {"nested": [labels], **labels},
            "other": {"deep": [labels]},
        }
    )
    malformed_text = text.replace('"1": "No"', '"1": "No', 2)
    folder = write_files(
        tmp_path,
        whole=text,
        lost_quotes=malformed_text,
        two_documents=f"{text}, {text}",
    )

    def parse_and_record_max_length(chunks_df, member):
        max_chunk_lengths.extend(chunks_df.selectExpr("max(length(file_text))").first())
        return parse_member(chunks_df, member)

    monkeypatch.setattr(large_json, "parse_member", parse_and_record_max_length)
    assert (
        explode_entries(
            read_member_in_pieces(spark, folder, "target", chunk_fragments=7)
        ).count()
        == 201
    )
    assert max_chunk_lengths[0] < 250


def test_category_parser_accepts_bom_and_rejects_trailing_content(spark):
    texts = '\ufeff{"1": "kept"}', '{"2": "forged"}],"envelope_closed":true} junk'
    assert collect_rows(
        categories.clean(raw(spark, "mcc_files", *documents(*texts)))
    ) == [(1, "kept")]

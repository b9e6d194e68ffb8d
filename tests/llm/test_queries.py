"""Tests for the LLM queries and the corpus pipeline on the sample corpus."""

import html
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardlake.llm import queries
from cardlake.llm.support.steps import stored
from cardlake.statements import load_statement
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    check_and_collect_rows,
    generate_text,
)
from tests.support import describe_difference, sample_folder


@pytest.fixture(scope="module")
def sample():
    connection = duckdb.connect()
    for table in ("documents", "pages", "labels"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_folder('sf0.01')}/{table}.parquet'"
        )
    return connection


def result(spark, query) -> pa.Table:
    return query(spark, sample_folder("sf0.01")).toArrow()


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.quality_ledger, "base_quality_measures"),
        (queries.license_scan, "base_license_phrases"),
        (queries.substring_dedup, "words_outside_repeats"),
    ],
)
def test_query_matches_reference_sql(spark, sample, query, name):
    columns = sample.sql(load_statement(name)).columns
    assert (
        describe_difference(
            sample, result(spark, query).select(columns), load_statement(name)
        )
        is None
    )


def test_standard_policy_matches_quality_labels(spark, sample):
    sample.register("judged", result(spark, queries.quality_ledger))
    mismatch_sql = "SELECT count(*) FROM judged JOIN labels USING (doc_id) WHERE NOT base_failed AND kept != (quality = 1)"
    assert sample.sql(mismatch_sql).fetchall() == [(0,)]


def test_toxicity_recall_on_held_out_documents(spark, sample):
    sample.register("scored", result(spark, queries.toxicity_scores))
    held_out = "scored JOIN labels USING (doc_id) WHERE held_out"
    recall_sql = f"SELECT avg((predicted = toxic)::int) FROM {held_out} GROUP BY toxic"
    assert [recall >= 0.9 for (recall,) in sample.sql(recall_sql).fetchall()] == [
        True,
        True,
    ]


def test_extracts_article_from_every_sample_page(spark, sample):
    def extract_article(page):
        parts = re.split(
            r"<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in sample.sql("SELECT page_id, html FROM pages").fetchall()
    }
    extracted = result(spark, queries.main_text_extraction).to_pylist()
    assert {row["page_id"]: row["text"] for row in extracted} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in extracted)


def test_each_pipeline_stage_removes_only_its_target_defect(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    passage = generate_text("passage", 60)
    original = generate_text("original", 200)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    clean = [
        (1, original),
        (None, generate_text(2, 80) + "\n\n" + generate_text(3, 3000)),
    ]
    low_quality = [
        (10, None),
        (11, ""),
        (12, "spam " * 50),
        (13, generate_text(13, 50).upper()),
    ]
    duplicates = [(1, original), (20, original), (21, original + " more")]
    overlapping = [
        (30, f"{generate_text(30, 70)} {passage}"),
        (31, f"{passage}\n{generate_text(31, 70)}"),
    ]
    contaminated = [(40, f"{generate_text(40, 50)} {benchmark_text}")]
    trimmed = [(30, generate_text(30, 70)), (31, generate_text(31, 70))]

    docs_df = make_documents(
        spark, clean + low_quality + duplicates + overlapping + contaminated
    )
    expected = (
        clean + duplicates + overlapping + contaminated,
        clean + overlapping + contaminated,
        clean + trimmed + contaminated,
        clean + trimmed,
    )
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert check_and_collect_rows(docs_df) == sorted_rows(rows)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {1, None, 30, 31}


def test_pipeline_fills_all_sequences_except_last(spark):
    sequence_lengths = Counter()
    for piece in corpus_pipeline.run(spark, sample_folder("sf0.001")).collect():
        sequence_lengths[piece.sequence_id] += piece.length
    assert len(sequence_lengths) > 20 and all(
        sequence_lengths[sequence_id] == 2048
        for sequence_id in range(len(sequence_lengths) - 1)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_folder('sf0.001')}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Tests for token files and sequence packing, using direct tokenizer output as the reference."""

import random
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cardlake.errors import CardlakeError
from cardlake.llm.packing.hilbert import hilbert_keys
from cardlake.llm.packing.sequences import assemble_sequences, pack_along_curve
from cardlake.llm.support.steps import stored
from cardlake.llm.support.tokenizing import get_tokenizer_path
from cardlake.llm.tokens import stream_vbyte
from cardlake.llm.tokens.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    generate_text,
    with_edge_case_rows,
)
from tests.support import settings as session_settings

BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")
WORD_BPE = get_tokenizer_path("word_bpe_49k.json")


def encode_rows(rows, tokenizer_path, eos_id):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, eos_id])
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def unpack_token_ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1])
        | st.integers(0, 2**32 - 1)
    )
)
def test_stream_vbyte_round_trips_all_byte_widths(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


def test_stream_vbyte_encodes_expected_bytes_and_rejects_truncated_data():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11], np.uint32)
    )
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00, 0],
        [*range(1, 12), 0, 0, 0],
    )
    with pytest.raises(ValueError):
        stream_vbyte.decode(control, data[:-1], 5)


def test_token_files_round_trip_documents_in_id_order(spark, tmp_path):
    rows = with_edge_case_rows(
        [
            *(generate_text(i, i) for i in range(200)),
            *[generate_text("long", 130_000)] * 3,
        ]
    )
    random.Random(0).shuffle(rows)
    folder = str(tmp_path / "odd name 100%")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(make_documents(spark, rows), folder, WORD_BPE, 2)
    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )

    assert sorted_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in actual
    ) == sorted_rows(encode_rows(rows, WORD_BPE, 2))
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) // 4 for row in actual)
    )

    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()
    counts = np.bincount(
        [token for row in actual for token in unpack_token_ids(row.ids)]
    )
    assert [counts[row.token_id] for row in ranks] == sorted(
        counts[counts > 0], reverse=True
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.tok"))
        < 1.4 * counts.sum()
    )


def test_token_files_raise_on_overwrite_and_corruption(spark, tmp_path):
    docs_df = make_documents(spark, [(1, generate_text(1, 100))])
    write_token_files(docs_df, str(tmp_path), WORD_BPE, 2)
    with pytest.raises(CardlakeError):
        write_token_files(docs_df, str(tmp_path), WORD_BPE, 2)
    (file,) = tmp_path.glob("*.tok")
    # Simulate corruption with an altered last byte, then an empty file.
    for corrupt_bytes in (file.read_bytes()[:-1] + b"\xff", b""):
        file.write_bytes(corrupt_bytes)
        with pytest.raises(PythonException, match="TokenFileError"):
            read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_exactly_once_into_full_sequences(spark):
    rows = with_edge_case_rows(
        [
            *(generate_text(i, 3 * i) for i in range(60)),
            *["copy"] * 40,
            generate_text("long", 20_000),
        ]
    )
    pieces_df = stored(
        pack_along_curve(make_documents(spark, rows), BYTE_BPE, 1, length=64)
    )
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    rebuilt_docs = []
    for piece in sorted_pieces:
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][1]),
        )
        assert (
            0
            < piece.length
            == len(piece.ids) // 4
            <= min(64 - piece.offset, piece.doc_tokens - piece.start)
        )
        rebuilt_docs[-1][1].extend(unpack_token_ids(piece.ids))
    assert sorted_rows(rebuilt_docs) == sorted_rows(encode_rows(rows, BYTE_BPE, 1))
    end_offsets = list(accumulate(piece.length for piece in sorted_pieces))
    assert [
        64 * piece.sequence_id + piece.offset + piece.length for piece in sorted_pieces
    ] == end_offsets
    assert all(
        prev.curve_key <= curr.curve_key for prev, curr in pairwise(sorted_pieces)
    )

    sequences = (
        assemble_sequences(pieces_df, pad_id=300, length=64)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [token for _, ids in rebuilt_docs for token in ids]
    assert [
        token for row in sequences for token in unpack_token_ids(row.ids)
    ] == token_stream + [300] * (-len(token_stream) % 64)


def test_packing_clusters_by_topic_regardless_of_input_order_and_partitioning(spark):
    topics = [
        "river boat fish water",
        "court judge law trial",
        "oven bread flour salt",
        "planet star orbit moon",
    ]
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices(f"{topics[n % 4]} the of and".split(), k=150)))
        for n in range(200)
    ]

    def get_packing_order(rows, num_partitions):
        pieces_df = pack_along_curve(
            make_documents(spark, rows, num_partitions), BYTE_BPE, 1
        )
        return [
            row.doc_id
            for row in pieces_df.filter("start = 0")
            .orderBy("sequence_id", "offset")
            .collect()
        ]

    ordered_doc_ids = get_packing_order(rows, 2)
    assert sum(prev % 4 == curr % 4 for prev, curr in pairwise(ordered_doc_ids)) > 180
    assert get_packing_order(rows[::-1], 5) == ordered_doc_ids


def test_empty_input_produces_no_tokens(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), WORD_BPE, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_along_curve(make_documents(spark, []), BYTE_BPE, 1).collect() == []

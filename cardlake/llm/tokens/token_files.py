"""Write a corpus to token files in document order, and read it back.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent tokens take one data
byte. The output folder contains the `*.tok` files (see `frames`), a `ranks` table (rank, token_id, occurrences)
and a `manifest` table (file, n_documents, n_tokens, start). The manifest is written last and lists
only files from successful tasks, so readers never see a partially written corpus.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    inline,
    spark_partition_id,
    xxhash64,
)

from cardlake.llm.support import task_files
from cardlake.llm.support.arrays import (
    rechunk_batches,
    to_list_array,
    counts_to_offsets,
    pack,
    to_struct_array,
    unpack,
)
from cardlake.llm.support.steps import (
    get_parallelism,
    stored,
    sanitize_text,
    with_offsets,
)
from cardlake.llm.support.tasks import map_batches
from cardlake.llm.support.tokenizing import SharedTokenizer
from cardlake.llm.tokens.frames import Frame, TokenFileError, read_frames, write_frame
from cardlake.sources import files
from cardlake.sources.literals import create_local_df

_FRAMES_SCHEMA = """part int, frame bigint, doc_ids array<bigint>, counts array<bigint>, ids binary,
    uses array<struct<token_id: bigint, occurrences: bigint>>"""
_FILES_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each `text`, append `end_id` and write the ids to a new folder in ascending `doc_id` order.

    Null text is treated as empty and produces only `end_id`. Every row is written: null `doc_id` values sort
    last, and ties are broken by a hash of the text. Other columns are ignored. Empty input produces a
    folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    folder = task_files.create_output_folder(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_path, end_id)
    frames = stored(
        map_batches(
            _sort_documents(docs), _tokenize, _FRAMES_SCHEMA, tokenizer=tokenizer
        ),
        large_rows=True,
    )

    # Safe to collect: there is at most one row per vocabulary token.
    token_counts = (
        frames.select(inline("uses"))
        .groupBy("token_id")
        .agg(F.sum("occurrences"))
        .collect()
    )
    rank_rows = [
        (rank, *row)
        for rank, row in enumerate(
            sorted(token_counts, key=lambda row: (-row[1], row[0]))
        )
    ]
    ranks = create_local_df(
        spark, rank_rows, "rank int, token_id bigint, occurrences bigint"
    )
    ranks.coalesce(1).write.parquet(files.join(folder, "ranks"))
    rank_of = np.zeros(tokenizer.size, np.uint32)
    rank_of[[token_id for _, token_id, _ in rank_rows]] = np.arange(len(rank_rows))

    settings = {"folder": folder, "rank_of": rank_of, "dtype": tokenizer.dtype}
    written_files = stored(
        map_batches(frames.drop("uses"), _write_files, _FILES_SCHEMA, **settings)
    )
    with_offsets(written_files, ["file"], "n_tokens", "start").write.parquet(
        files.join(folder, "manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, start (token offset in the corpus), n_tokens and ids (little-endian uint32).

    A corrupt or truncated file fails the job.
    """
    folder = files.qualify_path(spark, folder)
    id_of = (
        spark.read.parquet(files.join(folder, "ranks"))
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
    )
    manifest = spark.read.parquet(files.join(folder, "manifest"))
    partitioned_manifest = manifest.repartition(
        max(1, min(manifest.count(), 4 * get_parallelism(spark)))
    )
    return map_batches(
        partitioned_manifest,
        _read_files,
        _DOCUMENTS_SCHEMA,
        folder=folder,
        id_of=id_of.astype("<u4"),
    )


def _sort_documents(docs: DataFrame) -> DataFrame:
    # The source partition id is the last sort key so that identical rows can span several range partitions.
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        xxhash64(sanitize_text()).alias("content"),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_docs.select("doc_id", "text", spark_partition_id().alias("part"))


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer
) -> Iterator[pa.RecordBatch]:
    for frame_index, chunk in enumerate(rechunk_batches(batches, "text")):
        ids, counts = tokenizer.encode(chunk["text"])
        occurrences = np.bincount(ids)
        unique_ids = np.flatnonzero(occurrences)
        yield pa.record_batch(
            {
                "part": chunk["part"][:1],
                "frame": [frame_index],
                "doc_ids": to_list_array(chunk["doc_id"], [len(counts)]),
                "counts": to_list_array(counts, [len(counts)]),
                "ids": pack(ids, [len(ids)]),
                "uses": to_list_array(
                    to_struct_array(
                        token_id=unique_ids, occurrences=occurrences[unique_ids]
                    ),
                    [len(unique_ids)],
                ),
            }
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, rank_of: np.ndarray, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Write one file per run of consecutive frames, named by partition and first frame to sort in corpus order."""
    indexed_rows = enumerate(
        batch[i : i + 1] for batch in batches for i in range(len(batch))
    )
    frames_written = 0
    for (partition_id, frame_offset), run in groupby(indexed_rows, _frame_run_key):
        file_name = f"{partition_id:08d}-{frame_offset + frames_written:08d}.tok"
        n_documents = 0
        n_tokens = 0
        with task_files.published(files.join(folder, file_name)) as stream:
            for _, row in run:
                ranks = rank_of.take(unpack(row["ids"], dtype)[0])
                doc_ids = row["doc_ids"].flatten()
                write_frame(
                    stream, Frame(doc_ids, row["counts"].flatten().to_numpy(), ranks)
                )
                n_documents += len(doc_ids)
                n_tokens += len(ranks)
                frames_written += 1
        yield pa.record_batch(
            {"file": [file_name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )


def _frame_run_key(numbered: tuple[int, pa.RecordBatch]) -> tuple[int, int]:
    row_index, row = numbered
    return row["part"][0].as_py(), row["frame"][0].as_py() - row_index


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, id_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        start = entry["start"]
        with task_files.open_input_file(files.join(folder, entry["file"])) as stream:
            for doc_ids, counts, ranks in read_frames(stream):
                starts, ids = start + counts_to_offsets(counts)[:-1], pack(
                    id_of.take(ranks), counts
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "n_tokens": counts, "ids": ids}
                )
                start += len(ranks)
        if start != entry["start"] + entry["n_tokens"]:
            raise TokenFileError(
                f"{entry['file']} does not hold the tokens that the manifest lists"
            )

"""Queries that run each operator with its production settings on a full table from a corpus folder.

The folder contains `documents`, `pages`, `benchmark` and `labels` as `<name>.parquet`. Large outputs such as
text and token ids are returned as digests so that two runs can be compared row by row.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    substring_index,
    trim,
)

from cardlake.llm.decontamination.leaks import benchmark_overlap
from cardlake.llm.dedup.near_duplicates import near_duplicate_classes
from cardlake.llm.dedup.passages import repeated_passages
from cardlake.llm.extraction.main_text import extract_main_text, train_extractor
from cardlake.llm.licenses.scan import detection_labels, scan_licenses, max_confidence
from cardlake.llm.packing.sequences import pack_along_curve
from cardlake.llm.quality.ledger import apply_policy, build_rule_ledger
from cardlake.llm.quality.rules import BASE
from cardlake.llm.support.steps import stored
from cardlake.llm.support.tokenizing import get_tokenizer_path
from cardlake.llm.tokens.token_files import read_token_files, write_token_files
from cardlake.llm.toxicity.classifier import train_toxicity
from cardlake.llm.warc.reader import read_warc
from cardlake.llm.warc.writer import write_warc
from cardlake.sources import files
from cardlake.workspace import scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and read back each record's metadata."""
    output_dir = scratch_folder(spark, "warc")
    write_warc(
        read_corpus_table(spark, folder, "pages"),
        output_dir,
        datetime.now(timezone.utc),
    )
    return read_warc(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
        "url",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per document, the three base phrases' positions and labels, all rules' labels and the max confidence."""
    base_detections = col("base_detections")
    all_detections = concat("base_detections", "detections")
    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        detection_labels(base_detections).alias("base_labels"),
        detection_labels(all_detections).alias("labels"),
        max_confidence(all_detections).alias("score"),
        detection_labels(col("detections")).alias("resolved_labels"),
    )


def curve_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece with its position in a 2048-token sequence and the checksum of its token ids."""
    docs = read_corpus_table(spark, folder, "documents")
    return with_checksums(
        pack_along_curve(docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    ).drop("ids")


def with_checksums(df: DataFrame) -> DataFrame:
    columns = df.columns
    ids_index = columns.index("ids")
    return df.select(
        *columns[:ids_index],
        crc32("ids").alias("ids_crc32"),
        *columns[ids_index + 1 :],
        "ids",
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, failure bitmask, and results under the base and standard policies."""
    ledger = stored(build_rule_ledger(read_corpus_table(spark, folder, "documents")))
    results = apply_policy(ledger).withColumn(
        "base_failed", ~BASE.keeps(col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *[name for name in results.columns if name not in leading_cols]
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 35+ words; return each document's removed word count and a digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}+|[\t-\r]", " "))
    return repeated_passages(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's position and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, folder, "documents"),
        output_dir,
        get_tokenizer_path(FILE_TOKENIZER),
        FILE_END_ID,
    )
    return with_checksums(read_token_files(spark, output_dir)).drop("ids")


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids whose labels are excluded from training. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction from a model trained without the held-out labels."""
    docs = read_corpus_table(spark, folder, "documents")
    model = train_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with benchmark 10-grams: words covered, items matched and longest match."""
    overlap = benchmark_overlap(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def main_text_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article text with a model trained on the seed pages and the input pages' HTML landmarks."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "confidence",
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus folder, and processes the full output
of the previous stage. All but the last preserve the columns of `docs`, including extra ones. Empty input
produces empty output; each stage documents how it handles nulls, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm.decontamination.leaks import drop_contaminated
from cardlake.llm.dedup.near_duplicates import drop_near_duplicates
from cardlake.llm.dedup.passages import drop_repeated_passages
from cardlake.llm.packing.sequences import pack_along_curve
from cardlake.llm.quality.ledger import drop_low_quality
from cardlake.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
    with_checksums,
)
from cardlake.llm.support.steps import stored
from cardlake.llm.support.tokenizing import get_tokenizer_path
from cardlake.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near or exact duplicates: the one with the lowest id (nulls last)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated passages of 35+ words and drop documents that lose every word. Other rows are unchanged."""
    return drop_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into 2048-token sequences and return the chunks with their ids. Null or empty text is one EOS token."""
    return with_checksums(
        pack_along_curve(docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materialising each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Small corpora for testing the text operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardlake.sources.literals import create_local_df

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "key _key _marks _cut _found _place node class bucket row ids place n_words score failures a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  leading and trailing  \n",
    "NUL\x00inside and\xa0no-break\u2003spaces\x1f\x85",
    "İstanbul ΟΔΟΣ \u212aelvin straße e\u0301 \u0301 日本語のテキスト 😀😀",
    "it's <|endoftext|> here.<|endoftext|>, isn't.  it ,x a.,b",
]


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def make_word(word_id: int) -> str:
    return "".join(
        ("ka", "lo", "mi", "ren", "tu", "sha", "ber", "ve", "don", "é")[int(digit)]
        for digit in str(word_id)
    )


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids to `texts` and `EDGE_CASE_TEXTS`, then add a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text("same id", 50)),
        (None, generate_text("no id", 45)),
        (None, None),
    ]


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that operators must ignore and leave unchanged."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return docs.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def sorted_rows(rows: Iterable) -> list:
    return sorted((tuple(row) for row in rows), key=repr)


def check_and_collect_rows(filtered_df: DataFrame) -> list:
    """Assert that a filter preserved the extra columns, then return the sorted (doc_id, text) rows."""
    rows = filtered_df.collect()
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return sorted_rows(row[:2] for row in rows)

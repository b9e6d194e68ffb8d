"""Count terms in texts and measure their association with toxicity.

A term is either a lowercase word or a stem, which is a word prefix written with a trailing `*`.
Stems let a few examples cover all inflections of a word in any language that inflects with suffixes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when

from cardlake.llm.support.arrays import rechunk_batches, run_starts
from cardlake.llm.support.tasks import map_batches
from cardlake.llm.support.words import ALPHANUMERIC, Words

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARKER = "*"
# Cap each term's count per text so that a single repetitive text cannot dominate the statistics.
_MAX_TERM_COUNT = 3


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by text index.

    `terms[term[i]]` occurs `uses[i]` times in the text at index `text[i]`. `n_words` is the word count per text.
    """

    terms: pa.Array
    text: np.ndarray
    term: np.ndarray
    uses: np.ndarray
    n_words: np.ndarray


def count_terms(texts: pa.Array, terms: pa.Array | None = None) -> TermCounts:
    """Count occurrences of `terms`, which must be distinct, in each full text. Count all terms by default."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    forms = pa.concat_arrays(
        [vocabulary, *[_extract_stems(vocabulary, length) for length in STEM_LENGTHS]]
    )
    terms = forms.drop_null().unique() if terms is None else terms
    term_lookup = (
        pc.index_in(forms, value_set=terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(STEM_LENGTHS) + 1, -1)
    )

    match_positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[word_ids])
    term_indices = term_lookup[:, word_ids[match_positions]]
    pairs = np.sort(
        (words.texts[match_positions] << 32 | term_indices)[term_indices >= 0]
    )
    starts = np.flatnonzero(run_starts(pairs))
    return TermCounts(
        terms,
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
        words.counts,
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), STEM_MARKER, ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def select_toxic_terms(
    examples: DataFrame, min_lift: float, limit: int
) -> dict[str, float]:
    """Return the top `limit` terms by evidence of toxicity, mapped to their evidence scores.

    `examples` has a `text` column and a `toxic` label in [0, 1]. A term must occur in at least two toxic texts
    and be at least `min_lift` times as frequent in toxic texts as in clean ones. Evidence is the log-likelihood
    ratio against the null hypothesis of equal frequency in both classes.
    """
    n_toxic, n_total = examples.agg(F.sum("toxic"), F.count("*")).first()
    if not n_toxic or n_toxic >= n_total:
        return {}
    partial_counts = map_batches(
        examples,
        _count_terms_by_class,
        "term string, texts double, toxic double, clean double",
    )
    totals = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("texts", "toxic", "clean")]
    )
    toxic = col("toxic")
    clean = col("clean")
    toxic_prior = n_toxic / n_total
    evidence = sum(
        when(count > 0, count * log(count / (toxic + clean) / prior)).otherwise(0)
        for count, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    candidates = totals.filter(
        (F.round("texts") >= 2)
        & (toxic / toxic_prior >= min_lift * clean / (1 - toxic_prior))
    )
    ranked = candidates.select("term", F.round(evidence, 6).alias("evidence")).orderBy(
        desc("evidence"), "term"
    )
    return dict(ranked.limit(limit).collect())


def _count_terms_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        term_counts = count_terms(chunk["text"])
        p_toxic = chunk["toxic"].to_numpy()[term_counts.text]
        capped_counts = np.minimum(term_counts.uses, _MAX_TERM_COUNT)
        weights = {
            "texts": p_toxic,
            "toxic": capped_counts * p_toxic,
            "clean": capped_counts * (1 - p_toxic),
        }
        sums = {
            name: np.bincount(term_counts.term, weight, len(term_counts.terms)).astype(
                float
            )
            for name, weight in weights.items()
        }
        yield pa.record_batch({"term": term_counts.terms, **sums})

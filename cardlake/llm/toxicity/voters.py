"""Cheap, noisy labelling functions that vote toxic or abstain, based on word lists, regexes and mined lexicons."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardlake.llm.support.arrays import rechunk_batches
from cardlake.llm.support.tasks import map_batches
from cardlake.llm.toxicity.terms import (
    STEM_MARKER,
    TermCounts,
    count_terms,
    select_toxic_terms,
)

LEXICONS = {
    "stupidity": "idiot* moron* imbecil* cretin* stupid* dumbass dimwit halfwit brainless".split(),
    "contempt": "loser* pathetic worthless clown clowns lowlife degenerate".split(),
    "disgust": "scum* trash filth* vermin disgusting vile subhuman".split(),
    "profanity": "fuck* shit* bullshit bitch* bastard* asshole*".split(),
    "foreign_insults": "arschloch dummkopf abschaum connard* salope* abruti* imbécil* gilipollas cabrón".split(),
}

_YOU = r"\byou(?:'re| are| r)?"
PATTERNS = {
    "name_calling": rf"(?i){_YOU} (?:such |just )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|pig|freak)\b",
    "belittling": rf"(?i){_YOU} (?:so |too |really )?(?:stupid|dumb|ugly|useless|worthless|pathetic)\b",
    "dismissal": r"(?i)\b(?:shut (?:the \w+ )?up|get lost|screw you|go to hell|no(?:body| one) (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:will|'ll|gonna|going to) (?:kill|hurt|beat|strangle|destroy) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|drop dead|hope (?:you|they) (?:die|rot)|deserves? to die)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
}

_MULTI_MATCH_THRESHOLD = 3
_MIN_LIFT = 20
_MIN_EVIDENCE_RATIO = 0.4


class LabellingFunctions:
    """Two labelling functions per lexicon (any match and multiple matches) and one per regex pattern."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [
            *lexicons,
            *[f"{name}_repeatedly" for name in lexicons],
            *patterns,
        ]
        self.terms = sorted({term for lexicon in lexicons.values() for term in lexicon})
        self._listed = [np.isin(self.terms, lexicon) for lexicon in lexicons.values()]
        self._patterns = list(patterns.values())
        if len(self.names) > 63:
            raise ValueError("the votes on a text must fit into one 64-bit integer")

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return each text's votes as a bitmask, where bit `i` corresponds to `names[i]`."""
        lexicon_counts = self.lexicon_uses(
            count_terms(texts, pa.array(self.terms, pa.string()))
        )
        matches = [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in self._patterns
        ]
        votes = np.column_stack(
            [lexicon_counts > 0, lexicon_counts >= _MULTI_MATCH_THRESHOLD, *matches]
        )
        return pa.array(votes @ (1 << np.arange(len(self.names))))

    def lexicon_uses(self, term_counts: TermCounts) -> np.ndarray:
        """Count matches per text and lexicon. `term_counts.terms` must start with `self.terms`."""
        in_lexicon = term_counts.term < len(self.terms)
        text_indices = term_counts.text[in_lexicon]
        term_indices = term_counts.term[in_lexicon]
        counts = term_counts.uses[in_lexicon]
        return np.column_stack(
            [
                np.bincount(
                    text_indices, counts * mask[term_indices], len(term_counts.n_words)
                )
                for mask in self._listed
            ]
        )


def mine_lexicons(examples: DataFrame, limit: int) -> dict[str, list[str]]:
    """Mine lexicons from labelled texts to supplement the word lists: one for words and one per stem length.

    A term is selected if it is among the highest-scoring terms in at least two toxic texts. This excludes
    rare words that only co-occur with an insult by chance.
    """
    evidence = select_toxic_terms(examples, _MIN_LIFT, limit)
    top_terms = map_batches(
        examples.filter("toxic > 0.5"),
        _find_explaining_terms,
        "term string",
        evidence=evidence,
    )
    lexicons = {}
    for term, _ in sorted(
        top_terms.groupBy("term").count().filter("count >= 2").collect()
    ):
        lexicon_name = (
            f"mined_stems_{len(term) - 1}"
            if term.endswith(STEM_MARKER)
            else "mined_words"
        )
        lexicons.setdefault(lexicon_name, []).append(term)
    return lexicons


def _find_explaining_terms(
    batches: Iterator[pa.RecordBatch], evidence: dict[str, float]
) -> Iterator[pa.RecordBatch]:
    terms = pa.array(list(evidence), pa.string())
    scores = np.fromiter(evidence.values(), float)
    for chunk in rechunk_batches(batches, "text"):
        term_counts = count_terms(chunk["text"], terms)
        max_scores = np.zeros(len(chunk))
        np.maximum.at(max_scores, term_counts.text, scores[term_counts.term])
        meets_threshold = (
            scores[term_counts.term]
            >= _MIN_EVIDENCE_RATIO * max_scores[term_counts.text]
        )
        yield pa.record_batch({"term": terms.take(term_counts.term[meets_threshold])})

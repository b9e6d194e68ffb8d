"""Cached tokenization that yields the same ids as encoding each text in full, at a fraction of the cost.

A tokenizer that splits text into words before merging bytes produces the same ids if the text is first
split at those word boundaries. Texts are therefore split into pieces, only cache misses are encoded, and
the ids are gathered from the cache. For all other tokenizers, each text is treated as a single piece.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cardlake.llm.support.arrays import counts_to_offsets, pack, slice_by_size, unpack
from cardlake.llm.support.tasks import get_or_create_for_step

CACHE_BYTES = 32 << 20
_ENCODE_BATCH_BYTES = 8 << 10

# Pre-tokenizers and normalizers for which neither tokens nor text changes can cross a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_PRE_TOKENIZERS = (
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
)
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Letters that normalization neither composes nor decomposes, and whose lowercase form is a single letter.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_DELIMITERS = ".,;:!?#$%&*)\n"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE = np.array(
    [code > 0x20 and code not in _SPACE_LEAD_BYTES for code in range(256)]
)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_DELIMITER = bytes(chr(code) in _DELIMITERS for code in range(256))

# Byte-level models map printable non-space bytes to themselves and the rest to code points starting at U+0100.
_IS_VISIBLE = np.array(
    [chr(code).isprintable() and code != 0x20 for code in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def supports_piecewise_encoding(config: dict) -> bool:
    """Return whether piecewise encoding is known to produce the same ids as encoding the full text."""
    return (
        config["pre_tokenizer"] in _WORD_PRE_TOKENIZERS
        and all(
            normalizer in _LOCAL_NORMALIZERS for normalizer in _get_normalizers(config)
        )
        and not config["model"].get("dropout")
        and all(map(_is_split_safe_token, config["added_tokens"]))
    )


def _get_normalizers(config: dict) -> list[dict]:
    normalizer = config["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _is_split_safe_token(token: dict) -> bool:
    """Return whether an added token is never split, never matches inside a word, and is context-independent."""
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        depends_on_context
        or token["content"].isalpha()
        or set(token["content"]) & set(" " + _DELIMITERS)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to be word boundaries.

    These are a space before non-whitespace, a delimiter after a letter, and a letter at the start of a
    line when the previous line ends in non-whitespace ASCII.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    delimiters = (
        np.flatnonzero(np.frombuffer(data[1:].tobytes().translate(_IS_DELIMITER), bool))
        + 1
    )
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    line_starts = line_starts[
        _IS_LETTER[data[line_starts]]
        & _IS_NON_SPACE[data[line_starts - 2]]
        & (data[line_starts - 2] < 0x80)
    ]
    return np.concatenate(
        [
            spaces[_IS_NON_SPACE[data[spaces + 1]]],
            delimiters[_IS_LETTER[data[delimiters - 1]]],
            line_starts,
        ]
    )


def _batch_strings(strings: pa.Array) -> Iterator[pa.Array]:
    return (
        strings[rows]
        for rows in slice_by_size(
            pc.binary_length(strings).to_numpy(), _ENCODE_BATCH_BYTES
        )
    )


def _pack_token_ids(ids: Iterable[int], tokens_by_piece: list[list]) -> pa.Array:
    return pack(
        np.fromiter(ids, np.uint32), np.fromiter(map(len, tokens_by_piece), int)
    )


class CachingEncoder:
    """A tokenizer with a size-bounded LRU cache of encoded pieces."""

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._in_pieces = supports_piecewise_encoding(config)
        self._lowers = {"type": "Lowercase"} in _get_normalizers(config)
        self._keeps_space = config["pre_tokenizer"] == _WORD_PRE_TOKENIZERS[0]
        self._cache_bytes = cache_bytes
        self._pieces = self._ids = pa.array([], pa.binary())
        self._last_used = np.zeros(0, np.int32)
        self._calls = 0

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        data, sizes = unpack(texts)
        text_offsets = counts_to_offsets(sizes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._in_pieces:
            is_boundary[_find_word_boundaries(data)] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pack(data, np.diff(piece_offsets)).dictionary_encode()

        end_token = pack(np.array([end_id], np.uint32), np.array([1]))
        encodings = pa.concat_arrays([self._look_up(pieces.dictionary), end_token])
        text_ends = np.searchsorted(piece_offsets, text_offsets[1:])
        encoding_indices = np.insert(
            pieces.indices.to_numpy(), text_ends, len(encodings) - 1
        )
        ids, counts = unpack(encodings.take(encoding_indices), np.uint32)
        return ids, np.diff(
            np.cumsum(counts)[text_ends + np.arange(len(texts))], prepend=0
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        self._calls += 1
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._last_used[hits] = self._calls
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        uncached = pieces.take(misses).view(pa.string())
        is_plain = (
            pc.match_substring_regex(uncached, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._in_pieces
        )
        plain_words = uncached.filter(is_plain)
        other_pieces = uncached.filter(~is_plain)
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._pieces
        ) + np.arange(len(misses))
        self._pieces = pa.concat_arrays(
            [
                self._pieces,
                plain_words.view(pa.binary()),
                other_pieces.view(pa.binary()),
            ]
        )
        self._ids = pa.concat_arrays(
            [self._ids, *self._merged(plain_words), *self._encoded(other_pieces)]
        )
        self._last_used = np.append(
            self._last_used, np.full(len(misses), self._calls, np.int32)
        )
        ids = self._ids.take(cache_indices)
        self._trim()
        return ids

    def _merged(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode plain words directly with the model. Skipping pre-tokenization cuts the cost to a third."""
        words = pc.utf8_lower(words) if self._lowers else words
        words = words if self._keeps_space else pc.ascii_ltrim(words, " ")
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        for data, sizes in map(unpack, _batch_strings(words)):
            mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
            tokens = [
                tokenize(mapped_text[start:end])
                for start, end in pairwise(counts_to_offsets(sizes).tolist())
            ]
            yield _pack_token_ids(map(get_id, chain.from_iterable(tokens)), tokens)

    def _encoded(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for batch in _batch_strings(pieces):
            ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    batch.to_pylist(), add_special_tokens=False
                )
            ]
            yield _pack_token_ids(chain.from_iterable(ids), ids)

    def _trim(self) -> None:
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > self._cache_bytes
        ):
            recent_indices = np.sort(
                np.argsort(-self._last_used, kind="stable")[
                    : len(self._pieces) * 3 // 4
                ]
            )
            self._pieces, self._ids = self._pieces.take(recent_indices), self._ids.take(
                recent_indices
            )
            self._last_used = self._last_used[recent_indices]


class SharedTokenizer:
    """A `tokenizers` file loaded on the driver and broadcast to executors. Appends `end_id` to each text's ids."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with `CachingEncoder.encode` and downcast the ids to `self.dtype`.

        Each worker reuses its cache across tasks of the same step.
        """
        encoder = get_or_create_for_step(
            "encoder", lambda: CachingEncoder(self._definition.value)
        )
        ids, counts = encoder.encode(texts, self.end_id)
        return ids.astype(self.dtype, copy=False), counts

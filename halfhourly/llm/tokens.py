"""Batch text encoding with a ``tokenizers`` vocabulary, encoding each distinct word only once.

The byte-level pre-tokenizer splits text with a regex that has no lookbehind, and in which
whitespace can only start a pre-token or continue other whitespace. Merges never cross pre-token
boundaries. This proves that two kinds of position are *stable*, meaning that encoding the two sides
separately gives the same tokens as encoding them together:

- before a space or line feed, if the preceding character is not whitespace;
- before a full stop or comma, if the preceding character is an ASCII letter.

For other tokenizer types, no position is assumed to be stable and texts are encoded whole.
"""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halfhourly.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_BATCH_BYTES = 4 << 20

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_BATCH = 1000
# Non-ASCII code points classified as whitespace in any version of Unicode.
_UNICODE_WHITESPACE = [0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C)]
_UNICODE_WHITESPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_UNICODE_WHITESPACE_BYTES = [
    int.from_bytes(chr(code_point).encode()) for code_point in _UNICODE_WHITESPACE
]
# A run of Latin, Greek or Cyrillic letters with an optional leading space is a single pre-token.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-џ]+\z"
# Byte-level vocabularies map these bytes to consecutive characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE] = 0x100 + np.arange(len(_UNPRINTABLE))


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to the byte-level one in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


def has_stable_positions(vocabulary: str) -> bool:
    """Return whether the stability guarantees in the module docstring hold for a tokenizer."""

    def breaks_stability(added_token: dict) -> bool:
        is_context_sensitive = (
            added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
        )
        text = added_token["content"]
        return (
            is_context_sensitive or text.isalpha() or not set(text).isdisjoint(" \n.,")
        )

    config = json.loads(vocabulary)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(breaks_stability, config.get("added_tokens", [])))
    )


def stable_positions(data: np.ndarray) -> np.ndarray:
    """Return a mask of stable positions, with one entry before each byte and one at the end."""
    is_stable = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    ends_word = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_stable[1:-1] = ends_word | (
        ((after == ord(".")) | (after == ord(","))) & is_letter
    )

    multibyte_ends = np.flatnonzero(ends_word & (before > 127))
    last_two_bytes = (
        data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    )
    last_three_bytes = data[multibyte_ends - 2].astype(np.int32) << 16 | last_two_bytes
    is_stable[multibyte_ends + 1] = ~np.isin(
        [last_two_bytes, last_three_bytes], _UNICODE_WHITESPACE_BYTES
    ).any(axis=0)
    return is_stable


class Encoder:
    """Per-task tokenizer with a bounded cache of encoded words.

    Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without
    truncation or padding. Null text is treated as empty.
    """

    def __init__(self, vocabulary: str, by_words: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = by_words
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        data, offsets = flat_bytes(texts)
        is_boundary = (
            stable_positions(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, starts, lengths = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        lengths = lengths[word_indices]
        return (
            ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[boundaries.searchsorted(offsets)],
        )

    def token_bytes(self) -> np.ndarray:
        """Return the byte length of each token in a byte-level vocabulary, indexed by ID."""
        token_to_id = self._tokenizer.get_vocab()
        sizes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        sizes[list(token_to_id.values())] = list(map(len, token_to_id))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and each distinct word's start and length within it."""
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_plain = pc.match_substring_regex(
            words.filter(cache_indices < 0).cast("string"), _PLAIN_WORD_PATTERN
        )
        miss_indices = np.flatnonzero(cache_indices < 0)[
            pc.array_sort_indices(is_plain, order="descending")
        ]
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        n_plain = is_plain.true_count
        encoded = chain(
            self._merge_only(new_words[:n_plain]),
            self._split_and_merge(new_words[n_plain:]),
        )
        ids, lengths = [self._ids], [self._lengths]
        for id_lists in batched(encoded, _WORDS_PER_BATCH):
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.append(np.fromiter(map(len, id_lists), np.int64))
        ids = np.concatenate(ids)
        lengths = np.concatenate(lengths)
        if self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._lengths = ids, lengths
        return ids, lengths_to_offsets(lengths)[cache_indices], lengths[cache_indices]

    def _merge_only(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode plain words without pre-tokenization, which takes a third of the usual time."""
        data, offsets = flat_bytes(words)
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        for start, end in pairwise(offsets.tolist()):
            yield [token.id for token in tokenize(byte_level_text[start:end])]

    def _split_and_merge(self, words: pa.Array) -> Iterator[list[int]]:
        for batch in batched(
            words.cast("string").to_numpy(zero_copy_only=False), _WORDS_PER_BATCH
        ):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                yield encoding.ids

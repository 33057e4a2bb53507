"""Tokenize a batch of texts into words, each represented by a 64-bit hash of its bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfhourly.llm.arrays import (
    chain,
    uint64_windows,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Half-open code point ranges: [start, end).
_PUNCTUATION = [
    (0x2000, 0x2040),  # general
    (0x3000, 0x3040),  # CJK
    (0xFF00, 0xFF10),  # full width
    (0xFF1A, 0xFF21),
]
_UNSPACED_SCRIPTS = [
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x3040, 0xA000),  # kana and ideographs
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
]


@dataclass(frozen=True)
class Words:
    """A tokenized batch as flat arrays: word hashes, 8-byte word prefixes and per-text offsets."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing only A to Z."""
        data, offsets = flat_bytes(texts)
        lowered = data.tobytes().lower()
        token_mask = np.frombuffer(lowered.translate(_NON_WHITESPACE), bool)
        return cls._of_runs(np.frombuffer(lowered, np.uint8), token_mask, offsets)

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize on whitespace and on ASCII, Latin-1 and general punctuation.

        In scripts that are written without spaces, each character is a word.
        """
        data, offsets = flat_bytes(pc.utf8_lower(texts))
        token_mask = np.frombuffer(
            data.tobytes().translate(_LETTER_OR_DIGIT), bool
        ).copy()
        symbol_starts = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
        token_mask[np.concatenate([symbol_starts, symbol_starts + 1])] = False
        starts, sizes, code_points = _decode_long_characters(data)
        is_punct = _in_ranges(code_points, _PUNCTUATION)
        is_word = _in_ranges(code_points, _UNSPACED_SCRIPTS)
        token_mask[concat_ranges(starts[is_punct], sizes[is_punct])] = False
        return cls._of_runs(
            data, token_mask, offsets, starts[is_word], (starts + sizes)[is_word]
        )

    @classmethod
    def _of_runs(
        cls,
        data: np.ndarray,
        token_mask: np.ndarray,
        offsets: np.ndarray,
        *boundaries: np.ndarray
    ) -> "Words":
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = token_mask[:-1] & token_mask[1:]
        continues_token[np.concatenate([offsets, *boundaries])] = False
        starts = np.flatnonzero(token_mask & ~continues_token[:-1])
        lengths = np.flatnonzero(token_mask & ~continues_token[1:]) + 1 - starts
        return cls(*_hash_runs(data, starts, lengths), np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def grams(self, pattern: tuple[int, ...]) -> np.ndarray:
        """Hash the n-gram starting at each word, using the relative positions in ``pattern``.

        ``(0, 1, 2)`` is a trigram and ``(0, 2)`` is a skip-gram. Texts are zero-padded at the end.
        """
        ends = self.offsets[1:]
        hashes = self.hashes
        for distance in pattern[1:]:
            shifted = np.roll(self.hashes, -distance)
            pad_lengths = np.minimum(self.counts, distance)
            shifted[concat_ranges(ends - pad_lengths, pad_lengths)] = 0
            hashes = chain(hashes, shifted)
        return hashes

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` bytes (at most eight) of each word."""
        return mix64(self.heads & _PREFIX_MASKS[n_bytes])


def whitespace_token_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the ``Words.between_blanks`` tokens in one text."""
    token_mask = np.frombuffer(text.translate(_NON_WHITESPACE), bool)
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _decode_long_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, size and code point of each 3- or 4-byte UTF-8 character.

    The fourth byte is ignored when computing the code point.
    """
    starts = np.flatnonzero(data >= 0xE0)
    first, second, third = (data[starts + n].astype(np.int64) for n in range(3))
    sizes = 3 + (first >= 0xF0)
    return (
        starts,
        sizes,
        ((first & 15) << 12 | (second & 63) << 6 | third & 63) << 6 * (sizes - 3),
    )


def _in_ranges(code_points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.searchsorted(np.ravel(ranges), code_points, "right") % 2 == 1


def _hash_runs(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash variable-length byte runs in 8-byte chunks; return the hashes and 8-byte prefixes."""
    windows = uint64_windows(data)
    prefixes = windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths.view(np.uint64)
    long_runs = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_runs] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, n_extra)
    sizes = np.minimum(np.repeat(lengths[long_runs], n_extra) - chunk_offsets, 8)
    chunks = (
        windows[np.repeat(starts[long_runs], n_extra) + chunk_offsets]
        & _PREFIX_MASKS[sizes]
    )
    chunks = mix64(chain(chunks, chunk_offsets.view(np.uint64)))
    hashes[long_runs] += np.add.reduceat(chunks, lengths_to_offsets(n_extra)[:-1])
    return hashes, prefixes

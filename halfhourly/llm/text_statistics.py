"""Language-agnostic character and word statistics for a batch of texts.

Each text is split into equal-sized pages, and the per-page counts are summed. This covers the full
text, bounds memory usage, and keeps length alone from inflating the repetition metrics. Fractions
get an arcsine square root transform and ratios a log transform, which brings their distributions
closer to normal.

Non-ASCII characters are classified by Unicode category and name, so Greek capitals, a Chinese full
stop and emoji are counted like their ASCII counterparts.
"""

import string
import sys
import unicodedata

import numpy as np
import pyarrow as pa

from halfhourly.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flat_bytes,
    mix64,
    concat_ranges,
)
from halfhourly.llm.words import Words

_PAGE_BYTES = 4096
_PAGES_AT_ONCE = 256

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": string.whitespace,
    "line_breaks": "\n",
    "full_stops": ".",
    "exclamations": "!?",
    "pauses": ",;:",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
# Non-ASCII characters are classified by general category, and punctuation by name substring.
_UNICODE_CATEGORY_CLASSES = {
    "Lu": "capitals",
    "Nd": "digits",
    "Z": "blanks",
    "S": "symbols",
}
_PUNCTUATION_CLASSES = {
    "FULL STOP": "full_stops",
    "DANDA": "full_stops",
    "EXCLAMATION": "exclamations",
    "QUESTION": "exclamations",
    "COMMA": "pauses",
    "COLON": "pauses",
}
_CLASS_NAMES = (None, *_CHARACTER_CLASSES)

# Maps each fraction to the count used as its denominator.
_FRACTION_DENOMINATORS = {
    **dict.fromkeys(_CHARACTER_CLASSES, "characters"),
    "doubled_bytes": "bytes",
    "short_words": "words",
    "long_words": "words",
    "top_word": "words",
    "repeated_words": "words",
    "repeated_pairs": "words",
    "repeated_phrases": "words",
}
_RATIOS = {
    "page_words": ("words", "pages"),
    "word_length": ("characters", "words"),
    "entropy": ("bits", "bytes"),
}
_COUNT_NAMES = (
    *_FRACTION_DENOMINATORS,
    "pages",
    "bytes",
    "characters",
    "words",
    "bits",
)

STATISTICS = (*_FRACTION_DENOMINATORS, *_RATIOS)


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Null or empty texts produce all zeros."""
    counts = _compute_counts(texts)

    def safe_divide(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    fractions = [
        np.arcsin(np.sqrt(safe_divide(name, denominator)))
        for name, denominator in _FRACTION_DENOMINATORS.items()
    ]
    return np.column_stack(
        [*fractions, *(np.log1p(safe_divide(*pair)) for pair in _RATIOS.values())]
    )


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flat_bytes(texts)
    sizes = np.diff(offsets)
    n_pages = -(-sizes // _PAGE_BYTES)
    text_indices = np.repeat(np.arange(len(sizes)), n_pages)
    starts = (
        offsets[text_indices]
        + concat_ranges(0, n_pages) * sizes[text_indices] // n_pages[text_indices]
    )
    page_offsets = np.append(starts, len(data))

    totals = {name: np.zeros(len(sizes)) for name in _COUNT_NAMES}
    multibyte_counts = np.zeros((len(sizes), len(_CLASS_NAMES)), np.int64)
    class_cache = _CharacterClassCache()
    for first_page in range(0, len(text_indices), _PAGES_AT_ONCE):
        batch_offsets = page_offsets[first_page : first_page + _PAGES_AT_ONCE + 1]
        pages = (
            data[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets - batch_offsets[0],
        )
        for name, counts in (
            _compute_byte_counts(*pages) | _compute_word_counts(*pages)
        ).items():
            np.add.at(
                totals[name],
                text_indices[first_page : first_page + _PAGES_AT_ONCE],
                counts,
            )
        rows, code_points = _decode_multibyte_characters(
            data, offsets, batch_offsets[0], batch_offsets[-1]
        )
        np.add.at(
            multibyte_counts.ravel(),
            rows * len(_CLASS_NAMES) + class_cache.of(code_points),
            1,
        )
    for class_index, class_name in enumerate(_CHARACTER_CLASSES, 1):
        totals[class_name] += multibyte_counts[:, class_index]
    return totals


def _decode_multibyte_characters(
    data: np.ndarray, offsets: np.ndarray, first: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and code points of multibyte characters starting in ``data[first:end]``.

    Truncated or malformed sequences decode to code point 0.
    """
    starts = first + np.flatnonzero(data[first:end] >= 0xC0)
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    lead_bytes = data[starts].astype(np.int32)
    sizes = 2 + (lead_bytes >= 0xE0).astype(np.int32) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & 0x7F >> sizes
    is_valid = starts + sizes <= offsets[rows + 1]
    for byte_index in range(1, sizes.max(initial=0)):
        next_bytes = data.take(starts + byte_index, mode="clip")
        in_sequence = byte_index < sizes
        code_points = np.where(
            in_sequence, code_points << 6 | next_bytes & 0x3F, code_points
        )
        is_valid &= ~in_sequence | (next_bytes >> 6 == 2)
    return rows, code_points * (is_valid & (code_points <= sys.maxunicode))


class _CharacterClassCache:
    """Lazily populated lookup from non-ASCII code points to indices in ``_CLASS_NAMES``."""

    def __init__(self):
        self._known = np.full(sys.maxunicode + 1, -1, np.int8)

    def of(self, code_points: np.ndarray) -> np.ndarray:
        uncached = np.unique(code_points[self._known[code_points] < 0])
        self._known[uncached] = [
            _CLASS_NAMES.index(_classify_character(chr(code_point)))
            for code_point in uncached.tolist()
        ]
        return self._known[code_points]


def _classify_character(character: str) -> str | None:
    category = unicodedata.category(character)
    if category != "Po":
        return _UNICODE_CATEGORY_CLASSES.get(category) or _UNICODE_CATEGORY_CLASSES.get(
            category[0]
        )
    name = unicodedata.name(character)
    return next(
        (
            class_name
            for substring, class_name in _PUNCTUATION_CLASSES.items()
            if substring in name
        ),
        None,
    )


def _compute_byte_counts(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    sizes = np.diff(offsets)
    page_ids = np.repeat(np.arange(len(sizes)), sizes)
    histograms = np.bincount(256 * page_ids + data, minlength=256 * len(sizes)).reshape(
        -1, 256
    )
    is_doubled = ~run_start_mask(data)
    is_doubled[offsets[:-1]] = False
    return {
        "pages": np.ones(len(sizes)),
        "bytes": sizes,
        "characters": sizes - histograms[:, 0x80:0xC0].sum(axis=1),
        "bits": (histograms * np.log2(sizes[:, None] / np.maximum(histograms, 1))).sum(
            axis=1
        ),
        "doubled_bytes": np.bincount(page_ids[is_doubled], minlength=len(sizes)),
        **{
            class_name: histograms[:, list(characters.encode())].sum(axis=1)
            for class_name, characters in _CHARACTER_CLASSES.items()
        },
    }


def _compute_word_counts(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    words = Words.between_blanks(to_binary_array(data, offsets))
    n_pages = len(words.counts)
    page_ids = np.repeat(np.arange(n_pages), words.counts)

    def count_ngrams(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the page index and frequency of each distinct word n-gram within a page."""
        keys = np.sort(
            page_ids << 48 | (mix64(words.grams(tuple(range(n)))) >> 16).view(np.int64)
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        return keys[run_starts] >> 48, np.diff(run_starts, append=len(keys))

    def count_duplicates(ngram_counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return words.counts - np.bincount(ngram_counts[0], minlength=n_pages)

    unigram_counts = count_ngrams(1)
    top_word_counts = np.zeros(n_pages, np.int64)
    np.maximum.at(top_word_counts, *unigram_counts)
    return {
        "words": words.counts,
        "short_words": np.bincount(
            page_ids, words.heads < 1 << 24, n_pages
        ),  # at most 3 bytes
        "long_words": np.bincount(
            page_ids, words.heads >= 1 << 56, n_pages
        ),  # at least 8 bytes
        "top_word": top_word_counts,
        "repeated_words": count_duplicates(unigram_counts),
        "repeated_pairs": count_duplicates(count_ngrams(2)),
        "repeated_phrases": count_duplicates(count_ngrams(5)),
    }

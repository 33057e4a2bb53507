import hashlib
import os.path
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfhourly.llm import queries, repeats
from halfhourly.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    generate_text,
    replaced,
    sample_rows,
)


def brute_force(rows, window):
    """Yield each row's id, its repeated byte spans and the bytes outside those spans."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + window] for _, t in texts for i in range(len(t) - window + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"\1" * window
        remaining = bytes(
            byte for byte, repeated in zip(text, mask, strict=True) if not repeated
        )
        yield doc_id, [match.span() for match in re.finditer(b"\1+", mask)], remaining


def collect_repeats(spark, rows, repeat_settings):
    repeats_df = repeats.with_repeats(
        make_documents(spark, rows, ("repeats", "_name", "start")), repeat_settings
    )
    result = repeats_df.select(
        "doc_id", "repeats", repeats.bytes_without_repeats()
    ).collect()
    return [
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in result
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 200]), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_and_lcp_array_matches_reference(values, depth):
    data = np.array(values * 2, np.uint8)
    suffixes = build_suffix_array(data, depth)
    strings = [
        data[start : start + depth].tobytes().ljust(depth, b"\0") for start in suffixes
    ]
    assert sorted(suffixes) == list(range(len(data)))
    assert strings == sorted(strings)
    lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip(strings, strings[1:], strict=False)
    ]
    assert build_lcp_array(data, suffixes, depth).tolist() == [0, *lcps]


def test_sample_corpus_matches_brute_force(spark, small_tables):
    rows = sample_rows(small_tables, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, remaining in brute_force(rows, 400):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + n_removed, n_removed, len(spans), digest)
        )
    result = queries.repeated_bytes(spark, small_tables).collect()
    texts = dict(rows)
    assert sorted_rows(row[:5] for row in result) == sorted_rows(expected)
    non_blank_rows = [(row.doc_id, row.text) for row in result if row.text.strip()]
    assert sorted_rows(non_blank_rows) == sorted_rows(without_passages(rows, 50))
    assert all(
        row.has_repeated_passage == (row.text != texts[row.doc_id]) for row in result
    )


def test_detects_passage_shorter_than_byte_window_and_preserves_rows(spark):
    digits = " ".join(str(3**200)[:51])
    rows = [(1, digits), (None, f"a {digits}"), (3, None), (4, "")]
    repeats_df = repeats.with_repeats_and_passages(
        make_documents(spark, rows, ("without_passages", "name"))
    )
    actual_df = repeats_df.select("doc_id", "repeats", "without_passages")
    assert sorted_rows(actual_df) == [
        (1, [], ""),
        (3, [], None),
        (4, [], ""),
        (None, [], "a "),
    ]


@pytest.mark.parametrize("bucket_bytes", [1 << 19, 400])
def test_edge_case_rows_and_skewed_anchors_match_brute_force(
    spark, many_blocks, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(repeats, "_STRETCH_BYTES", 1000)
    exact = generate_text(1, 30).encode().hex()[:64]
    short = "q" + "7" * 61 + "z"
    passage = generate_text(2, 25)
    texts = [None, "", "tiny", "tiny", exact, f"<{exact}>", f"({short})", f"[{short}]"]
    texts += [
        "a" * 64,
        "b" * 65,
        "xyz" * 900,
        "\0" * 70,
        f"{generate_text(3, 9)} {'ab' * 33}c",
    ]
    texts += [
        generate_text(4, 40) * 2,
        generate_text(5, 30_000),
        replaced(generate_text(5, 30_000), 10, 11, 20_000),
    ]
    texts += [
        f"{generate_text(100 + n, n % 9)}{passage}{generate_text(200 + n % 30, 12)}"
        for n in range(60)
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(6, 30)),
        (900, generate_text(7, 30)),
        (900, generate_text(7, 30)),
    ]
    rows += [(901, generate_text(8, 30)), (901, generate_text(9, 30) + exact)]
    actual = collect_repeats(spark, rows, repeats.RepeatSettings(64, bucket_bytes))
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, 64))


def test_heavily_duplicated_texts_are_segmented_only_once(spark, monkeypatch):
    original_stored, purposes = repeats.stored, []

    def spy_stored(df, purpose):
        purposes.append(purpose)
        return original_stored(df, purpose)

    monkeypatch.setattr(repeats, "stored", spy_stored)
    rows = [(n, replaced(generate_text(1, 60), 10 * (n % 3))) for n in range(300)]
    actual = collect_repeats(spark, rows, repeats.RepeatSettings(64, 4000))
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, 64))
    assert purposes.count("segments") == 1


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = generate_text(1, 40).encode().hex()[:100]
    rows = [(1, full_text[:50]), (2, full_text[50:]), (3, full_text)]
    assert [
        spans
        for _, spans, _ in collect_repeats(spark, rows, repeats.RepeatSettings(64))
    ] == [[], [], []]


def test_drop_repeats_preserves_boundary_words_and_short_spans(spark):
    passage = generate_text(1, 30)
    short_phrase = "l" + "ö" * 20 + "ng word" + "s" * 30 + "!"
    rows = [(1, f"aé {passage} éa"), (2, f"bÉ {passage} èb"), (3, passage), (4, None)]
    rows += [(5, f"one {short_phrase}"), (6, f"two {short_phrase}"), (7, " ")]
    docs = make_documents(spark, rows, ("kept", "others"))
    deduplicated_df = repeats.drop_repeats(
        docs, repeats.RepeatSettings(64), min_words=20
    )
    expected = [(1, "aé éa"), (2, "bÉ èb"), *rows[3:]]
    assert sorted_rows(deduplicated_df) == sorted_rows(
        (*row, "kept", "others") for row in expected
    )


def without_passages(rows, n_words):
    """Remove all repeated word sequences by brute force and yield the remaining rows."""

    def iter_passages(text):
        matches = list(re.finditer(rb"\S+", (text or "").encode().lower()))
        for i in range(len(matches) - n_words + 1):
            window = matches[i : i + n_words]
            yield b" ".join(word[0] for word in window), window[0].start(), window[
                -1
            ].end(), i

    counts = Counter(passage for _, text in rows for passage, *_ in iter_passages(text))
    for doc_id, text in rows:
        data = (text or "").encode()
        output = b""
        last_byte_end = 0
        last_word_end = -1
        for passage, start, end, word_index in iter_passages(text):
            if counts[passage] > 1:
                output += (
                    data[last_byte_end:start] if word_index > last_word_end else b""
                )
                last_byte_end = end
                last_word_end = word_index + n_words
        if not last_byte_end:
            yield doc_id, text
        elif (remaining := output + data[last_byte_end:]).strip():
            yield doc_id, remaining.decode()


def test_passage_length_is_measured_in_words_not_bytes(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(repeats, "_STRETCH_BYTES", 4000)
    digits = " ".join(str(3**200)[:50])
    long_words = generate_text(1, 49).replace(" ", "long ")
    mixed_case = generate_text(2, 50).replace("ka", "KA")
    texts = [
        None,
        "",
        " \n",
        f"a {digits} b",
        f"c {digits}",
        f"d {long_words} e",
        f"f {long_words} g",
    ]
    texts += [
        f"h {mixed_case}",
        mixed_case.lower().replace(" ", "\n\t") + " i",
        digits,
        "ha " * 51,
    ]
    texts += [generate_text(3, 9000), replaced(generate_text(3, 9000), 49, 100, 8000)]
    rows = [(-number, text) for number, text in enumerate(texts, start=1)]
    rows += [(None, generate_text(4, 60))] * 2 + sample_rows(
        small_tables, "documents", "doc_id", "text"
    )
    actual = repeats.drop_repeated_passages(
        make_documents(spark, rows, ("kept", "repeats"))
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (*row, "kept", "repeats") for row in without_passages(rows, 50)
    )
    text_by_id = {row.doc_id: row.text for row in actual}
    assert [text_by_id[-n] for n in range(4, 10)] == [
        "a  b",
        "c ",
        *texts[5:7],
        "h ",
        " i",
    ]


def test_empty_table_has_no_repeats(spark):
    assert collect_repeats(spark, [], repeats.RepeatSettings()) == []

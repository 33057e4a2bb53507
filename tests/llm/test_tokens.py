import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfhourly.llm import queries, token_counts, tokens
from tests.llm.corpus import make_documents, sorted_rows, generate_text, sample_rows

VOCABULARY = tokens.read_vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY)
ENCODER = tokens.Encoder(VOCABULARY, by_words=True)
FRAGMENTS = [*" \n\t\r.,'as1é\xa0\x85\u2003\u3000\u200b\x1f。😀", "  ", "'ll", "the"]
FRAGMENTS.append("<|endoftext|>")


def reference_token_counts(rows, tokenizer=TOKENIZER):
    return [
        (
            n,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for n, text in rows
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text())
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_low_code_points_within_words_match_reference_encoding():
    text = "".join(
        f" a{chr(code_point)}e {chr(code_point) * 2}" for code_point in range(0x600)
    )
    ids, _ = ENCODER.encode(pa.array([text]))
    assert ids.tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_sample_corpus_token_counts_match_full_text_encoding(spark, medium_tables):
    counts = reference_token_counts(
        sample_rows(medium_tables, "documents", "doc_id", "text")
    )
    expected = [(*row, row[2] > 1024) for row in counts]
    assert sorted_rows(queries.token_counts(spark, medium_tables)) == sorted_rows(
        expected
    )


def test_overlap_increases_until_all_chunks_are_merged(spark, monkeypatch):
    texts = [
        None,
        "",
        "short",
        generate_text(1, 3000),
        "語" * 700,
        f"{generate_text(2, 50)} {'x' * 300} end.",
    ]
    texts += [" " * 500 + "a", "ab <|endoftext|>" * 40, "".join(FRAGMENTS) * 20]
    texts += ["word " * 20 + "a" * n for n in range(24, 48)]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, texts[5])]
    overlaps = []
    original_spliced = token_counts._spliced
    monkeypatch.setattr(
        token_counts,
        "_spliced",
        lambda *args: overlaps.append(args[-1]) or original_spliced(*args),
    )
    docs = make_documents(spark, rows, ("n_tokens", "data"))
    counts_df = token_counts.count_tokens(docs, chunk_bytes=64, overlap_bytes=16)
    assert sorted_rows(counts_df) == sorted_rows(reference_token_counts(rows))
    assert overlaps == [16, 128, 1024]


def test_tokenizer_without_verified_split_points_encodes_full_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, generate_text(1, 500).upper()), (2, None)]
    counts_df = token_counts.count_tokens(
        make_documents(spark, rows), path, chunk_bytes=64
    )
    assert sorted_rows(counts_df) == sorted_rows(
        reference_token_counts(rows, Tokenizer.from_file(path))
    )


def test_empty_table_has_no_token_counts(spark):
    assert token_counts.count_tokens(make_documents(spark, [])).count() == 0

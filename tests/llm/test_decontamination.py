import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfhourly.llm import decontamination, queries
from halfhourly.llm.arrays import HashSet
from halfhourly.operators.frames import literal_table
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    generate_text,
    replaced,
    sample_rows,
    words,
)


def make_benchmark(spark, rows):
    return literal_table(spark, rows, "item_id long, text string")


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    distance = decontamination.substring_edit_distance(
        np.array(pattern), np.array(text)
    )
    assert distance == reference_edit_distance(pattern, text)


def test_detects_edited_copies_with_target_recall_and_exact_distances():
    rng = random.Random(5)
    config = decontamination.DecontaminationSettings()
    items = [words(n, rng.randint(8, 50)) for n in range(60)]
    texts, expected = [], set()
    for doc_id in range(900):
        item_id = doc_id % 60
        edited = list(items[item_id])
        max_edits = config.max_edits(len(items[item_id]))
        for _ in range(max_edits + (doc_id % 7 == 0)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice([[], ["new"], ["new", edited[pos]]])
        text = (
            words(1000 + doc_id, doc_id % 11)
            + edited
            + words(5000 + doc_id, doc_id % 5)
        )
        texts.append(" ".join(text))
        if (distance := reference_edit_distance(items[item_id], text)) <= max_edits:
            expected.add((doc_id, item_id, distance))
    index = decontamination.ItemIndex(
        list(range(60)), pa.array(map(" ".join, items)), config
    )
    leaks = index.leaks(pa.array(texts), HashSet(index.pairs))
    actual = {
        (doc_id, *leak) for doc_id, doc_leaks in enumerate(leaks) for leak in doc_leaks
    }
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 700


def test_handles_edge_case_rows_across_multiple_shards(spark):
    first_item = generate_text(1, 20)
    second_item = generate_text(2, 30)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, first_item.title()),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    half = len(first_item.split()) // 2
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(3, 150_000)} “{second_item}”"),
        (4, generate_text(4, 500)),
    ]
    rows += [
        (None, replaced(first_item, 3).replace(" ", ",\n")),
        (6, second_item),
        (6, second_item),
    ]
    rows += [
        (7, " ".join(first_item.split()[:half])),
        (8, " ".join(first_item.split()[half:])),
    ]
    docs_df = (
        make_documents(spark, rows, ("leaks", "_leaks"))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    config = decontamination.DecontaminationSettings(shard_bytes=200)
    annotated_rows = decontamination.with_leaks(
        docs_df, make_benchmark(spark, items), config
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.leaks))) for row in annotated_rows if row.leaks
    ]
    assert sorted_rows(actual) == sorted_rows(
        [(3, [(2, 0)]), (None, [(1, 1), (3, 1)]), (6, [(2, 0)]), (6, [(2, 0)])]
    )
    clean_df = decontamination.drop_contaminated(docs_df, make_benchmark(spark, items))
    assert sorted_rows(clean_df.drop("text")) == [
        (n, "leaks", "_leaks") for n in (1, 2, 4, 7, 8)
    ]


def test_detects_short_items_and_items_in_scripts_without_spaces(spark):
    question = "如果一列火车每小时行驶六十公里，那么它行驶一百八十公里需要多少个小时？"
    items = enumerate(
        ["Who wrote this play?", question, "Quux", "two words", "กรุงเทพ"], start=1
    )
    texts = [
        "who wrote this play",
        "Who wrote that play?",
        question,
        "a quux!",
        "quuxes two words",
    ]
    texts += [
        f"前言{question.replace('六十', '七十').replace('，', ' ')}答案",
        "火车很快",
        "ไปกรุงเทพกัน",
    ]
    annotated_df = decontamination.with_leaks(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    actual = [
        [*map(tuple, row.leaks)] for row in annotated_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        [(1, 0)],
        [],
        [(2, 0)],
        [(3, 0)],
        [(4, 0)],
        [(2, 1)],
        [],
        [(5, 0)],
    ]


def test_query_matches_brute_force_on_edited_quotations(spark, tmp_path):
    items = [words(n, 4 + 3 * n) for n in range(10)]
    quotations = [
        replaced(" ".join(items[n % 10]), *range(1, 4 * (n // 10), 4))
        for n in range(70)
    ]
    rows = [
        (n, f"{generate_text(100 + n, 9)} {q} {generate_text(200 + n, 9)}")
        for n, q in enumerate(quotations)
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark(spark, enumerate(map(" ".join, items))).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def build_expected_row(doc_id, text):
        distances = {
            n: reference_edit_distance(item, text.split())
            for n, item in enumerate(items)
        }
        matches = {
            n: distance
            for n, distance in distances.items()
            if 5 * distance <= len(items[n])
        }
        min_distance = min(matches.values(), default=None)
        return (
            doc_id,
            bool(matches),
            len(matches),
            min_distance,
            ",".join(map(str, matches)),
        )

    actual_df = queries.benchmark_leaks(spark, str(tmp_path))
    assert sorted_rows(actual_df) == sorted_rows(
        build_expected_row(*row) for row in rows
    )


def test_empty_or_unmatched_inputs_drop_no_documents(spark):
    rows = [(1, generate_text(1, 20))]
    for docs, items in [(rows, []), (rows, [(1, "too short")]), ([], rows)]:
        clean_df = decontamination.drop_contaminated(
            make_documents(spark, docs), make_benchmark(spark, items)
        )
        assert clean_df.count() == len(docs)


def test_flags_every_exact_match_in_sample_corpus(spark, medium_tables):
    def load_normalised_texts(table, key):
        rows = sample_rows(medium_tables, table, key, "text")
        return {
            n: " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])
            for n, text in rows
        }

    items = load_normalised_texts("benchmark", "item_id").values()
    expected_ids = {
        n
        for n, text in load_normalised_texts("documents", "doc_id").items()
        for item in items
        if item in text
    }
    flagged_rows = (
        queries.benchmark_leaks(spark, medium_tables).where("contaminated").collect()
    )
    assert (
        {row.doc_id for row in flagged_rows if row.edit_distance == 0}
        == expected_ids
        != set()
    )

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from halfhourly.llm import queries
from halfhourly.llm.frames import stored
from tests.llm.corpus import make_documents, sorted_rows, generate_text, replaced

EXTRA = ("row", "score", "kept", "repeats", "leaks", "length", "a.`b")


def write_input_tables(input_dir, labels, items):
    toxic = pa.array(labels.values(), pa.int32())
    labels_table = pa.table({"doc_id": pa.array(labels, pa.int64()), "toxic": toxic})
    pq.write_table(labels_table, input_dir / "labels.parquet")
    ids = pa.array(range(len(items)), pa.int64())
    benchmark_table = pa.table({"item_id": ids, "text": pa.array(items, pa.string())})
    pq.write_table(benchmark_table, input_dir / "benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    passage = generate_text(900, 60)
    item = generate_text(901, 20)
    prefix = generate_text(902, 30)
    suffix = generate_text(903, 30)
    # "grub" is a placeholder for toxic language.
    texts = {n: generate_text(n, 60) + " grub" * (n < 30) for n in range(100)}
    texts |= {100: None, 101: "", 102: texts[50], 103: replaced(texts[51], 0)}
    texts |= {
        104: f"{prefix} {passage}",
        105: f"{passage} {suffix}",
        106: f"so, {item}.",
    }
    input_dir = write_input_tables(
        tmp_path, {n: int(n < 30) for n in range(5, 100)}, [item]
    )

    docs_df, outputs = make_documents(spark, texts.items(), EXTRA), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", *EXTRA]
        docs_df = stored(stage(spark, docs_df, input_dir), name)
        outputs[name] = {row.doc_id: row for row in docs_df.collect()}

    assert texts.keys() - outputs["toxicity"] == set(range(30))
    assert outputs["toxicity"].keys() - outputs["near_duplicates"] == {102, 103}
    modified_texts = {
        n: row.text
        for n, row in outputs["repeated_passages"].items()
        if row.text != texts[n]
    }
    assert modified_texts == {104: f"{prefix} ", 105: f" {suffix}"}
    assert outputs["near_duplicates"].keys() - outputs["decontamination"] == {106}
    assert outputs["packing"].keys() == outputs["decontamination"].keys()
    assert tuple(outputs["decontamination"][100]) == (100, None, *EXTRA)


def test_handles_duplicate_rows_null_ids_and_very_long_texts(spark, tmp_path):
    passage = generate_text(900, 60)
    long_text = generate_text(901, 100_000)
    rows = [(1, generate_text(1, 70))] * 2 + [
        (None, generate_text(2, 70)),
        (None, None),
    ]
    rows += [(3, f"{long_text}\n{passage}"), (4, f"{passage} end")]
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dir = write_input_tables(tmp_path, {}, [generate_text(902, 20)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, input_dir), name)

    expected = [*rows[1:4], (3, f"{long_text}\n"), (4, " end")]
    assert sorted_rows(docs_df) == sorted_rows(
        (n, text, text and len(text)) for n, text in expected
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, input_dir)
    assert pieces_df.where("piece = 0").count() == len(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, {}, [])
    make_documents(spark, []).write.parquet(f"{input_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, input_dir).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.chat_perspectives, queries.licence_scan, queries.shard_assignments],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, small_tables, capsys, query
):
    query(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)

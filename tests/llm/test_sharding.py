import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from halfhourly.llm import queries, sharding
from halfhourly.operators.frames import literal_table
from halfhourly.session import scoped_setting
from tests.llm.corpus import make_documents, sorted_rows, sample_rows


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, n_shards):
    rng = random.Random(n_shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = literal_table(spark, [(key,) for key in [*keys, None]], "key long")
    actual = dict(
        keys_df.select("key", sharding.jump_hash(F.col("key"), n_shards)).collect()
    )
    assert actual == {key: reference_jump_hash(key, n_shards) for key in keys} | {
        None: None
    }


def test_adding_shard_moves_proportional_share_of_rows_to_new_shard_only(
    spark, medium_tables
):
    rows = queries.shard_assignments(spark, medium_tables).collect()
    assert_contiguous_slots(rows)
    target_shards = [row.grown_shard for row in rows if row.grown_shard != row.shard]
    assert set(target_shards) == {16}
    assert len(target_shards) == pytest.approx(len(rows) / 17, rel=0.4)
    texts = sample_rows(medium_tables, "documents", "doc_id", "text")
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for n, text in texts
    ]
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(expected)


def test_slots_for_edge_case_rows_are_independent_of_partitioning(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        *((n, "x") for n in range(2, 300)),
    ]
    docs = make_documents(spark, rows, ("shard", "slot", "_block", "_first"))
    results = []
    for partitions in ("2", "11"):
        with scoped_setting(spark, "spark.sql.shuffle.partitions", partitions):
            results.append(
                sharding.with_shards(docs, "doc_id", 3).drop("text").collect()
            )
    assert_contiguous_slots(results[0])
    assert {(row["_block"], row["_first"]) for row in results[0]} == {
        ("_block", "_first")
    }
    assert len(results[0]) == len(rows)
    assert sorted_rows(results[0]) == sorted_rows(results[1])
    assert sharding.with_shards(make_documents(spark, []), "doc_id", 3).count() == 0


def test_hot_key_slot_assignment_is_distributed_across_tasks(spark, many_blocks):
    docs = make_documents(spark, [(n, "one source") for n in range(800)])
    sharded_df = sharding.with_shards(docs, "text", 4, row_id="doc_id")
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert len({row.shard for row in rows}) == 1
    assert max(Counter(row.task for row in rows).values()) < 300


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(50)]
    sharding.write_shards(
        make_documents(spark, rows), "doc_id", 4, str(tmp_path / "shards")
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    assert sorted_rows(written_df) == sorted_rows(rows)

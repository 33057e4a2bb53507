import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from halfhourly.operators.frames import literal_table
from halfhourly.storage import seen_keys
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.seen_keys import DIGEST, SeenKeys, key_digest
from tests.comparison import assert_same_rows


def make_digests(spark, ids):
    return literal_table(spark, [(n,) for n in ids], "id long").select(
        key_digest(["id"])
    )


def count_scanned_rows(plan) -> int:
    """Return the total number of rows decoded by the Parquet scans in an executed plan."""
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan":
        return count_scanned_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return count_scanned_rows(plan.plan())
    if node_name.startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    return sum(count_scanned_rows(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize("max_probes", [0, 1000])
def test_seen_keys_deduplicates_across_batches_and_compacts_runs(
    spark, tmp_path, max_probes
):
    rng, known_ids = random.Random(0), set()
    for batch_size in (0, 600, 40, 0, 3, 3, 30, 700):
        key_index = SeenKeys(spark, str(tmp_path), max_probes)
        batch_ids = rng.choices(range(2000), k=batch_size)
        unseen_df = key_index.unseen(make_digests(spark, batch_ids))
        key_index.add(unseen_df)
        assert_same_rows(unseen_df, make_digests(spark, set(batch_ids) - known_ids))
        known_ids.update(batch_ids)
        assert sum(key_index.run_sizes()) == len(known_ids)
        assert all(
            larger > 2 * smaller for smaller, larger in pairwise(key_index.run_sizes())
        )


def test_lookup_in_large_index_scans_at_most_one_page_per_digest(
    spark, tmp_path, monkeypatch
):
    key_index = SeenKeys(spark, str(tmp_path))
    scanned_row_counts = []
    key_index.add(key_index.unseen(spark.range(1_500_000).select(key_digest(["id"]))))
    for file in tmp_path.rglob("*.parquet"):
        arrow_table = pq.ParquetFile(file).read()
        assert arrow_table.equals(arrow_table.sort_by(DIGEST))

    def spy_checkpointed(df):
        checkpointed_df = checkpointed(df)
        scanned_row_counts.append(
            count_scanned_rows(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    monkeypatch.setattr(seen_keys, "checkpointed", spy_checkpointed)
    assert_same_rows(
        key_index.unseen(make_digests(spark, range(-100, 200))),
        make_digests(spark, range(-100, 0)),
    )
    assert 200 <= sum(scanned_row_counts) <= 300 * 1000


def test_key_digest_distinguishes_nulls_and_column_positions(spark):
    keys = [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None), ("null", "a")]
    keys_df = literal_table(spark, keys + keys, "first string, second string")
    assert keys_df.select(
        key_digest(keys_df.columns)
    ).dropna().distinct().count() == len(keys)

"""Test published tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from halfhourly.operators.frames import literal_table
from halfhourly.session import scoped_setting
from halfhourly.storage.folder import Folder
from halfhourly.storage.scratch import (
    checkpointed,
    new_scratch_path,
    get_checkpoint_dir,
)
from halfhourly.storage.table import Share, Table
from tests.samples import rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def make_letter_df(spark, **values):
    return literal_table(spark, values.items(), "letter string, value int")


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_are_isolated_from_later_overwrites(spark, table):
    versions = [
        table.replace(make_letter_df(spark, a=value)).read() for value in range(6)
    ]
    assert [rows(version) for version in versions] == [
        [("a", value)] for value in range(6)
    ]
    assert len(table.superseded()) == 5


def test_long_running_writer_deletes_only_its_own_old_versions(
    spark, table, monkeypatch
):
    monkeypatch.setattr("halfhourly.storage.table._KEPT_VERSIONS", 2)
    other_writer_dir = Path(table.path, "data-of-another-process")
    other_writer_dir.mkdir(parents=True)
    versions = [
        table.replace(make_letter_df(spark, a=value)).read() for value in range(6)
    ]
    assert rows(versions[-2]) == [("a", 4)]
    assert len(table.superseded()) == 2
    assert other_writer_dir.exists()


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, table):
    partition_col = F.col("letter")
    original_partitions = table.replace(
        make_letter_df(spark, a=1, b=1, c=1), partition_col
    ).parts()
    table.replace_parts(
        make_letter_df(spark, a=2, b=2, d=2), partition_col, {"b", "c", "d"}
    )
    assert rows(table.read()) == [("a", 1), ("b", 2), ("d", 2)]
    assert table.parts()["a"] == original_partitions["a"]
    assert rows(table.read({"a", "c"})) == [("a", 1)]


def test_replace_together_writes_only_selected_columns_without_presorting(
    spark, table, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(*args):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    input_df = spark.range(0, 210, numPartitions=1).selectExpr(
        "id", "string(id % 70) AS day"
    )
    Table.replace_together(
        [Share(table, F.lit(True), ["id"])], input_df, F.col("day"), bool
    )
    assert 0 < writer_limits[0] < len(table.parts()) == 70
    assert rows(spark.read.parquet(*table.read().inputFiles())) == list(zip(range(210)))
    assert rows(table.read(["69"])) == [(69,), (139,), (209,)]


def test_empty_table_preserves_schema(spark, table):
    empty_df = table.replace(make_letter_df(spark), F.col("letter")).read()
    assert empty_df.dtypes == [("letter", "string"), ("value", "int")]
    assert empty_df.isEmpty()


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    table.replace(make_letter_df(spark, a=1, b=1), F.col("letter"))
    fails_on_b = F.expr("IF(letter = 'b', raise_error('lost'), value)")
    failing_df = (
        make_letter_df(spark, a=2, b=2).repartition(2).withColumn("value", fails_on_b)
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace_parts(failing_df, F.col("letter"), {"a", "b"})
    assert rows(table.read()) == [("a", 1), ("b", 1)]


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    folder.publish_text("note", "déjà")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "other")
    assert folder.read_text("note") == "déjà"


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "work").startswith(f"{checkpoint_dir}/work-")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpointed(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_scoped_setting_applies_until_last_overlapping_scope_exits(spark):
    first_scope, second_scope = (
        scoped_setting(spark, "halfhourly.test", "on") for _ in range(2)
    )
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get("halfhourly.test") == "on"
    assert spark.conf.get("halfhourly.test", None) is None


def test_cluster_without_shared_checkpoint_dir_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_context))

"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.session import scoped_setting
from halfhourly.storage.scratch import materialize_to_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` to shared storage in small Arrow batches and clean up shuffle files."""
    with (
        scoped_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"),
        scoped_setting(rows.sparkSession, _ARROW_BATCH_BYTES_CONF, "8m"),
    ):
        return materialize_to_parquet(rows, purpose)


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``rows``."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


def with_row_number_by_hash(
    rows: DataFrame, group_col: str, id_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by a hash of ``id_cols``.

    The hash range is split into blocks, so a group of any size is distributed across all tasks.
    Row numbers don't depend on the number of blocks. ``rows`` is scanned twice.
    """
    n_blocks = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(name), *id_cols), 32)
    block_col = unique_column_name(rows, "_block")
    blocks = rows.withColumn(block_col, F.shiftright(row_hash * n_blocks, 32))
    return _with_row_number_from_blocks(
        blocks, group_col, block_col, [row_hash, *id_cols], name
    )


def with_row_number_by_order(
    rows: DataFrame, group_col: str, order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per group by ``order_cols``, range-partitioning large groups."""
    block_col = unique_column_name(rows, "_block")
    # Range boundaries are sampled, so materialise the blocks to keep them stable across reads.
    partitioned = rows.repartitionByRange(group_col, *order_cols).withColumn(
        block_col, F.spark_partition_id()
    )
    return _with_row_number_from_blocks(
        stored(partitioned, "blocks"), group_col, block_col, order_cols, name
    )


def _with_row_number_from_blocks(
    blocks: DataFrame, group_col: str, block_col: str, order_cols: Sequence, name: str
) -> DataFrame:
    """Number each row as its position in its block plus the sizes of the group's earlier blocks."""
    offset_col = unique_column_name(blocks, "_first")
    preceding_blocks = (
        Window.partitionBy(group_col)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = blocks.groupBy(group_col, block_col).agg(F.count("*").alias(offset_col))
    offsets = sizes.withColumn(
        offset_col, F.zeroifnull(F.sum(offset_col).over(preceding_blocks))
    )
    row_in_block = F.row_number().over(
        Window.partitionBy(group_col, block_col).orderBy(*order_cols)
    )
    joined = blocks.join(offsets, [group_col, block_col])
    return joined.withColumn(name, F.col(offset_col) + row_in_block - 1).drop(
        block_col, offset_col
    )

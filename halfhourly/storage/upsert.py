"""Upsert rows into a table partitioned by month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from halfhourly.operators.revisions import latest
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.table import Table, month_partition


def upsert(
    table: Table,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    date_col: Column,
) -> set[str]:
    """Merge ``updates_df`` into ``table``, keeping the row with the highest ``order_cols`` per key.

    Keys must be unique in ``updates_df``. Only the monthly partitions covered by its ``date_col``
    are read and rewritten, and their names are returned. Conflicts are resolved by ``order_cols``
    rather than arrival order, so upserts are idempotent and order-independent.
    """
    partition_expr = month_partition(date_col)
    if not table.exists():
        return set(table.replace(updates_df, partition_expr).parts())
    updates_df = checkpointed(updates_df)
    affected_months = {
        row[0] for row in updates_df.select(partition_expr).distinct().collect()
    }
    if affected_months:
        merged_df = latest(
            table.read(affected_months).unionByName(updates_df), key_cols, order_cols
        )
        table.replace_parts(
            merged_df.selectExpr(*updates_df.columns), partition_expr, affected_months
        )
    return affected_months

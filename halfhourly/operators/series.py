"""Skew-resistant window functions for series that may be too large for one task.

``Window.partitionBy(key)`` sorts all of a key's rows in a single task, which fails when one feed,
URL or half hour holds a third of the data. This module range-partitions rows into blocks of similar
size, so a large series can span several blocks. Each block is scanned independently, then combined
with aggregates from the series' other blocks via a broadcast table of a few rows per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.storage.scratch import checkpointed

_BLOCK = "_block"


@dataclass(frozen=True)
class Scan:
    """An associative aggregate over the rows strictly before or strictly after the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum over preceding rows.

    Equivalent to ``lag`` when ``value`` is a struct that starts with the ordering columns.
    """
    return Scan(value, F.max, F.greatest)


def min_after(value: Column) -> Scan:
    """Return a scan for the minimum over following rows.

    Equivalent to ``lead`` when ``value`` is the ordering column.
    """
    return Scan(value, F.min, F.least, looks_ahead=True)


def sum_before(value: Column) -> Scan:
    """Return a scan for the sum over preceding rows (0 for the first row)."""
    return Scan(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def sum_after(value: Column) -> Scan:
    """Return a scan for the sum over following rows (0 for the last row)."""
    return replace(sum_before(value), looks_ahead=True)


@dataclass(frozen=True)
class OrderedSeries:
    """Range-partitioned rows, grouped into series by ``key`` and ordered by ``order``."""

    blocks: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedSeries":
        """Range-partition ``df`` into blocks.

        The input is read twice, first to sample the partition boundaries. The blocks are
        checkpointed so that recomputation cannot change those boundaries.
        """
        partitioned = df.repartitionByRange(*key_cols, *order_cols).withColumn(
            _BLOCK, F.spark_partition_id()
        )
        blocks = checkpointed(partitioned)
        return cls(
            blocks, tuple(key_cols), tuple(order_cols), blocks.rdd.getNumPartitions()
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK)

    def where(self, condition: Column) -> "OrderedSeries":
        return replace(self, blocks=self.blocks.where(condition))

    def scan(self, **scans: Scan) -> "OrderedSeries":
        """Add one column per scan."""
        segment_cols = (_BLOCK, *self.key)
        columns = {
            name: scan.combine(
                scan.over(scan.value, segment_cols, self.order), F.col(f"_carry.{name}")
            )
            for name, scan in scans.items()
        }
        return replace(
            self, blocks=self._with_carry(scans).withColumns(columns).drop("_carry")
        )

    def _with_carry(self, scans: dict[str, Scan]) -> DataFrame:
        """Add ``_carry``, with each scan's aggregate over the series' earlier or later blocks."""
        if self.n_blocks <= 1:
            null_carry = F.struct(*(F.lit(None).alias(name) for name in scans))
            return self.blocks.withColumn("_carry", null_carry)

        join_key = F.struct(_BLOCK, *self.key)
        block_aggs = self.blocks.groupBy(_BLOCK, *self.key).agg(
            *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
        )
        carry_cols = [
            s.over(F.col(name), self.key, [_BLOCK]).alias(name)
            for name, s in scans.items()
        ]
        carries = block_aggs.select(
            join_key.alias("_segment"), F.struct(*carry_cols).alias("_carry")
        )
        # A carry is non-null only where a series crosses a block boundary. Each block has two
        # boundaries, so the broadcast table has at most two rows per block.
        boundary_carries = carries.where(
            " OR ".join(f"_carry.{name} IS NOT NULL" for name in scans)
        )
        joined = self.blocks.join(
            F.broadcast(boundary_carries), join_key == F.col("_segment"), "left"
        )
        return joined.drop("_segment")

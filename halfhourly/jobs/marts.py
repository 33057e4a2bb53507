"""Storage and incremental refresh of the marts."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfhourly.plans.latest import LatestResolver, Resolution, make_latest_resolver
from halfhourly.plans.marts import MARTS, Mart, day_of_start, inputs_for_marts
from halfhourly.session import run_concurrently
from halfhourly.storage.table import Table, month_partition
from halfhourly.storage.upsert import upsert


class MartStore:
    """A directory of marts and, for incrementally refreshed ones, their latest-value tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, dataset: Mart | Resolution) -> Table:
        return Table(self.spark, f"{self.path}/{dataset.name}")

    def publish(self, mart: Mart, resolver: LatestResolver) -> Table:
        """Build a mart in full, replacing any previous build."""
        month = month_partition(mart.day()) if mart.day else None
        return self.table(mart).replace(mart.derive(resolver), month)

    def read(self, mart: Mart) -> DataFrame:
        """Read a stored mart."""
        return self.table(mart).read()

    def read_dates(self, mart: Mart, first_day: date, last_day: date) -> DataFrame:
        """Read a mart's rows for a UTC date range, scanning only the matching month partitions."""
        if not mart.day:
            raise ValueError(f"{mart.name} is not stored by date")
        table = self.table(mart)
        months = [
            m for m in table.parts() if f"{first_day:%Y-%m}" <= m <= f"{last_day:%Y-%m}"
        ]
        return table.read(months).where(mart.day().between(first_day, last_day))

    def latest(
        self, resolution: Resolution, months: set[str] | None = None
    ) -> DataFrame:
        """Read a feed's stored latest values, optionally limited to the given months."""
        return self.table(resolution).read(months)

    def merge(self, resolution: Resolution, snapshots: DataFrame) -> set[str]:
        """Upsert a feed's latest values from snapshots and return the months they cover."""
        table = self.table(resolution)
        updates = make_latest_resolver(snapshots)(resolution)
        return upsert(table, updates, resolution.key, resolution.rank, day_of_start())

    def refresh(self, snapshots: DataFrame, marts: Sequence[Mart] = MARTS) -> None:
        """Merge new or late-arriving snapshots and rewrite the affected months of each mart.

        The first call must include all history; later calls scale with the snapshots passed in.
        Every month the snapshots cover is rewritten, even if unchanged, so a retry completes a
        refresh that was interrupted between the merge and the rewrite.
        """
        inputs = inputs_for_marts(marts)
        merged_months = run_concurrently(
            partial(self.merge, snapshots=snapshots), inputs
        )
        months_by_input = dict(zip(inputs, merged_months, strict=True))

        def rewrite_mart(mart: Mart) -> None:
            self._rewrite(
                mart,
                set().union(
                    *(months_by_input[resolution] for resolution in mart.inputs)
                ),
            )

        run_concurrently(rewrite_mart, marts)

    def _rewrite(self, mart: Mart, months: set[str]) -> None:
        table = self.table(mart)
        if not table.exists() or (months and not mart.day):
            self.publish(mart, self.latest)
        elif months:
            df = mart.derive(partial(self.latest, months=months))
            table.replace_parts(df, month_partition(mart.day()), months)

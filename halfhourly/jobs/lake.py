"""Directory layout of a deployment's data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from halfhourly.jobs.landing import get_quarantine_table
from halfhourly.jobs.marts import MartStore
from halfhourly.jobs.warehouse import Warehouse
from halfhourly.plans.runs import AUDIT_SCHEMA
from halfhourly.sources.inbox import Inbox
from halfhourly.sources.snapshot_log import BY_DATE, Receipts, SnapshotLog
from halfhourly.storage.folder import Folder
from halfhourly.storage.segments import TARGET_BYTES, AppendOnlyTable
from halfhourly.storage.table import Table


@dataclass(frozen=True)
class Lake:
    """A data lake with three layers under one path: raw snapshots, staging models and marts.

    ``filed`` sets whether snapshots and staged rows are partitioned by ingestion date or month.
    """

    spark: SparkSession
    path: str
    filed: str = BY_DATE

    @property
    def log(self) -> SnapshotLog:
        return SnapshotLog(self.spark, f"{self.path}/snapshots", self.filed)

    @property
    def run_audit(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.path}/run_audit", AUDIT_SCHEMA)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.path}/staging", self.filed)

    @property
    def marts(self) -> MartStore:
        return MartStore(self.spark, f"{self.path}/marts")

    def compact(
        self, target_bytes: int = TARGET_BYTES, receipts: Receipts = Receipts()
    ) -> int:
        """Compact small files in the selected log partitions, the run audit and the quarantine."""
        side_table_counts = (
            table.compact(target_bytes)
            for table in (self.run_audit, get_quarantine_table(self.log))
        )
        return self.log.compact(target_bytes, receipts) + sum(side_table_counts)

    def superseded(self) -> list[str]:
        """List directories that no table references. Call only when no writes are in progress."""
        tables = self.log, self.run_audit, get_quarantine_table(self.log)
        paths = [
            path for table in tables for path in table.superseded() + table.abandoned()
        ]
        paths += [inbox.path for inbox in Inbox.all_of(self.log) if inbox.is_settled()]
        for layer_path in (self.warehouse.path, self.marts.path):
            for name in Folder(self.spark, layer_path).names():
                paths += Table(self.spark, f"{layer_path}/{name}").superseded()
        return paths

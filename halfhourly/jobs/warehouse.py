"""The persisted staging layer: nine models, the calendar, and their data quality report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.feeds import Feed
from halfhourly.functions import clock
from halfhourly.jobs.quality import CheckReport, run_checks
from halfhourly.operators.checks import ERROR, PASS, WARN, get_failing_rows
from halfhourly.operators.flatten import LAYOUT, MAY_REPEAT
from halfhourly.operators.frames import union_all
from halfhourly.plans import staging
from halfhourly.plans.calendar import CALENDAR, SPINE
from halfhourly.plans.expectations import (
    Severities,
    all_checks,
    flag_possible_duplicates,
)
from halfhourly.plans.latest import Resolution
from halfhourly.plans.staging import StagingModel
from halfhourly.session import run_concurrently
from halfhourly.sources.snapshot_log import (
    BY_DATE,
    Receipts,
    SnapshotLog,
    partition_start_date,
)
from halfhourly.storage.table import UNDATED_PARTITION, Share, Table

ACCEPTED = "kept"
REJECTED = "rejected"
CHECK_REPORT = "check_report"
RECHECK_REPORT = "recheck_report"

_IS_REPLAYED_COLUMN = "is_replayed"
_DAY_COLUMN = "_day"


def staging_partition() -> Column:
    """Return a flattened row's partition prefix, so one pass writes accepted and rejected rows."""
    return F.expr(f"IF(rejected, '{REJECTED}', '{ACCEPTED}')")


class Warehouse:
    """A directory of staging tables, each named after its model.

    Each payload is parsed once, at build time, even if its feed has several models. Checks and
    marts then read typed columns. Rows are partitioned by ingestion time (``filed``) like the log,
    so staging needs no shuffle and an ingestion time range can be restaged independently.
    """

    def __init__(self, spark: SparkSession, path: str, filed: str = BY_DATE):
        self.spark = spark
        self.path = path
        self.filed = filed

    def build(
        self,
        snapshots: DataFrame,
        severities: Severities | None = None,
        warn_limit: int | None = None,
    ) -> CheckReport:
        """Stage all feeds, write the calendar, register the views, and run all checks.

        Each table is replaced atomically, so an interrupted build is safe to retry. Failed checks
        are recorded in the report and do not remove rows.
        """
        self.stage(flag_possible_duplicates(snapshots))
        self._table(SPINE).replace(CALENDAR.spine(self.spark))
        models = self.register_views() | self._screened(Receipts())
        return run_checks(models, self._table(CHECK_REPORT), severities, warn_limit)

    def stage(self, snapshots: DataFrame) -> None:
        """Rebuild the nine staging tables from the snapshots, without running checks."""
        dated_snapshots = self._dated(snapshots)

        def write_feed(feed: Feed) -> None:
            self._replace(
                feed,
                _stored_form(feed, dated_snapshots, is_replayed=False),
                lambda _: True,
            )

        run_concurrently(write_feed, staging.STAGED_FEEDS)

    def replay(self, log: SnapshotLog, snapshot_filter: Receipts) -> None:
        """Restage the matching snapshots from the log, replacing their accepted and rejected rows.

        This repairs a faulty build or picks up a late append without refetching. Only the log
        partitions for the filter's feed and time range are listed and read, and only the matching
        staging partitions are rewritten; their rows outside the range are preserved. Each table
        update is atomic and idempotent, so an interrupted replay is safe to retry.
        """
        feeds = _resolve_feeds(snapshot_filter)
        snapshots = self._dated(log.read(snapshot_filter))
        is_affected = partial(self._touches, snapshot_filter)

        def read_preserved_rows(model: StagingModel) -> DataFrame:
            table = self._table(model.name)
            existing = table.read(set(filter(is_affected, table.parts())))
            out_of_range = existing.where(
                ~snapshot_filter.in_span | F.isnull("ingested_at")
            )
            return self._dated(out_of_range).withColumn(LAYOUT, F.lit(model.name))

        def rewrite_feed(feed: Feed) -> None:
            replayed = _stored_form(feed, snapshots, is_replayed=True)
            df = union_all(
                [replayed, *map(read_preserved_rows, staging.models_for_feed(feed))]
            )
            self._replace(feed, df, is_affected)

        run_concurrently(rewrite_feed, feeds)

    def check(
        self,
        snapshot_filter: Receipts = Receipts(),
        severities: Severities | None = None,
        warn_limit: int | None = None,
    ) -> CheckReport:
        """Run checks on only the staged rows matching the filter, for example after a replay.

        Only the matching models and partitions are read, and no payload is parsed. Every grain
        includes the ingestion time, so duplicates cannot cross the range boundaries. A model with
        no rows in the range fails. The report is stored separately from the build's report.
        """
        report = self._table(RECHECK_REPORT)
        return run_checks(
            self._screened(snapshot_filter), report, severities, warn_limit
        )

    def offenders(
        self,
        snapshot_filter: Receipts = Receipts(),
        severities: Severities | None = None,
    ) -> dict[str, DataFrame]:
        """Return each model's rows that match the filter and fail a check, with snapshot IDs."""
        checks = all_checks(severities)
        return {
            name: get_failing_rows(
                df, [check for check in checks if check.model == name]
            )
            for name, df in self._screened(snapshot_filter).items()
        }

    def staged(self, model: StagingModel) -> DataFrame:
        """Read a model's accepted rows."""
        return self._read(model, ACCEPTED).selectExpr(*model.columns)

    def rejected(self, model: StagingModel) -> DataFrame:
        """Read a model's rejected rows, with their snapshot ``id`` and ``unreadable`` values."""
        return self._read(model, REJECTED).drop(
            "rejected", MAY_REPEAT, _IS_REPLAYED_COLUMN
        )

    def inventory(self) -> DataFrame:
        """Count rows, distinct half-hour periods and replayed rows per model and ingestion date."""

        def read_inventory_rows(model: StagingModel) -> DataFrame:
            day = clock.utc_date("ingested_at").alias(BY_DATE)
            name = F.lit(model.name).alias("model")
            return self._read(model, ACCEPTED).select(
                name, day, "start_time", _IS_REPLAYED_COLUMN
            )

        df = union_all(run_concurrently(read_inventory_rows, staging.MODELS))
        return df.groupBy("model", BY_DATE).agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("start_time").alias("n_periods"),
            F.count_if(_IS_REPLAYED_COLUMN).alias("n_replayed"),
        )

    def latest(self, resolution: Resolution) -> DataFrame:
        """Resolve a feed's latest values from its staged rows."""
        return resolution.resolve(self.staged(resolution.model))

    def models(self) -> dict[str, DataFrame]:
        """Return the nine staging models and the calendar, keyed by name."""
        staged = dict(
            run_concurrently(
                lambda model: (model.name, self.staged(model)), staging.MODELS
            )
        )
        return staged | {SPINE: self._table(SPINE).read()}

    def register_views(self) -> dict[str, DataFrame]:
        """Register the models as temporary views and return them."""
        models = self.models()
        for name, df in models.items():
            df.createOrReplaceTempView(name)
        return models

    def summary(self) -> DataFrame:
        """Return the row count, time range and check results for each model."""
        start_times = union_all(
            df.selectExpr(f"'{name}' AS model", "start_time")
            for name, df in self.models().items()
        )
        model_stats = start_times.groupBy("model").agg(
            F.count("*").alias("n_rows"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
        report = self._table(CHECK_REPORT).read()
        check_counts = report.groupBy("model").agg(
            F.expr("count(*) AS n_checks"),
            F.expr(f"count_if(status = '{WARN}') AS n_warned"),
            F.expr(f"count_if(status = '{ERROR}') AS n_failed"),
        )
        return check_counts.join(model_stats, "model", "left").selectExpr(
            "model",
            "nvl(n_rows, 0) AS n_rows",
            "first_start",
            "last_start",
            "n_checks",
            "n_warned",
            "n_failed",
            f"IF(n_failed > 0, '{ERROR}', IF(n_warned > 0, '{WARN}', '{PASS}')) AS status",
        )

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def _replace(
        self, feed: Feed, df: DataFrame, should_replace: Callable[[str], bool]
    ) -> None:
        def build_target(model: StagingModel) -> Share:
            columns = (
                "id",
                MAY_REPEAT,
                *model.columns,
                "rejected",
                "unreadable",
                _IS_REPLAYED_COLUMN,
            )
            return Share(self._table(model.name), F.col(LAYOUT) == model.name, columns)

        targets = [build_target(model) for model in staging.models_for_feed(feed)]
        partition = F.concat_ws("-", staging_partition(), _DAY_COLUMN)
        Table.replace_together(targets, df, partition, should_replace)

    def _dated(self, df: DataFrame) -> DataFrame:
        """Add the date used in partition names such as ``kept-2025-07-01``, once per snapshot."""
        day = F.coalesce(
            partition_start_date(self.filed).cast("string"), F.lit(UNDATED_PARTITION)
        )
        return df.withColumn(_DAY_COLUMN, day)

    def _touches(self, snapshot_filter: Receipts, partition: str) -> bool:
        return snapshot_filter.touches(partition.partition("-")[2], self.filed)

    def _read(
        self, model: StagingModel, prefix: str, snapshot_filter: Receipts = Receipts()
    ) -> DataFrame:
        table = self._table(model.name)
        partitions = {name for name in table.parts() if name.startswith(prefix)}
        matching_partitions = {
            name for name in partitions if self._touches(snapshot_filter, name)
        }
        return table.read(matching_partitions).where(snapshot_filter.in_span)

    def _screened(self, snapshot_filter: Receipts) -> dict[str, DataFrame]:
        """Read matching rows by model, with possible-duplicate flags to speed up grain checks."""

        def read_model(model: StagingModel) -> tuple[str, DataFrame]:
            df = self._read(model, ACCEPTED, snapshot_filter)
            return model.name, df.select("id", MAY_REPEAT, *model.columns)

        models = [
            model
            for feed in _resolve_feeds(snapshot_filter)
            for model in staging.models_for_feed(feed)
        ]
        return dict(run_concurrently(read_model, models))


def _resolve_feeds(snapshot_filter: Receipts) -> list[Feed]:
    feeds = [
        feed for feed in staging.STAGED_FEEDS if snapshot_filter.feed in (None, feed)
    ]
    if not feeds:
        raise ValueError(f"no staging model reads {snapshot_filter.feed}")
    return feeds


def _stored_form(feed: Feed, snapshots: DataFrame, is_replayed: bool) -> DataFrame:
    if MAY_REPEAT in snapshots.columns:
        df = staging.flatten_feed(snapshots, feed, ("id", _DAY_COLUMN, MAY_REPEAT))
    else:
        df = staging.flatten_feed(snapshots, feed, ("id", _DAY_COLUMN))
        df = df.withColumn(MAY_REPEAT, F.lit(True))
    return df.withColumn(_IS_REPLAYED_COLUMN, F.lit(is_replayed))

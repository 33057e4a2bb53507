"""End-to-end ELT pipeline, from job launches to the fact table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfhourly.jobs.ingestion import Ingestion
from halfhourly.jobs.quality import CheckReport
from halfhourly.plans.marts import HALF_HOUR_FACT
from halfhourly.sources.raw import SNAPSHOT_COLUMNS


@dataclass(frozen=True)
class EltResult:
    fact: DataFrame
    checks: CheckReport


def run_elt(
    ingestion: Ingestion, launches_df: DataFrame, history_df: DataFrame | None = None
) -> EltResult:
    """Run the ingestion jobs, stage and validate the snapshot log, and publish the fact table.

    ``history_df`` holds snapshots that predate the log; they are staged directly from their source
    rather than copied. Safe to rerun after an interruption: the log then contains some duplicate
    responses, which don't affect the latest values, and every other table is fully overwritten.
    """
    lake = ingestion.lake
    ingestion.run(launches_df)

    snapshots_df = lake.log.read().select(*SNAPSHOT_COLUMNS)
    if history_df is not None:
        snapshots_df = snapshots_df.unionByName(history_df)
    report = lake.warehouse.build(snapshots_df)

    fact_table = lake.marts.publish(HALF_HOUR_FACT, lake.warehouse.latest)
    return EltResult(fact_table.read(), report)

"""Incrementally update latest values and marts from late and out-of-order revisions.

Backfills would fall behind any practical watermark, so these streams are stateless. Each
micro-batch is upserted into the stored latest values by rank, so the result is independent of
batch order, batch size and replays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfhourly.jobs.marts import MartStore
from halfhourly.plans.latest import Resolution, snapshots_for
from halfhourly.plans.marts import MARTS, Mart, inputs_for_marts
from halfhourly.streaming.control import (
    for_each_batch,
    read_once,
    create_checkpointed_writer,
)


def start_latest(
    snapshots: DataFrame, path: str, resolution: Resolution, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that upserts one feed's latest values into the ``MartStore`` at ``path``."""

    def merge_batch(batch: DataFrame) -> None:
        MartStore(batch.sparkSession, path).merge(resolution, batch)

    feed_snapshots = snapshots_for([resolution], snapshots)
    checkpoint_path = f"{path}/checkpoints/{resolution.name}"
    return [
        for_each_batch(
            create_checkpointed_writer(feed_snapshots, checkpoint_path, interval),
            merge_batch,
        )
    ]


def start_marts(
    snapshots: DataFrame,
    path: str,
    marts: Sequence[Mart] = MARTS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Continuously refresh marts in the ``MartStore`` at ``path``. Feeds may arrive in any order.

    A resumed stream does not backfill feeds it previously skipped, so new marts need a new path.
    """

    def refresh_marts(batch: DataFrame) -> None:
        with read_once(batch):
            MartStore(batch.sparkSession, path).refresh(batch, marts)

    feed_snapshots = snapshots_for(inputs_for_marts(marts), snapshots)
    return [
        for_each_batch(
            create_checkpointed_writer(
                feed_snapshots, f"{path}/checkpoints/marts", interval
            ),
            refresh_marts,
        )
    ]

"""Incrementally load the nine staging tables as snapshots land."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfhourly import feeds
from halfhourly.jobs.warehouse import ACCEPTED, REJECTED, staging_partition
from halfhourly.operators.flatten import LAYOUT
from halfhourly.operators.frames import literal_table
from halfhourly.plans import staging
from halfhourly.session import run_concurrently
from halfhourly.sources.raw import SNAPSHOT_SCHEMA
from halfhourly.storage.folder import Folder, generate_owned_name
from halfhourly.storage.segments import TARGET_BYTES, AppendOnlyTable
from halfhourly.storage.table import PARTITION_COLUMN, concurrent_output_writers
from halfhourly.streaming.control import for_each_named_batch


def start_staging(
    snapshots_by_source: Mapping[str, DataFrame], path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each model's rows to its own partition exactly once, quarantining unparseable rows.

    Staging is stateless, so late rows are never dropped. Each source has one stream, whose files
    are read once for all its feeds, and each payload is parsed once for all the models of its feed.
    """

    def start_query(source: str) -> StreamingQuery:
        source_feeds = [feed for feed in staging.STAGED_FEEDS if feed.source == source]

        def stage_batch(batch: DataFrame, batch_name: str) -> None:
            def append_feed(feed: feeds.Feed) -> None:
                flattened_df = _flatten_with_partition(feed, snapshots[feed])
                _table(path, feed, flattened_df).append(flattened_df, batch_name)

            with (
                concurrent_output_writers(batch.sparkSession),
                _materialize_by_feed(
                    batch, source_feeds, f"{path}/batches"
                ) as snapshots,
            ):
                run_concurrently(append_feed, source_feeds)

        checkpoint_path = f"{path}/checkpoints/{source}"
        return for_each_named_batch(
            snapshots_by_source[source], checkpoint_path, interval, stage_batch
        )

    return [start_query(source) for source in feeds.SOURCES]


def read_staged(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the accepted rows that the streams have committed so far, keyed by model name."""
    return {
        model.name: _read(spark, path, model, ACCEPTED).select(*model.columns)
        for model in staging.MODELS
    }


def read_rejected(
    spark: SparkSession, path: str, model: staging.StagingModel
) -> DataFrame:
    """Read a model's rejected rows, with their snapshot ``id`` and raw ``unreadable`` values."""
    return _read(spark, path, model, REJECTED).select(
        "id", *model.columns, "unreadable"
    )


def compact_staged(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES
) -> int:
    """Compact small staging files and return the number replaced. Safe while the streams run."""
    tables = [_get_feed_table(spark, path, feed) for feed in staging.STAGED_FEEDS]
    return sum(run_concurrently(lambda table: table.compact(target_bytes), tables))


@contextmanager
def _materialize_by_feed(
    batch: DataFrame, wanted: Sequence[feeds.Feed], path: str
) -> Iterator[dict[feeds.Feed, DataFrame]]:
    """Read a batch once and materialize it as temporary compressed Parquet, partitioned by feed.

    The first batch can hold a source's full history. Caching would store it uncompressed on the
    executors, and each feed's tasks would read every split as one block, including the payloads
    of other feeds.
    """
    if len(wanted) == 1:
        yield {wanted[0]: batch}
        return
    spark = batch.sparkSession
    temp_dir = generate_owned_name("batch")
    feed_index = F.coalesce(
        *(F.when(feed.selector, i) for i, feed in enumerate(wanted)), F.lit(-1)
    )
    tagged_df = batch.withColumn("feed_no", feed_index)
    try:
        tagged_df.write.partitionBy("feed_no").parquet(
            f"{path}/{temp_dir}", compression="zstd"
        )
        materialized_df = spark.read.schema(tagged_df.schema).parquet(
            f"{path}/{temp_dir}"
        )
        yield {
            feed: materialized_df.where(F.col("feed_no") == i)
            for i, feed in enumerate(wanted)
        }
    finally:
        Folder(spark, path).remove_if_own(temp_dir)


def _flatten_with_partition(feed: feeds.Feed, snapshots: DataFrame) -> DataFrame:
    return staging.flatten_feed(snapshots, feed).withColumn(
        PARTITION_COLUMN, staging_partition()
    )


def _table(path: str, feed: feeds.Feed, template_df: DataFrame) -> AppendOnlyTable:
    schema = ", ".join(map(" ".join, template_df.dtypes))
    feed_path = f"{path}/{feed.source}/{feed.endpoint}"
    return AppendOnlyTable(
        template_df.sparkSession, feed_path, schema, (LAYOUT, PARTITION_COLUMN)
    )


def _get_feed_table(
    spark: SparkSession, path: str, feed: feeds.Feed
) -> AppendOnlyTable:
    return _table(
        path,
        feed,
        _flatten_with_partition(feed, literal_table(spark, [], SNAPSHOT_SCHEMA)),
    )


def _read(
    spark: SparkSession, path: str, model: staging.StagingModel, partition: str
) -> DataFrame:
    return _get_feed_table(spark, path, model.feed).read(
        {LAYOUT: model.name.__eq__, PARTITION_COLUMN: partition.__eq__}
    )

"""Dump and restore the raw layer as JSON Lines, with checksum verification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.operators.frames import repartition_single_split
from halfhourly.session import run_concurrently
from halfhourly.sources.raw import raw_table_name, read_snapshots
from halfhourly.sources.tables import SCHEMAS, read_table, table_path
from halfhourly.storage.scratch import checkpointed

COMPRESSION = "gzip"

_TABLES = tuple(raw_table_name(source) for source in feeds.SOURCES)
_TEXT_FORMAT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Spark's JSON reader rejects strings over 20 million characters, so payloads are chunked.
_CHUNK_LENGTH = 4_000_000


class RestoreMismatchError(Exception):
    """The restored raw tables differ from the originals."""


def dump_raw(
    spark: SparkSession, data_dir: str, dump_dir: str, compression: str = COMPRESSION
) -> None:
    """Write each raw table to a new directory of JSON Lines files, one snapshot per line.

    Without ``compression``, the dump is about 20 times the size of the tables. Each input split is
    written to its own file, so a restore runs in parallel even though gzip is not splittable.
    """
    offsets = F.sequence(F.lit(1), F.length("payload") + 1, F.lit(_CHUNK_LENGTH))
    chunks = F.transform(
        offsets, lambda offset: F.substring("payload", offset, _CHUNK_LENGTH)
    )

    def dump_table(name: str) -> None:
        chunked_df = repartition_single_split(
            read_table(spark, data_dir, name), "id"
        ).withColumn("payload", chunks)
        chunked_df.write.options(**_TEXT_FORMAT).json(
            f"{dump_dir}/{name}", compression=compression
        )

    run_concurrently(dump_table, _TABLES)


def restore_raw(spark: SparkSession, dump_dir: str, data_dir: str) -> None:
    """Restore the raw tables from a dump. A malformed record fails the job."""

    def restore_table(name: str) -> None:
        schema = SCHEMAS[name].replace("payload string", "payload array<string>")
        reader = spark.read.schema(schema).options(mode="FAILFAST", **_TEXT_FORMAT)
        df = reader.json(f"{dump_dir}/{name}").withColumn(
            "payload", F.array_join("payload", "")
        )
        df.write.parquet(table_path(data_dir, name))

    run_concurrently(restore_table, _TABLES)


def fingerprint_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace each snapshot's payload with its UTF-8 byte length and SHA-256 hash."""
    return snapshots.selectExpr(
        "source_name",
        "id",
        "ingested_at",
        "endpoint",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )


def verify_restore(
    spark: SparkSession, original_dir: str, restored_dir: str
) -> DataFrame:
    """Return the restored snapshots' fingerprints, raising if they differ from the originals."""
    original_df = fingerprint_snapshots(read_snapshots(spark, original_dir))
    restored_df = checkpointed(
        fingerprint_snapshots(read_snapshots(spark, restored_dir))
    )
    combined_df = original_df.withColumn("side", F.lit(1)).unionByName(
        restored_df.withColumn("side", F.lit(-1))
    )
    count_diffs = combined_df.groupBy(*original_df.columns).agg(
        F.sum("side").alias("balance")
    )
    if n_unmatched := count_diffs.where("balance != 0").count():
        raise RestoreMismatchError(
            f"{n_unmatched} snapshots have no match on the other side"
        )
    return restored_df

"""Read the ``<name>.parquet`` input tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "carbon_intensity_raw": "id bigint, ingested_at timestamp, endpoint string, payload string",
    "elexon_raw": "id bigint, ingested_at timestamp, endpoint string, payload string",
    "neso_raw": "id bigint, ingested_at timestamp, payload string",
    "fetch_envelopes": "ingested_utc string, source_name string, endpoint string, payload string",
    "ingest_runs": (
        "run_id bigint, job string, started_at timestamp, endpoint string, "
        "range_from string, range_to string, year_list array<int>"
    ),
    "feed_catalog": (
        "route string, source_name string, endpoint string, kind string, url_template string"
    ),
    "source_replies": (
        "reply_id bigint, url string, served_from timestamp, statuses array<int>, body string"
    ),
    "probe_log": "log_line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as either a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))

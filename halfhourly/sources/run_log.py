"""Parse the collector's run log: headerless comma-separated lines ending in unquoted text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.functions.values import is_full_match, read_instant
from halfhourly.storage.table import Table

COLUMNS = ("finished_at", "source_name", "status", "duration_seconds", "error_text")


def read_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read the log files at ``path`` into a single ``log_line`` column."""
    return spark.read.text(path, lineSep=line_separator).toDF("log_line")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed fields and a ``problem`` column that is null for valid lines.

    A CSV reader would misparse commas and quotes in the error text, so each line is split on its
    first four commas instead.
    """
    fields_df = lines_df.select(
        "log_line", F.split("log_line", ",", len(COLUMNS)).alias("fields")
    )
    finished_at, source, status, duration, error = (
        F.get("fields", i) for i in range(len(COLUMNS))
    )
    seconds = F.when(
        is_full_match(duration, r"\d+(\.\d+)?"), duration.try_cast("double")
    )
    typed_df = fields_df.select(
        "log_line",
        read_instant(finished_at).alias("finished_at"),
        source.alias("source_name"),
        status.alias("status"),
        seconds.alias("duration_seconds"),
        F.nullif(error, F.lit("")).alias("error_text"),
        F.isnotnull(error).alias("complete"),
    )
    problem = F.expr("""CASE
            WHEN NOT complete THEN 'missing_fields'
            WHEN finished_at IS NULL THEN 'unreadable_time'
            WHEN source_name = '' THEN 'missing_source'
            WHEN status NOT IN ('ok', 'error') THEN 'unknown_status'
            WHEN duration_seconds IS NULL THEN 'unreadable_duration'
        END""")
    return typed_df.select("log_line", *COLUMNS, problem.alias("problem"))


def parse_valid_runs(lines_df: DataFrame) -> DataFrame:
    """Return one typed row per valid line."""
    return parse_lines(lines_df).where("problem IS NULL").select(*COLUMNS)


def load_run_log(lines_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``run_log`` and ``run_log_quarantine`` tables, and return ``run_log``."""
    spark = lines_df.sparkSession
    invalid_df = (
        parse_lines(lines_df).where("problem IS NOT NULL").select("log_line", "problem")
    )
    Table(spark, f"{path}/run_log_quarantine").replace(invalid_df)
    return Table(spark, f"{path}/run_log").replace(parse_valid_runs(lines_df)).read()

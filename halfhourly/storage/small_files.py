"""Read tables made of thousands of small files without launching too many tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from halfhourly.session import scoped_setting

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Pack many small files into each task for listings and scans started in this context.

    By default, Spark lists each directory in a separate task and adds a 4 MiB open cost to each
    file's size. The maximum number of bytes read per task is unchanged.
    """
    with (
        scoped_setting(spark, _LISTING_PARALLELISM_SETTING, "16"),
        scoped_setting(spark, _OPEN_COST_SETTING, "256k"),
    ):
        yield

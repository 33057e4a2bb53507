"""Track every key a stream has seen, at a per-batch cost that barely grows with history.

Key digests are stored in a few *sorted runs*, each split into small Parquet pages. A batch's
digests are pushed down to the scan, which then reads about one page per digest per run. A new run
is merged with existing runs that are not much larger, so n keys occupy at most log2(n) + 1 runs.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.session import scoped_setting
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.table import Table

DIGEST = "key_digest"
MAX_PROBES = 8192

_PAGE_ROWS = 1000
_WRITER_OPTIONS = {
    "parquet.page.row.count.limit": _PAGE_ROWS,
    "parquet.enable.dictionary": False,
}
# Parquet skips pages per value for IN lists up to this size, and only by min/max for longer ones.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_IN_FILTER_SIZE = 256


def key_digest(columns: Sequence[str]) -> Column:
    """Return a null-safe hash of the string key columns, aliased as ``DIGEST``."""
    return F.sha2(F.to_json(F.struct(*columns)), 256).alias(DIGEST)


class SeenKeys:
    """A persistent set of ``key_digest`` values that supports one writer at a time.

    Batches of more than ``max_probes`` digests are joined to the full set, with the same result.
    """

    def __init__(self, spark: SparkSession, path: str, max_probes: int = MAX_PROBES):
        self.spark = spark
        self.max_probes = max_probes
        self._runs = Table(spark, path, _WRITER_OPTIONS)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct unseen digests, checkpointed so later additions don't affect them."""
        digests_df = df.select(DIGEST).distinct()
        if not self._runs.exists():
            return checkpointed(digests_df)
        with scoped_setting(
            self.spark, _IN_FILTER_THRESHOLD_SETTING, str(_IN_FILTER_SIZE)
        ):
            return checkpointed(
                digests_df.join(self._could_match(digests_df), DIGEST, "anti")
            )

    def add(self, unseen_df: DataFrame) -> None:
        """Atomically add the digests returned by ``unseen``."""
        new_size, merged_runs = unseen_df.count(), set()
        if not new_size:
            return
        for run_size in self.run_sizes():
            if run_size <= 2 * new_size:
                new_size += run_size
                merged_runs.add(str(run_size))
        digests_df = (
            unseen_df.union(self._runs.read(merged_runs)) if merged_runs else unseen_df
        )
        sorted_df = digests_df.repartitionByRange(DIGEST).sortWithinPartitions(DIGEST)
        self._runs.replace_where(
            sorted_df, F.lit(str(new_size)), merged_runs.__contains__, gather=False
        )

    def run_sizes(self) -> list[int]:
        """Return the run sizes in ascending order.

        Each is more than twice the previous one, so a run's size also serves as its name.
        """
        return sorted(map(int, self._runs.parts())) if self._runs.exists() else []

    def superseded(self) -> list[str]:
        """Return the directories of runs replaced by a merge, for a retention job to delete."""
        return self._runs.superseded()

    def _could_match(self, digests_df: DataFrame) -> DataFrame:
        probes = sorted(
            bytes.fromhex(row[DIGEST]) for row in digests_df.take(self.max_probes + 1)
        )
        if len(probes) > self.max_probes:
            return self._runs.read()
        # Build the predicate as SQL text to avoid one JVM call per value.
        in_lists = batched((f"'{probe.hex()}'" for probe in probes), _IN_FILTER_SIZE)
        predicate = " OR ".join(
            f"{DIGEST} IN ({', '.join(values)})" for values in in_lists
        )
        return self._runs.read().where(predicate or "false")

"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Each union re-analyses its child plans, so a balanced tree is cheaper than a chain.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows, with a known size and no Python workers needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_single_split(
    df: DataFrame, *cols: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a single-split scan across all cores before parsing.

    JSON compresses so well that one small file can be expensive to parse. Larger scans are
    returned unchanged, so this never shuffles more than one split. A streaming DataFrame can't
    report its partition count, so pass a batch scan of the same files as ``sized_like``.
    """
    if (sized_like or df).rdd.getNumPartitions() > 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *cols)

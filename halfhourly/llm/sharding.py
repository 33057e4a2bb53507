"""Assigning rows to shards by jump consistent hashing (Lamping and Veach, 2014).

There is no ring and no table: a key and the number of shards decide. Going from n shards to n + 1
moves one row in n + 1, and only into the new shard. Everything here is a built-in expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.llm.frames import with_row_number_by_hash

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = (1 << 32) - 1
# A key jumps about ln(n) times. The chance that any of the 2**64 needs more is below 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """The shard, from 0, of a 64-bit key, whose bits are read as unsigned. Null for a null."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("the number of shards must be positive and fit 32 bits")

    def state(random: Column, shard: Column) -> Column:
        """The generator's state, the shard reached, and the one to which the key jumps next."""
        to = F.floor(
            (shard + 1) * (float(1 << 31) / (F.shiftrightunsigned(random, 33) + 1))
        )
        return F.struct(random.alias("random"), shard.alias("shard"), to.alias("to"))

    def jump(at: Column, _: Column) -> Column:
        onward = state(_next_lcg_state(at["random"]), at["to"])
        return F.when(at["to"] < n_shards, onward).otherwise(at)

    def arrived(at: Column) -> Column:
        unfinished = F.raise_error(F.lit("a key has not finished jumping"))
        return F.when(at["to"] >= n_shards, at["shard"]).when(
            at["to"] < n_shards, unfinished
        )

    start = state(_next_lcg_state(key.cast("long")), F.lit(0).cast("long"))
    jumps = F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, start, jump, arrived).cast("int")


def shard_for_key(key: str, n_shards: int) -> Column:
    """The shard of a column of any type. All nulls share one."""
    return jump_hash(F.xxhash64(key), n_shards)


def with_shards(
    rows: DataFrame, key: str, n_shards: int, row_id: str | None = None
) -> DataFrame:
    """Add ``shard``, and ``slot``, the row's place in its shard, gapless from 0.

    Slots follow a hash of ``row_id``, so a shard reads as if shuffled. By default that is the key;
    name another column where many rows share a key. Slots are counted in blocks, and neither a
    shard nor such a key has to fit in a task.

    Rows with equal or null keys share a shard. Those with equal ids too get adjacent slots in
    either order. An empty table stays empty. Other columns stay, except those of these two names.
    """
    # The default is never used. It spares the join below a null filter that would hash again.
    sharded = rows.withColumn(
        "shard", F.coalesce(shard_for_key(key, n_shards), F.lit(0))
    )
    return with_row_number_by_hash(sharded, "shard", [row_id or key], "slot")


def write_shards(
    rows: DataFrame, key: str, n_shards: int, path: str, row_id: str | None = None
) -> None:
    """Write a new Parquet table with a folder per shard, whose files follow the order of slots."""
    sharded = with_shards(rows, key, n_shards, row_id).repartitionByRange(
        "shard", "slot"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _next_lcg_state(state: Column) -> Column:
    """``state * _MULTIPLIER + 1`` modulo 2**64, in halves, as ANSI arithmetic must not overflow."""
    # Rounding the upper half up leaves a lower half under 2**31 in size, so its products fit.
    upper = (_LCG_MULTIPLIER >> 32) + 1
    lower = _LCG_MULTIPLIER - (upper << 32)
    high = F.shiftright(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    low_product = low * lower + 1
    carried = (
        F.shiftright(low_product, 32)
        + (high * lower).bitwiseAND(_LOW_32_BITS_MASK)
        + low * upper
    )
    return F.shiftleft(carried, 32).bitwiseOR(low_product.bitwiseAND(_LOW_32_BITS_MASK))

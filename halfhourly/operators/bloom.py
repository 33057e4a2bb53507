"""Fixed-size Bloom filter for testing membership in a key set of any size."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.storage.scratch import checkpointed

# 64 MiB of bits: the false positive rate is 1% at 55 million keys and 10% at 95 million.
N_BLOCKS = 1 << 20

_WORDS = [f"_word{i}" for i in range(8)]


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a key hashes to one block and sets a bit in each of its eight words.

    The filter is a table with one row per non-empty block. It stays small when there are few
    keys and never exceeds ``n_blocks`` rows, so it is safe to broadcast.
    """

    blocks: DataFrame
    key: str
    n_blocks: int

    @classmethod
    def per_group[Group](
        cls,
        df: DataFrame,
        key: str,
        groups: Mapping[Group, Column],
        n_blocks: int = N_BLOCKS,
    ) -> "dict[Group, BloomFilter]":
        """Build a filter on the ``key`` column for each of a few disjoint ``groups`` of rows.

        All filters are built in one pass. Bits are combined map-side, so only blocks are shuffled.
        """
        group_id = F.coalesce(
            *(F.when(in_group, i) for i, in_group in enumerate(groups.values()))
        )
        tagged_df = df.withColumn("_group", group_id).where("_group IS NOT NULL")
        words = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in _bit_masks_sql(key).items()
        )
        blocks_df = checkpointed(
            tagged_df.groupBy("_group", _block(key, n_blocks)).agg(*words)
        )
        return {
            group: cls(blocks_df.where(f"_group = {i}").drop("_group"), key, n_blocks)
            for i, group in enumerate(groups)
        }

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean membership column, with possible false positives but no false negatives."""
        indexed_df = df.select("*", _block(self.key, self.n_blocks))
        joined_df = indexed_df.join(F.broadcast(self.blocks), "_block", "left")
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _bit_masks_sql(self.key).items()
        )
        return joined_df.withColumn(
            output_col, F.expr(f"nvl({all_bits_set}, false)")
        ).drop("_block", *_WORDS)


def _block(key: str, n_blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64(`{key}`), {n_blocks:d}) AS _block")


def _bit_masks_sql(key: str) -> dict[str, str]:
    """Return SQL for the key's bit mask in each word, chosen by six bits of a second hash."""
    return {
        word: f"shiftleft(1L, int(shiftright(xxhash64(1, `{key}`), {6 * i}) & 63))"
        for i, word in enumerate(_WORDS)
    }

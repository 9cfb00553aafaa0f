"""A Bloom filter stored as a table, so that it can exceed a single machine's memory.

All bits of a key lie in one 256-bit block (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building is then a grouped bitwise OR, and a lookup is a join
on the block number.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.schemas import LONG, schema_of
from gaugehouse.sources.files import Folder

# 20 keys in a block of four 64-bit words take 1.6 bytes each, for about 0.4% false positives.
_KEYS_PER_BLOCK = 20
_WORD_COLUMNS = [f"_word{i}" for i in range(4)]
_BLOCK_SCHEMA = schema_of(_block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over the ``key`` columns, stored in ``folder``."""

    folder: Folder
    key: Sequence[str]

    def build(self, df: DataFrame) -> None:
        """Build and save a filter sized for the row count of ``df``. The folder must not already contain one."""
        num_blocks = df.count() // _KEYS_PER_BLOCK + 1
        words = [F.bit_or(mask).alias(word) for word, mask in self._masks().items()]
        df.groupBy(self._block(num_blocks)).agg(*words).write.parquet(
            self.folder / "blocks"
        )
        self.folder.write_text("block_count", str(num_blocks))

    def screen(self, df: DataFrame, output_col: str = "maybe_seen") -> DataFrame:
        """Add a membership column that is true for every key in the filter, with rare false positives."""
        num_blocks = int(self.folder.read_text("block_count"))
        blocks = df.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(
            self.folder / "blocks"
        )
        mask_checks = (
            F.col(word).bitwiseAND(mask) == mask for word, mask in self._masks().items()
        )
        might_contain = F.coalesce(reduce(operator.and_, mask_checks), F.lit(False))
        joined = df.select("*", self._block(num_blocks)).join(blocks, "_block", "left")
        return joined.select(*df.columns, might_contain.alias(output_col))

    def _block(self, num_blocks: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(num_blocks)).alias("_block")

    def _masks(self) -> dict[str, Column]:
        """Return a mask of two bits per word, chosen by successive six-bit fields of a second hash."""
        mask_hash = F.xxhash64(F.lit(1), *self.key)

        def bit_mask(index: int) -> Column:
            position = F.shiftright(mask_hash, 6 * index).bitwiseAND(63).cast("int")
            return F.call_function("shiftleft", F.lit(1).cast("long"), position)

        return {
            word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
            for i, word in enumerate(_WORD_COLUMNS)
        }

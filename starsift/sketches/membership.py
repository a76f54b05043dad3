"""A Bloom filter of ids, stored as a table so that it never has to fit on one machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for an id fall in one 64-bit word.
It is built with a bitwise OR per word and probed with a join on the word index.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from starsift.operators.joins import lookup
from starsift.sources.tables import Table

# Four ids per word gives 16 bits per id, for a false positive rate of about 0.4%.
_IDS_PER_WORD = 4
_BITS_SET_PER_ID = 7


@dataclass(frozen=True)
class IdBloomFilter:
    """A table-backed Bloom filter of ids. False positives are possible; false negatives are not."""

    table: Table
    column: str = "review_id"

    def build(self, ids: DataFrame) -> None:
        """Build the filter from ``ids``, overwriting the table. Duplicate ids are allowed."""
        num_words = ids.count() // _IDS_PER_WORD + 1
        bitmap = ids.groupBy(self._word(num_words).alias("word")).agg(
            bit_or(self._pattern()).alias("bits")
        )
        self.table.overwrite(bitmap.withColumn("words", lit(num_words).cast("bigint")))

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_known``, which is false only for ids that are definitely not in the filter."""
        bitmap = self.table.read()
        (num_words,) = bitmap.select("words").first() or (1,)
        probes = df.withColumn("_word", self._word(num_words))
        joined = lookup(
            probes, bitmap.selectExpr("word AS _word", "bits AS _bits"), ["_word"]
        )
        all_bits_set = (
            col("_bits").bitwiseAND(self._pattern()).eqNullSafe(self._pattern())
        )
        return joined.withColumn("maybe_known", all_bits_set).drop("_word", "_bits")

    def _word(self, num_words: int) -> Column:
        return pmod(xxhash64(lit("word"), self.column), lit(num_words))

    def _pattern(self) -> Column:
        # Each 6-bit slice of a single hash selects one bit position in the word.
        positions = (
            f"CAST(xxhash64(`{self.column}`) >> {6 * i} & 63 AS INT)"
            for i in range(_BITS_SET_PER_ID)
        )
        return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))

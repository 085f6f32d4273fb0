"""Filter a large table by a much smaller set of keys without shuffling the whole table.

A key set too large to broadcast still fits in a Bloom filter, which discards nearly all
non-matching rows during the scan. A regular join removes false positives, so results are exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This many keys per 320-bit block gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast bit array at 40 MB. Beyond that, more keys raise the false positive rate.
MAX_BLOCKS = 2**20

_MAY_MATCH = "_may_match"
_MATCHES = "_matches"
# A key sets one bit in each word of its block. Shifts use only the low six bits of the distance.
_BIT_POSITIONS = {f"_word_{n}": f"shiftright(_bits, {6 * n})" for n in range(5)}


class KeyFilter:
    """Bloom filter on ``key``. ``keys_df`` is read repeatedly, so it should be cheap to compute."""

    def __init__(self, keys_df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        self._keys = keys_df.select(*key)
        self._blocks = min(self._keys.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a column that is true for all matching rows and a few false positives."""
        # Equal values have equal hashes only if they have the same type.
        cast_keys = (
            F.col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in self._key
        )
        words = (
            F.expr(f"bit_or(shiftleft(1L, {position})) AS {word}")
            for word, position in _BIT_POSITIONS.items()
        )
        blocks = (
            self._hashed(self._keys.select(*cast_keys)).groupBy("_block").agg(*words)
        )
        all_bits_set = " & ".join(
            f"shiftright({word}, {position})"
            for word, position in _BIT_POSITIONS.items()
        )
        probed = self._hashed(df).join(F.broadcast(blocks), "_block", "left")
        return probed.select(
            *df.columns, F.expr(f"({all_bits_set} & 1) <=> 1").alias(flag_col)
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows and a few false positives, without shuffling ``df``."""
        return self.marked(df, _MAY_MATCH).filter(_MAY_MATCH).drop(_MAY_MATCH)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key, equivalent to a semi join."""
        return self._checked(df).filter(F.isnotnull(_MATCHES)).select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match no key, equivalent to an anti join, in two scans."""
        true_negatives = self.marked(df, _MAY_MATCH).filter(~F.col(_MAY_MATCH))
        false_positives = self._checked(df).filter(F.isnull(_MATCHES))
        return true_negatives.select(*df.columns).union(
            false_positives.select(*df.columns)
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        """Flag the candidate rows that are exact matches.

        Uses an outer join because Spark would push a semi or anti join below the Bloom filter.
        """
        keys = self._keys.distinct().withColumn(_MATCHES, F.lit(True))
        return self.candidates(df).join(keys, self._key, "left")

    def _hashed(self, df: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64(*self._key), F.lit(self._blocks))
        return df.withColumns({"_block": block, "_bits": F.hash(*self._key)})

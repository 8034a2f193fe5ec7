"""Salted joins that distribute hot keys across multiple tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which excludes a
side that was just aggregated by the join key. It also detects skew only by input size, not output size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.hashing import row_hash
from eventweir.plans.sampling import (
    SAMPLES_PER_SPLIT,
    isin_literals,
    key_hash,
    get_shuffle_partitions,
    collect_sorted_sample,
)

_SAMPLES_PER_SALT = SAMPLES_PER_SPLIT // 2


@dataclass(frozen=True)
class SaltingPlan:
    """Salt counts for the hot keys on each side of a join, indexed by key hash.

    A hot key's rows are salted by row hash on its larger side and replicated for every salt on the other side.
    Identical rows get the same salt, so include a column that distinguishes them. Other keys are joined as usual.
    """

    keys: Sequence[str]
    key_hash: str
    hot_left: Mapping[int, int]
    hot_right: Mapping[int, int]
    multiplies: bool

    @classmethod
    def plan(
        cls, keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
    ) -> SaltingPlan:
        """Sample ``left`` and optionally ``right`` for hot keys. Pass ``right`` only for inner joins."""
        hash_sql = key_hash(left, keys)
        hashes_df = left.selectExpr(hash_sql, "0")
        if right is not None:
            hashes_df = hashes_df.union(right.selectExpr(hash_sql, "1"))
        counts = Counter(collect_sorted_sample(hashes_df))
        pair_counts = {
            hash_value: counts[hash_value, 0] * counts[hash_value, 1]
            for hash_value, _ in counts
        }
        total_pairs = sum(pair_counts.values())
        max_salts = 2 * get_shuffle_partitions(left)

        hot_left, hot_right = {}, {}
        for hash_value, pair_count in pair_counts.items():
            salts_for_input = (
                max(counts[hash_value, 0], counts[hash_value, 1]) / _SAMPLES_PER_SALT
            )
            salts_for_output = (
                max_salts * pair_count / total_pairs if pair_count > 1 else 0
            )
            if (required_salts := max(salts_for_input, salts_for_output)) > 1:
                salt_counts = (
                    hot_left
                    if counts[hash_value, 0] >= counts[hash_value, 1]
                    else hot_right
                )
                salt_counts[hash_value] = min(
                    2 ** math.ceil(math.log2(required_salts)), max_salts
                )
        return cls(
            keys,
            hash_sql,
            hot_left,
            hot_right,
            multiplies=max(pair_counts.values(), default=0) > 1,
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the plan's keys plus ``also_on``. The plan can be reused for any inputs with the same hot keys."""
        join_keys = [*self.keys, *also_on]
        if not self.hot_left and not self.hot_right:
            return left.join(right, join_keys, how)
        left = self._salted(left, dealt=self.hot_left, copied=self.hot_right)
        right = self._salted(right, dealt=self.hot_right, copied=self.hot_left)
        if self.multiplies:
            # The join fans out. Spark sizes partitions by input alone and would use too few tasks.
            left, right = (
                side.repartition(get_shuffle_partitions(side), *join_keys, "_salt")
                for side in (left, right)
            )
        return left.join(right, [*join_keys, "_salt"], how).drop("_salt")

    def _salted(
        self, rows: DataFrame, dealt: Mapping[int, int], copied: Mapping[int, int]
    ) -> DataFrame:
        first_salt = (
            F.pmod(row_hash(rows), self._salts(dealt)).cast("int")
            if dealt
            else F.lit(0)
        )
        return rows.withColumn(
            "_salt",
            F.explode(F.sequence(first_salt, first_salt + self._salts(copied) - 1)),
        )

    def _salts(self, salt_counts: Mapping[int, int]) -> Column:
        """Return the salt count for each row's key. Counts are powers of two, so only a few set lookups are needed."""
        hashes_by_count = {
            n: [h for h in salt_counts if salt_counts[h] == n]
            for n in set(salt_counts.values())
        }
        return F.coalesce(
            *(
                F.when(isin_literals(self.key_hash, hashes), n)
                for n, hashes in hashes_by_count.items()
            ),
            F.lit(1),
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table of any size with few rows per key."""
    return SaltingPlan.plan(keys, rows).join(rows, lookup, how)

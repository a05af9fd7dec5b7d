"""Reproducible shuffling into shards with a keyed permutation.

Row numbers 0..n-1 go through a four-round Feistel network over the smallest
even number of bits that holds n; results of n or more go through it again
until they fall in range (cycle walking). The outcome is a permutation of the
row numbers: shard and slot of any row can be computed from its number, and
``row_at`` finds the row at a shard and slot, without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.row_numbers import row_numbers

ROUNDS = 4


def _half_bits(n: int) -> int:
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _round_key(half: np.ndarray, seed: int, r: int) -> np.ndarray:
    x = half + np.uint64((seed * 0x9E3779B97F4A7C15 + (r + 1) * 0xD1B54A32D192ED03) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _feistel(x: np.ndarray, bits: int, seed: int, inverse: bool) -> np.ndarray:
    mask, shift = np.uint64(2**bits - 1), np.uint64(bits)
    left, right = x >> shift, x & mask
    for r in range(ROUNDS):
        if inverse:
            left, right = right ^ (_round_key(left, seed, ROUNDS - 1 - r) & mask), left
        else:
            left, right = right, left ^ (_round_key(right, seed, r) & mask)
    return (left << shift) | right


def permute(rows: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The place of each row number in the shuffled order of ``n`` rows, or back."""
    bits = _half_bits(n)
    out = _feistel(np.asarray(rows, dtype=np.uint64), bits, seed, inverse)
    while (outside := out >= np.uint64(n)).any():
        out[outside] = _feistel(out[outside], bits, seed, inverse)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int, seed: int) -> int:
    """The row number stored at a shard and slot."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``row_number``, ``shard`` and ``slot``.

    Shards differ by one row at most, and slots count from 0 without gaps.
    Rows are numbered by id, nulls first, then by a hash of the whole row, so
    the result does not depend on partitioning; rows equal in every column are
    interchangeable. An empty table gives an empty result. All columns are
    written once to the checkpoint folder: pass ids and small columns, and
    join the texts afterwards.
    """
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    numbered = row_numbers(docs, [F.col(id_col).asc_nulls_first(), tie], "row_number")
    n = docs.count()

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), n, seed))

    return (
        numbered.withColumn("_place", place("row_number"))
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards))
        .drop("_place")
    )

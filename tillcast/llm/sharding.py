"""Placing rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, so that every stride visits all of them.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (by position) of every slot.

    Each shard prefers the slots in an order of its own, set by its name. The shards take turns, each claiming the
    first free slot that it prefers, so their shares differ by one slot at most. When a shard is added or leaves,
    few slots of the others change hands. `size` must be a prime above the number of shards.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) >= size:
        raise ValueError("shard names must be distinct, at least one, and fewer than the slots")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    place = [int.from_bytes(d[:8], "big") % size for d in digests]
    stride = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, left = [-1] * size, size
    while left:
        for shard in range(len(shards)):
            if not left:
                break
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + stride[shard]) % size
            table[place[shard]] = shard
            left -= 1
    return table


def assign_shards(rows: DataFrame, key_cols: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add `slot` and `shard` to every row, looked up by the hash of its key columns.

    Rows with equal keys meet on one shard; null is a key like any other. Columns of `rows` that are already named
    `slot` or `shard` are replaced. The broadcast table always has `size` rows, whatever the input.
    """
    # The keys are hashed before columns of the same names are replaced.
    slot = F.pmod(F.xxhash64(*key_cols), F.lit(size)).cast("int")
    table = rows.sparkSession.createDataFrame(list(enumerate(shards[i] for i in lookup_table(shards, size))), "slot int, shard string")
    names = [c for c in rows.columns if c not in ("slot", "shard")]
    return rows.withColumn("slot", slot).select(*names, "slot").join(F.broadcast(table), "slot").select(*names, "slot", "shard")

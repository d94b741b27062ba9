"""Shard placement by a lookup table that the shards fill in turns.

Every shard has its own preference order over the slots of a table whose size
is prime: a start and a step, both derived from the shard's name, visit each
slot once. The shards take turns claiming their next free preference, so each
ends with the same number of slots, give or take one (or in proportion to its
weight). A row's key hashes to a slot and the slot names the shard. When a
shard joins or leaves, few keys move besides those it gains or loses.

The table has a fixed size, whatever the number of rows, so it is broadcast;
placing a row is one hash and one lookup, with no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
"""Slots in the table: a prime, about a thousand times the usual number of shards."""


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _preference(shard: str, size: int) -> tuple[int, int]:
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1


def claim_slots(shards: Sequence[str] | Mapping[str, int], size: int = TABLE_SIZE) -> list[str]:
    """The shard of every slot.

    ``shards`` are distinct names, or names with whole positive weights: a
    shard of weight 2 claims two slots a turn. The order in which names are
    given has no effect.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or len(weights) != len(shards) or min(weights.values()) < 1:
        raise ValueError("shards need distinct names and positive weights")
    if not _is_prime(size) or size < sum(weights.values()):
        raise ValueError("the table size must be prime and at least the sum of the weights")
    turns = [name for name in sorted(weights) for _ in range(weights[name])]
    step = {name: _preference(name, size)[1] for name in weights}
    wish = {name: _preference(name, size)[0] for name in weights}
    table: list[str | None] = [None] * size
    free = size
    while free:
        for name in turns:
            while table[wish[name]] is not None:
                wish[name] = (wish[name] + step[name]) % size
            table[wish[name]] = name
            free -= 1
            if not free:
                break
    return table


def lookup_table(spark: SparkSession, shards: Sequence[str] | Mapping[str, int], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    names = sorted(shards)
    number = {name: i for i, name in enumerate(names)}
    claimed = ",".join(str(number[name]) for name in claim_slots(shards, size))
    named = F.array(*[F.lit(name) for name in names])
    return (
        spark.range(1)
        .select(F.posexplode(F.split(F.lit(claimed), ",")).alias("slot", "number"))
        .select("slot", F.get(named, F.col("number").cast("int")).alias("shard"))
    )


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    """The slot of a key: equal keys share it, and all null keys share one."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(size)).cast("int")


def assign_shards(
    rows: DataFrame, key: str, shards: Sequence[str] | Mapping[str, int], size: int = TABLE_SIZE, shard_column: str = "shard"
) -> DataFrame:
    """``rows`` with the name of each row's shard in ``shard_column``.

    Every row is kept once, repeated rows included, and equal keys go to the
    same shard. Null keys form one key of their own. A column that already has
    the name ``shard_column`` is replaced. Rows without a key of their own to
    spread by can pass any column that identifies them.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() != shard_column.lower()]
    slots = lookup_table(rows.sparkSession, shards, size)
    packed = rows.select(F.struct(*kept).alias("row"), slot_of(F.col(f"`{key}`"), size).alias("slot"))
    return packed.join(F.broadcast(slots), "slot").select("row.*", F.col("shard").alias(shard_column))

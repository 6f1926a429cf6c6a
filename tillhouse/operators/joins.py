"""Equi-joins from a large table, whose keys may be skewed, to a table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillhouse.functions.bitsets import bitset_mask
from tillhouse.functions.numeric import or_zero
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.sizing import (
    get_broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)

# A key is hot if it has at least this fraction of the rows, so a table has at most 500 hot keys.
HOT_KEY_SHARE = 0.002
MAX_SALTS = 4096

# The salt hashes only this many non-key columns, so that the rest can still be pruned from the scan.
SALT_COLUMNS = 3

# Keys per 64-bit Bloom filter mask in `sparse_lookup`. The false positive rate is about 1% at 4 and 50% at 32.
KEYS_PER_MASK, MAX_KEYS_PER_MASK = 4, 32
_MASK_BYTES = 64

_SALT, _SHARE = "_salt", "_share"

# Hot keys affect only partitioning, never the join result, so a stale cache entry is harmless.
_hot_key_cache: WeakKeyDictionary[SparkSession, dict[tuple[int, int], list[int]]] = (
    WeakKeyDictionary()
)
_HOT_KEY_CACHE_SIZE = 1000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` without sending all rows of a hot key to one task.

    The dimension is broadcast if it passes `fits_broadcast`. Otherwise hot keys are detected once per
    session, table and join key, and salted with a hash of the first non-key columns of `facts`. Predicate
    pushdown still applies to later filters, and `facts` may have any partitioning.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        source: The upstream table that supplies the keys of `facts`, if it is cheaper to scan for hot keys.
        tasks: The number of partitions for a salted 'inner' or 'left' join. If omitted, it is capped at
            the session's shuffle partitions, so the data each task sorts grows with `facts`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how!r} join")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)

    num_salts = min(max(shuffle_partitions(facts.sparkSession), tasks or 0), MAX_SALTS)
    key_hash = _key_hash(facts, dimension, keys)
    is_hot = key_hash.isin(
        _detect_hot_keys((source or facts).select(key_hash.alias("key")))
    )

    salt = F.when(is_hot, F.pmod(_row_hash(facts, keys), F.lit(num_salts))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    if tasks:
        # Spark raises a repartition that directly feeds a join to the session's shuffle partition count, which
        # can make each map task buffer all its rows. Renaming the column in between preserves `tasks`.
        salted = (
            facts.withColumn(_SHARE, salt)
            .repartition(tasks, *keys, _SHARE)
            .withColumnRenamed(_SHARE, _SALT)
        )
    else:
        salted = facts.withColumn(_SALT, salt)
    return salted.join(
        dimension.withColumn(_SALT, all_salts).hint("merge"), [*keys, _SALT], how
    ).drop(_SALT)


def sparse_lookup(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `lookup`, when `rows` has few rows per key and only a small fraction match `changes`.

    If `changes` is too large to broadcast, a Bloom filter of its keys is broadcast instead, as rows of
    bitmasks. Only rows that pass the filter are shuffled and joined; the rest are known to have no match.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how!r} join")
    if fits_broadcast(changes):
        return rows.join(F.broadcast(changes), list(keys), how)
    num_changes = changes.count()
    num_slots = min(
        num_changes // KEYS_PER_MASK + 1,
        get_broadcast_threshold(rows.sparkSession) // _MASK_BYTES,
    )
    if num_changes >= num_slots * MAX_KEYS_PER_MASK:
        return lookup(rows, changes, keys, how)

    key_hash = _key_hash(rows, changes, keys)
    slot = F.pmod(key_hash, F.lit(num_slots))
    first_bit, second_bit, third_bit = (
        bitset_mask(F.shiftright(key_hash, shift)) for shift in (46, 52, 58)
    )
    key_mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = changes.groupBy(slot.alias("_slot")).agg(
        F.bit_or(key_mask).alias("_mask")
    )
    with_masks = rows.withColumn("_slot", slot).join(
        F.broadcast(bloom_filter), "_slot", "left"
    )
    may_match = F.col("_mask").bitwiseAND(key_mask).eqNullSafe(key_mask)
    candidates, unmatched = (
        with_masks.where(condition).drop("_slot", "_mask")
        for condition in (may_match, ~may_match)
    )
    joined = candidates.join(changes.hint("merge"), list(keys), how)
    return (
        union_by_name([joined, unmatched]) if how in ("left", "left_anti") else joined
    )


def _key_hash(facts: DataFrame, dimension: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys as their common types, so that both sides agree even if one uses a narrower type."""
    common_schema = facts.select(*keys).union(dimension.select(*keys)).schema
    return F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )


def _detect_hot_keys(key_hashes: DataFrame) -> list[int]:
    session_cache = _hot_key_cache.setdefault(key_hashes.sparkSession, {})
    cache_key = key_hashes.semanticHash(), estimated_bytes(key_hashes)
    if (hot_keys := session_cache.get(cache_key)) is None:
        if len(session_cache) >= _HOT_KEY_CACHE_SIZE:
            session_cache.clear()
        hot_keys = session_cache[cache_key] = key_hashes.freqItems(
            ["key"], HOT_KEY_SHARE
        ).first()[0]
    return hot_keys


def _row_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the first atomic non-key columns for salting, falling back to the partition id if there are none."""
    non_key_columns = [
        field.name
        for field in facts.schema
        if field.name not in keys and isinstance(field.dataType, AtomicType)
    ]
    return (
        F.hash(*[F.col(f"`{name}`") for name in non_key_columns[:SALT_COLUMNS]])
        if non_key_columns
        else F.spark_partition_id()
    )


def semi_join(facts: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `facts` whose key exists in `members`, which may contain duplicate keys."""
    return lookup(facts, members.select(*keys).distinct(), keys, "left_semi")


def anti_join(facts: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `facts` whose key doesn't exist in `members`."""
    return lookup(facts, members.select(*keys).distinct(), keys, "left_anti")


def membership_flag(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column `flag` that is true if the key exists in `members`. `rows` must have few rows per key."""
    flagged_keys = members.select(*keys).distinct().withColumn(flag, F.lit(True))
    return rows.join(flagged_keys, list(keys), "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def attach_counts(
    entities: DataFrame, events: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a column `name` with the number of `events` rows that match each entity's key, or 0 if none do."""
    counts = events.groupBy(*keys).agg(F.count("*").alias(name))
    return entities.join(counts, list(keys), "left").withColumn(name, or_zero(name))

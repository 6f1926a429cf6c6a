"""Exact bitsets of integer ids, stored as one 64-bit mask per block of 64 consecutive ids.

Masks are merged with `bit_or` in a regular hash aggregate. For dense ids, a bitset-based distinct
count shuffles a fraction of the rows that `count_distinct` does, and it never shuffles more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numeric import as_column

_BLOCK_SHIFT = 6
BLOCK_SIZE = 1 << _BLOCK_SHIFT


def bitset_block_index(identifier: Column | str) -> Column:
    """Return the index of the block containing an id."""
    return F.shiftright(identifier, _BLOCK_SHIFT)


def bitset_mask(identifier: Column | str) -> Column:
    """Return a block mask with only this id's bit set."""
    offset = as_column(identifier).bitwiseAND(BLOCK_SIZE - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), offset)


def bitset_to_ids(block: Column | str, mask: Column | str) -> Column:
    """Decode a block's mask into an array of ids."""
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1)),
        lambda bit: F.getbit(mask, bit) == 1,
    )
    return F.transform(offsets, lambda bit: F.shiftleft(block, _BLOCK_SHIFT) + bit)

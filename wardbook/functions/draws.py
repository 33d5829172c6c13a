"""Deterministic, hash-based random values.

`rand(seed)` depends on partitioning, so a retried task could produce different values. These
functions instead hash the seed, the row key and a salt that distinguishes multiple random values
for the same row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import elt, lit, pmod, xxhash64

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudorandom bits for the row identified by `key_cols`."""
    return xxhash64(lit(seed).cast("bigint"), lit(salt), *key_cols, lit(salt))


def random_int_below(
    upper_bound: int | Column, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed bigint in `[0, upper_bound)`."""
    return pmod(random_bits(seed, salt, *key_cols), lit(upper_bound))


def random_number(
    low: int | Decimal,
    high: int | Decimal,
    scale: int,
    seed: int,
    salt: str,
    key_col: str,
) -> Column:
    """Return a uniformly distributed number in `[low, high]` with `scale` decimal places."""
    unscaled_low, unscaled_high = (
        int(Decimal(bound).scaleb(scale)) for bound in (low, high)
    )
    unscaled = unscaled_low + random_int_below(
        unscaled_high - unscaled_low + 1, seed, salt, key_col
    )
    return unscaled * lit(Decimal(1).scaleb(-scale)) if scale else unscaled


def random_choice(choices: Sequence[str], seed: int, salt: str, key_col: str) -> Column:
    """Select one of `choices` uniformly at random."""
    return elt(
        random_int_below(len(choices), seed, salt, key_col).cast("int") + 1,
        *map(lit, choices),
    )

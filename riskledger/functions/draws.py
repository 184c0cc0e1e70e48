"""Deterministic pseudorandom values.

Each value is a hash of the seed, a salt identifying its purpose, and the row key. Unlike ``rand``,
it is independent of partitioning and row order, so task retries produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_FRACTION_STEPS = 2**53


def random_int_below(
    limit: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, limit)``."""
    return pmod(xxhash64(lit(f"{seed}/{salt}"), *key_cols), lit(limit))


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed value in ``[0, 1)``."""
    return random_int_below(_FRACTION_STEPS, seed, salt, *key_cols) / _FRACTION_STEPS

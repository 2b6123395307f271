"""Deterministic random values derived from a seed and the row key, independent of partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 42


def seeded_hash(keys: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash per key. Different salts give independent values for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *map(as_column, keys))


def create_rng(hash_value: int) -> np.random.Generator:
    """Create a NumPy random generator seeded with a ``seeded_hash`` value."""
    return np.random.default_rng(int(hash_value) % 2**64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers. The result is unsigned."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)

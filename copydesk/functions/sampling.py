"""Deterministic sampling by key hash, stable across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

SEED = 12345
TRAIN, HOLDOUT = "train", "holdout"

_RESOLUTION = 1_000_000


def _hash_bucket(salt: str, keys: tuple[str, ...], n_buckets: int, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), lit(salt), *keys), lit(n_buckets))


def assign_split(*keys: str, holdout_fraction: float = 0.1, seed: int = SEED) -> Column:
    """Assign approximately the given fraction of keys to ``holdout`` and the rest to ``train``."""
    is_holdout = (
        _hash_bucket("side", keys, _RESOLUTION, seed) < holdout_fraction * _RESOLUTION
    )
    return when(is_holdout, HOLDOUT).otherwise(TRAIN)


def assign_fold(*keys: str, folds: int = 3, seed: int = SEED) -> Column:
    """Assign a zero-based cross-validation fold, independent of the train/holdout split."""
    return _hash_bucket("fold", keys, folds, seed).cast("int")

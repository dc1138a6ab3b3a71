"""Deterministic pseudorandom values derived from a secret salt.

A retried task produces the same values as the original attempt, which `rand()` does not guarantee.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_hash(salt: str, namespace: str, key: Column) -> Column:
    """Hash a key to 64 hex digits. Namespaces are independent; null keys share one digest."""
    if not salt:
        raise ValueError("masking needs a non-empty secret salt")
    return F.sha2(
        F.concat_ws(":", F.lit(f"{salt}:{namespace}"), key.cast("string")), 256
    )


def salted_bucket(salt: str, namespace: str, key: Column, num_buckets: int) -> Column:
    """Hash a key uniformly to a bucket from 0 to `num_buckets - 1`."""
    return F.pmod(F.xxhash64(salted_hash(salt, namespace, key)), num_buckets)

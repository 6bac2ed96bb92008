"""Deterministic train/test split based only on each row's key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, md5, substring, when


def is_training(*keys: str, tenths: int) -> Column:
    """Return whether a row is in the training set, which covers ``tenths`` of ten hash buckets.

    The keys are cast to strings, joined with colons and hashed with MD5; the first four hex digits
    modulo 10 determine the bucket. Unlike a seeded random split, the assignment is stable across
    repartitioning, task retries and the addition of other rows.
    """
    if not 0 <= tenths <= 10:
        raise ValueError(f"tenths must lie between 0 and 10, not {tenths}")
    digest = md5(concat_ws(":", *(col(key).cast("string") for key in keys)))
    return conv(substring(digest, 1, 4), 16, 10).cast("int") % 10 < tenths


def split_name(*keys: str, tenths: int) -> Column:
    """Label each row ``train`` or ``test`` according to ``is_training``."""
    return when(is_training(*keys, tenths=tenths), "train").otherwise("test")

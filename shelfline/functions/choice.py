"""Deterministic, hash-based weighted assignment."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**32


def weighted_choice(
    key_cols: Sequence[Column | str], weights: Mapping[str, float]
) -> Column:
    """Assign a label to each key, so that labels occur in proportion to their weights.

    The label depends only on a hash of the key, so it is unaffected by reruns, task retries and other rows.
    """
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"Weights must not be negative and one must be positive: {dict(weights)}"
        )
    key_hash = pmod(xxhash64(*key_cols), lit(_HASH_RANGE))
    upper_bounds = [
        _HASH_RANGE * cum_weight / total_weight
        for cum_weight in accumulate(weights.values())
    ]
    label_index = sum(
        ((key_hash >= bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    return lit(list(weights))[label_index]

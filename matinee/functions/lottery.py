"""Deterministic hash-based sampling that depends only on a seed and ``rating_id``.

Unlike ``rand(seed)``, the results are stable across repartitioning, input reordering and task
retries, and can be reproduced in any engine that supports MD5.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

from matinee.functions.stars import MIN_RATING, N_RATING_LEVELS, RATING_STEP

HASH_KEY_BITS = 32


def sampling_digest(seed: int) -> Column:
    """Return the MD5 hex digest of ``<seed>:<rating_id>``. Sampling selects the smallest digests."""
    return md5(concat(lit(f"{seed}:"), col("rating_id").cast("string")))


def sampling_key(seed: int) -> Column:
    """Return the leading 32 bits of the digest as a long, which is cheap to store and compare."""
    return conv(substring(sampling_digest(seed), 1, HASH_KEY_BITS // 4), 16, 10).cast(
        "long"
    )


def random_rating(seed: int) -> Column:
    """Return a pseudorandom rating drawn uniformly from the ten rating levels."""
    return sampling_key(seed) % N_RATING_LEVELS * RATING_STEP + MIN_RATING

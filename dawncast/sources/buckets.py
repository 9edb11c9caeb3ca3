"""Hash bucketing with self-describing bucket IDs, so tables need no layout metadata.

With ``n`` buckets, a power of two, a key maps to bucket ``n + hash mod n``. Each write chooses ``n`` based on its size.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

MAX_BUCKETS = 4096


def bucket_count(min_buckets: float) -> int:
    """Return the smallest power of two that is at least ``min_buckets``, capped at ``MAX_BUCKETS``."""
    return min(1 << (max(math.ceil(min_buckets), 1) - 1).bit_length(), MAX_BUCKETS)


def bucket_of(key: str, n_buckets: int = MAX_BUCKETS) -> Column:
    """Return each row's bucket ID, computed from the integer column ``key``."""
    return n_buckets + pmod(F.hash(col(key).cast("bigint")), lit(n_buckets))


def count_behind(bucket: int) -> int:
    """Return the bucket count of the write that produced ``bucket``."""
    return 1 << (bucket.bit_length() - 1)


def find_overlapping_buckets(
    stored_buckets: Collection[int], key_buckets: Collection[int]
) -> list[int]:
    """Return the stored buckets that may contain keys from ``key_buckets``, which are computed with ``MAX_BUCKETS``."""
    candidates = {
        n + bucket % n
        for n in set(map(count_behind, stored_buckets))
        for bucket in key_buckets
    }
    return sorted(candidates.intersection(stored_buckets))

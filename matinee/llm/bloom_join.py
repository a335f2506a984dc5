"""Bloom filter join that attaches sparse per-document results to a corpus without shuffling most unmatched rows.

Uses only built-in Spark functions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitwise_not,
    call_function,
    col,
    collect_list,
    conv,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from matinee.operators.joins import can_broadcast, skew_aware_join, union_by_name
from matinee.sources.scratch import stage

BITS_PER_KEY, MAX_PROBES = 16, 4
# Blocked Bloom filter of at most 32 MiB. Each page is a Spark bitmap, and all bits of a key share one 64-bit word.
PAGE_BITS, MAX_PAGES = 1 << 15, 1 << 13


def bloom_lookup(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to a staged ``table`` with :func:`skew_aware_join`, optimized for wide, mostly unmatched rows.

    If the table is too large to broadcast, a Bloom filter of its keys is sent instead. Only rows that pass the
    filter are shuffled and joined; the rest skip the shuffle, at the cost of scanning ``df`` twice. The false
    positive rate is 0.5% for up to 16 million keys, and about one third at 110 million.
    """
    if can_broadcast(table):
        return skew_aware_join(df, table, key)
    may_match = _bloom_might_contain(
        table, xxhash64(col(key).cast(df.schema[key].dataType))
    )
    return union_by_name(
        [skew_aware_join(df.filter(may_match), table, key), df.filter(~may_match)]
    )


def _bloom_might_contain(table: DataFrame, key_hash: Column) -> Column:
    """Build a Bloom filter of ``key_hash`` over ``table`` and return its membership predicate."""
    n_keys = max(table.count(), 1)
    n_pages = min(MAX_PAGES, math.ceil(n_keys * BITS_PER_KEY / PAGE_BITS))
    n_probes = min(MAX_PROBES, math.ceil(math.log(2) * n_pages * PAGE_BITS / n_keys))
    page = pmod(key_hash, lit(n_pages))
    word = pmod(F.hash(key_hash), lit(PAGE_BITS // 64))
    bits = [pmod(F.hash(key_hash, lit(probe)), lit(64)) for probe in range(n_probes)]

    set_bits_df = table.select(
        page.alias("id"),
        explode(array(*(64 * word + bit for bit in bits))).alias("bit"),
    )
    by_page = union_by_name([set_bits_df, table.sparkSession.range(n_pages)]).groupBy(
        "id"
    )
    pages_df = by_page.agg(bitmap_construct_agg("bit").alias("ones"))
    bloom = stage(
        pages_df.agg(sort_array(collect_list(struct("id", "ones"))).ones.alias("pages"))
    ).scalar()

    # Bitmaps are little-endian but hex parsing is big-endian. XORing a bit index with 56 reverses the byte order.
    stored_word = conv(F.hex(substr(bloom[page], 8 * word + 1, lit(8))), 16, -10).cast(
        "long"
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), bit.bitwiseXOR(56))
        for bit in bits
    )
    return (
        bitwise_not(stored_word).bitwiseAND(
            reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        )
        == 0
    )

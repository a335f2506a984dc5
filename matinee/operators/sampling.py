"""Exact, deterministic sampling of ratings: a fixed row count, or a fixed fraction of each rating quartile.

A sample consists of the rows with the smallest hash digests. Ranking them would send each stratum
through a single task, so the cutoff sample key is found by a search instead. Sampling is then a
row-level filter, and the ratings are never shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from matinee.functions import lottery
from matinee.functions.literals import double_sql
from matinee.operators.joins import repartition_small_scan
from matinee.operators.ranking import Distribution
from matinee.sources.scratch import stage, stage_compactly

QUARTILES = (0.25, 0.5, 0.75)
# Approximate limit on the number of sample key buckets per stratum in one search pass.
MAX_RANGES = 10_000
# The search uses fine-grained buckets within this many standard deviations of the expected cutoff.
SEARCH_DEVIATIONS = 4
LAST_TICKET = 2**lottery.HASH_KEY_BITS - 1


@dataclass(frozen=True)
class SplitSpec:
    """The fraction of ratings to hold out and the seed used to sample them."""

    share: float
    seed: int

    def __post_init__(self):
        if not 0 <= self.share <= 1:
            raise ValueError(f"A share must lie between 0 and 1, not {self.share}.")

    def quota(self, n_rows: int) -> int:
        """Return ``ceil(share * n_rows)`` without floating-point error."""
        return ceil(Fraction(str(self.share)) * n_rows)


def stage_with_sample_keys(ratings: DataFrame, *seeds: int) -> DataFrame:
    """Stage the ratings with a sample key column per seed, so rows are not rehashed on every pass."""
    key_cols = {_sample_key_column(seed): lottery.sampling_key(seed) for seed in seeds}
    return stage_compactly(
        repartition_small_scan(ratings, "rating_id").withColumns(key_cols)
    )


def mark_stratified_holdout(ratings: DataFrame, spec: SplitSpec) -> DataFrame:
    """Add ``stratum`` and flag exactly the requested fraction of each as ``held_out``. Requires sample keys.

    The strata are bounded by the distinct quartiles of the rating that exceed the lowest rating.
    """
    distribution = Distribution(ratings, "rating", "rating_id")
    quantiles = distribution.quantiles((0, *QUARTILES))
    breaks = sorted({quartile for quartile in quantiles[1:] if quartile > quantiles[0]})
    strata = _Strata(breaks, distribution.counts_between(breaks))
    held_out = _is_sampled(ratings, strata, spec.seed, spec.quota)
    return ratings.withColumns({"stratum": strata.number(), "held_out": held_out})


def draw_sample(ratings: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample with :func:`take_exact_sample`, staging only slightly more rows than the sample needs.

    The scan prefilters on a sample key bound that almost always yields enough rows, and raises it if not.
    """
    n_rows = ratings.count()
    key_col = _sample_key_column(seed)
    keyed = repartition_small_scan(ratings, "rating_id").withColumn(
        key_col, lottery.sampling_key(seed)
    )
    if size >= n_rows:
        return keyed
    expected_rows = max(size + SEARCH_DEVIATIONS * sqrt(abs(size)), 1)
    while True:
        max_key = min(ceil(expected_rows / max(n_rows, 1) * LAST_TICKET), LAST_TICKET)
        candidates = stage(keyed.filter(col(key_col) <= max_key))
        if candidates.count() >= size:
            return take_exact_sample(candidates, size, seed, max_key)
        expected_rows *= 2


def take_exact_sample(
    ratings: DataFrame, size: int, seed: int, max_key: int = LAST_TICKET
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer. Requires sample keys.

    For a given seed, a smaller sample is a subset of a larger one.
    """
    if size < 0:
        raise ValueError(f"A sample cannot have {size} rows.")
    single_stratum = _Strata([], [ratings.count()])
    return ratings.filter(
        _is_sampled(
            ratings, single_stratum, seed, lambda n_rows: min(size, n_rows), max_key
        )
    )


def _sample_key_column(seed: int) -> str:
    return f"ticket_{seed}".replace("-", "minus_")


@dataclass(frozen=True)
class _Strata:
    """Zero-indexed rating bins and their row counts. ``breaks`` holds the upper bounds of all but the last."""

    breaks: Sequence[float]
    sizes: Sequence[int]

    def pick(self, expressions: dict[int, str], default: str) -> Column:
        """Select the SQL expression for the row's stratum, falling back to ``default``."""
        *when_exprs, else_expr = (
            expressions.get(stratum_id, default)
            for stratum_id in range(len(self.sizes))
        )
        cases = [
            f"WHEN rating <= {double_sql(upper_bound)} THEN {sql}"
            for upper_bound, sql in zip(self.breaks, when_exprs)
        ]
        return expr(
            f"CASE {' '.join(cases)} ELSE {else_expr} END" if cases else else_expr
        )

    def number(self) -> Column:
        return self.pick(
            {stratum_id: str(stratum_id) for stratum_id in range(len(self.sizes))},
            "NULL",
        )


@dataclass(frozen=True)
class _Search:
    """Search state: the cutoff row is the ``rank``-th of the ``size`` rows with sample keys in ``low..high``."""

    rank: int
    size: int
    low: int = 0
    high: int = LAST_TICKET

    @property
    def is_settled(self) -> bool:
        """Whether the cutoff is the last row in the current range."""
        return self.rank == self.size

    def range_of(self, key_col: str) -> str:
        """Build SQL that splits ``low..high`` into buckets and returns the bucket index of ``key_col``.

        Sample keys are uniformly distributed, so buckets are narrow near the expected cutoff, with
        one catch-all bucket on either side. A wrong estimate only costs another pass.
        """
        spacing = (self.high - self.low + 1) / self.size
        margin = SEARCH_DEVIATIONS * sqrt(self.size) / 2
        lower = max(self.low + int((self.rank - margin) * spacing), self.low)
        upper = min(self.low + int((self.rank + margin) * spacing), self.high)
        bucket_width = (
            1 if 2 * margin <= MAX_RANGES else ceil((upper - lower + 1) / MAX_RANGES)
        )
        return f"""CASE WHEN {key_col} < {self.low} OR {key_col} > {self.high} THEN NULL
                        WHEN {key_col} < {lower} THEN -1 WHEN {key_col} > {upper} THEN -2
                        ELSE ({key_col} - {lower}) DIV {bucket_width} END"""

    def narrowed(self, buckets: Sequence[tuple[int, int, int]]) -> "_Search":
        """Narrow the search to the bucket containing the cutoff, given each bucket's (min key, max key, count)."""
        rank = self.rank
        for low, high, size in buckets:
            if rank <= size:
                return _Search(rank, size, low, high)
            rank -= size
        raise RuntimeError("The ratings changed while rows were being drawn from them.")


def _is_sampled(
    ratings: DataFrame,
    strata: _Strata,
    seed: int,
    quota: Callable[[int], int],
    max_key: int = LAST_TICKET,
) -> Column:
    """Build a predicate matching the ``quota(n)`` rows with the smallest digests in each stratum of ``n`` rows.

    The search takes one pass for millions of rows and two or three for trillions.
    """
    key_col = _sample_key_column(seed)
    stratum = strata.number().alias("stratum")
    searches = {
        stratum_id: _Search(quota(n), n, high=max_key)
        for stratum_id, n in enumerate(strata.sizes)
        if quota(n)
    }
    while bucket_exprs := {
        stratum_id: search.range_of(key_col)
        for stratum_id, search in searches.items()
        if not search.is_settled and search.low < search.high
    }:
        buckets = ratings.groupBy(
            stratum, strata.pick(bucket_exprs, "NULL").alias("range")
        )
        histograms = _group_by_stratum(
            buckets.agg(F.min(key_col), F.max(key_col), count("*"))
            .dropna()
            .drop("range")
        )
        searches |= {
            stratum_id: searches[stratum_id].narrowed(histograms[stratum_id])
            for stratum_id in bucket_exprs
        }

    predicates = {
        stratum_id: f"{key_col} <= {search.high}"
        for stratum_id, search in searches.items()
    }
    # Break ties at the cutoff sample key using the full digest.
    if tie_predicates := {
        stratum_id: f"{key_col} = {s.high}"
        for stratum_id, s in searches.items()
        if not s.is_settled
    }:
        tied = ratings.filter(strata.pick(tie_predicates, "false"))
        for stratum_id, candidates in _group_by_stratum(
            tied.select(stratum, lottery.sampling_digest(seed), "rating_id")
        ).items():
            excluded_ids = ", ".join(
                str(rating_id)
                for _, rating_id in candidates[searches[stratum_id].rank :]
            )
            predicates[stratum_id] += f" AND rating_id NOT IN ({excluded_ids})"
    return strata.pick(predicates, "false")


def _group_by_stratum(df: DataFrame) -> dict[int, list[tuple]]:
    """Collect a small DataFrame to the driver and group its sorted rows by the first column."""
    by_stratum = defaultdict(list)
    for stratum, *rest in sorted(df.collect()):
        by_stratum[stratum].append(tuple(rest))
    return by_stratum

"""Collinear chaining of template matches, with consistent slot bindings per chain.

Overlapping matched windows with the same document-to-item offset are merged into a *run*. A word insertion,
deletion or substitution ends the run. A *chain* links runs across such gaps, in the same order in both texts, and
represents one occurrence of the item. Slots are validated across the whole chain, so edits cannot hide a conflict.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from matinee.llm.templates import NAME
from matinee.llm.workers import Batches, Columns, map_batches

PAIR_KEY = ("excerpt", "item_id", "n_tokens")
CHAIN_SCHEMA = "excerpt decimal(30, 0), item_id long, n_tokens long, n_covered long, start long, end long"
CHAINS_PER_BATCH = 10_000


@dataclass(slots=True, eq=False)
class Run:
    """A contiguous match of item tokens ``[first, last)``, offset by ``shift`` tokens in the document.

    ``start`` and ``end`` are code point offsets in the document. Each entry in ``slots`` is a tuple of
    (item position, kind, item value, document value). ``n_covered`` is the number of tokens covered by the best
    chain ending at this run, and ``before`` is the previous run in that chain.
    """

    shift: int
    first: int
    last: int
    start: int
    end: int
    slots: set[tuple[int, int, int, int]]
    n_covered: int = 0
    before: "Run | None" = None

    @property
    def position(self) -> int:
        """Index of the run's first token in the document."""
        return self.first + self.shift

    def first_after(self, previous: "Run | None") -> int:
        """Return the item index of this run's first token that comes after ``previous`` in both texts."""
        return (
            max(self.first, previous.last, previous.last + previous.shift - self.shift)
            if previous
            else self.first
        )


def find_consistent_chains(
    matches_df: DataFrame, window_size: int, max_insertion: int
) -> DataFrame:
    """Return ``n_covered``, ``start`` and ``end`` for each excerpt-item chain with consistent slot bindings.

    ``matches_df`` holds the matched windows. Each task streams them, keeping only the runs of one excerpt-item
    pair in memory.
    """
    span_exprs = (
        "position - offset AS shift",
        "offset",
        "offset + length",
        "start",
        "end",
    )
    windows_df = matches_df.selectExpr(
        *PAIR_KEY, *span_exprs, "places", "kinds", "parameters", "values"
    )

    def iter_chain_rows(batches: Batches) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for pair, windows in groupby(rows, lambda row: row[: len(PAIR_KEY)]):
            runs = _merge_windows(
                Run(*row[len(PAIR_KEY) : -4], set(zip(*row[-4:]))) for row in windows
            )
            for chain in filter(
                _is_consistent, find_chains(runs, window_size, max_insertion)
            ):
                yield *pair, sum(
                    len(tokens) for _, tokens in _iter_run_coverage(chain)
                ), chain[0].start, chain[-1].end

    def process_partition(batches: Batches) -> Iterator[Columns]:
        return (
            list(map(list, zip(*rows)))
            for rows in batched(iter_chain_rows(batches), CHAINS_PER_BATCH)
        )

    return map_batches(
        windows_df.repartition(*PAIR_KEY).sortWithinPartitions(
            *PAIR_KEY, "shift", "offset"
        ),
        process_partition,
        CHAIN_SCHEMA,
    )


def _merge_windows(windows: Iterable[Run]) -> list[Run]:
    """Merge overlapping or adjacent windows into runs. Input must be sorted by shift and item offset."""
    runs = []
    for window in windows:
        if runs and runs[-1].shift == window.shift and window.first <= runs[-1].last:
            runs[-1].last, runs[-1].end = max(runs[-1].last, window.last), max(
                runs[-1].end, window.end
            )
            runs[-1].slots |= window.slots
        else:
            runs.append(window)
    return runs


def find_chains(
    runs: list[Run], window_size: int, max_insertion: int
) -> Iterator[list[Run]]:
    """Greedily yield chains from different parts of the document, starting with the highest item coverage.

    A run can follow another if it advances in both texts, overlaps it by fewer than ``window_size`` tokens, and the
    gap is at most ``max_insertion`` tokens longer in the document than in the item. Ties go to the earlier chain.
    """
    runs = sorted(runs, key=attrgetter("position", "first"))
    for index, run in enumerate(runs):
        run.n_covered = run.last - run.first
        for previous in runs[
            bisect_left(
                runs, run.shift - max_insertion, key=attrgetter("position")
            ) : index
        ]:
            first = run.first_after(previous)
            can_follow = (
                first < min(run.first + window_size, run.last)
                and run.shift - previous.shift <= max_insertion
            )
            if can_follow and previous.n_covered + run.last - first > run.n_covered:
                run.n_covered, run.before = (
                    previous.n_covered + run.last - first,
                    previous,
                )

    used_spans: list[tuple[int, int]] = []
    for run in sorted(runs, key=attrgetter("n_covered"), reverse=True):
        n_preceding = bisect_left(used_spans, (run.end, 0))
        chain = []
        min_start = used_spans[n_preceding - 1][1] if n_preceding else 0
        while run and run.start >= min_start:
            chain.append(run)
            run = run.before
        if chain:
            insort(used_spans, (chain[-1].start, chain[0].end))
            yield chain[::-1]


def _iter_run_coverage(chain: list[Run]) -> Iterator[tuple[Run, range]]:
    """Yield each run with the range of item tokens that it adds to the chain."""
    return (
        (run, range(run.first_after(previous), run.last))
        for previous, run in zip([None, *chain], chain)
    )


def _is_consistent(chain: list[Run]) -> bool:
    """Check that each item parameter binds to a single value and that distinct names bind to distinct values."""
    bindings = {
        slot[1:]
        for run, tokens in _iter_run_coverage(chain)
        for slot in run.slots
        if slot[0] in tokens
    }
    bound_names = [value for kind, _, value in bindings if kind == NAME]
    return len({(kind, param) for kind, param, _ in bindings}) == len(bindings) and len(
        set(bound_names)
    ) == len(bound_names)

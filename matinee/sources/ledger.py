"""Log-structured tables whose append and upsert cost scales with batch size rather than table size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import can_broadcast
from matinee.sources import files
from matinee.sources.small import small_frame
from matinee.sources.store import Store, TableVersion

MAX_FOLDERS = 16
# Compact a folder only once the newer folders add up to this fraction of its size.
REWRITE_SHARE = 0.25
# Entry numbers per parent folder. Paging avoids listing every entry to find the latest.
PAGE_LENGTH = 256
ENTRIES, MERGED = "entries", "merged"

MergeFunction = Callable[[DataFrame], DataFrame]


def make_sum_merge(key: str) -> MergeFunction:
    """Return a merge function for incremental totals that groups by ``key`` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in df.columns if column != key]
        return df.groupBy(key).agg(*sums)

    return sum_by_key


class LogStructuredTable:
    """A table stored as a log of numbered entries, each in its own immutable folder.

    An append-only table is the union of its entries. For a table with upserts, ``merge`` reduces that
    union to the current rows, for example by keeping the latest row per key. It must accept its own
    output because it is also used for compaction: when a read would span more than ``max_folders``
    folders, the small, recent ones are compacted into one, sorted by ``order`` if given.

    For a table much larger than its batches, set ``keys`` to the non-null columns that uniquely identify
    a row after ``merge``. Reads then merge only the affected rows while the changed keys can be broadcast.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        merge: MergeFunction = lambda df: df,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        max_folders: int = MAX_FOLDERS,
    ):
        self.name = name
        self.store = store
        self._schema = schema
        self._merge = merge
        self._keys = list(keys)
        self._order = list(order)
        self._max_folders = max_folders

    def next_number(self) -> int:
        """Return the last committed entry number plus one, or 0 if there are no entries."""
        return next((version.number + 1 for version in self._newest_first(ENTRIES)), 0)

    def post(self, entry_number: int, build: Callable[[], DataFrame]) -> None:
        """Commit ``build()`` as entry ``entry_number``. Idempotent: repeating a number is a no-op."""
        if entry_number < self.next_number():
            return
        self.store.save(
            self._page(ENTRIES, entry_number),
            self._merge(build()) if self._keys else build(),
            entry_number,
        )
        if len(folders := self._live_folders()) > self._max_folders:
            self._merge_recent(folders, entry_number)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        folders = self._live_folders()
        if not self._keys or not can_broadcast(
            (changes_df := self._rows(folders[1:])).select(self._keys)
        ):
            return self._merge(self._rows(folders))
        base_df = self._rows(folders[:1])
        matched_df, unmatched_df = (
            base_df.join(changes_df, self._keys, how)
            for how in ("left_semi", "left_anti")
        )
        return self._merge(changes_df.unionByName(matched_df)).unionByName(unmatched_df)

    def _merge_recent(self, folders: list[str], entry_number: int) -> None:
        sizes = [files.size(self.store.spark, folder) for folder in folders]
        start = 0
        while (
            start < self._max_folders - 1
            and sum(sizes[start + 1 :]) < REWRITE_SHARE * sizes[start]
        ):
            start += 1
        compacted_df = self._merge(self._rows(folders[start:]))
        compacted_df = (
            compacted_df.orderBy(self._order) if self._order else compacted_df
        )
        retained_paths = [
            folder.removeprefix(self.store.root) for folder in folders[:start]
        ]
        self.store.save(
            self._page(MERGED, entry_number),
            compacted_df,
            entry_number,
            origin={"follows": retained_paths},
        )

    def _page(self, kind: str, entry_number: int) -> str:
        return f"{self.name}/{kind}/{entry_number // PAGE_LENGTH:06d}"

    def _newest_first(self, kind: str) -> Iterator[TableVersion]:
        for page in reversed(
            files.list_names(self.store.spark, f"{self.store.root}/{self.name}/{kind}")
        ):
            yield from self.store.versions(f"{self.name}/{kind}/{page}")

    def _live_folders(self) -> list[str]:
        """Return the folders retained by the last compaction, its output, and newer entries, oldest first."""
        folders, compacted_through = [], -1
        if latest := next(self._newest_first(MERGED), None):
            folders = [
                *(
                    self.store.root + path
                    for path in self.store.origin_of(latest)["follows"]
                ),
                latest.path,
            ]
            compacted_through = latest.number
        newer_entries = takewhile(
            lambda entry: entry.number > compacted_through, self._newest_first(ENTRIES)
        )
        return [
            *folders,
            *reversed({entry.number: entry.path for entry in newer_entries}.values()),
        ]

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        return (
            spark.read.schema(self._schema).parquet(*folders)
            if folders
            else small_frame(spark, [], self._schema)
        )

"""Measure term-frequency divergence between the sources of each language, using run-length encoded columns.

A *group* is a (language, source) pair. It has a smoothed relative frequency, or *share*, for every common term of
its language, and the divergence of two groups is the L1 distance between their shares. The vocabulary is
hash-partitioned into blocks of bounded size. Within a block, terms are reordered so that equal counts are adjacent,
and each group's column of shares is run-length encoded. Groups are then compared directly on the encoded runs,
in tiles of a few sources each.

Shares are fixed-point integers (parts per billion), so results do not depend on summation order.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, row_number

from matinee.llm.characters import shift_array, to_utf8_bytes
from matinee.llm.run_lengths import Runs, l1_distances, encode_columns
from matinee.llm.workers import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
    rebatch_by_group,
)
from matinee.operators.joins import (
    choose_partition_count,
    skew_aware_join,
    union_by_name,
)
from matinee.sources.scratch import stage

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
SHARE_SCALE = 1_000_000_000
# Bytes of text over which a task pre-aggregates term counts before the shuffle.
COUNTED_BYTES = 16 << 20
# Approximate number of nonzero counts per vocabulary block, and of sources per panel (a tile has two panels).
BLOCK_CELLS = 1 << 17
PANEL_SOURCES = 64

GROUP = ("lang", "source")
TILE = ("lang", "block", "first_panel", "second_panel")


class TermProfiles(NamedTuple):
    """Sparse representation of each group's term shares over the vocabulary of its language.

    ``cells`` has one row per term that a group uses: ``lang``, ``source``, ``term``, the group's ``share`` and the
    language-wide ``lang_share``. ``groups`` has one row per group: its default ``share`` for unseen terms, and
    the ``n_sources`` and ``n_cells`` counts of its language.
    """

    cells: DataFrame
    groups: DataFrame


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Report how each group in ``docs`` (``text``, ``lang``, ``source``) differs from the others in its language.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. ``part`` is ``pair`` for
    rows from :func:`compute_pairwise_divergences` and ``term`` for rows from :func:`find_distinctive_terms`. Ranks
    start at 1 within each group and part, ordered by descending value with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string, and duplicate rows count as separate documents.
    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    profiles = build_term_profiles(docs, min_documents, smoothing)
    parts = {
        "pair": compute_pairwise_divergences(run_length_encode_profiles(profiles)),
        "term": find_distinctive_terms(profiles, top_terms),
    }
    report = union_by_name(
        df.withColumn("part", lit(part)) for part, df in parts.items()
    )
    return report.select(*GROUP, "part", "item", "value", "rank")


def build_term_profiles(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING
) -> TermProfiles:
    """Compute term shares, keeping the ``V`` terms per language that occur in at least ``min_documents`` documents.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A term accounting for ``n``
    of the ``N`` retained occurrences has the share ``1 + floor(1e9 * (n + smoothing) / (N + smoothing * V))``.
    """
    if smoothing < 1:
        raise ValueError(
            "The smoothing must be at least 1, or a group without terms would have no shares."
        )
    normalized_docs = docs.select(
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in (*GROUP, "text")
        )
    )
    term_counts = stage(_common_terms(normalized_docs, min_documents))

    group_aggs = (
        expr("count(term) AS n_cells"),
        expr("count_if(is_first) AS n_terms"),
        F.sum("n").alias("total"),
    )
    group_totals = stage(
        union_by_name([term_counts, normalized_docs.select(*GROUP, lit(0).alias("n"))])
        .groupBy(*GROUP)
        .agg(*group_aggs)
    )
    lang_totals = group_totals.groupBy("lang").agg(
        count("*").alias("n_sources"),
        F.sum("n_cells").alias("n_cells"),
        F.sum("n_terms").alias("n_terms"),
        F.sum("total").alias("lang_total"),
    )
    groups = stage(
        skew_aware_join(group_totals.select(*GROUP, "total"), lang_totals, "lang")
    )

    def compute_share(count_expr: str, total_expr: str) -> Column:
        numerator = f"({count_expr} + {smoothing:d}L)"
        denominator = f"greatest({total_expr} + {smoothing:d} * n_terms, 1)"
        scaled_long = f"try_multiply({numerator}, {SHARE_SCALE})"
        scaled_decimal = f"cast({numerator} AS decimal(20)) * {SHARE_SCALE}"
        return expr(
            f"1 + coalesce({scaled_long} div {denominator}, {scaled_decimal} div {denominator})"
        )

    share_cols = compute_share("n", "total").alias("share"), compute_share(
        "lang_n", "lang_total"
    ).alias("lang_share")
    return TermProfiles(
        skew_aware_join(term_counts, groups, *GROUP).select(
            *GROUP, "term", *share_cols
        ),
        groups.select(
            *GROUP, compute_share("0", "total").alias("share"), "n_sources", "n_cells"
        ),
    )


def _common_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count each common term per group (``n``) and language (``lang_n``). ``is_first`` marks one row per language and term.

    Counts are pre-aggregated, so even a very frequent term shuffles only one row per group and text slice.
    """
    partial_counts = map_batches(
        docs,
        _count_terms,
        "lang string, source string, term string, n long, n_docs long",
    )
    repartitioned = partial_counts.repartition(
        choose_partition_count(docs), "lang", "term"
    )
    counts = repartitioned.groupBy(*GROUP, "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )
    term_window = Window.partitionBy("term", "lang")
    lang_stats = {
        "lang_n": F.sum("n").over(term_window),
        "n_docs": F.sum("n_docs").over(term_window),
        "is_first": col("source") == F.min("source").over(term_window),
    }
    return (
        counts.withColumns(lang_stats)
        .filter(col("n_docs") >= min_documents)
        .drop("n_docs")
    )


def _count_terms(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, "text", COUNTED_BYTES):
        terms, row_ids = _terms(batch["text"])
        n_distinct = len(terms.dictionary)
        lang_ids, source_ids = (
            batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in GROUP
        )
        _, first_rows, group_ids = np.unique(
            lang_ids * len(batch) + source_ids, return_index=True, return_inverse=True
        )

        row_term_keys, counts = np.unique(
            row_ids * n_distinct + terms.indices.to_numpy(), return_counts=True
        )
        row_ids, term_ids = np.divmod(row_term_keys, n_distinct)
        group_term_keys, cell_ids, n_docs = np.unique(
            group_ids[row_ids] * n_distinct + term_ids,
            return_inverse=True,
            return_counts=True,
        )
        group_ids, term_ids = np.divmod(group_term_keys, n_distinct)
        group_cols = [batch[name].take(first_rows[group_ids]) for name in GROUP]
        yield *group_cols, terms.dictionary.take(term_ids), np.bincount(
            cell_ids, counts
        ).astype(np.int64), n_docs


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts into terms and their row indices. All delimiters are ASCII, so the bytes need no decoding."""
    encoded = to_utf8_bytes(texts)
    content = np.frombuffer(b" ".join([*encoded, b""]).lower(), np.uint8)
    in_term = (content >= ord("a")) & ((content <= ord("z")) | (content > 127))
    starts, ends = np.flatnonzero(in_term != shift_array(in_term)).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(content[in_term])
    )
    n_terms = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded)]))
    )
    return terms.dictionary_encode(), np.repeat(np.arange(len(encoded)), n_terms)


def run_length_encode_profiles(
    profiles: TermProfiles, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Run-length encode each group's shares per vocabulary ``block``, as arrays of run ``ends`` and ``values``."""
    n_blocks = expr(f"1 + n_cells div {block_cells:d}")
    groups = profiles.groups.withColumn("n_blocks", n_blocks)
    cells = skew_aware_join(profiles.cells, groups.select(*GROUP, "n_blocks"), *GROUP)
    block_rows = union_by_name(
        [
            cells.selectExpr(
                *GROUP, "term", "share", "pmod(xxhash64(term), n_blocks) AS block"
            ),
            groups.selectExpr(
                *GROUP,
                "n_sources",
                "share",
                "explode(sequence(0, n_blocks - 1)) AS block",
            ),
        ]
    )
    sorted_blocks = block_rows.repartition("lang", "block").sortWithinPartitions(
        "block", "lang"
    )
    schema = "lang string, source string, block long, n_sources long, ends array<long>, values array<long>"
    return map_batches(sorted_blocks, _encode_blocks, schema)


def _encode_blocks(batches: Batches) -> Iterator[Columns]:
    for batch, bounds in rebatch_by_group(batches, ["lang", "block"]):
        for block in (batch[start:end] for start, end in pairwise(bounds)):
            groups = block.filter(block["term"].is_null()).sort_by("source")
            cells = block.filter(block["term"].is_valid())
            term_ids = cells["term"].dictionary_encode().indices
            group_ids = pc.index_in(cells["source"], groups["source"])
            encoded_columns = encode_columns(
                *map(np.asarray, (term_ids, group_ids, cells["share"], groups["share"]))
            )
            yield *groups.select([*GROUP, "block", "n_sources"]).columns, *map(
                list, zip(*encoded_columns)
            )


def compute_pairwise_divergences(
    encoded_profiles: DataFrame, panel_sources: int = PANEL_SOURCES
) -> DataFrame:
    """Compute the L1 distance between the shares of each group and every other source (``item``) in its language.

    ``value`` is 0 if the language has no common terms. The input comes from :func:`run_length_encode_profiles`.
    """
    n_panels = f"1 + (n_sources - 1) div {panel_sources:d}"
    replicated = encoded_profiles.selectExpr(
        "*",
        f"pmod(xxhash64(source), {n_panels}) AS panel",
        f"explode(sequence(0, {n_panels} - 1)) AS partner",
    )
    tiles = replicated.selectExpr(
        "*",
        "least(panel, partner) AS first_panel",
        "greatest(panel, partner) AS second_panel",
    )
    sorted_tiles = tiles.repartition(*TILE).sortWithinPartitions(
        *TILE, "panel", "source"
    )
    partial_distances = map_batches(
        sorted_tiles,
        _compare_tiles,
        "lang string, one string, other string, value long",
    )
    pair_distances = partial_distances.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    return _rank_within_group(
        pair_distances.selectExpr(
            "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
        )
    )


def _compare_tiles(batches: Batches) -> Iterator[Columns]:
    """Compute the L1 distance from each column in a tile's first panel to every later column in its second panel."""
    for batch, bounds in rebatch_by_group(batches, TILE):
        for tile in (batch[start:end] for start, end in pairwise(bounds)):
            runs = [
                Runs(*(np.asarray(field.values) for field in fields))
                for fields in zip(tile["ends"], tile["values"])
            ]
            left_rows, right_rows = (
                np.flatnonzero(pc.equal(tile["panel"], tile[panel_col]))
                for panel_col in TILE[-2:]
            )
            for left in left_rows:
                if len(later_rows := right_rows[right_rows > left]):
                    group = tile.select(GROUP).take(np.full(len(later_rows), left))
                    distances = l1_distances(
                        runs[left], [runs[right] for right in later_rows]
                    )
                    yield *group.columns, tile["source"].take(later_rows), distances


def find_distinctive_terms(
    profiles: TermProfiles, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return each group's top terms (``item``), ranked by how far their share exceeds the language's (``value``)."""
    overrepresented = profiles.cells.selectExpr(
        *GROUP, "term AS item", "share - lang_share AS value"
    ).filter("value > 0")
    return _rank_within_group(overrepresented).filter(col("rank") <= top_terms)


def _rank_within_group(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "rank",
        row_number().over(Window.partitionBy(*GROUP).orderBy(desc("value"), "item")),
    )

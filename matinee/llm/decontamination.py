"""Detect benchmark items in a corpus, including copies with different numbers, names and units.

Documents and items are split into token windows, with those parameters replaced by typed placeholders,
and joined on the window hash. :mod:`matinee.llm.chaining` chains the matching windows across edits.
A chain is valid only if its slots are consistent: each name, unit or quantity in the item maps to the same
value in every window, and distinct names stay distinct. Because names are detected by capitalization,
the windows are also joined verbatim, which catches copies that differ in letter case.

The windows that a document shares with the benchmark form its *excerpt*. Excerpts are deduplicated before
alignment, so a passage common to many documents and many items does not cause a many-to-many join explosion.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    min_by,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from matinee.llm.bloom_join import bloom_lookup
from matinee.llm.chaining import PAIR_KEY, find_consistent_chains
from matinee.llm.characters import Characters, concat_ranges, shift_array
from matinee.llm.templates import (
    NUMBER,
    PRONOUN,
    WORD,
    Tokens,
    token_offsets,
    tokenize_plain,
    hash_ranges,
    iter_token_chunks,
    tokenize_template,
)
from matinee.llm.workers import Batches, Columns, map_batches, slice_text_batches
from matinee.operators.joins import skew_aware_semi_join, skew_aware_join, union_by_name
from matinee.sources.scratch import stage

# A Bloom filter of the item windows drops nearly all non-matching windows before the join. It is broadcast
# and capped at 32 MiB; a benchmark too large for that cap only raises the false positive rate.
FILTER_BITS_PER_WINDOW = 64
MAX_FILTER_BITS = 1 << 28
FILTER_PROBE_SHIFTS = (0, 18, 36)

ITEM_WINDOW_SCHEMA = (
    "item_id long, template boolean, hash long, offset long, length long, n_tokens long, "
    "places array<long>, kinds array<tinyint>, parameters array<long>"
)
DOCUMENT_WINDOW_SCHEMA = "doc_id long, template boolean, hash long, position long, start long, end long, values array<long>"
WINDOW_KEY = ("hash", "template")
MATCH_COLUMNS = (
    "item_id",
    "reparameterized",
    "coverage",
    "origin + start AS start",
    "origin + end AS end",
)


class MatchCriteria(NamedTuple):
    """Thresholds for how much of an item a document must contain to count as a match.

    A window spans ``window`` tokens, or the whole item if it is shorter. A window with fewer than ``min_words``
    non-placeholder tokens would match any list of numbers, so its length is doubled until it has enough.
    Matching windows must cover ``min_tokens`` tokens or the fraction ``nearly_all`` of the item, whichever is
    smaller. For a reparameterized match, a single chain must meet that threshold and also cover the fraction
    ``min_template``. A chain may skip up to ``max_insertion`` inserted tokens.
    """

    window: int = 8
    min_words: int = 3
    min_tokens: int = 13
    nearly_all: float = 0.8
    min_template: float = 0.5
    max_insertion: int = 64


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per matching pair of document (``doc_id``, ``text``) and item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``reparameterized`` (more of the item matches as a template
    than verbatim), ``coverage`` (the fraction of the item matched), and ``start`` and ``end`` (the code point
    offsets spanning the matches). Null or empty texts, items reported by :func:`find_unmatchable_items` and
    documents with a null id never match. Rows with the same id are treated as one document or item. Texts are
    never truncated, extra columns are ignored, and empty input produces empty output.
    """
    doc_excerpts, matches = _match_excerpts(docs, benchmark, evidence)
    return (
        skew_aware_join(doc_excerpts, matches, "excerpt")
        .filter("coverage IS NOT NULL")
        .selectExpr("doc_id", *MATCH_COLUMNS)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best :func:`find_contamination` match for each row of ``docs``.

    The best match has the highest coverage, with ties broken by the lowest ``item_id``.
    """
    report = skew_aware_join(
        docs.select("doc_id"), _find_best_matches(docs, benchmark, evidence), "doc_id"
    )
    return report.fillna({"contaminated": False, "n_items": 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is flagged by :func:`find_contamination`, leaving the rest unchanged."""
    contaminated_ids = _find_best_matches(docs, benchmark, evidence).select(
        "doc_id", "contaminated"
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("doc"))
    return (
        bloom_lookup(keyed_docs, contaminated_ids, "doc_id")
        .filter("contaminated IS NULL")
        .select("doc.*")
    )


def find_unmatchable_items(
    benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items with too few words to be detected once reparameterized.

    ``found_as_spelled`` indicates whether the item can still be detected verbatim.
    """

    def select_short_items(batches: Batches) -> Iterator[Columns]:
        for batch, plain_tokens, template_tokens in _tokenize_items(batches):
            word_counts = [
                np.bincount(tokens.row[tokens.kind == WORD], minlength=len(batch))
                for tokens in (plain_tokens, template_tokens)
            ]
            short_rows = np.flatnonzero(word_counts[1] < evidence.min_words)
            yield *batch.take(short_rows).columns, word_counts[0][
                short_rows
            ] >= evidence.min_words

    schema = "item_id long, text string, found_as_spelled boolean"
    return map_batches(benchmark.select("item_id", "text"), select_short_items, schema)


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria
) -> DataFrame:
    doc_excerpts, matches = _match_excerpts(docs, benchmark, evidence)
    best_match = min_by(
        struct(*matches.drop("excerpt").columns), struct(-col("coverage"), "item_id")
    )
    best_per_excerpt = matches.groupBy("excerpt").agg(
        count("*").alias("n_items"), best_match.alias("match")
    )
    matched_docs = skew_aware_join(
        doc_excerpts,
        best_per_excerpt.select("excerpt", "n_items", "match.*"),
        "excerpt",
    ).filter("n_items IS NOT NULL")
    return stage(
        matched_docs.selectExpr(
            "doc_id", "true AS contaminated", "n_items", *MATCH_COLUMNS
        )
    )


def _match_excerpts(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``excerpt`` key and ``origin`` offset, and the items that each excerpt matches."""
    items = benchmark.select("item_id", "text")
    item_windows = stage(
        map_batches(items, partial(_build_item_windows, evidence), ITEM_WINDOW_SCHEMA)
    )
    counts_by_length = dict(item_windows.groupBy("length").count().collect())
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, sum(counts_by_length.values()))
    )

    valid_docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    doc_windows = stage(
        map_batches(
            valid_docs,
            partial(_build_document_windows, evidence, sorted(counts_by_length), bloom),
            DOCUMENT_WINDOW_SCHEMA,
        )
    )
    shared_windows = stage(
        _add_excerpt_keys(
            skew_aware_semi_join(
                doc_windows, item_windows.select(*WINDOW_KEY).distinct(), *WINDOW_KEY
            )
        )
    )
    excerpts = shared_windows.drop("doc_id", "origin").distinct()
    hits = skew_aware_join(excerpts, item_windows, *WINDOW_KEY, probe=shared_windows)
    matches = stage(_filter_by_coverage(hits, evidence))
    return shared_windows.select("doc_id", "excerpt", "origin").distinct(), matches


def _add_excerpt_keys(windows: DataFrame) -> DataFrame:
    """Make offsets relative to each document's first window (``origin``) and add the windows' digest as ``excerpt``."""
    per_doc = Window.partitionBy("doc_id")
    first_positions = [
        F.min(when(col("template") == is_template, col("position"))).over(per_doc)
        for is_template in (True, False)
    ]
    origin = F.min("start").over(per_doc)
    relative_windows = windows.withColumns(
        {
            "position": col("position")
            - when(col("template"), first_positions[0]).otherwise(first_positions[1]),
            "start": col("start") - origin,
            "end": col("end") - origin,
            "origin": origin,
        }
    )
    digest = xxhash64(*windows.drop("doc_id").columns).cast("decimal(20)")
    return relative_windows.withColumn("excerpt", F.sum(digest).over(per_doc))


def _filter_by_coverage(hits: DataFrame, evidence: MatchCriteria) -> DataFrame:
    """Keep excerpt-item pairs with enough coverage, from either one template chain or all verbatim hits combined."""
    span_aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    is_template = col("template")
    covered_offsets = array_distinct(
        flatten(collect_set(expr("sequence(offset, offset + length - 1)")))
    )
    verbatim_matches = (
        hits.filter(~is_template)
        .groupBy(*PAIR_KEY, "template")
        .agg(size(covered_offsets).alias("n_covered"), *span_aggs)
    )
    chains = find_consistent_chains(
        hits.filter(is_template), evidence.window, evidence.max_insertion
    )

    coverage = col("n_covered") / col("n_tokens")
    candidates = union_by_name(
        [
            verbatim_matches,
            chains.filter(coverage >= evidence.min_template).withColumn(
                "template", lit(True)
            ),
        ]
    )
    matches = candidates.filter(
        (col("n_covered") >= evidence.min_tokens) | (coverage >= evidence.nearly_all)
    )
    return matches.groupBy("excerpt", "item_id").agg(
        max_by(is_template, struct(coverage, ~is_template)).alias("reparameterized"),
        F.max(coverage).alias("coverage"),
        *span_aggs,
    )


def _tokenize_items(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, Tokens, Tokens]]:
    """Yield each slice of items with its plain tokens and its template tokens."""
    for batch in slice_text_batches(batches, "text"):
        text = Characters.of(batch["text"])
        plain_tokens = tokenize_plain(text)
        yield batch, plain_tokens, tokenize_template(text, plain_tokens)


def _build_item_windows(evidence: MatchCriteria, batches: Batches) -> Iterator[Columns]:
    for batch, *tokenizations in _tokenize_items(batches):
        for is_template, tokens in zip((False, True), tokenizations):
            canonical = tokens.canonical()
            bounds = token_offsets(tokens, len(batch))
            starts, ends = _expand_windows_to_min_words(tokens, bounds, evidence)
            rows = tokens.row[starts]
            positions = np.arange(len(canonical)) - bounds[tokens.row]

            # Equal numbers are the same parameter only if they quantify the same thing, as given by the next token.
            lacks_unit = (tokens.row != shift_array(tokens.row, -1)) | (
                shift_array(tokens.kind, -1) == NUMBER
            )
            unit_keys = np.where(
                lacks_unit, positions.view(np.uint64), shift_array(canonical, -1)
            )
            parameters = tokens.value + unit_keys * (tokens.kind == NUMBER)
            slot_fields = (
                positions,
                tokens.kind.view(np.int8),
                parameters.view(np.int64),
            )
            yield [
                batch["item_id"].take(rows),
                np.full(len(rows), is_template),
                hash_ranges(canonical, starts, ends).view(np.int64),
                positions[starts],
                ends - starts,
                np.diff(bounds)[rows],
                *(
                    _collect_slot_values(tokens, starts, ends - starts, values)
                    for values in slot_fields
                ),
            ]


def _expand_windows_to_min_words(
    tokens: Tokens, bounds: np.ndarray, evidence: MatchCriteria
) -> np.ndarray:
    """Return the start and end offsets of item windows, doubling each within its item until it has enough words.

    Doubled windows are aligned to a multiple of half their length, so even a long list of numbers yields only a few.
    """
    cumulative_words = _cumulative_word_counts(tokens)
    length = evidence.window
    starts = np.arange(len(tokens.row))
    spans = [np.empty((2, 0), int)]
    while len(starts):
        item_starts = bounds[tokens.row[starts]]
        item_ends = bounds[tokens.row[starts] + 1]
        ends = np.minimum(starts + length, item_ends)
        starts = np.maximum(ends - length, item_starts)
        has_min_words = (
            cumulative_words[ends] - cumulative_words[starts] >= evidence.min_words
        )
        spans.append(np.stack([starts, ends])[:, has_min_words])
        can_grow = ~has_min_words & (item_ends - item_starts > length)
        starts = (starts - (starts - item_starts) % length)[can_grow]
        length = 2 * length
    return np.unique(np.hstack(spans), axis=1)


def _cumulative_word_counts(tokens: Tokens) -> np.ndarray:
    return np.append(0, np.cumsum(tokens.kind == WORD))


def _build_document_windows(
    evidence: MatchCriteria, lengths: Sequence[int], bloom: Broadcast, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, "text"):
        for is_template, tokens, positions, n_overlap in iter_token_chunks(
            batch["text"], overlap=max(lengths, default=1)
        ):
            canonical = tokens.canonical()
            text_ends = token_offsets(tokens, len(batch))[tokens.row + 1]
            for length, starts in zip(
                lengths, _candidate_window_starts(tokens, lengths, evidence)
            ):
                starts = starts[
                    (starts + length > n_overlap)
                    & (starts + length <= text_ends[starts])
                ]
                if not len(starts):
                    continue
                hashes = hash_ranges(canonical, starts, starts + length).view(np.int64)
                starts, hashes = _apply_bloom_filter(bloom.value, starts, hashes)
                yield [
                    batch["doc_id"].take(tokens.row[starts]),
                    np.full(len(starts), is_template),
                    hashes,
                    positions[starts],
                    tokens.start[starts],
                    tokens.end[starts + length - 1],
                    _collect_slot_values(
                        tokens,
                        starts,
                        np.full(len(starts), length),
                        tokens.value.view(np.int64),
                    ),
                ]


def _candidate_window_starts(
    tokens: Tokens, lengths: Sequence[int], evidence: MatchCriteria
) -> Iterator[np.ndarray]:
    """Yield candidate starts per length. A doubled window must contain a window with too few words, which is rare."""
    cumulative_words = _cumulative_word_counts(tokens)
    sparse_starts = np.flatnonzero(
        cumulative_words[evidence.window :] - cumulative_words[: -evidence.window]
        < evidence.min_words
    )
    for length in lengths:
        n_candidates = np.minimum(
            np.diff(sparse_starts, prepend=-1), length - evidence.window + 1
        )
        yield (
            concat_ranges(sparse_starts + 1 - n_candidates, n_candidates)
            if length > evidence.window
            else np.arange(len(tokens.row))
        )


def _apply_bloom_filter(
    bloom: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and hashes of the windows that pass the Bloom filter."""
    for shift in FILTER_PROBE_SHIFTS:
        bit = (hashes >> shift) & (64 * len(bloom) - 1)
        passing = np.flatnonzero((bloom[bit >> 6] >> (bit & 63)) & 1)
        starts, hashes = starts[passing], hashes[passing]
    return starts, hashes


def _collect_slot_values(
    tokens: Tokens, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Collect the slot ``values`` of each window. Pronouns are excluded because "her" can map to "him" or "his"."""
    token_indices = concat_ranges(starts, lengths)
    is_slot = ~np.isin(tokens.kind[token_indices], (WORD, PRONOUN))
    offsets = np.concatenate([[0], np.cumsum(is_slot)[np.cumsum(lengths) - 1]])
    return pa.ListArray.from_arrays(offsets, values[token_indices[is_slot]])


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    n_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_WINDOW << n_windows.bit_length())
    probes = [
        shiftright("hash", shift).bitwiseAND(n_bits - 1)
        for shift in FILTER_PROBE_SHIFTS
    ]
    bits = item_windows.select(explode(array(*probes)).alias("bit"))
    nonzero_words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset

"""Deobfuscate words disguised by leetspeak, inserted spacing or repeated characters.

The text is modeled as the output of a noisy channel. Each character has a few weighted arcs: keep it,
substitute a lookalike letter, or delete it. Viterbi decoding finds the most likely path through this
lattice under the channel model and a character-level language model trained on the corpus.
The language model resets at each word boundary, so unambiguous spans need no decoding and ambiguous
spans are decoded in vectorized batches.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.characters import (
    NOTHING,
    SYMBOL_BITS,
    Characters,
    TextChunk,
    hash_ngrams,
    ngram_mask,
    pieces,
    concat_ranges,
    rewrite_texts,
    shift_array,
    symbols,
    pack_char_ngrams,
)
from matinee.llm.workers import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
)

# The model interpolates n-grams of these orders. Their counts share one fixed-size hash table.
ORDERS = (1, 2, 3, 5)
TABLE_BITS = 22
SMOOTHING = 2.0

# Leetspeak substitutions from digits and symbols to letters, and the symbols that are also punctuation.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
PUNCTUATION = "!|+"

# Channel costs, as negative log probabilities (natural log).
READ_LOOKALIKE = 1.0
KEEP_LOOKALIKE = 4.0
READ_PUNCTUATION = 6.0
DROP_SPACING = 1.0
DROP_SEPARATOR = 5.0
DROP_SPACE = 6.0
DROP_REPEAT = 1.0
KEEP_THIRD = 4.0
KEEP_STUTTER = 1.0
DROP_DOUBLE = 8.0
# Maximum number of characters between the letters of a spaced-out word.
WIDEST_SPACING = 8
# Model cost thresholds. A space may be deleted if ending the word there costs more than the first. A double
# letter may be collapsed if its second letter and the next character together cost more than the second.
UNLIKELY_END, UNLIKELY_DOUBLE = 4.5, 7.0

KEEP, DROP, FIRST_READING, N_ARCS = 0, 1, 2, 4
# Longer spans are decoded in chunks of this size. Each chunk overlaps its neighbours by enough for the
# Viterbi paths to converge, so the model never resets at a character whose output is used.
STRETCH_CHARS, RUN_ON_CHARS = 256, 48
STRETCHES_AT_ONCE = 1 << 13
HISTORY_BITS = SYMBOL_BITS * (ORDERS[-1] - 1)

_READINGS = np.array(
    [
        list(map(ord, LOOKALIKES.get(chr(code), "").ljust(2, "\0")))
        for code in range(128)
    ]
)


class CharacterModel(NamedTuple):
    """Hashed counts of within-word n-grams and their histories. Takes 16 MiB regardless of corpus size."""

    counts: np.ndarray

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each packed n-gram's last symbol, or 0 between words."""
        probability = 1 / (1 << SYMBOL_BITS)
        for order in ORDERS:
            ngram_count, history_count = map(self.counts.take, _cells(grams, order))
            probability = (
                np.minimum(ngram_count, history_count, dtype=float)
                + SMOOTHING * probability
            ) / (history_count + SMOOTHING)
        return -np.log(probability) * (grams != 0)


def _cells(grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets for the last ``order`` symbols of each n-gram and for their history."""
    suffix = grams & ngram_mask(order)
    return hash_ngrams(suffix, 2 * order, TABLE_BITS), hash_ngrams(
        suffix >> SYMBOL_BITS, 2 * order + 1, TABLE_BITS
    )


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Count the n-grams in ``text``. Counts are discounted by one so an occurrence is not evidence for itself."""

    def count_batch_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            chunks = (
                chunk
                for batch_slice in slice_text_batches([batch], "text")
                for chunk in pieces(batch_slice["text"])
            )
            yield reduce(_merge_ngram_counts, map(_count_ngrams, chunks))

    def hash_to_buckets(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                (buckets, batch["n"])
                for order in ORDERS
                for buckets in _cells(batch["gram"].to_numpy(), order)
            )

    ngram_counts = (
        map_batches(docs.select("text"), count_batch_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    bucket_counts = (
        map_batches(ngram_counts, hash_to_buckets, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(1 << TABLE_BITS, np.float32)
    counts[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy() - 1
    return CharacterModel(counts)


def _count_ngrams(piece: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    grams = pack_char_ngrams(symbols(piece.text.codes), ORDERS[-1])[
        piece.start : piece.end
    ]
    return np.unique(grams[grams != 0], return_counts=True)


def _merge_ngram_counts(one: Columns, other: Columns) -> Columns:
    grams, counts = map(np.concatenate, zip(one, other))
    sort_order = np.argsort(grams, kind="stable")
    group_starts = np.flatnonzero(np.diff(grams[sort_order], prepend=0))
    return grams[sort_order[group_starts]], np.add.reduceat(
        counts[sort_order], group_starts
    )


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``text`` decoded as in :func:`deobfuscate`. Null text becomes an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def deobfuscate_batch(texts: pa.Array) -> Columns:
        return [rewrite_texts(texts, lambda text: decode(text, broadcast_model.value))]

    return map_texts(docs, "text", deobfuscate_batch, "text string", keep)


def deobfuscate(text: Characters, model: CharacterModel) -> Characters:
    """Return the most likely original of each text. Runs of the same letter are capped at three."""
    decoded = decode(text, model)
    return Characters(decoded, text.bounds).without(decoded == NOTHING)


def decode(text: Characters, model: CharacterModel) -> np.ndarray:
    """Map each character to its most likely original: itself, a lookalike letter, or ``NOTHING`` if deleted."""
    symbol_ids = symbols(text.codes)
    is_repeat = (symbol_ids == shift_array(symbol_ids)) & (symbol_ids != 0)
    if (
        is_excess_repeat := is_repeat
        & shift_array(is_repeat)
        & shift_array(is_repeat, 2)
    ).any():
        decoded = np.full(len(symbol_ids), NOTHING)
        decoded[~is_excess_repeat] = decode(text.without(is_excess_repeat), model)
        return decoded

    channel = _NoiseChannel(text.codes, symbol_ids, model)
    decoded = text.codes.copy()
    chunks = _split_spans(*channel.stretches())
    for batch_start in range(0, len(chunks), STRETCHES_AT_ONCE):
        starts, ends, core_starts, core_ends = chunks[
            batch_start : batch_start + STRETCHES_AT_ONCE
        ].T
        lengths = ends - starts
        positions = concat_ranges(starts, ends - starts)
        in_core = (positions >= np.repeat(core_starts, lengths)) & (
            positions < np.repeat(core_ends, lengths)
        )
        decoded[positions[in_core]] = viterbi(*channel.arcs(positions), lengths, model)[
            in_core
        ]
    return decoded


def _split_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Split spans into overlapping chunks, shortest first. Each row has a chunk's bounds with and without overlap."""
    n_chunks = -((starts - ends) // STRETCH_CHARS)
    starts = np.repeat(starts, n_chunks)
    ends = np.repeat(ends, n_chunks)
    core_starts = (
        starts + concat_ranges(np.zeros_like(n_chunks), n_chunks) * STRETCH_CHARS
    )
    core_ends = core_starts + STRETCH_CHARS
    starts = np.maximum(starts, core_starts - RUN_ON_CHARS)
    ends = np.minimum(ends, core_ends + RUN_ON_CHARS)
    return np.column_stack([starts, ends, core_starts, core_ends])[
        np.argsort(ends - starts, kind="stable")
    ]


class _NoiseChannel:
    """Channel model that flags characters which may have been inserted or substituted to obfuscate a word."""

    def __init__(
        self, codes: np.ndarray, symbol_ids: np.ndarray, model: CharacterModel
    ):
        self.codes, self.letter = codes, symbol_ids != 0
        self.lookalike = (_READINGS[:, 0] != 0).take(codes, mode="clip")
        self.glyph = is_glyph = self.letter | self.lookalike
        char_keys = np.where(self.letter, symbol_ids, -codes)
        is_repeat = is_glyph & (char_keys == shift_array(char_keys))

        is_gap = (
            ~is_glyph
            & shift_array(is_glyph)
            & shift_array(is_glyph, -1)
            & (codes != ord("\n"))
        )
        self.separator = is_gap & (codes != ord(" "))
        space_positions = np.flatnonzero(is_gap & ~self.separator)
        self.split = np.zeros_like(is_gap)
        self.split[space_positions] = (
            model.costs(_ngrams_at(symbol_ids, space_positions)) > UNLIKELY_END
        )

        starts, widths, costs = self._spacings(is_repeat)
        self.spacing_cost = np.zeros(len(codes), np.float32)
        self.spacing_cost[concat_ranges(starts, widths)] = np.repeat(
            costs / widths, widths
        )
        self.spacing = self.spacing_cost > 0

        self.third = is_repeat & shift_array(is_repeat)
        self.stutter = is_repeat & (
            shift_array(is_repeat, 2) | shift_array(is_repeat, -2)
        )
        self.drawn_out = (
            self.third
            | shift_array(self.third, -1)
            | self.stutter
            | (is_repeat & self.lookalike)
        )
        repeat_positions = np.flatnonzero(is_repeat)
        self.double = np.zeros_like(is_repeat)
        self.double[repeat_positions] = (
            sum(
                model.costs(_ngrams_at(symbol_ids, repeat_positions + offset))
                for offset in (0, 1)
            )
            > UNLIKELY_DOUBLE
        )
        self.double[starts + widths] = (
            char_keys[starts + widths] == char_keys[starts - 1]
        )
        self.enclosed = shift_array(is_glyph) & shift_array(self.letter, -1)

    def _spacings(
        self, repeat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, width and total deletion cost of each gap between the letters of a spaced-out word.

        Such a gap lies between an isolated glyph and a glyph that is not followed by a different letter. A gap
        wider than both adjacent gaps is more likely a word boundary.
        """
        starts, ends = (
            np.flatnonzero(self.glyph != shift_array(self.glyph)).reshape(-1, 2).T
        )
        isolated = np.flatnonzero(
            ((ends - starts == 1) | (ends - starts == 2) & repeat[ends - 1])[:-1]
        )
        gap_starts = ends[isolated]
        gap_ends = starts[isolated + 1]
        line_ends = np.flatnonzero(self.codes == ord("\n"))
        is_spacing = np.searchsorted(line_ends, gap_starts) == np.searchsorted(
            line_ends, gap_ends
        )
        is_spacing &= (gap_ends - gap_starts <= WIDEST_SPACING) & ~self.letter[
            gap_ends + 1 + repeat[gap_ends + 1]
        ]

        isolated, gap_starts, widths = (
            isolated[is_spacing],
            gap_starts[is_spacing],
            (gap_ends - gap_starts)[is_spacing],
        )
        is_wider = [
            (shift_array(isolated, shift) == isolated - shift)
            & (widths > shift_array(widths, shift))
            for shift in (1, -1)
        ]
        return (
            gap_starts,
            widths,
            np.where(
                is_wider[0] & is_wider[1] & (shift_array(widths) > 0),
                DROP_SPACE,
                DROP_SPACING,
            ),
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each ambiguous span that could be one word, including the next character."""
        droppable = self.spacing | self.separator | self.split
        in_span = self.glyph | droppable
        starts, ends = np.flatnonzero(in_span != shift_array(in_span)).reshape(-1, 2).T
        ambiguous_positions = np.flatnonzero(
            droppable | self.lookalike | self.drawn_out | self.double
        )
        ambiguous_spans = np.unique(
            np.searchsorted(starts, ambiguous_positions, side="right") - 1
        )
        starts = starts[ambiguous_spans]
        ends = ends[ambiguous_spans] + 1
        has_letter = np.logical_or.reduceat(
            self.letter, np.column_stack([starts, ends - 1]).ravel()
        )[::2]
        return starts[has_letter], ends[has_letter]

    def arcs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission and cost of each arc at the given positions. Missing arcs have infinite cost."""
        codes = self.codes[positions]
        is_lookalike = self.lookalike[positions]
        substitutions = _READINGS.take(codes, axis=0, mode="clip")
        is_punctuation = (
            np.isin(codes, list(map(ord, PUNCTUATION)), kind="sort")
            & ~self.enclosed[positions]
        )
        keep_masks = (
            is_punctuation,
            is_lookalike,
            self.third[positions],
            self.stutter[positions],
        )
        drop_masks = (
            self.spacing,
            self.separator,
            self.split,
            self.drawn_out,
            self.double,
        )
        drop_costs = (
            self.spacing_cost[positions],
            DROP_SEPARATOR,
            DROP_SPACE,
            DROP_REPEAT,
            DROP_DOUBLE,
        )

        costs = np.empty((len(positions), N_ARCS))
        costs[:, KEEP] = np.select(
            keep_masks, [0.0, KEEP_LOOKALIKE, KEEP_THIRD, KEEP_STUTTER]
        )
        costs[:, DROP] = np.select(
            [mask[positions] for mask in drop_masks], drop_costs, np.inf
        )
        substitution_cost = np.where(is_punctuation, READ_PUNCTUATION, READ_LOOKALIKE)
        costs[:, FIRST_READING:] = np.where(
            substitutions != 0, substitution_cost[:, None], np.inf
        )
        return (
            np.column_stack([codes, np.full(len(positions), NOTHING), substitutions]),
            costs,
        )


def _ngrams_at(symbol_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute :func:`pack_char_ngrams` at the given positions only."""
    grams, in_word = symbol_ids[positions], True
    for lag in range(1, ORDERS[-1]):
        previous = symbol_ids.take(positions - lag, mode="wrap") * in_word
        grams = grams | previous << (SYMBOL_BITS * lag)
        in_word = previous != 0
    return grams


def viterbi(
    emissions: np.ndarray, costs: np.ndarray, lengths: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the lowest-cost path's emission at each position, for concatenated lattices of the given lengths.

    A state is a pair of lattice index and n-gram history. All lattices advance one position per step.
    """
    emitted_symbols = symbols(np.maximum(emissions, 0))
    has_arc = np.isfinite(costs)
    last_positions = np.cumsum(lengths) - 1
    lattice = np.arange(len(lengths))
    position = last_positions + 1 - lengths
    history = np.zeros_like(lattice)
    path_cost = np.zeros(len(lengths))
    backpointers = []
    while len(lattice):
        parent, arc = np.nonzero(has_arc[position])
        lattice = lattice[parent]
        position = position[parent]
        history = history[parent]
        symbol = emitted_symbols[position, arc]
        is_deletion = emissions[position, arc] == NOTHING
        gram = history << SYMBOL_BITS | symbol
        path_cost = (
            path_cost[parent] + costs[position, arc] + model.costs(gram) * ~is_deletion
        )
        is_final = position == last_positions[lattice]
        history = (
            np.where(
                is_deletion,
                history,
                (gram & ngram_mask(ORDERS[-1] - 1)) * (symbol != 0),
            )
            * ~is_final
        )

        best = _best_path_per_state(lattice << HISTORY_BITS | history, path_cost)
        finished = best[is_final[best]]
        active = best[~is_final[best]]
        survivors = np.concatenate([active, finished])
        backpointers.append(
            (
                parent[survivors].astype(np.int32),
                arc[survivors].astype(np.int8),
                len(active),
                position[finished],
            )
        )
        lattice = lattice[active]
        position = position[active] + 1
        history = history[active]
        path_cost = path_cost[active]

    decoded = np.empty(len(emissions), np.int64)
    selected = np.empty(0, int)
    position = np.empty(0, int)
    for parent, arc, n_active, ends in reversed(backpointers):
        selected = np.concatenate([selected, np.arange(n_active, len(parent))])
        position = np.concatenate([position - 1, ends])
        decoded[position] = emissions[position, arc[selected]]
        selected = parent[selected]
    return decoded


def _best_path_per_state(state: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost path into each state, sorted by state. Ties go to the first path."""
    sort_order = np.argsort(state, kind="stable")
    is_group_start = np.diff(state[sort_order], prepend=-1) != 0
    group_ids = np.cumsum(is_group_start) - 1
    min_cost_indices = np.flatnonzero(
        total[sort_order]
        == np.minimum.reduceat(total[sort_order], np.flatnonzero(is_group_start))[
            group_ids
        ]
    )
    return sort_order[
        min_cost_indices[np.diff(group_ids[min_cost_indices], prepend=-1) != 0]
    ]

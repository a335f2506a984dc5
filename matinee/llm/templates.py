"""Template tokenization: hashed tokens in which numbers, names and units become typed placeholders."""

from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.llm.characters import (
    DIGIT,
    GOLDEN_MULTIPLIER,
    LOWER,
    MARK,
    UPPER,
    Characters,
    TextChunk,
    kinds,
    to_lowercase,
    pieces,
    shift_array,
)

# Token kinds. All except WORD are slots, whose values may differ between instances of a template.
WORD, NAME, NUMBER, UNIT, PRONOUN = range(5)

# Spelled-out English numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million "
    "billion dozen"
)
# Comma-separated units, each with its alternative spellings. Plurals ending in -s are added automatically.
UNITS = (
    "millimeter millimetre mm, centimeter centimetre cm, meter metre m, kilometer kilometre km, inch inches, "
    "foot feet ft, yard yd, mile, milligram mg, gram g, kilogram kilo kg, ounce oz, pound lb, ton tonne, "
    "milliliter millilitre ml, liter litre l, cup, pint, quart, gallon, second sec, minute min, hour hr h, day, "
    "week, month, year, mph, kph, dollar, cent, euro, yen, rupee, percent, degree, celsius, fahrenheit, kelvin, "
    "acre, hectare, watt, volt, joule, newton, calorie"
)
# Pronouns are slots because they change with the names they refer to.
PRONOUNS = "he she him her his hers himself herself"
# Words that often start a sentence and are not names, even when capitalized.
SENTENCE_STARTERS = (
    "after an and as at before but by each every find for from how if in it of on so suppose that the then there "
    "these they this to we what when where which while who why with you"
)
# Arithmetic operators. Between two numbers they count as words, since they distinguish one expression from another.
OPERATORS = "+-*/^=<>×÷−"
# Scripts from this code point onward are treated as written without spaces, so each letter is its own token.
UNSPACED_SCRIPTS_START = 0x2E80
HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Tokens(NamedTuple):
    """The tokens of a batch of texts as parallel arrays: row index, span, kind and hash of the lowercased token."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return each token's hash, with slots replaced by the placeholder hash for their kind."""
        return np.where(
            self.kind == WORD, self.value, mix_hashes(self.kind.astype(np.uint64))
        )


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent polynomial hash of each range of ``values``."""
    powers, inverse_powers = _hash_base_powers(max(20, len(values).bit_length()))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.view(np.uint64) * powers[: len(values)], out=prefix_sums[1:])
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


@lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = (GOLDEN_MULTIPLIER, pow(GOLDEN_MULTIPLIER, -1, 1 << 64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Rehash unsigned hashes with an xorshift-multiply mixer."""
    values = (values ^ (values >> 31)) * HASH_MULTIPLIER
    return values ^ (values >> 29)


class TokenChunk(NamedTuple):
    """A chunk of plain or ``template`` tokens, with each token's ``position`` among the tokens of its text.

    The first ``n_repeated`` tokens overlap with the end of the previous chunk.
    """

    template: bool
    tokens: Tokens
    position: np.ndarray
    n_repeated: int


def iter_token_chunks(texts: pa.Array, overlap: int) -> Iterator[TokenChunk]:
    """Yield plain and template token chunks. A long text spans several chunks that share ``overlap`` tokens."""
    last_chunk = {}
    for text_chunk in pieces(texts):
        plain = tokenize_plain(text_chunk.text)
        for is_template, all_tokens in (
            (False, plain),
            (True, tokenize_template(text_chunk.text, plain)),
        ):
            tokens = _select_chunk_tokens(all_tokens, text_chunk)
            position = (
                np.arange(len(tokens.row))
                - token_offsets(tokens, len(texts))[tokens.row]
            )
            chunk = TokenChunk(is_template, tokens, position, 0)
            last_chunk[is_template] = (
                _prepend_overlap(last_chunk[is_template], chunk, overlap)
                if text_chunk.start
                else chunk
            )
            yield last_chunk[is_template]


def _select_chunk_tokens(tokens: Tokens, chunk: TextChunk) -> Tokens:
    """Select the tokens that start in ``chunk``, untruncated, with rows and spans relative to the full texts."""
    in_chunk = slice(
        *np.searchsorted(
            tokens.start + chunk.text.bounds[tokens.row], (chunk.start, chunk.end)
        )
    )
    row, start, end, kind, value = (field[in_chunk] for field in tokens)
    return Tokens(
        row + chunk.rows.start, start + chunk.origin, end + chunk.origin, kind, value
    )


def token_offsets(tokens: Tokens, n_texts: int) -> np.ndarray:
    """Return the index of each text's first token, followed by the total token count."""
    return np.searchsorted(tokens.row, np.arange(n_texts + 1))


def _prepend_overlap(
    previous: TokenChunk, chunk: TokenChunk, overlap: int
) -> TokenChunk:
    """Prepend the last ``overlap`` tokens of ``previous`` to ``chunk``, continuing their position numbering."""
    tokens = Tokens(
        *(
            np.concatenate([old[-overlap:], new])
            for old, new in zip(previous.tokens, chunk.tokens)
        )
    )
    overlap_positions = previous.position[-overlap:]
    position = np.concatenate(
        [overlap_positions, chunk.position + overlap_positions.max(initial=-1) + 1]
    )
    return TokenChunk(chunk.template, tokens, position, len(overlap_positions))


def tokenize_plain(text: Characters) -> Tokens:
    """Split into letter runs, digit runs and operators, all of kind WORD, ignoring case, punctuation and spacing."""
    kind, codes = kinds(text.codes), text.codes
    is_digit, is_letter = kind == DIGIT, kind >= MARK
    between_digits = np.flatnonzero(shift_array(is_digit) & shift_array(is_digit, -1))
    is_digit[between_digits[np.isin(codes[between_digits], (ord("."), ord(",")))]] = (
        True
    )

    run_type = is_letter + 2 * is_digit.view(np.uint8)
    is_unspaced = is_letter & (codes >= UNSPACED_SCRIPTS_START)
    run_type[_find_operators(codes, is_digit)] = 1
    boundaries = np.flatnonzero(
        (run_type != shift_array(run_type)) | is_unspaced | shift_array(is_unspaced)
    )
    token_runs = np.flatnonzero(run_type[boundaries])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    row = np.repeat(
        np.arange(len(text.bounds) - 1), np.diff(np.searchsorted(starts, text.bounds))
    )
    hashes = hash_ranges(to_lowercase(codes), starts, ends)
    row_start = text.bounds[row]
    return Tokens(
        row,
        starts - row_start,
        ends - row_start,
        np.full(len(row), WORD, np.uint8),
        hashes,
    )


def _find_operators(codes: np.ndarray, is_digit: np.ndarray) -> np.ndarray:
    """Return the positions of arithmetic operators with a digit on each side, ignoring spaces and parentheses."""

    def skip_chars(positions: np.ndarray, chars: str) -> np.ndarray:
        for _ in range(4):
            positions = positions + np.isin(
                codes[positions], list(map(ord, chars)), kind="sort"
            )
        return positions

    candidates = skip_chars(np.flatnonzero(shift_array(is_digit) & ~is_digit), " )")
    candidates = candidates[
        np.isin(codes[candidates], list(map(ord, OPERATORS)), kind="sort")
    ]
    return candidates[is_digit[skip_chars(candidates + 1, " (")]]


def tokenize_template(text: Characters, plain: Tokens) -> Tokens:
    """Classify plain tokens by kind, merging multi-word names and numbers into single tokens.

    Any capitalized word other than a common sentence starter counts as a name; slot validation tolerates
    the false positives. All spellings of a unit share the same value.
    """
    start = plain.start + text.bounds[plain.row]
    first_char_kind = kinds(text.codes[start])
    second_char_kind = kinds(text.codes[start + 1])
    kind = plain.kind.copy()
    value = plain.value.copy()
    kind[(first_char_kind == UPPER) & (second_char_kind == LOWER)] = NAME
    kind[first_char_kind == DIGIT] = NUMBER

    keyword_hashes, keyword_kinds, keyword_values = _build_keyword_tables()
    bucket = (value & (len(keyword_hashes) - 1)).view(np.int64)
    matches = np.flatnonzero(keyword_hashes[bucket] == value)
    kind[matches], value[matches] = (
        keyword_kinds[bucket[matches]],
        keyword_values[bucket[matches]],
    )

    is_adjacent = (plain.start == shift_array(plain.end) + 1) & (
        plain.row == shift_array(plain.row)
    )
    is_adjacent &= np.isin(text.codes[start - 1], (ord(" "), ord("-")), kind="sort")
    is_continuation = (
        is_adjacent & (kind == shift_array(kind)) & ((kind == NAME) | (kind == NUMBER))
    )
    run_starts = np.flatnonzero(~is_continuation)
    run_ends = np.flatnonzero(~shift_array(is_continuation, -1))
    merged_values = np.diff(np.cumsum(value)[run_ends], prepend=np.uint64(0))
    return Tokens(
        plain.row[run_starts],
        plain.start[run_starts],
        plain.end[run_ends],
        kind[run_starts],
        merged_values,
    )


@cache
def _build_keyword_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables of each keyword's hash, kind and value, indexed by the low bits of the hash."""

    def hash_words(words: str) -> list[int]:
        return tokenize_plain(Characters.of(pa.array([words]))).value.tolist()

    word_lists = (
        (WORD, SENTENCE_STARTERS),
        (NUMBER, NUMBER_WORDS),
        (PRONOUN, PRONOUNS),
    )
    entries = {
        word_hash: (kind, word_hash)
        for kind, words in word_lists
        for word_hash in hash_words(words)
    }
    for unit in UNITS.split(","):
        unit_hashes = hash_words(
            " ".join(
                f"{word} {word}s" if len(word) > 1 else word for word in unit.split()
            )
        )
        entries |= dict.fromkeys(unit_hashes, (UNIT, unit_hashes[0]))

    size = 1
    while len({word_hash % size for word_hash in entries}) < len(entries):
        size *= 2
    tables = (
        np.zeros(size, np.uint64),
        np.zeros(size, np.uint8),
        np.zeros(size, np.uint64),
    )
    for word_hash, entry in entries.items():
        for table, value in zip(tables, (word_hash, *entry)):
            table[word_hash % size] = value
    return tables

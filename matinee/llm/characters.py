"""Vectorized character processing that stores a batch of texts as one NumPy array of code points."""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Character classes. Values from MARK upward are word characters; LOWER includes caseless letters.
OTHER, DIGIT, MARK, LOWER, UPPER = range(5)
CATEGORY_KINDS = {
    "Nd": DIGIT,
    "Mn": MARK,
    "Mc": MARK,
    "Ll": LOWER,
    "Lm": LOWER,
    "Lo": LOWER,
    "Lu": UPPER,
    "Lt": UPPER,
}
# Unicode has no letters or digits beyond its first four planes.
LETTER_PLANES_END = 0x40000
# Bits per letter in a packed n-gram. Higher code points (the large scripts) share the upper half of the symbol range.
SYMBOL_BITS = 12
GOLDEN_MULTIPLIER = 0x9E3779B97F4A7C15
# Texts longer than PIECE_CHARS are processed in chunks, each with MARGIN_CHARS of overlap on both sides.
PIECE_CHARS = 1 << 18
MARGIN_CHARS = 1 << 12
# Sentinel code for a character to delete.
NOTHING = -1


class Characters(NamedTuple):
    """Concatenated code points of several texts, each followed by a newline. Text ``i`` starts at ``bounds[i]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Build from an Arrow array, treating nulls as empty strings."""
        return cls.joined(to_strings(texts))

    @classmethod
    def joined(cls, texts: Sequence[str]) -> "Characters":
        """Build from a sequence of strings."""
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        return cls(
            codes.astype(np.int64), np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def texts(self) -> list[str]:
        """Decode the code points back into one string per text."""
        joined = self.codes.astype(np.uint32).tobytes().decode("utf-32-le")
        return [
            joined[start : end - 1] for start, end in pairwise(self.bounds.tolist())
        ]

    def without(self, drop_mask: np.ndarray) -> "Characters":
        """Return a copy without the characters where ``drop_mask`` is true."""
        return Characters(
            self.codes[~drop_mask],
            self.bounds - np.searchsorted(np.flatnonzero(drop_mask), self.bounds),
        )


class TextChunk(NamedTuple):
    """The ``text`` of a slice of ``rows``, or part of one long row starting at character offset ``origin``.

    The chunk owns only the characters in ``[start, end)``. The rest overlap neighboring chunks and provide context.
    """

    rows: slice
    text: Characters
    origin: int = 0
    start: int = 0
    end: int = sys.maxsize

    def owns(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the ``positions`` in ``text`` that fall within ``[start, end)``."""
        return (positions >= self.start) & (positions < self.end)


def pieces(texts: pa.Array) -> Iterator[TextChunk]:
    """Split an Arrow array of texts into ordered chunks. Each character is owned by exactly one chunk.

    Consecutive short texts share a chunk. Long texts are split to bound memory use by the chunk size. Chunks
    include surrounding context, so a boundary can fall anywhere, even inside a word.
    """
    for is_long, group in groupby(
        enumerate(to_strings(texts)), lambda item: len(item[1]) > PIECE_CHARS
    ):
        rows, group_texts = zip(*group)
        if is_long:
            yield from chain.from_iterable(map(_chunk_long_text, rows, group_texts))
        else:
            yield TextChunk(
                slice(rows[0], rows[-1] + 1), Characters.joined(group_texts)
            )


def _chunk_long_text(row: int, text: str) -> Iterator[TextChunk]:
    for start in range(0, len(text) + 1, PIECE_CHARS):
        origin = max(start - MARGIN_CHARS, 0)
        end = start + PIECE_CHARS
        chunk_chars = Characters.joined([text[origin : end + MARGIN_CHARS]])
        yield TextChunk(
            slice(row, row + 1), chunk_chars, origin, start - origin, end - origin
        )


def rewrite_texts(
    texts: pa.Array, rewrite_fn: Callable[[Characters], np.ndarray]
) -> list[str]:
    """Apply ``rewrite_fn`` to each chunk from :func:`pieces` and reassemble the texts.

    ``rewrite_fn`` returns one code point per character, or ``NOTHING`` to delete that character.
    """
    parts = [[] for _ in range(len(texts))]
    for chunk in pieces(texts):
        text = chunk.text._replace(codes=rewrite_fn(chunk.text))
        drop_mask = text.codes == NOTHING
        drop_mask[: chunk.start] = drop_mask[chunk.end : -1] = True
        for row_parts, part in zip(parts[chunk.rows], text.without(drop_mask).texts()):
            row_parts.append(part)
    return ["".join(row_parts) for row_parts in parts]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text to a string, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = np.zeros(sys.maxunicode + 1, np.uint8)
    lower = np.arange(sys.maxunicode + 1)
    categories = map(unicodedata.category, map(chr, range(LETTER_PLANES_END)))
    kind[:LETTER_PLANES_END] = [
        CATEGORY_KINDS.get(category, OTHER) for category in categories
    ]
    upper_codes = np.flatnonzero(kind == UPPER)
    lower[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    half = 1 << (SYMBOL_BITS - 1)
    return (
        kind,
        lower,
        np.where(lower < 2 * half, lower, half + lower % half) * (kind >= MARK),
    )


def kinds(codes: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _build_char_tables()[0].take(codes)


def to_lowercase(codes: np.ndarray) -> np.ndarray:
    """Convert each code point to lowercase."""
    return _build_char_tables()[1].take(codes)


def symbols(codes: np.ndarray) -> np.ndarray:
    """Map each code point to a compact, case-insensitive symbol id, or 0 for non-word characters."""
    return _build_char_tables()[2].take(codes)


def shift_array(values: np.ndarray, offset: int = 1) -> np.ndarray:
    """Shift ``values`` right by ``offset`` positions (left if negative), padding with zeros."""
    result = np.zeros_like(values)
    if offset > 0:
        result[offset:] = values[:-offset]
    else:
        result[:offset] = values[-offset:]
    return result


def pack_char_ngrams(symbol_ids: np.ndarray, order: int) -> np.ndarray:
    """Bit-pack each symbol with up to ``order - 1`` preceding letters of its word, most recent in the lowest bits.

    The character after a word therefore acts as an end-of-word marker. Other non-word characters yield 0.
    """
    grams = symbol_ids.copy()
    multiplier = (symbol_ids[:-1] != 0) << SYMBOL_BITS
    for _ in range(order - 1):
        np.bitwise_or(grams[:-1] * multiplier, symbol_ids[1:], out=grams[1:])
    return grams


def ngram_mask(order: int) -> int:
    """Return the bitmask that selects the last ``order`` symbols of a packed n-gram."""
    return (1 << (SYMBOL_BITS * order)) - 1


def hash_ngrams(grams: np.ndarray, salt: int, bits: int) -> np.ndarray:
    """Hash each packed n-gram to ``bits`` bits. A ``salt`` from 0 to 15 gives each use its own namespace."""
    return (
        (grams.view(np.uint64) * 16 + salt) * GOLDEN_MULTIPLIER >> (64 - bits)
    ).view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )

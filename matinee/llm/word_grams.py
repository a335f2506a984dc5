"""Hashed n-gram features for the words of texts, and fixed-size tables that map each n-gram to a value."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, shiftright

from matinee.llm.characters import to_lowercase, pieces, shift_array
from matinee.llm.templates import mix_hashes, tokenize_plain, hash_ranges

# A word's n-grams are, in order: its prefixes of these lengths, the whole word, and its bigram with the previous word.
STEM_LENGTHS = (7, 6, 5, 4, 3)
BIGRAM_INDEX = -1
# Words more than this many characters apart do not form a bigram.
MAX_WORD_GAP = 16
NO_NGRAM = 0
# A table stores each value in N_PROBES slots, each indexed by a different TABLE_BITS-bit field of the n-gram's hash.
TABLE_BITS, N_PROBES = 20, 3


class Words(NamedTuple):
    """A batch of words, each with its text's ``row``, its position among all words (``place``) and a ``grams`` column."""

    row: np.ndarray
    place: np.ndarray
    grams: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable["Words"]) -> "Words":
        """Concatenate batches of words."""
        empty = cls(
            np.empty(0, int),
            np.empty(0, int),
            np.empty((len(STEM_LENGTHS) + 2, 0), int),
        )
        return cls(
            *(np.concatenate(fields, axis=-1) for fields in zip(empty, *batches))
        )

    def only(self, indices: np.ndarray) -> "Words":
        """Select the words at the given indices."""
        return Words(*(field.take(indices, axis=-1) for field in self))

    def earlier(self, hashes: np.ndarray) -> np.ndarray:
        """Return the remixed hash of each word's predecessor, or 0 for the first word of a text."""
        return mix_hashes(shift_array(hashes).view(np.uint64)).view(np.int64) * (
            self.row == shift_array(self.row)
        )


def iter_words(texts: pa.Array) -> Iterator[Words]:
    """Yield the words of ``texts`` in batches, ignoring case. Stems longer than their word are ``NO_NGRAM``."""
    n_words = 0
    stem_lengths = np.array(STEM_LENGTHS)[:, None]
    for chunk in pieces(texts):
        row, start, end, _, word_hash = tokenize_plain(chunk.text)
        offset = start + chunk.text.bounds[row]
        length = end - start
        word_hash = word_hash.view(np.int64)
        stems = hash_ranges(
            to_lowercase(chunk.text.codes),
            offset,
            offset + np.minimum(stem_lengths, length),
        ).view(np.int64)
        words = Words(
            row + chunk.rows.start, n_words + np.cumsum(chunk.owns(offset)), word_hash
        )
        bigram = (
            word_hash
            + 1
            + words.earlier(word_hash) * (start - shift_array(end) <= MAX_WORD_GAP)
        )
        ngrams = np.vstack([~stems * (length >= stem_lengths), word_hash, bigram])
        chunk_words = words._replace(grams=ngrams).only(
            np.flatnonzero(chunk.owns(offset))
        )
        n_words += len(chunk_words.row)
        yield chunk_words


class GramTable(NamedTuple):
    """A 4 MiB sketch that maps any number of n-grams to positive values. The default maps every n-gram to 1.

    Each slot holds the maximum value of the n-grams that probe it, and a lookup returns the minimum over its probes.
    There are no false negatives, and with thousands of n-grams the false positive rate is about one in ten million.
    """

    slots: np.ndarray = np.ones(1, np.float32)

    @classmethod
    def of(cls, ngrams: DataFrame, value: Column) -> "GramTable":
        """Build a table from each ``gram`` whose ``value`` is positive."""
        probes = (shiftright("gram", probe * TABLE_BITS) for probe in range(N_PROBES))
        slot = explode(
            array(*(pmod(bits, lit(1 << TABLE_BITS)).cast("int") for bits in probes))
        )
        entries = ngrams.select(
            slot.alias("slot"), value.cast("float").alias("number")
        ).filter("number > 0")
        max_by_slot = entries.groupBy("slot").max("number").toArrow()
        slots = np.zeros(1 << TABLE_BITS, np.float32)
        slots[max_by_slot[0].to_numpy()] = max_by_slot[1].to_numpy()
        return cls(slots)

    def get(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the value of each n-gram, or 0 if it is absent."""
        values = self.slots.take(ngrams & (len(self.slots) - 1)) * (ngrams != NO_NGRAM)
        hits = np.nonzero(values)
        for probe in range(1, N_PROBES):
            slots = (ngrams[hits] >> (probe * TABLE_BITS)) & (len(self.slots) - 1)
            values[hits] = np.minimum(values[hits], self.slots.take(slots))
        return values

    def fresh_words(self, texts: pa.Array) -> Words:
        """Return words with an n-gram in the table, deduplicated by text and bigram so repeated lines add nothing."""
        hits = Words.joined(
            batch.only(np.flatnonzero(self.get(batch.grams).any(axis=0)))
            for batch in iter_words(texts)
        )
        return hits.only(
            np.sort(
                np.unique(hits.grams[BIGRAM_INDEX] + hits.row, return_index=True)[1]
            )
        )

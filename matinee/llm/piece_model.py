"""SentencePiece vocabulary loading and batch word segmentation using shared-prefix Viterbi.

Iterating over sorted words is a depth-first traversal of their trie. The Viterbi scores of a prefix do not
depend on what follows it, so each word reuses the scores of the prefix it shares with the previous word. The
forward pass records the last piece of each node's best path as a backpointer, then all words are backtracked
together.

A unigram model allows every path and picks the highest-scoring one. BPE scores are only merge ranks, but a
sequence is the BPE output if and only if every adjacent pair is the BPE output for that pair's text alone.
The same pass, restricted to those transitions, therefore finds the unique path the merges would produce.

Chinese text or base64 can form a single word of unbounded length. All active paths quickly converge on a
common prefix, so the ids of such a word are streamed and earlier states are discarded during the pass.
"""

import math
import struct
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.characters import shift_array
from matinee.llm.word_trie import WordTrie

MARKER = "\u2581"
# Field numbers and enum values from the SentencePiece model's protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, TYPE = 1, 2, 3
MODEL_TYPE = 3
SPLITS_AT_SPACES = 22
MARKS_WORD_ENDS = 24
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADDS_PREFIX = 3
SQUEEZES_SPACES = 4
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
UNIGRAM, BPE = 1, 2
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10
REMEMBERED_STEPS = 1 << 18
# Build one trie per batch of about this many characters to keep its arrays small.
BRANCH_CHARS = 1 << 16
# Words longer than this are segmented individually, in chunks of this many characters.
STRIDE_CHARS = 1 << 12
# A pair of piece ids is packed into one cache key as two digits in this base.
PAIR_BASE = 16_777_259

NO_PIECE = -1
ID_LISTS = pa.list_(pa.int32())
# Viterbi state of a prefix: best path score, its last piece, and the longest suffix that is a prefix of a piece.
Step = tuple[float, int, str]
ROOT_STEP = (0.0, NO_PIECE, "")


class _BoundedCache(dict):
    """A memoization cache that is cleared when full. It uses far less memory than an LRU cache."""

    def __init__(self, func: Callable):
        super().__init__()
        self._function = func

    def __missing__(self, key):
        if len(self) >= REMEMBERED_STEPS:
            self.clear()
        return self.setdefault(key, self._function(key))


class SentencePieceModel:
    """The vocabulary of a serialized SentencePiece model, with the word boundary marker replaced by a space.

    Models that normalize characters, have user-defined pieces or allow pieces to span words are rejected.
    """

    def __init__(self, serialized: bytes):
        fields = list(_fields(serialized))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (TRAINER, NORMALIZER)
        )
        pieces = [dict(_fields(value)) for number, value in fields if number == PIECES]
        types = [piece.get(TYPE, NORMAL) for piece in pieces]
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        spans_words = trainer.get(MARKS_WORD_ENDS) or not trainer.get(
            SPLITS_AT_SPACES, True
        )
        if (
            model_type not in (UNIGRAM, BPE)
            or normalizer.get(CHARACTER_MAP)
            or USER_DEFINED in types
            or spans_words
        ):
            raise ValueError(
                "Only unigram and BPE models of plain words with the identity normalizer are supported."
            )

        self.adds_prefix = bool(normalizer.get(ADDS_PREFIX, True))
        self.squeezes_spaces = bool(normalizer.get(SQUEEZES_SPACES, True))
        self._merges = model_type == BPE
        self._texts = [piece[TEXT].decode().replace(MARKER, " ") for piece in pieces]
        self._scores = [
            struct.unpack("<f", piece.get(SCORE, bytes(4)))[0] for piece in pieces
        ]
        self._ids = {
            text: piece_id
            for piece_id, text in enumerate(self._texts)
            if types[piece_id] == NORMAL
        }
        self._arcs = {
            text: (piece_id, len(text), self._scores[piece_id])
            for text, piece_id in self._ids.items()
        }
        self._lengths = array("i", [*map(len, self._texts), 1])
        self._beginnings = {
            text[:length] for text in self._ids for length in range(len(text) + 1)
        }
        self._byte_ids = {
            int(self._texts[i][1:-1], 16): i
            for i, kind in enumerate(types)
            if kind == BYTE
        }
        self._unknown_id, self._unknown_score = (
            types.index(UNKNOWN),
            min(self._scores) - UNKNOWN_PENALTY,
        )
        self._may_follow, self._advance = _BoundedCache(
            self._survives_merging
        ), _BoundedCache(self._pieces_ending)

        self.surfaces = [
            b"" if kind == CONTROL else text.encode()
            for text, kind in zip(self._texts, types)
        ]
        self.surfaces[self._unknown_id] = trainer.get(
            UNKNOWN_SURFACE, " \u2047 ".encode()
        )
        for byte, piece_id in self._byte_ids.items():
            self.surfaces[piece_id] = bytes([byte])

    def segment(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word. Words must include their leading spaces.

        The closer the input is to sorted order, the faster this runs. Ties between paths are broken in favour
        of the longest last piece.
        """
        lengths = pc.utf8_length(words).to_numpy()
        batches = [pa.array([], ID_LISTS)]
        is_long = lengths > STRIDE_CHARS
        starts_batch = np.diff(np.cumsum(lengths) // BRANCH_CHARS, prepend=-1) > 0
        for start, end in pairwise(
            [*np.flatnonzero(starts_batch | is_long | shift_array(is_long)), len(words)]
        ):
            if is_long[start]:
                ids = np.fromiter(self.stream(words[start].as_py()), np.int32)
                batches.append(pa.ListArray.from_arrays([0, len(ids)], ids))
            else:
                batches.append(self._segment_trie(WordTrie(words[start:end])))
        return pa.concat_arrays(batches)

    def stream(self, word: str) -> Iterator[int]:
        """Yield the token ids of a word of any length as they become final."""
        position, prev_piece = 0, None
        for piece in self._settled_pieces(word):
            if piece != NO_PIECE:
                yield piece
            else:
                yield from self._fallback(word[position], prev_piece == NO_PIECE)
            position = position + self._lengths[piece]
            prev_piece = piece

    def _segment_trie(self, trie: WordTrie) -> pa.ListArray:
        backpointers = np.insert(self._walk([ROOT_STEP], trie.nodes()), 0, NO_PIECE)
        nodes, offsets = trie.trace_back(np.asarray(self._lengths)[backpointers])
        pieces = backpointers[nodes]
        vocab_size = len(self._texts)
        is_unknown = pieces == NO_PIECE
        continues_run = shift_array(is_unknown) & (trie.depths[nodes] > 1)
        unknown_keys, inverse = np.unique(
            (2 * trie.codes[nodes] + continues_run)[is_unknown], return_inverse=True
        )
        fallback_ids = pa.array(
            [self._fallback(chr(key // 2), key % 2) for key in unknown_keys.tolist()],
            ID_LISTS,
        )
        vocab_ids = pa.ListArray.from_arrays(
            np.arange(vocab_size + 1), np.arange(vocab_size, dtype=np.int32)
        )
        pieces[is_unknown] = vocab_size + inverse
        token_ids = pa.concat_arrays([vocab_ids, fallback_ids]).take(pieces)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(offsets), token_ids.values
        )

    def _settled_pieces(self, word: str) -> Iterator[int]:
        """Yield the pieces of a long word incrementally.

        Only states that a piece can still extend are retained, plus the backpointers since the point where their
        paths converge. The convergence check is repeated once the number of backpointers has doubled.
        """
        path = [ROOT_STEP]
        backpointers = array("i", [NO_PIECE])
        next_check = 0
        for start in range(0, len(word), STRIDE_CHARS):
            del path[: -1 - len(path[-1][2])]
            if len(backpointers) >= next_check:
                convergence_point = self._meeting_point(backpointers, len(path))
                yield from self._pieces_up_to(backpointers, convergence_point)
                del backpointers[:convergence_point]
                next_check = 2 * len(backpointers)
            backpointers += self._walk(
                path, enumerate(word[start : start + STRIDE_CHARS], len(path))
            )
        yield from self._pieces_up_to(backpointers, len(backpointers) - 1)

    def _meeting_point(self, backpointers: array, n_active: int) -> int:
        """Return the last position shared by the best paths to the final ``n_active`` positions."""
        ends = set(range(len(backpointers) - n_active, len(backpointers)))
        while len(ends) > 1:
            ends.remove(end := max(ends))
            ends.add(end - self._lengths[backpointers[end]])
        return ends.pop()

    def _pieces_up_to(self, backpointers: array, end: int) -> Iterator[int]:
        pieces = array("i")
        while end:
            pieces.append(backpointers[end])
            end -= self._lengths[backpointers[end]]
        return reversed(pieces)

    def _walk(self, path: list[Step], nodes: Iterable[tuple[int, str]]) -> array:
        """Run the Viterbi forward pass and return the last piece of the best path to each node.

        ``nodes`` are ``(depth, character)`` pairs in depth-first order. ``path`` holds the states of the current
        node's ancestors, so each node is scored once and reused by all its descendants.
        """
        transitions = self._advance
        is_valid_pair = self._may_follow
        is_bpe = self._merges
        backpointers = []
        for depth, character in nodes:
            del path[depth:]
            suffix, candidates = transitions[path[-1][2] + character]
            best = None
            for piece, length, piece_score in candidates:
                score, prev_piece, _ = path[depth - length]
                if is_bpe:
                    if (
                        piece == NO_PIECE
                        or is_valid_pair[prev_piece * PAIR_BASE + piece]
                    ):
                        best = score + piece_score, piece, suffix
                        break
                elif not best or score + piece_score > best[0]:
                    best = score + piece_score, piece, suffix
            path.append(best)
            backpointers.append(best[1])
        return array("i", backpointers)

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[int, int, float]]]:
        """Return the longest suffix that is a prefix of a piece, and the pieces ``text`` ends with, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [self._arcs[suffix] for suffix in suffixes if suffix in self._arcs]
        if text[-1] not in self._ids:
            pieces.append((NO_PIECE, 1, self._unknown_score))
        return next(suffix for suffix in suffixes if suffix in self._beginnings), pieces

    def _fallback(self, character: str, continues_run: bool) -> list[int]:
        """Encode an out-of-vocabulary character with byte fallback if available, else one unknown id per run."""
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in character.encode()]
        return [] if continues_run else [self._unknown_id]

    def _survives_merging(self, pair: int) -> bool:
        """Return whether applying BPE merges, highest score first, to a pair's characters reproduces the pair."""
        expected = [
            self._texts[piece_id]
            for piece_id in divmod(pair, PAIR_BASE)
            if piece_id != NO_PIECE
        ]
        symbols = list("".join(expected))
        while True:
            best_index, best_score = None, -math.inf
            for index in range(len(symbols) - 1):
                merged_id = self._ids.get(symbols[index] + symbols[index + 1])
                if merged_id is not None and self._scores[merged_id] > best_score:
                    best_index = index
                    best_score = self._scores[merged_id]
            if best_index is None:
                return symbols == expected
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, place: int) -> tuple[int, int]:
    value = shift = 0
    while message[place] >= 128:
        value = value | (message[place] - 128) << shift
        shift = shift + 7
        place = place + 1
    return value | message[place] << shift, place + 1

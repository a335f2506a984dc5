"""Shuffle-free SentencePiece encoding and decoding of DataFrames.

Each task splits a batch of texts into space-prefixed words and segments only the distinct ones, in sorted
order so that common prefixes are processed once. Each word's token ids are then copied to all its occurrences.
"""

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from matinee.llm.characters import shift_array, to_strings
from matinee.llm.piece_model import SentencePieceModel
from matinee.llm.workers import Batches, Columns, map_batches, map_texts, release_memory
from matinee.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"
# Bytes of text per trie. A larger value means fewer words to segment overall, but uses more memory.
TRIE_BYTES = 8 << 20
# Batch sizes, in rows and token ids, for all other steps. These keep intermediate copies small.
ROWS_AT_A_TIME, IDS_AT_A_TIME = 256, 1 << 20


def encode(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenize each row of ``docs`` (``doc_id``, ``text``), returning ``doc_id``, token ``ids`` and ``n_tokens``.

    With ``verify``, the ids are decoded again and ``round_trips`` reports whether the result matches the text.
    Null and empty texts produce no ids, and control strings such as ``</s>`` are treated as ordinary text. The
    ids match SentencePiece's, except that a literal U+2581 is kept distinct from a space so that it round-trips
    too. The model defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory. Duplicate rows are
    preserved. Texts and words are never truncated, and ties between segmentations go to the one with the longest
    last piece. Other columns are ignored, and empty input returns no rows.
    """
    serialized = _broadcast_model(docs.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        model = _load_model(serialized.value)
        release_memory()
        ids = encode_texts(model, texts)
        release_memory()
        checks = (
            [pc.equal(decode_ids(model, ids), texts.fill_null(""))] if verify else []
        )
        return [ids, pc.list_value_length(ids), *checks]

    schema = "ids array<int>, n_tokens long" + ", round_trips boolean" * verify
    return map_texts(
        docs, "text", encode_batch, schema, keep=["doc_id"], slice_bytes=TRIE_BYTES
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row of ``encoded`` (``doc_id``, ``ids``), returning ``doc_id`` and ``text``.

    Null lists decode to empty strings. Control ids, null ids and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    serialized = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Batches):
        for batch in batches:
            yield batch["doc_id"], decode_ids(
                _load_model(serialized.value), batch["ids"]
            )

    return map_batches(
        encoded.select("doc_id", "ids"), decode_batches, "doc_id long, text string"
    )


@lru_cache(maxsize=1)
def _load_model(serialized: bytes) -> SentencePieceModel:
    return SentencePieceModel(serialized)


def _broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the model file, which is only vocabulary-sized. It is loaded on the driver first to fail fast."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a model, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}."
        )
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    serialized = files.read_bytes(spark, path)
    _load_model(serialized)
    return spark.sparkContext.broadcast(serialized)


def encode_texts(model: SentencePieceModel, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text."""
    words, text_offsets = _split_words(model, texts)
    release_memory()
    order = pc.sort_indices(words.dictionary).to_numpy()
    segmented = model.segment(words.dictionary.take(order))

    def expand_to_ids(word_indices: pa.ListArray) -> pa.ListArray:
        ids_per_word = segmented.take(word_indices.flatten())
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(_list_offsets(word_indices)), ids_per_word.values
        )

    words_by_text = pa.ListArray.from_arrays(
        text_offsets, pa.array(np.argsort(order), pa.int32()).take(words.indices)
    )
    return pa.concat_arrays(
        [expand_to_ids(batch) for batch in _iter_slices(words_by_text)]
    )


def _split_words(
    model: SentencePieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, list[int]]:
    """Return all words with their leading spaces, dictionary-encoded, and the offset of each text's first word."""
    buffer = bytearray()
    word_starts = array("i")
    text_offsets = [0]
    for text in (text for batch in _iter_slices(texts) for text in to_strings(batch)):
        normalized = (
            " ".join(filter(None, text.split(" "))) if model.squeezes_spaces else text
        )
        text_bytes = (
            f" {normalized}" if normalized and model.adds_prefix else normalized
        ).encode()
        is_space = np.frombuffer(text_bytes, np.uint8) == ord(" ")
        is_word_start = is_space & ~shift_array(is_space)
        is_word_start[:1] = True
        word_starts.frombytes(
            (np.flatnonzero(is_word_start) + len(buffer)).astype(np.int32).tobytes()
        )
        buffer += text_bytes
        text_offsets.append(len(word_starts))
    word_starts.append(len(buffer))
    words = pa.StringArray.from_buffers(
        text_offsets[-1], pa.py_buffer(word_starts), pa.py_buffer(buffer)
    )
    return words.dictionary_encode(), text_offsets


def _iter_slices(column: pa.Array, size: int = ROWS_AT_A_TIME) -> Iterator[pa.Array]:
    return (column.slice(start, size) for start in range(0, len(column) or 1, size))


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_numpy()])


def decode_ids(model: SentencePieceModel, ids: pa.ListArray) -> pa.StringArray:
    """Decode each list of token ids to text."""
    surfaces = pa.array([*model.surfaces, b""])
    return pa.concat_arrays(
        [
            _join_pieces(batch, surfaces, " " * model.adds_prefix)
            for batch in _iter_slices(ids)
        ]
    )


def _join_pieces(ids: pa.ListArray, surfaces: pa.Array, prefix: str) -> pa.StringArray:
    offsets = _list_offsets(ids)
    empty_id = len(surfaces) - 1
    fragments = []
    for batch in _iter_slices(ids.flatten(), IDS_AT_A_TIME):
        flat_ids = batch.fill_null(-1).to_numpy()
        pieces = surfaces.take(
            np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
        )
        fragments.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets.clip(0, len(flat_ids)), pieces), b""
            )
        )
        offsets -= len(flat_ids)
    texts = to_strings(pc.binary_join_element_wise(*fragments, b""))
    return pa.array([text.removeprefix(prefix) for text in texts], pa.string())

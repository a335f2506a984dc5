"""Int8 quantization of vector directions, with a bound on the angular error."""

import math

import numpy as np
import pyarrow as pa

INT8_MAX = 127


def quantize_vectors(vectors: np.ndarray) -> pa.BinaryArray:
    """Quantize each row to int8, scaling its largest absolute component to 127. Rows must be nonzero."""
    quantized = np.rint(
        vectors / np.abs(vectors).max(axis=1, keepdims=True) * INT8_MAX
    ).astype(np.int8)
    return pa.array([row.tobytes() for row in quantized], pa.binary())


def dequantize_vectors(quantized: pa.BinaryArray) -> tuple[np.ndarray, float]:
    """Decode quantized vectors of equal dimension into unit rows, and return them with an angular error bound.

    Rounding changes each component by at most 0.5, so the scaled original lies in a ball of radius
    ``sqrt(dim) / 2`` around the quantized vector. The bound is the largest angle that radius subtends at the origin.
    """
    raw_bytes = b"".join(quantized.to_numpy(zero_copy_only=False))
    vectors = (
        np.frombuffer(raw_bytes, np.int8).reshape(len(quantized), -1).astype(np.float64)
    )
    norms = np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
    return vectors / norms, math.asin(
        min(math.sqrt(vectors.shape[1]) / 2 / norms.min(), 1)
    )

"""Int8 scalar quantization of vectors, scaled by each vector's maximum absolute value.

A code is a single binary value about a quarter of the size of its vector, so it is much cheaper to
read, shuffle and pass to NumPy. The error per component is at most half a quantization step.
"""

import numpy as np
import pyarrow as pa

from nearframe.functions.arrays import to_matrix

_QUANTIZATION_LEVELS = 127


def encode(vectors: pa.Array) -> pa.Array:
    """Quantize each vector to a binary code. All vectors must be valid."""
    matrix = to_matrix(vectors)
    codes = np.empty(len(matrix), _code_dtype(matrix.shape[1]))
    codes["largest"] = max_abs = np.abs(matrix).max(axis=1)
    codes["steps"] = np.rint(
        _QUANTIZATION_LEVELS * matrix / np.where(max_abs > 0, max_abs, 1)[:, None]
    )
    buffers = [None, pa.py_buffer(codes.tobytes())]
    return pa.Array.from_buffers(pa.binary(codes.itemsize), len(codes), buffers).cast(
        pa.binary()
    )


def decode(codes: pa.Array) -> np.ndarray:
    """Dequantize binary codes into a matrix with one vector per row."""
    byte_width = len(codes[0].as_py())
    fixed_codes = codes.cast(pa.binary(byte_width))
    dtype = _code_dtype(byte_width - _code_dtype(0).itemsize)
    rows = np.frombuffer(
        fixed_codes.buffers()[1],
        dtype,
        len(fixed_codes),
        fixed_codes.offset * byte_width,
    )
    return (
        rows["steps"]
        * (rows["largest"].astype(np.float64) / _QUANTIZATION_LEVELS)[:, None]
    )


def _code_dtype(dimension: int) -> np.dtype:
    return np.dtype([("largest", "<f4"), ("steps", np.int8, (dimension,))])

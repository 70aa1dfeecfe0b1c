"""Serialize integer arrays to compact binary values, so a shuffle moves thousands of numbers per row."""

import struct
from collections.abc import Iterator
from itertools import compress

import numpy as np
import zstandard

from tallyport.llm.arrays import number

# Per-array header: dictionary-encoded flag, dtype, length, minimum value, and the number of bytes
# per value after subtracting the minimum.
_HEADER_FORMAT = "<?3sQQB"

# Byte planes larger than this are worth a separate zstd block with its own entropy table.
_SMALL_PLANE_BYTES = 256


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D ``arrays`` to one binary value, split into byte planes for better compression.

    Hashes compress only when sorted, so unsorted uint64 arrays are dictionary-encoded against one
    shared, sorted dictionary.
    """
    encoding_flags = [
        array.dtype == np.uint64 and (array[1:] < array[:-1]).any() for array in arrays
    ]
    dictionary, indices = np.empty(0, np.uint64), None
    if any(encoding_flags):
        dictionary, indices = number(
            np.concatenate([*compress(arrays, encoding_flags)])
        )
    planes = [*_iter_byte_planes(dictionary, False)]
    for array, is_dict_encoded in zip(arrays, encoding_flags):
        if is_dict_encoded:
            array, indices = indices[: len(array)], indices[len(array) :]
        planes += _iter_byte_planes(array, is_dict_encoded)

    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    chunks = []
    for plane in planes:
        chunks.append(compressor.compress(plane))
        if len(plane) > _SMALL_PLANE_BYTES:
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def _iter_byte_planes(array: np.ndarray, is_dict_encoded: bool) -> Iterator[bytes]:
    unsigned = array.astype(f"<u{array.itemsize}")
    min_value = unsigned.min() if len(array) else 0
    unsigned -= min_value
    byte_width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
    yield struct.pack(
        _HEADER_FORMAT,
        is_dict_encoded,
        array.dtype.str.encode(),
        len(array),
        min_value,
        byte_width,
    )
    for plane in unsigned.view(np.uint8).reshape(-1, array.itemsize).T[:byte_width]:
        yield plane.tobytes()


def deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    """Restore the arrays from a payload produced by ``serialize_arrays``."""
    data = zstandard.decompress(payload)
    arrays = []
    offset = 0
    while offset < len(data):
        is_dict_encoded, dtype, length, min_value, byte_width = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        array = np.zeros(length, dtype.decode())
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T[:byte_width]:
            plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        array.view(f"<u{array.itemsize}")[:] += min_value
        arrays.append(arrays[0][array] if is_dict_encoded else array)
    return arrays[1:]

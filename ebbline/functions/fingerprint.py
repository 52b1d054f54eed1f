"""FarmHash Fingerprint64, the hash used for the training split.

Spark has no built-in equivalent, and any other hash would change which users are held out. The implementation is
vectorized: IDs of equal length are hashed together as rows of a byte matrix, so no Python code runs per ID.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ebbline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# FarmHash multiplier constants.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)


def fingerprint64(text: Column) -> Column:
    """Return the signed 64-bit fingerprint of a string's UTF-8 bytes, or null for null input."""
    return arrow_udf(fingerprint_batch, "long")(text)


def fingerprint_batch(texts: pa.Array) -> pa.Array:
    keys = texts.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = keys.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        keys.offset : keys.offset + len(keys) + 1
    ]
    data = np.frombuffer(byte_buffer or b"", np.uint8)
    lengths = np.diff(offsets)
    hashes = np.full(len(keys), K2)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = np.lib.stride_tricks.sliding_window_view(data, length)[offsets[rows]]
        hashes[rows] = (
            _hash_short_keys
            if length <= 16
            else _hash_medium_keys if length <= 64 else _hash_long_keys
        )(matrix)
    return pa.array(
        hashes.view(np.int64), mask=keys.is_null().to_numpy(zero_copy_only=False)
    )


def _read_little_endian(keys: np.ndarray, offset: int, width: int = 8) -> np.ndarray:
    """Read a little-endian integer at byte `offset` of each key. Negative offsets count from the end."""
    return (
        np.ascontiguousarray(keys[:, offset:][:, :width])
        .view(f"<u{width}")[:, 0]
        .astype(np.uint64)
    )


def _rotate_right(value: np.ndarray, bits: int) -> np.ndarray:
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value: np.ndarray) -> np.ndarray:
    return value ^ (value >> 47)


def _hash_pair(u: np.ndarray, v: np.ndarray, mul: np.ndarray) -> np.ndarray:
    return _shift_mix((v ^ _shift_mix((u ^ v) * mul)) * mul) * mul


def _hash_short_keys(keys: np.ndarray) -> np.ndarray:
    length = keys.shape[1]
    mul = K2 + np.uint64(2 * length)
    if length >= 8:
        head = _read_little_endian(keys, 0) + K2
        tail = _read_little_endian(keys, -8)
        return _hash_pair(
            _rotate_right(tail, 37) * mul + head,
            (_rotate_right(head, 25) + tail) * mul,
            mul,
        )
    if length >= 4:
        return _hash_pair(
            (_read_little_endian(keys, 0, 4) << 3) + length,
            _read_little_endian(keys, -4, 4),
            mul,
        )
    first, middle, last = (
        _read_little_endian(keys, offset, 1) for offset in (0, length // 2, -1)
    )
    return _shift_mix((first + (middle << 8)) * K2 ^ ((last << 2) + length) * K0) * K2


def _hash_medium_keys(keys: np.ndarray) -> np.ndarray:
    mul = K2 + np.uint64(2 * keys.shape[1])
    fits_32_bytes = keys.shape[1] <= 32
    a = _read_little_endian(keys, 0) * (K1 if fits_32_bytes else K2)
    b = _read_little_endian(keys, 8)
    c = _read_little_endian(keys, -8) * mul
    y = (
        _rotate_right(a + b, 43)
        + _rotate_right(c, 30)
        + _read_little_endian(keys, -16) * K2
    )
    z = _hash_pair(y, a + _rotate_right(b + K2, 18) + c, mul)
    if fits_32_bytes:
        return z
    e = _read_little_endian(keys, 16) * mul
    f = _read_little_endian(keys, 24)
    g = (y + _read_little_endian(keys, -32)) * mul
    h = (z + _read_little_endian(keys, -24)) * mul
    return _hash_pair(
        _rotate_right(e + f, 43) + _rotate_right(g, 30) + h,
        e + _rotate_right(f + a, 18) + g,
        mul,
    )


def _hash_long_keys(keys: np.ndarray) -> np.ndarray:
    x = np.full(len(keys), 81, np.uint64)
    y = x * K1 + 113
    z = _shift_mix(y * K2 + 113) * K2
    zeros = np.zeros_like(x)
    state = x * K2 + _read_little_endian(keys, 0), y, z, zeros, zeros, zeros, zeros
    for start in range(0, keys.shape[1] - 64, 64):
        state = _update_state(state, keys[:, start : start + 64], K1, 1)

    x, y, z, v0, v1, w0, w1 = state
    mul = K1 + ((z & 0xFF) << 1)
    w0 = w0 + (keys.shape[1] - 1) % 64
    x, y, z, v0, v1, w0, w1 = _update_state(
        (x, y, z, v0 + w0, v1, v0 + 2 * w0, w1), keys[:, -64:], mul, 9
    )
    return _hash_pair(
        _hash_pair(v0, w0, mul) + _shift_mix(y) * K0 + z,
        _hash_pair(v1, w1, mul) + x,
        mul,
    )


def _update_state(
    state: tuple, block: np.ndarray, mul: np.ndarray, state_mul: int
) -> tuple:
    """Mix a 64-byte block of each key into the seven-word hash state."""
    x, y, z, v0, v1, w0, w1 = state
    words = [_read_little_endian(block, offset) for offset in range(0, 64, 8)]
    x = _rotate_right(x + y + v0 + words[1], 37) * mul ^ w1 * state_mul
    y = _rotate_right(y + v1 + words[6], 42) * mul + v0 * state_mul + words[5]
    z = _rotate_right(z + w0, 33) * mul
    return (
        z,
        y,
        x,
        *_weak_hash32_with_seeds(words[:4], v1 * mul, x + w0),
        *_weak_hash32_with_seeds(words[4:], z + w1, y + words[2]),
    )


def _weak_hash32_with_seeds(
    words: list[np.ndarray], a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    seeded = a + words[0]
    summed = seeded + words[1] + words[2]
    return (
        summed + words[3],
        _rotate_right(b + seeded + words[3], 21) + _rotate_right(summed, 44) + seeded,
    )

"""Byte n-gram hashes and sliding-window minima, each computed in a logarithmic number of array passes."""

from collections.abc import Callable, Iterator

import numpy as np

# Texts are processed in blocks of this many positions to bound memory usage on very long documents.
BLOCK_BYTES = 1 << 18

# Odd multipliers with well-distributed bits, as used by SplitMix64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def iter_blocks(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, block) pairs. Blocks overlap so that every substring of `length` bytes is in exactly one."""
    for offset in range(0, len(text) - length + 1, BLOCK_BYTES):
        yield offset, text[offset : offset + BLOCK_BYTES + length - 1]


def uint64_windows(text: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes at each offset, including `len(text)`, as a uint64, zero-padded past the end."""
    return np.ndarray(
        len(text) + 1, f"{byte_order}u8", text + bytes(8), strides=(1,)
    ).astype(np.uint64)


def gram_hashes(text: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of each substring of `length` bytes. Each hash depends only on those bytes."""
    width = min(length, 8)
    prefixes = uint64_windows(text)[: len(text) - width + 1] << np.uint64(
        64 - 8 * width
    )
    return _widen_windows(
        _mix_bits(prefixes + _STEP),
        width,
        length,
        lambda left, right: _mix_bits(left * _STEP + right),
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each window of `window_size` consecutive values."""
    return _widen_windows(values, 1, window_size, np.minimum)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(31)
    values *= _MIX
    return values

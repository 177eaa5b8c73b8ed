"""Positions on a Hilbert curve through a space of any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The curve's order of grid cells, as rows of bytes that sort like it.

    ``cells`` has a row of coordinates below ``2 ** bits`` per point.  The curve
    visits every cell once, and neighbours on it are neighbours in space.  From
    the coarsest bit down, each coordinate's bit says whether the finer part of
    the path is mirrored or has two axes swapped; undoing that turns the
    coordinates into the digits of the position (J. Skilling, "Programming the
    Hilbert curve", 2004).
    """
    x = np.array(cells, np.uint32)
    dims = x.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for axis in range(dims):
            mirrored = (x[:, axis] >> np.uint32(bit) & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[:, 0] ^ x[:, axis]) & low).astype(np.uint32)
            x[:, 0] ^= np.where(mirrored, low, swap).astype(np.uint32)
            x[:, axis] ^= swap
    for axis in range(1, dims):
        x[:, axis] ^= x[:, axis - 1]
    flips = np.zeros(len(x), np.uint32)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[:, -1] >> np.uint32(bit) & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flips[:, None]
    digits = (x[:, None, :] >> np.arange(bits - 1, -1, -1, dtype=np.uint32)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(digits.reshape(len(x), -1), axis=1)

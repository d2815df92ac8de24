"""Places along a Hilbert curve, which keeps vectors that are close in space close in order."""

from __future__ import annotations

import numpy as np


def curve_keys(levels: np.ndarray, bits: int) -> list[bytes]:
    """Each row's place on the curve, as bytes that sort like the curve runs.

    ``levels`` has one row per point and one column per dimension, with whole
    numbers from 0 to 2**bits - 1.
    """
    if not levels.size:
        return [b""] * len(levels)
    # Each axis as a column of its own, turned and mirrored from the coarsest bit to the finest.
    axes = np.ascontiguousarray(levels.T).astype(np.uint32)
    first = axes[0]
    for bit in range(bits - 1, 0, -1):
        finer = np.uint32((1 << bit) - 1)
        for axis in axes:
            far = (axis >> bit & 1).astype(bool)
            swap = np.where(far, 0, (first ^ axis) & finer).astype(np.uint32)
            axis ^= swap
            first ^= np.where(far, finer, swap)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= flips
    planes = [axes >> bit & 1 for bit in range(bits - 1, -1, -1)]
    packed = np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)
    return [row.tobytes() for row in packed]

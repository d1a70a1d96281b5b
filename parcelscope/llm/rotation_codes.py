"""Binary codes of vectors after a random rotation, and the cosines that can be estimated from them."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, comb, pi, sqrt

import numpy as np
import pyarrow as pa


class RotationCodes:
    """Signs of rotated unit vectors of ``dims`` components, 128 bits or more.

    A vector o has the code signs(Ro) and the factor f = <signs(Ro)/sqrt(bits), Ro>,
    how much its code leans to it.  For any other unit vector q,
    <signs(Ro)/sqrt(bits), Rq> / f estimates the cosine of o and q without
    bias, and its error follows from f and the number of bits.
    """

    def __init__(self, dims: int, seed: int = 42):
        self.bits = max(128, -(-dims // 64) * 64)
        square = np.random.default_rng([seed, dims]).standard_normal((self.bits, self.bits))
        self.rotation = np.linalg.qr(square)[0][:, :dims].astype(np.float32)

    def rotated(self, units: np.ndarray) -> np.ndarray:
        return units.astype(np.float32) @ self.rotation.T

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed codes, 64 bits to a number, and factors."""
        turned = self.rotated(units)
        return np.packbits(turned > 0, axis=1).view(np.uint64), np.abs(turned).sum(1) / np.float32(sqrt(self.bits))

    def may_reach(self, codes: np.ndarray, factors: np.ndarray, turned: np.ndarray, least: float,
                  deviations: float = 5.0) -> np.ndarray:
        """Which pairs of a code and a rotated vector may have a cosine of ``least`` or more.

        A pair at that cosine or above is left out only if its estimate errs
        by more than so many standard ``deviations``.
        """
        signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        estimate = signs @ turned.T / (np.float32(sqrt(self.bits)) * factors[:, None])
        error = np.sqrt((1 - least**2) * np.maximum(0, 1 - factors**2) / (self.bits - 1)) / factors
        return estimate >= (least - deviations * error - 1e-5)[:, None]


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column and their vectors at length 1, for one number of components at a time.

    Null and zero vectors are left out, and those that hold a null or a number that isn't finite.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    begins = np.cumsum(sizes) - sizes
    for dims in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == dims)
        vectors = values[begins[rows][:, None] + np.arange(dims)]
        largest = np.abs(vectors).max(1)
        good = np.isfinite(largest) & (largest > 0)
        rows, vectors = rows[good], vectors[good] / largest[good, None]
        if len(rows):
            yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def most_differing(bits: int, least: float, deviations: float = 4.0) -> int:
    """In how many bits codes may differ whose vectors have the cosine ``least``."""
    share = acos(least) / pi
    return int(bits * share + deviations * sqrt(bits * share * (1 - share)))


def key_tables(bits: int, key_bits: int, least: float, missed: float = 0.005) -> int:
    """How many random choices of ``key_bits`` bits make all but the share ``missed`` of such pairs agree on one."""
    share = acos(least) / pi
    weights = [comb(bits, h) * share**h * (1 - share) ** (bits - h) for h in range(bits + 1)]
    agree = [comb(bits - h, key_bits) / comb(bits, key_bits) for h in range(bits + 1)]
    tables = 1
    while sum(w * (1 - p) ** tables for w, p in zip(weights, agree)) > missed:
        tables += 1
    return tables

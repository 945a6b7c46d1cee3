"""Exact integer matrix multiplication using float32 operations in a residue number system.

A float32 represents integers up to 2^24 exactly. With operands reduced modulo a prime below 256, a
sum of a thousand products stays below that limit in any order, so the result does not depend on the
BLAS implementation. The Chinese remainder theorem then recovers the unique signed integer.
"""

import math
from dataclasses import dataclass

import numpy as np

# The largest primes below 256. Their product exceeds 2^64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
MAX_PRODUCT = 2**63 - 1

_MAX_EXACT_TERMS = 2**24 // (max(PRIMES) // 2) ** 2


@dataclass(frozen=True)
class ResidueSystem:
    """Represents integers by their zero-centred residues modulo ``primes``."""

    primes: tuple[int, ...]

    @classmethod
    def covering(cls, bound: int) -> "ResidueSystem":
        """Return the smallest system that uniquely represents all integers in ``[-bound, bound]``."""
        if bound > MAX_PRODUCT:
            raise ValueError(
                "the inner products may not fit 64 bits; use a smaller scale"
            )
        prime_counts = range(1, len(PRIMES) + 1)
        return cls(
            next(PRIMES[:n] for n in prime_counts if math.prod(PRIMES[:n]) > 2 * bound)
        )

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Encode a matrix as a stack of float32 residue matrices, one per prime."""
        return np.stack(
            [_centred_mod(matrix, prime).astype(np.float32) for prime in self.primes]
        )

    def inner_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact pairwise inner products between the rows of two encoded matrices."""
        return self._decode(list(map(_matmul_mod, left, right, self.primes)))

    def _decode(self, residues: list[np.ndarray]) -> np.ndarray:
        """Decode with Garner's algorithm. Zero-centred digits yield the signed value directly."""
        digits = []
        for residue, prime in zip(residues, self.primes):
            for digit, prev_prime in zip(digits, self.primes):
                residue = _centred_mod(
                    (residue - digit) * pow(prev_prime, -1, prime), prime
                )
            digits.append(residue)
        value = digits.pop().astype(np.int64)
        for digit, prime in reversed(list(zip(digits, self.primes))):
            value *= prime
            value += digit
        return value


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    product = 0
    for start in range(0, max(left.shape[1], 1), _MAX_EXACT_TERMS):
        block = slice(start, start + _MAX_EXACT_TERMS)
        product = _centred_mod(
            (left[:, block] @ right[:, block].T).astype(np.int32) + product, prime
        )
    return product


def _centred_mod(values: np.ndarray, prime: int) -> np.ndarray:
    # NumPy vectorizes division by a constant, but not the modulo operation.
    return values - (values + prime // 2) // prime * prime

"""Exact products of whole-number matrices in single precision.

Both matrices are reduced modulo several small primes.  The residues are so small
that a float32 product of them is exact, and the Chinese remainder theorem puts
the signed scores together again.
"""

from __future__ import annotations

import math

import numpy as np

EXACT = 1 << 24    # whole numbers up to here are exact in float32
SLICE = 4096       # components multiplied at once, which leaves room for primes up to 127


def moduli(width: int, bound: float) -> list[int]:
    """Primes whose residues multiply exactly over ``width`` components and whose
    product is beyond four times ``bound``, the largest possible score."""
    largest = 2 * math.isqrt((EXACT - 1) // min(max(width, 1), SLICE)) + 1
    chosen, candidate = [], min(largest, 4093)
    while math.prod(chosen) <= 4 * bound + 4:
        while any(candidate % d == 0 for d in range(2, math.isqrt(candidate) + 1)):
            candidate -= 1
        chosen.append(candidate)
        candidate -= 1
    return chosen


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues of float32 whole numbers, as near to 0 as can be, in place."""
    values -= np.float32(prime) * np.rint(values / np.float32(prime))
    return values


def residues(rows: np.ndarray, prime: int) -> np.ndarray:
    """Balanced residues of int64 rows as float32."""
    return ((rows + prime // 2) % prime - prime // 2).astype(np.float32)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two sets of int64 rows.

    They are exact where they fit into 64 bits and wrap around beyond.
    """
    longest = [math.sqrt(float((rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for rows in (left, right)]
    primes = moduli(left.shape[1], math.ceil(longest[0] * longest[1] * (1 + 1e-9)))
    scores, digits, step = np.zeros((len(left), len(right)), np.int64), [], 1
    for i, prime in enumerate(primes):
        one, other = residues(left, prime), residues(right, prime)
        digit = np.zeros(scores.shape, np.float32)
        for at in range(0, left.shape[1], SLICE):
            digit = balanced(digit + balanced(one[:, at:at + SLICE] @ other[:, at:at + SLICE].T, prime), prime)
        weight = 1
        for earlier, known in zip(primes[:i], digits):
            digit = balanced(digit - balanced(known * np.float32((weight + prime // 2) % prime - prime // 2), prime),
                             prime)
            weight = weight * earlier % prime
        if i:
            digit = balanced(digit * np.float32(pow(step, -1, prime)), prime)
        digits.append(digit)
        scores += digit.astype(np.int64) * np.uint64(step % 2**64).astype(np.int64)
        step *= prime
    return scores

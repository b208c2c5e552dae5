"""Largest eigenvalues and eigenvectors of an integer matrix, free of rounding errors.

The matrix is symmetric with no negative eigenvalue, such as a scatter matrix.
Its characteristic polynomial is computed modulo many primes, by reduction to
Hessenberg form, and put together by Chinese remaindering.  All roots of that
polynomial are real, so the sign changes of its coefficients, shifted to a
point, say exactly how many roots lie beyond the point; bisection isolates
each root.  Its eigenvector is the null space of the matrix less the root, by
inverse iteration in fixed-point numbers of WORK_BITS bits.

The cost grows with the fourth power of the number of dimensions: a few
seconds for 64.
"""

from __future__ import annotations

from itertools import accumulate
from math import comb, isqrt
from operator import add

import numpy as np

# Eigenvalues are isolated to 2^-ROOT_BITS of the trace.
ROOT_BITS = 96
WORK_BITS = 256


def _primes(bits: int) -> list[int]:
    """Primes just below 2^31 whose product has more than ``bits`` bits."""
    found, candidate, have = [], 2**31 - 1, 0
    while have <= bits:
        # Fermat tests to these bases have common pseudoprimes, so factors are tried instead.
        if all(candidate % f for f in _SMALL_PRIMES):
            found.append(candidate)
            have += 30
        candidate -= 2
    return found


def _sieve(limit: int) -> list[int]:
    prime = np.ones(limit, dtype=bool)
    prime[:2] = False
    for f in range(2, isqrt(limit) + 1):
        prime[f * f:: f] = False
    return np.flatnonzero(prime).tolist()


_SMALL_PRIMES = _sieve(46342)  # up to the square root of 2^31


def _hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Similar matrices without entries below the first subdiagonal, one per prime."""
    each, size = np.arange(len(p)), a.shape[1]
    for k in range(size - 2):
        pivot = k + 1 + (a[:, k + 1:, k] != 0).argmax(axis=1)
        a[each, k + 1], a[each, pivot] = a[each, pivot], a[each, k + 1]
        a[each, :, k + 1], a[each, :, pivot] = a[each, :, pivot], a[each, :, k + 1]
        inverse = [pow(int(x), -1, int(q)) if x else 0 for x, q in zip(a[:, k + 1, k], p[:, 0, 0])]
        factor = a[:, k + 2:, k] * np.array(inverse)[:, None] % p[:, 0]
        a[:, k + 2:] = (a[:, k + 2:] - factor[:, :, None] * a[:, k + 1, None]) % p
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2:] * factor[:, None] % p).sum(axis=2)) % p[:, 0]
    return a


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients of det(xI - matrix), leading one first, for a positive semidefinite integer matrix."""
    size, trace = len(matrix), int(matrix.trace())
    # The k-th coefficient is a sum over k-fold products of eigenvalues, largest when all are equal.
    bound = max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))
    primes = _primes(bound.bit_length() + 2)
    p = np.array(primes, dtype=np.int64)[:, None, None]
    h = _hessenberg(np.stack([(matrix % q).astype(np.int64) for q in primes]), p)
    p = p[:, 0]
    minors = np.zeros((size + 1, len(primes), size + 1), dtype=np.int64)  # constant term first
    minors[0, :, 0] = 1
    for k in range(1, size + 1):
        minors[k, :, 1:] = minors[k - 1, :, :-1]
        below = np.ones((len(primes), 1), dtype=np.int64)
        for i in range(k, 0, -1):
            minors[k] = (minors[k] - h[:, i - 1, k - 1, None] * below % p * minors[i - 1]) % p
            below = below * h[:, i - 1, i - 2, None] % p if i > 1 else below
    whole = 1
    for q in primes:
        whole *= q
    parts = [whole // q * pow(whole // q, -1, q) for q in primes]
    sums = [sum(int(r) * part for r, part in zip(column, parts)) % whole for column in minors[size].T]
    return [c - whole if 2 * c > whole else c for c in reversed(sums)]


def roots_above(polynomial: list[int], point: int, bits: int) -> int:
    """How many roots exceed point / 2^bits, for a polynomial with real roots only and a positive point."""
    size = len(polynomial) - 1
    powers = list(accumulate([point] * size, lambda x, y: x * y, initial=1))
    row = [c * powers[size - k] << (bits * k) for k, c in enumerate(polynomial)]
    shifted = []
    while row:  # division by x - 1 again and again: the remainders are the coefficients around 1
        row = list(accumulate(row, add))
        shifted.append(row.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a fixed-point system, up to a factor if it is singular."""
    a = np.column_stack([matrix, right])
    size = len(a)
    for k in range(size):
        best = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1:, k] << WORK_BITS) // a[k, k]
        a[k + 1:, k:] -= (factor[:, None] * a[k, k:]) >> WORK_BITS
    x = np.zeros(size, dtype=object)
    for k in reversed(range(size)):
        x[k] = ((a[k, -1] << WORK_BITS) - (a[k, k + 1: size] * x[k + 1:]).sum()) // a[k, k]
    return x


def _unit(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The vector with length 1, at right angles to the others."""
    for _ in range(2):
        vector = (vector << WORK_BITS) // max(isqrt(int((vector * vector).sum())), 1)
        for other in others:
            vector = vector - (other * ((other * vector).sum() >> WORK_BITS) >> WORK_BITS)
    return (vector << WORK_BITS) // max(isqrt(int((vector * vector).sum())), 1)


def largest_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, each as a share of the trace, and their unit vectors as rows.

    ``matrix`` is an object array of Python integers.  Equal eigenvalues get
    vectors at right angles.  Zero eigenvalues have no component.
    """
    size, trace = len(matrix), int(matrix.trace())
    if not trace:
        return np.zeros(0), np.zeros((0, size))
    polynomial = characteristic_polynomial(matrix)
    positive = size - next(k for k, c in enumerate(reversed(polynomial)) if c)
    scaled = (matrix << WORK_BITS) // trace
    shares, vectors = [], []
    high = 1 << ROOT_BITS  # in units of trace / 2^ROOT_BITS
    for k in range(min(most, positive)):
        low = 0
        while high - low > 1:
            middle = (low + high) // 2
            if roots_above(polynomial, middle * trace, ROOT_BITS) > k:
                low = middle
            else:
                high = middle
        shares.append(high / (1 << ROOT_BITS))
        less = scaled - np.diag([high << (WORK_BITS - ROOT_BITS)] * size)
        vector = np.array([pow(3, 5 * i + k + 1, 1009) - 504 for i in range(size)], dtype=object)
        for _ in range(2):
            vector = _unit(_solve(less, _unit(vector, vectors)), vectors)
        vectors.append(vector)
        high += 1
    return np.array(shares), np.array([[x / (1 << WORK_BITS) for x in v] for v in vectors])

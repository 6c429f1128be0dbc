"""Eigenvalues and eigenvectors of symmetric integer matrices without rounding on the way.

The characteristic polynomial is found modulo many primes and put together by the Chinese remainder
theorem. All its roots are real, so that Descartes' rule of signs counts those above a number exactly;
halving intervals isolates them. A component spans the null space of the matrix less its root, found by
inverse iteration in long fixed-point numbers."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

#: Roots are known to the trace over two to this power; vectors are found with so many binary places.
ROOT_BITS, VECTOR_BITS = 128, 320


def primes(count: int) -> list[int]:
    """The largest primes under 2^31; the product of two numbers under such a prime fits 64 bits."""
    sieve = np.ones(46_341, bool)  # up to the square root of 2^31
    for q in range(2, 216):
        sieve[q * q :: q] = False
    found: list[int] = []
    high = 1 << 31
    while len(found) < count:
        low = high - (1 << 16)
        left = np.ones(1 << 16, bool)
        for q in np.flatnonzero(sieve)[2:].tolist():
            left[-low % q :: q] = False
        found += (low + np.flatnonzero(left)[::-1]).tolist()
        high = low
    return found[:count]


def primes_needed(matrix: np.ndarray) -> int:
    """So many that their product exceeds twice any coefficient: of a positive semidefinite matrix
    they add up to the product of (1 + eigenvalue), at most (1 + trace / size) ^ size."""
    size = len(matrix)
    return size * (int(np.trace(matrix)) // size + 2).bit_length() // 30 + 2


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo p of the characteristic polynomial, the constant first, by way of a Hessenberg matrix."""
    size = len(matrix)
    h = (matrix % p).astype(np.int64)
    for m in range(1, size - 1):
        some = np.flatnonzero(h[m:, m - 1])
        if not len(some):
            continue
        i = m + int(some[0])
        h[[i, m]] = h[[m, i]]
        h[:, [i, m]] = h[:, [m, i]]
        u = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - u[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * u % p).sum(1)) % p
    poly = np.zeros((size + 1, size + 1), np.int64)
    poly[0, 0] = 1
    for k in range(1, size + 1):
        weight, below = [int(h[k - 1, k - 1])], 1
        for i in range(1, k):
            below = below * int(h[k - i, k - i - 1]) % p
            weight.append(int(h[k - 1 - i, k - 1]) * below % p)
        poly[k, 1:] = poly[k - 1, :-1]
        poly[k] = (poly[k] - (np.array(weight)[:, None] * poly[k - 1 :: -1][:k] % p).sum(0)) % p
    return poly[size]


def combine(residues: dict[int, np.ndarray]) -> list[int]:
    """The numbers, negative ones too, that leave these remainders for each prime."""
    value, product = np.zeros(len(next(iter(residues.values()))), object), 1
    for p, r in residues.items():
        value = value + product * ((r.astype(object) - value) * pow(product, -1, p) % p)
        product *= p
    return [int(v - product if 2 * v > product else v) for v in value]


class Root(NamedTuple):
    """``times`` eigenvalues at most value / 2^places, and less than one unit of value below it."""

    value: int
    places: int
    times: int

    def __float__(self) -> float:
        return self.value / (1 << self.places)


def roots_above(poly: list[int], a: int) -> int:
    """How many roots are greater than a, of a polynomial with only real roots: the sign changes after a shift by a."""
    shifted = list(poly)
    for i in range(len(poly) - 1):
        for j in range(len(poly) - 2, i - 1, -1):
            shifted[j] += a * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(poly: list[int], trace: int, count: int) -> list[Root]:
    """At least the ``count`` largest positive roots, or all, from the greatest down. Roots closer than the precision count as equal."""
    places = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << places * (len(poly) - 1 - i) for i, c in enumerate(poly)]
    high = trace << places
    todo, found = [(0, high, roots_above(scaled, 0), 0)], []
    while todo and sum(r.times for r in found) < count:
        low, high, above_low, above_high = todo.pop()
        while above_low == above_high + 1 and high - low > 1:  # one root: the sign tells on which side it is
            middle, value = (low + high) // 2, 0
            for c in reversed(scaled):
                value = value * middle + c
            if value == 0 or (value > 0) == (above_high % 2 == 0):
                high = middle
            else:
                low = middle
        if above_low > above_high and high - low <= 1:
            found.append(Root(high, places, above_low - above_high))
        elif above_low > above_high:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves matrix @ x = right in fixed point; a vanishing pivot counts as the smallest number."""
    rows = np.concatenate([matrix, right], 1)
    size = len(matrix)
    for k in range(size):
        i = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[i, k]] = rows[[k, i]]
        rows[k, k] = rows[k, k] or 1
        factor = (rows[k + 1 :, k] << VECTOR_BITS) // rows[k, k]
        rows[k + 1 :, k:] -= (factor[:, None] * rows[k, k:]) >> VECTOR_BITS
    x = rows[:, size:]
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] << VECTOR_BITS) // rows[k, k]
        x[:k] -= (rows[:k, k, None] * x[k]) >> VECTOR_BITS
    return x


def null_space(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Orthogonal unit vectors, as columns, that the matrix multiplies by ``root``, as many as it counts for."""
    size, one = len(matrix), 1 << VECTOR_BITS
    trace = int(np.trace(matrix))
    shifted = (matrix.astype(object) << VECTOR_BITS) // trace
    shifted[np.arange(size), np.arange(size)] -= (root.value << VECTOR_BITS) // (trace << root.places)
    x = np.random.default_rng(size).integers(1, 1 << 30, (size, root.times)).astype(object) << VECTOR_BITS - 30
    for _ in range(3):
        x = solve(shifted, x)
        for k in range(root.times):
            for j in range(k):
                x[:, k] -= x[:, j] * int((x[:, j] * x[:, k]).sum() >> VECTOR_BITS) >> VECTOR_BITS
            x[:, k] = (x[:, k] << VECTOR_BITS) // max(1, math.isqrt(int((x[:, k] ** 2).sum())))
    x = np.array([[v / one for v in row] for row in x])
    return x * np.sign(x[np.abs(x).argmax(0), np.arange(root.times)])

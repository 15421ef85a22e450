"""Eigenvalues and eigenvectors of symmetric integer matrices without rounding errors.

The characteristic polynomial is found modulo many primes, by reducing the matrix to Hessenberg form in each, and
put together by Chinese remaindering. All roots of a symmetric matrix's polynomial are real, so the number of roots
above a value is exactly the number of sign changes among the coefficients of the polynomial shifted there; halving
intervals by that count isolates the roots, repeated ones included, to any precision. Eigenvectors come from one
step of inverse iteration with the shifted matrix in wide fixed-point numbers.

All work here depends on the size of the matrix alone, not on the rows it was computed from.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

_BITS = 128  # binary digits to which the greatest possible root is resolved
_SAME_BITS = 64  # roots that agree to this many of them are taken as one repeated root


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide it for every n below 3 * 10 ** 9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(any(pow(base, odd << k, n) == n - 1 for k in range(twos)) or pow(base, odd, n) == 1 for base in (2, 3, 5, 7))


def primes_below(limit: int = 1 << 31) -> Iterator[int]:
    """Primes from the limit downwards; products of two residues below 2 ** 31 fit a signed 64-bit integer."""
    return (n for n in range(limit - 1 | 1, 10, -2) if n < limit and _is_prime(n))


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Enough primes to tell every coefficient of a positive semi-definite matrix's polynomial, sign included.

    With a given sum, the product of (1 + root), which no coefficient exceeds, is greatest for equal roots.
    """
    size = len(matrix)
    bits = size * (sum(matrix[i][i] for i in range(size)) // size + 2).bit_length() + 2
    return list(islice(primes_below(), -(-bits // 30)))


def polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime ``p``, the constant one first."""
    h = np.array([[v % p for v in row] for row in matrix], dtype=np.int64)
    size = len(h)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + int(below[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m]) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)  # polynomials of the leading parts of the matrix
    leading[0, 0] = 1
    for k in range(1, size + 1):
        weights = np.zeros(k, dtype=np.int64)
        product = 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (leading[:k] * weights[:, None] % p).sum(axis=0)) % p
    return leading[size].tolist()


def combine_residues(residues: dict[int, list[int]]) -> list[int]:
    """The integers nearest zero that leave the given residues, by prime."""
    product, values = 1, [0] * len(next(iter(residues.values())))
    for p, found in residues.items():
        inverse = pow(product, -1, p)
        values = [v + product * ((r - v) * inverse % p) for v, r in zip(values, found)]
        product *= p
    return [v - product if 2 * v > product else v for v in values]


def _roots_above(polynomial: list[int], at: int) -> int:
    """Roots greater than ``at``, repeated ones counted as often, of a polynomial with only real roots."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += at * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def greatest_roots(polynomial: list[int], wanted: int) -> tuple[list[int], int]:
    """The greatest ``wanted`` positive roots, falling, as integers in units of ``2 ** -scale``, and ``scale``.

    The polynomial is monic and has only real roots, none of them negative.
    """
    degree = len(polynomial) - 1
    most = -polynomial[-2]  # the sum of all roots
    scale = max(0, _BITS - most.bit_length())
    scaled = [c << scale * (degree - k) for k, c in enumerate(polynomial)]
    high = (most << scale) + 1
    same = max(1, high >> _SAME_BITS)
    found: list[int] = []
    todo = [(0, high, _roots_above(scaled, 0), 0)]  # low, high, and the roots above each
    while todo and len(found) < wanted:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            rising = above_high % 2 == 0  # the polynomial's sign just above its only root here
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                low, high = (low, middle) if value == 0 or (value > 0) == rising else (middle, high)
            found.append(high)
        elif high - low <= same:
            found += [high] * (above_low - above_high)
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:wanted], scale


def repeated(roots: list[int]) -> list[tuple[int, int]]:
    """Falling roots as pairs of a root and how often it occurs; ones that differ by next to nothing count as one."""
    groups: list[tuple[int, int]] = []
    for root in roots:
        if groups and groups[-1][0] - root <= roots[0] >> (_SAME_BITS - 4):
            groups[-1] = (groups[-1][0], groups[-1][1] + 1)
        else:
            groups.append((root, 1))
    return groups


def eigenvectors(matrix: list[list[int]], root: int, scale: int, count: int) -> np.ndarray:
    """``count`` orthonormal eigenvectors (rows) for a root given in units of ``2 ** -scale``.

    The greatest entry of each is positive, so reruns agree.
    """
    size = len(matrix)
    rows = np.array([[v << scale for v in row] for row in matrix], dtype=object)
    rows[np.diag_indices(size)] -= root
    start = np.random.default_rng(1).integers(1 << 20, 1 << 21, (size, count)) * np.where(np.arange(size) % 2, 1, -1)[:, None]
    rows = np.concatenate((rows, start.astype(object) << _BITS), axis=1)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factors = (rows[k + 1 :, k] << _BITS) // rows[k, k]
        rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:] >> _BITS
    solved = np.zeros((size, count), dtype=object)
    for k in range(size - 1, -1, -1):
        rest = (rows[k, size:] << _BITS) - (rows[k, k + 1 : size, None] * solved[k + 1 :]).sum(axis=0)
        solved[k] = rest // rows[k, k]
    widest = np.array([max(abs(v) for v in column) or 1 for column in solved.T], dtype=object)
    vectors = np.linalg.qr(((solved << 64) // widest).astype(float))[0].T
    return vectors * np.sign(vectors[np.arange(count), np.abs(vectors).argmax(axis=1)])[:, None]

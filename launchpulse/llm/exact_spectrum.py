"""Eigenvalues and eigenvectors of a symmetric matrix of whole numbers, from its exact characteristic polynomial.

The polynomial is found modulo many primes at once by Hessenberg reduction and put together by Chinese remaindering.  All
its roots are real, so Descartes' rule of signs counts those above any bound exactly: intervals are halved until each holds
one root, or several that agree to the last binary place kept.  Inverse iteration in 80-digit arithmetic then gives the null
space of the matrix minus the root.  The work depends on the size of the matrix only.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import numpy as np

#: Binary places kept of every root, and decimal digits of the arithmetic for eigenvectors.
PLACES = 64
DIGITS = 80
ITERATIONS = 3


def _primes(bits: int) -> np.ndarray:
    """Primes below 2^31, from the largest down, whose product has more than ``bits`` bits."""
    sieve = np.ones(46341, bool)
    sieve[:2] = False
    for i in range(2, 216):
        if sieve[i]:
            sieve[i * i :: i] = False
    divisors, found, n = np.flatnonzero(sieve), [], (1 << 31) - 1
    while len(found) * 30 <= bits:
        if (n % divisors).all():
            found.append(n)
        n -= 2
    return np.array(found)


def _inverse(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """a^(p-2) mod p, element by element: the inverse, or 0 for 0."""
    out, power, base = np.ones_like(a), p - 2, a
    while power.any():
        out = np.where(power & 1, out * base % p, out)
        base, power = base * base % p, power >> 1
    return out


def _hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Reduce each of a stack of matrices, modulo its own prime, to Hessenberg form by similarity."""
    stack, d = np.arange(len(a)), a.shape[1]
    p2, p3 = p[:, None], p[:, None, None]
    for m in range(1, d - 1):
        pivot = (a[:, m:, m - 1] != 0).argmax(axis=1) + m
        a[stack, m], a[stack, pivot] = a[stack, pivot], a[stack, m].copy()
        a[stack, :, m], a[stack, :, pivot] = a[stack, :, pivot], a[stack, :, m].copy()
        factors = a[:, m + 1 :, m - 1] * _inverse(a[:, m, m - 1], p)[:, None] % p2
        a[:, m + 1 :] = (a[:, m + 1 :] - factors[:, :, None] * a[:, m, None] % p3) % p3
        a[:, :, m] = (a[:, :, m] + (a[:, :, m + 1 :] * factors[:, None] % p3).sum(axis=2)) % p2
    return a


def characteristic_polynomial(m: np.ndarray) -> list[int]:
    """Coefficients of det(x - m), constant first, for a symmetric matrix of Python integers without negative roots."""
    d = len(m)
    trace = sum(int(m[i, i]) for i in range(d))
    # The sums of products of k roots are largest when all roots are equal.
    largest = max(math.comb(d, k) * (trace**k // d**k + 1) for k in range(d + 1))
    p = _primes(largest.bit_length() + 2)
    h = _hessenberg(np.stack([(m % int(q)).astype(np.int64) for q in p]), p)
    polys = np.zeros((d + 1, len(p), d + 1), np.int64)
    polys[0, :, 0] = 1
    for k in range(1, d + 1):
        polys[k, :, 1:] = polys[k - 1, :, :-1]
        below = np.ones(len(p), np.int64)
        for i in range(k, 0, -1):
            polys[k] = (polys[k] - (h[:, i - 1, k - 1] * below % p)[:, None] * polys[i - 1]) % p[:, None]
            if i > 1:
                below = below * h[:, i - 1, i - 2] % p
    whole = math.prod(int(q) for q in p)
    parts = [whole // int(q) * pow(whole // int(q), -1, int(q)) for q in p]
    values = [sum(int(r) * part for r, part in zip(polys[d, :, j], parts)) % whole for j in range(d + 1)]
    return [v - whole if v > whole // 2 else v for v in values]


def _roots_above(poly: list[int], bound: int) -> int:
    """Number of roots greater than ``bound``, each as often as it counts, of a polynomial with real roots only."""
    shifted = list(poly)
    for i in range(len(poly) - 1):
        for j in range(len(poly) - 2, i - 1, -1):
            shifted[j] += bound * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(poly: list[int], x: int) -> int:
    out = 0
    for c in reversed(poly):
        out = out * x + c
    return out


def largest_roots(poly: list[int], count: int) -> list[tuple[Decimal, int]]:
    """The ``count`` largest positive roots, falling, with how often each counts."""
    d = len(poly) - 1
    scaled = [c << PLACES * (d - k) for k, c in enumerate(poly)]
    top = 1 << (max(1, -poly[d - 1]).bit_length() + PLACES)
    found, total = [], 0
    stack = [(0, top, _roots_above(scaled, 0), 0)]
    while stack and total < count:
        low, high, above_low, above_high = stack.pop()
        inside = above_low - above_high
        if inside == 0:
            continue
        if inside == 1:
            # One root in (low, high]: the sign just above it is that of the far end.
            upper = _value(scaled, high) > 0 or (_value(scaled, high) == 0 and above_high % 2 == 0)
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                if value == 0 or (value > 0) == upper:
                    high = middle
                else:
                    low = middle
        if high - low > 1:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            stack += [(low, middle, above_low, above), (middle, high, above, above_high)]
        else:
            with localcontext(prec=DIGITS):
                found.append((Decimal(high) / (1 << PLACES), inside))
            total += inside
    return found


def _factorize(a: np.ndarray, least: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """LU factors with row exchanges; a pivot of 0 becomes ``least``."""
    a, rows = a.copy(), np.arange(len(a))
    for k in range(len(a)):
        best = k + int(np.abs(a[k:, k]).argmax())
        a[[k, best]], rows[[k, best]] = a[[best, k]], rows[[best, k]]
        if a[k, k] == 0:
            a[k, k] = least
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    return a, rows


def _solve(lu: np.ndarray, rows: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = b[rows]
    for k in range(len(x)):
        x[k] -= lu[k, :k].dot(x[:k]) if k else 0
    for k in range(len(x) - 1, -1, -1):
        x[k] = (x[k] - (lu[k, k + 1 :].dot(x[k + 1 :]) if k + 1 < len(x) else 0)) / lu[k, k]
    return x


def principal_components(m: np.ndarray, count: int) -> tuple[list[Decimal], np.ndarray]:
    """The ``count`` largest positive eigenvalues of a positive semidefinite integer matrix, and unit eigenvectors as rows.

    There are fewer where the matrix has fewer positive eigenvalues.  Results repeat exactly.
    """
    d, values, vectors = len(m), [], []
    roots = largest_roots(characteristic_polynomial(m), count)
    with localcontext(prec=DIGITS):
        whole = np.vectorize(Decimal, otypes=[object])(m)
        for root, times in roots:
            lu, rows = _factorize(whole - root * np.array([[Decimal(int(i == j)) for j in range(d)] for i in range(d)]),
                                  Decimal(2) ** -PLACES)
            space = [np.array([Decimal(1 + pow(i + 2, s + 2, 101)) for i in range(d)]) for s in range(times)]
            for _ in range(ITERATIONS):
                done = []
                for x in space:
                    x = _solve(lu, rows, x)
                    for _ in range(2):
                        x = x / x.dot(x).sqrt()
                        for other in (*vectors, *done):
                            x = x - x.dot(other) * other
                    done.append(x / x.dot(x).sqrt())
                space = done
            values += [root] * times
            vectors += space
    return values[:count], np.array(vectors[:count], object).reshape(-1, d)

"""Two-sided p-values for the rank and t tests.

Spark SQL has no t or normal distribution function. The tests reduce the data
to a handful of scalars on Spark (sizes, means, variances, rank sums and tie
counts); these functions turn those scalars into p-values on the driver.

- Student's t: ``p = I(df / (df + t^2); df / 2, 1 / 2)``, the regularised
  incomplete beta function, evaluated with its continued fraction.
- Normal: ``p = erfc(|z| / sqrt(2))``.
- Mann-Whitney exact: the null distribution of U counted by the recurrence
  ``N(u; m, n) = N(u - n; m - 1, n) + N(u; m, n - 1)``.
"""

from __future__ import annotations

import math


def _beta_continued_fraction(a: float, b: float, x: float, max_terms: int = 500,
                             eps: float = 1e-16) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, max_terms + 1):
        two_m = 2 * m
        even = m * (b - m) * x / ((a + two_m - 1.0) * (a + two_m))
        d = 1.0 + even * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + even / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        odd = -(a + m) * (a + b + m) * x / ((a + two_m) * (a + two_m + 1.0))
        d = 1.0 + odd * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + odd / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < eps:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """``I_x(a, b)`` for ``a, b > 0`` and ``0 <= x <= 1``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (a * math.log(x) + b * math.log1p(-x)
                 - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return min(1.0, regularized_incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t)))


def normal_two_sided(z: float) -> float:
    """Two-sided p-value of a distance from the mean in standard deviations; 1 if that is not positive."""
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


def mann_whitney_exact_two_sided(u: float, n1: int, n2: int) -> float:
    """Exact two-sided p-value of U for samples of sizes ``n1``, ``n2`` without ties."""
    top, few, many = n1 * n2, min(n1, n2), max(n1, n2)
    # dist[u] is the number of orderings with that U: the coefficients of a Gaussian binomial.
    dist = [1] + [0] * top
    for i in range(1, few + 1):
        for j in range(top, many + i - 1, -1):
            dist[j] -= dist[j - many - i]
        for j in range(i, top + 1):
            dist[j] += dist[j - i]
    total = math.comb(n1 + n2, n1)
    u_big = max(u, top - u)
    tail = sum(v for i, v in enumerate(dist) if i >= u_big - 1e-9)
    return min(1.0, 2.0 * tail / total)

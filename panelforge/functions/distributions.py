"""P-values from the normal, Student t and chi-square distributions.

They are evaluated on the driver for the handful of coefficients a model has, so plain Python
with ``math`` suffices. The t tail uses the regularized incomplete beta function,
``P(|T| > t) = I_x(df / 2, 1 / 2)`` with ``x = df / (df + t^2)``, evaluated by its continued
fraction (modified Lentz method).
"""

from __future__ import annotations

import math

_TINY = 1e-300
_EPS = 1e-15


def normal_two_sided(t: float) -> float:
    if t is None or math.isnan(t):
        return float("nan")
    return math.erfc(abs(t) / math.sqrt(2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 100_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    if t is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    x = df / (df + t * t)
    return regularized_incomplete_beta(df / 2.0, 0.5, x)


def chi_square_above(x: float, df: int) -> float:
    """Probability that a chi-square variable with ``df`` degrees of freedom exceeds ``x``, built
    up from the one for 1 or 2 degrees in steps of 2."""
    half, a = x / 2.0, 0.5 if df % 2 else 1.0
    if half <= 0:
        return 1.0
    found = math.erfc(math.sqrt(half)) if df % 2 else math.exp(-half)
    while a < df / 2.0:
        found += math.exp(a * math.log(half) - half - math.lgamma(a + 1.0))
        a += 1.0
    return min(found, 1.0)

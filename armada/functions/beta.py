"""Beta-posterior arithmetic for comparing two arms (per aggregated row, NumPy only).

Posteriors are ``Beta(x + 1, n - x + 1)``.  These helpers back the Arrow UDFs in
``armada.functions.stats``; they run on one row per (segment, arm) after Spark
has reduced the facts to counts, never on fact rows.
"""

from __future__ import annotations

import math

import numpy as np

_NODES = 4001


def _log_odds_posterior(a: float, b: float):
    """Beta(a, b) over the log odds: grid, density, distribution function and mean position of the grid.

    In log odds the density falls off on both sides for all parameters, so sums over an even grid are
    as good as exact. It is written relative to its peak, which keeps its precision for large counts.
    """
    spread = math.sqrt(1 / a + 1 / b)
    u = np.linspace(-14 * spread - 40 / a, 14 * spread + 40 / b, _NODES)
    step, mean = u[1] - u[0], a / (a + b)
    odds = np.log1p(mean * np.expm1(u))
    density = np.exp(a * u - (a + b) * odds)
    density /= density.sum() * step
    slope = density * (a - (a + b) * mean * np.exp(u - odds))
    below = step * (np.cumsum(density) - density / 2) - step**2 / 12 * slope
    return u, density, below, math.log(a / b)


def chance_to_win(a_t: float, b_t: float, a_c: float, b_c: float) -> float:
    """P(X_t > X_c) for independent Beta posteriors, at the same cost for any counts.

    The narrower posterior is summed over, and the other one's distribution function is interpolated
    by cubics, since it changes little from node to node.
    """
    if 1 / a_t + 1 / b_t > 1 / a_c + 1 / b_c:
        return 1.0 - chance_to_win(a_c, b_c, a_t, b_t)
    u, weight, _, centre = _log_odds_posterior(a_t, b_t)
    v, density, below, other = _log_odds_posterior(a_c, b_c)
    step = v[1] - v[0]
    at = (u + (centre - other) - v[0]) / step
    k = np.clip(at.astype(int), 0, _NODES - 2)
    t = np.clip(at - k, 0.0, 1.0)
    smooth = t * t * (3 - 2 * t)
    lost = ((1 - smooth) * below[k] + smooth * below[k + 1]
            + step * t * (1 - t) * ((1 - t) * density[k] - t * density[k + 1]))
    return float(min(1.0, max(0.0, (weight * lost).sum() * (u[1] - u[0]))))


def beta_moments(a: float, b: float) -> tuple[float, float]:
    s = a + b
    return a / s, a * b / (s * s * (s + 1.0))


def _grid(a: float, b: float, cells: int = 4000):
    mean, var = beta_moments(a, b)
    sd = math.sqrt(var)
    lo, hi = max(0.0, mean - 12.0 * sd), min(1.0, mean + 12.0 * sd)
    edges = np.linspace(lo, hi, cells + 1)
    mids = 0.5 * (edges[:-1] + edges[1:])
    with np.errstate(divide="ignore"):
        logpdf = (a - 1.0) * np.log(mids) + (b - 1.0) * np.log1p(-mids)
    w = np.exp(logpdf - logpdf.max())
    w /= w.sum()
    return edges, mids, w


def difference_quantiles(a_t: float, b_t: float, a_c: float, b_c: float,
                         probs=(0.025, 0.975)) -> list[float]:
    """Quantiles of X_t - X_c by numerical integration on fine grids of both posteriors."""
    edges_t, _, w_t = _grid(a_t, b_t)
    cdf_t = np.concatenate(([0.0], np.cumsum(w_t)))
    _, mids_c, w_c = _grid(a_c, b_c)

    def cdf_diff(d: float) -> float:
        return float(np.dot(w_c, np.interp(mids_c + d, edges_t, cdf_t, left=0.0, right=1.0)))

    out = []
    for p in probs:
        lo, hi = edges_t[0] - mids_c[-1] - 1e-9, edges_t[-1] - mids_c[0] + 1e-9
        for _ in range(80):
            mid = 0.5 * (lo + hi)
            if cdf_diff(mid) < p:
                lo = mid
            else:
                hi = mid
        out.append(0.5 * (lo + hi))
    return out


def uplift_interval(a_t: float, b_t: float, a_c: float, b_c: float) -> tuple[float, float]:
    """2.5th and 97.5th percentiles of (X_t - X_c) / E[X_c]."""
    mean_c, _ = beta_moments(a_c, b_c)
    low, high = difference_quantiles(a_t, b_t, a_c, b_c)
    return low / mean_c, high / mean_c


def sampled_uplift_interval(a_t: float, b_t: float, a_c: float, b_c: float, seed: int,
                            draws: int = 400_000) -> tuple[float, float]:
    """The same interval from seeded posterior draws (reproducible per seed).

    Draws are stratified: one from each of ``draws`` equally likely slices of a posterior, in random order.
    """
    rng = np.random.default_rng(abs(int(seed)))

    def stratified(a: float, b: float) -> np.ndarray:
        edges, _, weights = _grid(a, b)
        return np.interp((rng.permutation(draws) + rng.random(draws)) / draws, np.concatenate(([0.0], np.cumsum(weights))), edges)

    x_t, x_c = stratified(a_t, b_t), stratified(a_c, b_c)
    mean_c, _ = beta_moments(a_c, b_c)
    low, high = np.quantile((x_t - x_c) / mean_c, [0.025, 0.975])
    return float(low), float(high)

"""Statistical column functions for comparing arms.

Normal and Student-t tails call Apache Commons Math (bundled with Spark) through
``try_reflect``, so they stay in the JVM.  Reflection is non-deterministic for
Catalyst, so these functions belong in projections over aggregated rows, not
inside aggregates.  Beta-posterior quantities that need a series or numerical
integration are Arrow (pandas) UDFs over the aggregated rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.functions import beta as _beta
from armada.functions.columns import col

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
Z95 = 1.96
_INTERVAL = T.StructType([T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType())])


def erfc(x) -> Column:
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), col(x).cast("double")).cast("double")


def normal_cdf(x) -> Column:
    """Standard normal CDF, accurate in both tails."""
    return F.lit(0.5) * erfc(-col(x) / F.lit(math.sqrt(2.0)))


def two_sided_p(z) -> Column:
    """Two-sided normal p-value of a z statistic."""
    return erfc(F.abs(col(z)) / F.lit(math.sqrt(2.0)))


def regularized_beta(x, a, b) -> Column:
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), col(x).cast("double"),
                         col(a).cast("double"), col(b).cast("double")).cast("double")


def chi_square_p(chi_square, degrees) -> Column:
    """Upper tail of the chi-square distribution."""
    return F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), col(degrees).cast("double") / 2.0,
                         col(chi_square).cast("double") / 2.0).cast("double")


def proportion_se(p, n) -> Column:
    """sqrt(p (1 - p) / n)."""
    return F.sqrt(col(p) * (F.lit(1.0) - col(p)) / col(n).cast("double"))


def clip01(x) -> Column:
    return F.least(F.greatest(col(x), F.lit(0.0)), F.lit(1.0))


def welch_p_value(m1, v1, n1, m2, v2, n2) -> Column:
    """Two-sided Welch t-test p-value from means, sample variances and sizes.

    Null when a group has fewer than 2 rows or both variances are 0.
    """
    s1 = col(v1) / col(n1).cast("double")
    s2 = col(v2) / col(n2).cast("double")
    se2 = s1 + s2
    t = (col(m1) - col(m2)) / F.sqrt(se2)
    df = se2 * se2 / (s1 * s1 / (col(n1) - 1) + s2 * s2 / (col(n2) - 1))
    p = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    ok = (col(n1) >= 2) & (col(n2) >= 2) & (se2 > 0)
    return F.when(ok, p)


def normal_chance_to_win(mean_t, mean_c, sd_t=None, sd_c=None) -> Column:
    """P(Y_t > Y_c) for independent normals; sd defaults to mean / 5. 0 when both means are 0."""
    st = col(sd_t) if sd_t is not None else col(mean_t) / 5.0
    sc = col(sd_c) if sd_c is not None else col(mean_c) / 5.0
    scale = F.sqrt(st * st + sc * sc)
    diff = col(mean_t) - col(mean_c)
    return (F.when((col(mean_t) == 0) & (col(mean_c) == 0), F.lit(0.0))
            .when(scale == 0, F.when(diff > 0, 1.0).when(diff < 0, 0.0).otherwise(0.5))
            .otherwise(normal_cdf(diff / scale)))


def posterior_mean(x, n) -> Column:
    """Mean of Beta(x + 1, n - x + 1)."""
    return (col(x) + 1.0) / (col(n) + 2.0)


def posterior_var(x, n) -> Column:
    a = col(x) + 1.0
    b = col(n) - col(x) + 1.0
    s = a + b
    return a * b / (s * s * (s + 1.0))


def approx_chance_to_win(x_t, n_t, x_c, n_c) -> Column:
    """Normal approximation of P(X_t > X_c) from exact Beta means and variances."""
    diff = posterior_mean(x_t, n_t) - posterior_mean(x_c, n_c)
    return normal_cdf(diff / F.sqrt(posterior_var(x_t, n_t) + posterior_var(x_c, n_c)))


def _valid(x, n):
    return (x >= 0) & (n >= x) & x.notna() & n.notna()


@F.pandas_udf(T.DoubleType())
def _chance_udf(x_t: pd.Series, n_t: pd.Series, x_c: pd.Series, n_c: pd.Series) -> pd.Series:
    ok = _valid(x_t, n_t) & _valid(x_c, n_c)
    out = []
    for good, xt, nt, xc, nc in zip(ok, x_t, n_t, x_c, n_c):
        out.append(_beta.chance_to_win(xt + 1.0, nt - xt + 1.0, xc + 1.0, nc - xc + 1.0)
                   if good else None)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(_INTERVAL)
def _interval_udf(x_t: pd.Series, n_t: pd.Series, x_c: pd.Series, n_c: pd.Series) -> pd.DataFrame:
    ok = _valid(x_t, n_t) & _valid(x_c, n_c)
    lows, highs = [], []
    for good, xt, nt, xc, nc in zip(ok, x_t, n_t, x_c, n_c):
        lo, hi = (_beta.uplift_interval(xt + 1.0, nt - xt + 1.0, xc + 1.0, nc - xc + 1.0)
                  if good else (None, None))
        lows.append(lo)
        highs.append(hi)
    return pd.DataFrame({"low": pd.Series(lows, dtype="float64"),
                         "high": pd.Series(highs, dtype="float64")})


@F.pandas_udf(_INTERVAL)
def _sampled_interval_udf(x_t: pd.Series, n_t: pd.Series, x_c: pd.Series, n_c: pd.Series,
                          seed: pd.Series) -> pd.DataFrame:
    ok = _valid(x_t, n_t) & _valid(x_c, n_c)
    lows, highs = [], []
    for good, xt, nt, xc, nc, s in zip(ok, x_t, n_t, x_c, n_c, seed):
        lo, hi = (_beta.sampled_uplift_interval(xt + 1.0, nt - xt + 1.0, xc + 1.0, nc - xc + 1.0, s)
                  if good else (None, None))
        lows.append(lo)
        highs.append(hi)
    return pd.DataFrame({"low": pd.Series(lows, dtype="float64"),
                         "high": pd.Series(highs, dtype="float64")})


def _counts(*cols):
    return [col(c).cast("double") for c in cols]


def beta_chance_to_win(x_t, n_t, x_c, n_c) -> Column:
    """Exact P(X_t > X_c) for Beta(x+1, n-x+1) posteriors; null when x > n."""
    return _chance_udf(*_counts(x_t, n_t, x_c, n_c))


def beta_uplift_interval(x_t, n_t, x_c, n_c) -> Column:
    """Struct(low, high): 2.5th/97.5th percentiles of (X_t - X_c) / mean_c."""
    return _interval_udf(*_counts(x_t, n_t, x_c, n_c))


def beta_uplift_interval_sampled(x_t, n_t, x_c, n_c, seed) -> Column:
    """As ``beta_uplift_interval`` from seeded posterior draws."""
    return _sampled_interval_udf(*_counts(x_t, n_t, x_c, n_c), col(seed).cast("long"))

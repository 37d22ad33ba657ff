"""Statistics helpers against brute-force values: Beta chance to win, intervals, normal and Welch tails."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from armada.functions import beta, stats


@pytest.mark.parametrize("xt,nt,xc,nc", [(30, 100, 25, 100), (3, 10, 7, 12), (0, 5, 0, 5), (480, 1000, 450, 1000)])
def test_chance_to_win_matches_draws(xt, nt, xc, nc):
    exact = beta.chance_to_win(xt + 1, nt - xt + 1, xc + 1, nc - xc + 1)
    rng = np.random.default_rng(7)
    draws = (rng.beta(xt + 1, nt - xt + 1, 2_000_000) > rng.beta(xc + 1, nc - xc + 1, 2_000_000)).mean()
    assert abs(exact - draws) < 0.002


def test_chance_to_win_is_symmetric():
    p = beta.chance_to_win(11, 91, 21, 81)
    q = beta.chance_to_win(21, 81, 11, 91)
    assert abs(p + q - 1.0) < 1e-9
    assert abs(beta.chance_to_win(5, 5, 5, 5) - 0.5) < 1e-9


def test_uplift_interval_matches_sampled():
    a = beta.uplift_interval(41, 61, 31, 71)
    b = beta.sampled_uplift_interval(41, 61, 31, 71, seed=3)
    assert abs(a[0] - b[0]) < 0.01 and abs(a[1] - b[1]) < 0.01


def test_spark_columns(spark):
    df = spark.createDataFrame([(300, 1000, 280, 1000), (5, 3, 1, 10)], "xt long, nt long, xc long, nc long")
    rows = df.select(
        stats.beta_chance_to_win("xt", "nt", "xc", "nc").alias("exact"),
        stats.approx_chance_to_win("xt", "nt", "xc", "nc").alias("approx"),
        stats.normal_cdf(F.lit(1.0)).alias("cdf1"),
        stats.two_sided_p(F.lit(1.96)).alias("p196"),
    ).collect()
    assert abs(rows[0]["exact"] - rows[0]["approx"]) < 0.005
    assert rows[1]["exact"] is None  # x > n has no posterior
    assert abs(rows[0]["cdf1"] - 0.8413447460685429) < 1e-12
    assert abs(rows[0]["p196"] - 0.04999579029644087) < 1e-12


def _student_t_two_sided(t, df):
    # numerical integration of the Student-t density, as an independent reference
    x = np.linspace(abs(t), abs(t) + 200, 400_001)
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    dens = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 2 * np.trapezoid(dens, x)


def test_welch_p_value(spark):
    a = [1.0, 2.5, 3.1, 4.7, 2.2, 3.3]
    b = [2.0, 4.4, 5.1, 3.9, 6.0, 5.5, 4.8]
    m1, m2 = np.mean(a), np.mean(b)
    v1, v2 = np.var(a, ddof=1), np.var(b, ddof=1)
    s1, s2 = v1 / len(a), v2 / len(b)
    t = (m1 - m2) / math.sqrt(s1 + s2)
    df = (s1 + s2) ** 2 / (s1 ** 2 / (len(a) - 1) + s2 ** 2 / (len(b) - 1))
    expected = _student_t_two_sided(t, df)
    row = spark.range(1).select(stats.welch_p_value(
        F.lit(m1), F.lit(v1), F.lit(len(a)), F.lit(m2), F.lit(v2), F.lit(len(b))).alias("p")).first()
    assert abs(row["p"] - expected) < 1e-6

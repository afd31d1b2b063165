"""Tail probabilities of the normal, Student's t and chi-square distributions, evaluated in the JVM.

Special functions from Apache Commons Math, which ships with Spark, are called through the SQL
function ``reflect``. They are intended for aggregated rows: one call per test, not per user.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log1p, reflect, sqrt, when

# Above this many degrees of freedom, df / (df + t^2) is so close to 1 that it loses precision, and
# the normal approximation of Hill (1970) is more accurate.
LARGE_DF = 1e6


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    return reflect(java_class, lit(method), *double_args).cast("double")


def _erfc(x: Column) -> Column:
    return when(x.isNotNull(), _call_special_function("Erf", "erfc", x))


def normal_cdf(z: Column) -> Column:
    """Return P(Z <= z) for a standard normal Z."""
    return _erfc(z / -math.sqrt(2)) / 2


def normal_two_sided(z: Column) -> Column:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return _erfc(F.abs(z) / math.sqrt(2))


def t_two_sided(t: Column, dof: Column) -> Column:
    """Return P(|T| >= |t|) for Student's T with ``dof`` degrees of freedom (may be fractional)."""
    t_sq, half = t * t, lit(0.5)
    normal_approx = normal_two_sided(sqrt((dof - 0.5) * log1p(t_sq / dof)))
    # Each form loses precision as its first argument nears 1, so use the central form for small t.
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_sq / (dof + t_sq), half, dof / 2
    )
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_sq), dof / 2, half
    )
    exact = when(t_sq < 1, 1 - central_prob).when(t_sq >= 1, tail_prob)
    return when(dof > LARGE_DF, normal_approx).when(dof > 0, exact)


def chi2_sf(statistic: Column, dof: Column) -> Column:
    """Return P(X >= statistic) for a chi-square X, or null if ``dof`` is not positive."""
    tail_prob = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return when((statistic >= 0) & (dof > 0), tail_prob)

"""Distribution tail probabilities, evaluated in the JVM on result rows.

Spark ships Apache Commons Math; its special functions give the p-values of
the chi-square and Student t tests without a Python dependency.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def chi_square_upper_tail(chi2: Column, df: Column) -> Column:
    """P(X >= chi2) for a chi-square variable with ``df`` degrees of freedom."""
    p = F.call_function("java_method", F.lit(_GAMMA), F.lit("regularizedGammaQ"),
                        (df / 2.0).cast("double"), (chi2 / 2.0).cast("double"))
    return F.when(df > 0, p.cast("double"))


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of
    freedom: the regularized incomplete beta at df / (df + t^2)."""
    x = (df / (df + t * t)).cast("double")
    p = F.call_function("java_method", F.lit(_BETA), F.lit("regularizedBeta"),
                        x, (df / 2.0).cast("double"), F.lit(0.5))
    return F.when((df > 0) & t.isNotNull() & ~F.isnan(t), p.cast("double"))


def unit_hash(*cols: Column, salt: str = "") -> Column:
    """A repeatable number in [0, 1) from a salt and key columns (the first
    32 bits of an MD5 digest)."""
    text = F.concat_ws("|", F.lit(salt), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0

"""Test statistics as column expressions, evaluated on the JVM.

Student's t tail probabilities use the regularized incomplete beta function of Apache Commons
Math, which ships with Spark, called through ``try_reflect``: a null argument gives a null
result instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE_LEVEL = 0.05


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b) for doubles; null when any argument is null."""
    return F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with (possibly fractional) ``df`` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / F.lit(2.0), F.lit(0.5))


def welch_columns(n1: Column, mean1: Column, var1: Column, n2: Column, mean2: Column, var2: Column) -> dict[str, Column]:
    """Welch's unequal-variance t-test of cohort 1 minus cohort 2.

    t, df and p are null when a cohort has fewer than two values or both variances are zero.
    """
    a = var1 / n1
    b = var2 / n2
    valid = (n1 >= 2) & (n2 >= 2) & ((a + b) > 0)
    t = F.when(valid, (mean1 - mean2) / F.sqrt(a + b))
    df = F.when(valid, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    p = student_t_two_sided_p(t, df)
    return {"t": t, "df": df, "p": p}


def significance_flag(p: Column, alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    """``Yes`` when p is strictly below alpha, else ``No`` (also for a null p)."""
    return F.when(p < F.lit(alpha), F.lit("Yes")).otherwise(F.lit("No"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both values are present, as an aggregate expression.

    Built from the centred sums ``regr_sxx``, ``regr_syy`` and ``regr_sxy`` so a constant column
    yields null rather than a division error.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def sample_variance_from_sums(n: Column, s1: Column, s2: Column) -> Column:
    """Sample variance from the count and exact integer sums of x and x^2.

    The numerator n*S2 - S1^2 is formed in 38-digit decimals, so it is exact for integer data.
    """
    dn = n.cast("decimal(38,0)")
    num = dn * s2.cast("decimal(38,0)") - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    return F.when(n >= 2, num.cast("double") / (n.cast("double") * (n - 1).cast("double")))

"""Distribution functions as Spark column expressions.

Spark SQL has no statistical distribution functions, but it ships Apache
Commons Math; ``try_reflect`` calls its static special functions on the JVM
(NULL on NULL input or failure).  They are evaluated per row, which suits test
results -- one row per comparison or per resampling trial.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return F.try_reflect(
        F.lit(_BETA), F.lit("regularizedBeta"),
        _col(x).cast("double"), _col(a).cast("double"), _col(b).cast("double"),
    ).cast("double")


def student_t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom: I_{df/(df+t^2)}(df/2, 1/2)."""
    t, df = _col(t).cast("double"), _col(df).cast("double")
    p = regularized_beta(df / (df + t * t), df / 2.0, 0.5)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.least(F.lit(1.0), p))


def erfc(x) -> Column:
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), _col(x).cast("double")).cast("double")


def normal_two_sided_p(z) -> Column:
    """P(|Z| >= z) for a standard normal Z, capped at 1."""
    z = _col(z).cast("double")
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / math.sqrt(2.0))))


def normal_quantile(p) -> Column:
    """The standard normal quantile of ``p`` in (0, 1): sqrt(2) * erfinv(2p - 1)."""
    p = _col(p).cast("double")
    inv = F.try_reflect(F.lit(_ERF), F.lit("erfInv"), (p * 2.0 - 1.0)).cast("double")
    return F.when((p > 0) & (p < 1), inv * math.sqrt(2.0))

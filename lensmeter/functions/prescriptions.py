"""Column expressions for lens prescriptions.

Every function here returns a built-in Spark ``Column`` expression, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Refractive-index bands: a lens whose strongest meridian is at most the bound
# gets the label on the same line; anything stronger gets the last label.
INDEX_BANDS: tuple[tuple[float, str], ...] = (
    (1.0, "1.5"),
    (2.5, "1.53"),
    (4.5, "1.6"),
    (8.0, "1.67"),
)
INDEX_ABOVE_LAST_BAND = "1.74"
# Label given to a power that is not a number.
INDEX_NOT_A_NUMBER = "0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def max_meridian(sph: Column | str, cyl: Column | str) -> Column:
    """Strongest meridian power: ``max(|sph|, |sph + cyl|)``.

    ``greatest`` skips NULLs, so a missing input is tested first and gives
    NULL rather than silently falling back to ``|sph|``.  ``abs`` folds
    ``-0.0`` into ``0.0`` so both signs group together.
    """
    s, c = _col(sph).cast("double"), _col(cyl).cast("double")
    return F.when(s.isNull() | c.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.abs(s), F.abs(s + c))
    )


def index_band(power: Column | str) -> Column:
    """Refractive-index label implied by a strongest-meridian power.

    NaN is tested first because Spark orders NaN above every number, so
    ``NaN > 8`` would otherwise be true.
    """
    p = _col(power).cast("double")
    expr = F.when(p.isNull(), F.lit(None).cast("string")).when(F.isnan(p), F.lit(INDEX_NOT_A_NUMBER))
    for bound, label in INDEX_BANDS:
        expr = expr.when(p <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(INDEX_ABOVE_LAST_BAND))

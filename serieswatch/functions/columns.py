"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (ANSI mode would raise)."""
    return F.when(den != 0, num / den)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when the denominator is 0."""
    return F.coalesce(safe_div(num.cast("double"), den.cast("double")), F.lit(0.0))


def nan_to_null(c: Column) -> Column:
    """NaN compares greater than every number in Spark; turn it into NULL first."""
    return F.when(~F.isnan(c), c)


def hashed_uniform(*parts: Column | str | int) -> Column:
    """A uniform draw in [0, 1) that depends only on its inputs.

    The parts are joined with ``:`` into one text; the draw is the integer
    value of the first 13 hex digits of its MD5 divided by 2^52.  The result
    does not depend on partitioning, task retries or row order, which rules
    out ``rand(seed)``.  ``int`` and ``str`` parts are literals; ``Column``
    parts are cast to their decimal or string form (NULL becomes ``NULL``).
    """
    cols = []
    for p in parts:
        if isinstance(p, Column):
            cols.append(F.coalesce(p.cast("string"), F.lit("NULL")))
        else:
            cols.append(F.lit(str(p)))
    text = F.concat_ws(":", *cols)
    hex13 = F.substring(F.md5(text), 1, 13)
    return F.conv(hex13, 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_52)


def ceil_log2(n: Column) -> Column:
    """``ceil(log2(n))`` for integer ``n >= 1``, exact at powers of two."""
    return F.when(n <= 1, F.lit(0)).otherwise(F.length(F.bin(n - 1))).cast("int")

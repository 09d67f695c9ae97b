"""Aggregate and arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal, so a total does not depend on the
# order in which partitions are added; six places hold any product of a
# whole quantity and a two-decimal price exactly.
MONEY_SUM_TYPE = "decimal(38,6)"


def money_sum(c: Column) -> Column:
    """Order-independent sum of a money column, returned as a double."""
    return F.sum(c.cast(MONEY_SUM_TYPE)).cast("double")


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is 0 or null."""
    ratio = F.try_divide(num, den)
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def quartiles(c: Column) -> Column:
    """Exact quartiles (25, 50, 75) interpolated linearly at p(n-1)."""
    return F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """100 * num / den rounded, 0 when the denominator is 0."""
    return F.round(safe_ratio(num * F.lit(100.0), den), digits)

"""Money aggregation.

Money is stored as double per line. Totals are summed in whole millionths of
a currency unit: each value is rounded to the nearest millionth, the high and
low halves of the integers are summed as longs, and the two sums are put
together once per group. The result does not depend on row order or partitioning, so a rerun
on another cluster size gives the same bits, and it cannot overflow at any
realistic volume.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def to_micros(col: Column) -> Column:
    """The value in whole millionths, as a long (NULL stays NULL)."""
    return F.floor(col * MICROS + 0.5)


def micros_sum(col: Column | str) -> Column:
    """Exact sum in whole millionths, as a decimal; NULLs skipped, NULL if none."""
    micros = to_micros(F.col(col) if isinstance(col, str) else col)
    high, low = F.sum(F.shiftright(micros, 32)), F.sum(micros.bitwiseAND(F.lit((1 << 32) - 1)))
    return high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(20,0)")


def money_sum(col: Column | str) -> Column:
    """Order-independent sum of a money column; NULLs skipped, NULL if none."""
    return micros_sum(col).cast("double") / MICROS


def margin_pct(profit: Column | str, revenue: Column | str) -> Column:
    """100 * profit / revenue when revenue is positive, else NULL."""
    p = F.col(profit) if isinstance(profit, str) else profit
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    return F.when(r > 0, F.lit(100.0) * p / r)


def sql_money_sum(expr: str) -> str:
    """DuckDB form of :func:`money_sum`, used by the SQL references."""
    return f"(CAST(SUM(CAST(FLOOR(({expr}) * 1000000 + 0.5) AS HUGEINT)) AS DOUBLE) / 1000000)"


def sql_margin(profit: str, revenue: str) -> str:
    return f"CASE WHEN {revenue} > 0 THEN 100.0 * {profit} / {revenue} END"

"""Year-on-year percent change.

The base of a month is the same series' value exactly twelve calendar months earlier; a missing
month is never replaced by a neighbour, which ``lag(12)`` would do across gaps. The change is
computed in one pass over the monthly frame: every row is emitted twice, once for its own month
and once shifted twelve months ahead as the base of that later month, and one aggregation by key
and month pairs them. The monthly input is evaluated once (a self-join would evaluate it twice,
scanning the raw table again), and the work is spread by key and month, never gathered per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def percent_change(value: Column, base: Column) -> Column:
    """``100 * (value / base - 1)``; NULL when either is NULL or the base is zero."""
    return F.when(base != 0, F.lit(100.0) * (value.cast("double") / base.cast("double") - F.lit(1.0)))


def pct_change_year_ago(
    monthly: DataFrame,
    value_col: str,
    month_col: str = "month",
    keys: Sequence[str] = (),
    name: str = "yoy",
) -> DataFrame:
    """Add the percent change of ``value_col`` against the same month one year earlier.

    ``monthly`` holds one row per key and month; rows with a NULL month get a NULL change.
    """
    others = [c for c in monthly.columns if c not in (*keys, month_col)]
    row = F.struct(*[F.col(c) for c in others])
    own = F.struct(F.col(month_col).alias("m"), F.lit(True).alias("own"), row.alias("row"))
    ahead = F.struct(F.add_months(F.col(month_col), 12).alias("m"), F.lit(False).alias("own"), row.alias("row"))
    both = F.when(F.col(month_col).isNull(), F.array(own)).otherwise(F.array(own, ahead))
    tagged = monthly.select(*[F.col(k) for k in keys], F.explode(both).alias("t"))
    paired = tagged.groupBy(*[F.col(k) for k in keys], F.col("t.m").alias(month_col)).agg(
        F.max(F.when(F.col("t.own"), F.col("t.row"))).alias("__row"),
        F.max(F.when(~F.col("t.own"), F.col(f"t.row.{value_col}"))).alias("__base"),
    )
    current = paired.where(F.col("__row").isNotNull())
    out = current.select(
        *[F.col(k) for k in keys], F.col(month_col), *[F.col(f"__row.{c}").alias(c) for c in others],
        percent_change(F.col(f"__row.{value_col}"), F.col("__base")).alias(name),
    )
    return out.select(*monthly.columns, name)

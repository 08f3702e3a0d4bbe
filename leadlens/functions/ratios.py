"""Rates and shares.

`rate` is the dashboard percentage: 100·a/b rounded to two decimals half away from zero,
null when the base is zero. `pct_of` is the unrounded share used by derived readings,
0 when the base is zero. `100·a` is formed first and divided once, so an exact tie such
as 0.125 stays a tie and rounds away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate(num: Column, den: Column, digits: int = 2) -> Column:
    num_d = num.cast("double")
    den_d = den.cast("double")
    return F.when(den_d != 0, F.round(F.lit(100.0) * num_d / den_d, digits))


def pct_of(num: Column, den: Column) -> Column:
    num_d = num.cast("double")
    den_d = den.cast("double")
    return F.when(den_d != 0, F.lit(100.0) * num_d / den_d).otherwise(F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is zero or null."""
    return F.when(den.cast("double") != 0, num.cast("double") / den.cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where cond is true, 0 on an empty group."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")

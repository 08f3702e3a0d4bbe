"""Exact statistics that stay distributed.

Interpolated percentiles are computed from a value histogram: rows are first counted per
(group, value) with map-side combining, then ranks are found by a running sum over the
distinct values of each group. No group's raw rows are ever gathered in one task, so a
single global median over billions of leads costs one aggregation plus a window over the
distinct values only. Interpolation is done in decimal arithmetic, so a median halfway
between 12.2 and 12.3 is exactly 12.25 and rounds to 12.3.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DEC = "decimal(38,10)"


def exact_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fraction: float,
    out_col: str,
) -> DataFrame:
    """Interpolated (continuous) percentile of non-null `value_col` per group.

    Returns one row per group that has at least one non-null value: group columns plus
    `out_col` as decimal(38,10) (callers round and cast). Groups are compared null-safely.
    """
    return exact_percentiles(df.where(F.col(value_col).isNotNull()), group_cols, value_col, {out_col: fraction})


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Several percentiles of `value_col` per group from one histogram, by output column.

    The sums of the `totals` columns over all rows of the group come along. Groups without a
    non-null value have null percentiles.
    """
    groups = list(group_cols)
    hist = df.groupBy(*groups, F.col(value_col).cast(_DEC).alias("_v")).agg(
        F.count(value_col).alias("_c"), *[F.sum(x).alias(x) for x in totals]
    )
    ordered = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    ranked = hist.select(
        *groups,
        *totals,
        "_v",
        F.sum("_c").over(ordered).alias("_cum"),
        (F.sum("_c").over(whole) - 1).cast(_DEC).alias("_last"),
    )
    places = {out: F.col("_last") * F.lit(fraction).cast(_DEC) for out, fraction in fractions.items()}
    value_at = lambda place: F.min(F.when(F.col("_cum") > place, F.col("_v")))
    agg = ranked.groupBy(*groups).agg(
        *[F.sum(x).alias(x) for x in totals],
        *[
            F.struct(value_at(F.floor(pos)).alias("lo"), value_at(F.ceil(pos)).alias("hi"), F.max(pos - F.floor(pos)).cast(_DEC).alias("part")).alias(out)
            for out, pos in places.items()
        ],
    )
    between = lambda out: (F.col(f"{out}.lo") + (F.col(f"{out}.hi") - F.col(f"{out}.lo")) * F.col(f"{out}.part")).cast(_DEC)
    return agg.select(*groups, *totals, *[between(out).alias(out) for out in fractions])


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero, through decimal so ties are exact; result double."""
    return F.round(col.cast(_DEC), digits).cast("double")


def eta_squared(
    long_df: DataFrame,
    key_cols: Sequence[str],
    group_col: str,
    value_col: str,
) -> DataFrame:
    """Between-group over total sum of squares per key.

    `long_df` holds one row per observation: key columns (e.g. metric and grouper names),
    the group value (null is a group of its own) and the numeric value (nulls skipped).
    Returns key columns, n and eta2 (null when the total sum of squares is zero).
    """
    keys = list(key_cols)
    obs = long_df.where(F.col(value_col).isNotNull()).withColumn(value_col, F.col(value_col).cast("double"))
    overall = obs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(value_col).alias("_mean"),
        F.var_pop(value_col).alias("_var"),
    )
    per_group = obs.groupBy(*keys, group_col).agg(
        F.count(F.lit(1)).alias("_ng"),
        F.avg(value_col).alias("_mg"),
    )
    joined = per_group.join(overall, keys)
    ssb = joined.groupBy(*keys).agg(
        F.sum(F.col("_ng") * (F.col("_mg") - F.col("_mean")) * (F.col("_mg") - F.col("_mean"))).alias("_ssb"),
        F.first("_n").alias("n"),
        F.first("_var").alias("_var"),
    )
    sst = F.col("_var") * F.col("n")
    return ssb.select(
        *keys,
        "n",
        F.when(sst > 0, F.least(F.lit(1.0), F.col("_ssb") / sst)).alias("eta2"),
    )

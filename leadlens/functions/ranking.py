"""Exact per-key row numbers that stay parallel when one key holds a large share of rows.

A window partitioned by the key alone sends all rows of a hot key to one task. Instead,
rows are numbered inside (key, time bucket) windows, the per-bucket counts are aggregated
(one row per key and bucket), a running sum over those counts gives each bucket's offset,
and the offset is added back. The order is the same total order as a single window
ordered by the bucket's time column first, so the numbers are identical.

There can be nearly as many buckets as rows, so offsets are joined by sorting: Spark, which
guesses their size from compressed files, would otherwise send them all to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LAST = 2**62


def bucketed_row_number(
    df: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[Column],
    out: str,
    bucket_seconds: int = 3600,
    total: str | None = None,
) -> DataFrame:
    """Add `out` = 1, 2, … per `key` in `order`, whose first element must sort by `time_col`.

    Rows with a null time sort last, as `asc_nulls_last` does. When `total` is given, it
    receives the number of rows of the key.
    """
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000))
    return ranged_row_number(df, key, bucket, order, out, total)


def ranged_row_number(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: Sequence[Column],
    out: str,
    total: str | None = None,
) -> DataFrame:
    """Row numbers per `key` in `order`, computed inside buckets that follow that order.

    `bucket` must be non-decreasing along `order` (for example a coarse floor of the first
    ordering column); null buckets sort last.
    """
    with_bucket = df.withColumn("_tb", F.coalesce(bucket, F.lit(_LAST)))
    local = Window.partitionBy(key, "_tb").orderBy(*order)
    numbered = with_bucket.withColumn("_local", F.row_number().over(local))
    counts = with_bucket.groupBy(key, "_tb").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(key).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        key,
        "_tb",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_tot"),
    )
    joined = numbered.join(offsets.hint("merge"), [key, "_tb"])
    result = joined.withColumn(out, (F.col("_local") + F.col("_off")).cast("int"))
    if total is not None:
        result = result.withColumn(total, F.col("_tot"))
    return result.drop("_tb", "_local", "_off", "_tot")


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[Column],
    columns: Sequence[str],
    number: str = "number",
    previous: str = "previous",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Number the rows of each key and give each the values of the row before it.

    `order` is a total order whose first element sorts by `time_col`, nulls last. `previous` is a
    struct of `columns`, null for a key's first row. Only the last row of each time bucket is
    carried over to the next bucket, so a key with very many rows stays spread over the tasks.
    """
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000))
    local = Window.partitionBy(key, "_tb").orderBy(*order)
    row = F.struct(*columns)
    numbered = (
        df.withColumn("_tb", F.coalesce(bucket, F.lit(_LAST)))
        .withColumn("_local", F.row_number().over(local))
        .withColumn("_before", F.lag(row).over(local))
    )
    buckets = numbered.groupBy(key, "_tb").agg(F.count(F.lit(1)).alias("_n"), F.max_by(row, "_local").alias("_last"))
    in_order = Window.partitionBy(key).orderBy("_tb")
    offsets = buckets.select(
        key,
        "_tb",
        F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lag("_last").over(in_order).alias("_carried"),
    )
    joined = numbered.join(offsets.hint("merge"), [key, "_tb"])
    joined = joined.withColumn(number, F.col("_local") + F.col("_off")).withColumn(previous, F.coalesce("_before", "_carried"))
    return joined.drop("_tb", "_local", "_before", "_off", "_carried")

"""Bounded random samples that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """About n rows with the smallest hashes of their keys, the same ones each time.

    Rows with equal keys count once. Only the limit of the hash passes through the driver.
    """
    order = F.xxhash64(F.lit("sample"), *keys)
    top = rows.select(order.alias("h")).distinct().orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return rows.where(order <= F.lit(top)).dropDuplicates(list(keys)) if top is not None else rows.limit(0)

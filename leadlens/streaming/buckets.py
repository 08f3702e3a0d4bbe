"""Idempotent upserts into stored tables split into hash buckets of a key.

Streaming jobs keep two stored tables per result: a de-duplicated log of the input rows
they have seen and the derived result. Each micro-batch appends only rows not yet in the
log, then re-derives the result for all buckets of the batch and overwrites exactly those
bucket partitions. Replaying a batch after a stop appends what is missing and rewrites the
same buckets, so the stored result never holds duplicates or losses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.storage import materialize, path_exists

BUCKET = "_bucket"


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(batch: DataFrame, log_path: str, identity: list[str]) -> DataFrame:
    """Append batch rows whose identity is not yet logged; returns the appended rows."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(identity)
    if path_exists(spark, log_path):
        logged = spark.read.schema(fresh.schema).parquet(log_path)
        fresh = fresh.join(logged.select(*identity), identity, "left_anti")
    fresh = materialize(fresh)
    fresh.write.mode("append").partitionBy(BUCKET).parquet(log_path)
    return fresh


def rebuild_buckets(
    spark: SparkSession,
    touched: list[int],
    log_path: str,
    log_schema,
    result_path: str,
    derive: Callable[[DataFrame], DataFrame],
) -> None:
    """Re-derive the result for the touched buckets and overwrite only those partitions."""
    if not touched:
        return
    log = read_or_empty(spark, log_path, log_schema).where(F.col(BUCKET).isin(touched))
    result = materialize(derive(log))
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(result_path)
    )


def touched_buckets(batch: DataFrame) -> list[int]:
    """Buckets of a batch's rows: at most the fixed bucket count reaches the driver."""
    return sorted(r[BUCKET] for r in batch.select(BUCKET).distinct().collect())

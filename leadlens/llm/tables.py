"""Intermediate tables in the folder that all executors share.

An intermediate result that is read more than once is written as Parquet under
`spark.checkpoint.dir` and read back. That cuts its lineage, and a lost executor costs
nothing but the tasks it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.storage import checkpoint_dir

#: Size of the bit table of `marked`, in bits to the base 2: 4 MB of bits for any number of keys.
MARK_BITS = 25


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of the shared store that nothing uses yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder of the shared store and return it as read from there."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def marked(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """The rows with a boolean `marked`: true for all whose key is listed, and for a few others.

    Sorts out in place the rows that a join with `listed` (one column) can't concern, so that only
    the marked ones need to be shuffled. The keys' hashes are broadcast as a table of bits whose
    size doesn't depend on their number; more keys mark more rows in vain.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.lit("mark"), column), F.lit(1 << MARK_BITS))

    slots = listed.select(place(listed.columns[0]).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    table = slots.groupBy(F.shiftright("slot", 6).alias("bits_at")).agg(F.bit_or(bit).alias("bits"))
    found = rows.withColumn("slot", place(key)).withColumn("bits_at", F.shiftright("slot", 6))
    found = found.join(F.broadcast(table), "bits_at", "left")
    hit = F.expr("coalesce(getbit(bits, cast(slot & 63 as int)) = 1, false)")
    return found.withColumn("marked", hit).drop("slot", "bits_at", "bits")

"""Tables that nobody has described: found in a folder, typed by their content, stored and profiled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.config import DEFAULT, Settings
from leadlens.functions.jsonx import is_json_container
from leadlens.sources.raw import table_path
from leadlens.sources.storage import folders

SUFFIX = ".parquet"
_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def find_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every Parquet table of a folder by name, whether it is one file or a folder of part files."""
    names = [name.removesuffix(SUFFIX) for name in folders(spark, folder) if name.endswith(SUFFIX) and name[0] not in "._"]
    return {name: spark.read.parquet(table_path(folder, name)) for name in names}


def _declared_kind(data_type: T.DataType) -> str | None:
    """What the stored type alone tells; None for text, which has to be looked at."""
    if isinstance(data_type, T.StringType):
        return None
    if isinstance(data_type, _WHOLE):
        return "bigint"
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return "double"
    return "binary" if isinstance(data_type, T.BinaryType) else "other"


def _distinct(column: Column, data_type: T.DataType) -> Column:
    """About how many values a column has; null for lists, maps and the like."""
    if isinstance(data_type, _WHOLE):
        column = column.cast("long")
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.lit(None).cast("long")
    elif not isinstance(data_type, (T.StringType, T.BinaryType)):
        column = column.cast("string")
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, 14))


def profile_columns(tables: dict[str, DataFrame], cfg: Settings = DEFAULT) -> DataFrame:
    """One row per column of every table, from one pass over each.

    `kind` is bigint, double, binary, json, text or other. Text counts as JSON when nearly all of
    its values are objects or arrays. `distinct_values` is an estimate.
    """
    frames = []
    for name, table in tables.items():
        fields = table.schema.fields
        rows = table.toDF(*(f"c{k}" for k in range(len(fields))))  # names may hold any character
        measures = [F.count(F.lit(1)).alias("rows")]
        for k, field in enumerate(fields):
            column = F.col(f"c{k}")
            json = F.count(F.when(is_json_container(column), 1)) if _declared_kind(field.dataType) is None else F.lit(0)
            measures.append(
                F.struct(
                    F.lit(k + 1).alias("position"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(_declared_kind(field.dataType)).cast("string").alias("kind"),
                    F.count(column).alias("non_null"),
                    json.cast("long").alias("json"),
                    _distinct(column, field.dataType).alias("distinct_values"),
                ).alias(f"m{k}")
            )
        measured = rows.agg(*measures)
        frames.append(measured.select(F.lit(name).alias("table_name"), "rows", F.inline(F.array(*(f"m{k}" for k in range(len(fields)))))))
    if not frames:
        raise ValueError("the folder holds no table")
    text = F.when((F.col("non_null") > 0) & (F.col("json") / F.col("non_null") >= cfg.json_parse_share), "json").otherwise("text")
    return reduce(DataFrame.unionByName, frames).select(
        "table_name", "position", "column_name", F.coalesce("kind", text).alias("kind"), "rows", "non_null", "distinct_values"
    )

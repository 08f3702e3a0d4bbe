"""Raw tables of the lead system: names, declared schemas and the reader.

Tables are read unchanged (no trimming, recoding or casting): ad ids stay text and
timestamps stay text with their offset. Each table is one Parquet dataset named
`<folder>/<table>.parquet`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared schema of every raw table, columns in source order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "funnels": _schema(("funnel_id", L), ("name", S)),
    "funnel_stages": _schema(
        ("stage_id", L), ("funnel_id", L), ("name", S), ("stage_order", L), ("is_terminal", L)
    ),
    "team_members": _schema(("member_id", L), ("name", S), ("role", S), ("active", L), ("joined_on", S)),
    "ad_catalog": _schema(
        ("ad_id", S), ("platform", S), ("campaign_name", S), ("adset_name", S), ("objective", S)
    ),
    "contacts": _schema(
        ("contact_id", L), ("funnel_id", L), ("current_stage_id", L), ("city", S), ("seller_id", L), ("created_at", S)
    ),
    "stage_changes": _schema(
        ("entity_id", L), ("field", S), ("old_value", S), ("new_value", S), ("author_kind", S), ("created_at", S)
    ),
    "messages": _schema(
        ("id", L),
        ("contact_id", L),
        ("direction", S),
        ("sender_kind", S),
        ("sender_id", L),
        ("channel", S),
        ("template_id", L),
        ("sent_at", S),
        ("payload", S),
        ("content", S),
        ("is_automatic", L),
    ),
    "tool_calls": _schema(
        ("call_id", L),
        ("contact_id", L),
        ("assistant_id", L),
        ("tool_name", S),
        ("success", L),
        ("arguments", S),
        ("result", S),
        ("duration_ms", L),
        ("executed_at", S),
    ),
    "appointments": _schema(
        ("appointment_id", L),
        ("contact_id", L),
        ("seller_id", L),
        ("kind", S),
        ("status", S),
        ("branch", S),
        ("model_interest", S),
        ("scheduled_for", S),
        ("created_at", S),
    ),
    "contact_attributes": _schema(("contact_id", L), ("key", S), ("value", S)),
    "crm_sync": _schema(("contact_id", L), ("payload", S), ("sync_state", S)),
    "campaign_contacts": _schema(("contact_id", L), ("campaign_code", S), ("sent_at", T.TimestampType())),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    reader = spark.read
    if declared and name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The raw tables of one extract, as lazy DataFrames."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def names(self) -> list[str]:
        return list(self.tables)

    @staticmethod
    def read(spark: SparkSession, folder: str, names: tuple[str, ...] = RAW_TABLES) -> RawTables:
        return RawTables({n: read_table(spark, folder, n) for n in names})

"""Staging: typed, de-duplicated copies of the raw tables and the small dimensions.

Each function takes raw DataFrames and returns a clean one at a declared grain. Exact
repeated deliveries (same message id, same call id, identical change-log rows) are kept
once; text values are never trimmed or recased; timestamps become instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.functions.times import parse_instant


def dim_stages(funnel_stages: DataFrame, funnels: DataFrame) -> DataFrame:
    """Stages of known funnels with funnel name, order and terminal flag."""
    return funnel_stages.join(funnels.select("funnel_id", F.col("name").alias("funnel")), "funnel_id").select(
        "stage_id",
        "funnel",
        "name",
        "stage_order",
        (F.col("is_terminal") != 0).alias("is_terminal"),
        "funnel_id",
    )


def dim_team(team_members: DataFrame) -> DataFrame:
    return team_members.select(
        "member_id",
        "name",
        "role",
        (F.col("active") != 0).alias("active"),
        F.when(F.col("joined_on").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("joined_on", "yyyy-MM-dd")).alias(
            "joined_on"
        ),
    )


def dim_ads(ad_catalog: DataFrame) -> DataFrame:
    """The ad catalog as a dimension; ad ids stay text so leading zeros and length survive."""
    return ad_catalog.select("ad_id", "platform", "campaign_name", "adset_name", "objective")


def clean_messages(messages: DataFrame) -> DataFrame:
    """One row per message id with a typed instant; content, payload and flags dropped."""
    # project before de-duplicating so message bodies never enter the shuffle
    kept = messages.select("id", "contact_id", "direction", "sender_kind", "sender_id", "channel", "template_id", "sent_at")
    return kept.dropDuplicates(["id"]).withColumn("sent_at", parse_instant(F.col("sent_at")))


def fct_appointments(appointments: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    return appointments.select(
        "appointment_id",
        "contact_id",
        "seller_id",
        "kind",
        "status",
        "branch",
        F.col("model_interest").alias("model"),
        F.coalesce(F.col("status") == F.lit(cfg.no_show_status), F.lit(False)).alias("is_no_show"),
        parse_instant(F.col("scheduled_for")).alias("scheduled_for"),
        parse_instant(F.col("created_at")).alias("created_at"),
    )


def fct_tool_calls(tool_calls: DataFrame) -> DataFrame:
    """One row per call id; duration and result are noise and are not carried."""
    kept = tool_calls.select("call_id", "contact_id", "assistant_id", "tool_name", "success", "arguments", "executed_at")
    return kept.dropDuplicates(["call_id"]).select(
        "call_id",
        "contact_id",
        "assistant_id",
        F.col("tool_name").alias("tool"),
        (F.col("success") != 0).alias("success"),
        "arguments",
        parse_instant(F.col("executed_at")).alias("executed_at"),
    )


def drop_filler(stage_changes: DataFrame, filler_fields: list[str], cfg: Settings = DEFAULT) -> DataFrame:
    """Change-log rows whose field is known and not one profiling flagged as filler."""
    field = F.col(cfg.change_field_column)
    keep = field.isNotNull()
    if filler_fields:
        keep = keep & ~field.isin(list(filler_fields))
    return stage_changes.where(keep)


def attribute_keys(contact_attributes: DataFrame, cfg: Settings = DEFAULT) -> list[str]:
    """Distinct attribute keys in declared order first, then the rest sorted."""
    found = sorted(r.key for r in contact_attributes.select("key").distinct().collect() if r.key is not None)
    known = [k for k in cfg.attribute_order if k in found]
    return known + [k for k in found if k not in known]


def eav_pivot(contact_attributes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per lead, one column per attribute key: the greatest non-null value."""
    base = contact_attributes.where(F.col("key").isNotNull())
    if not keys:
        return base.select("contact_id").distinct()
    pivoted = base.groupBy("contact_id").pivot("key", keys).agg(F.max("value"))
    return pivoted.select("contact_id", *[F.col(f"`{k}`").cast("string").alias(k) for k in keys])

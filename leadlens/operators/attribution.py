"""Attribution: touches, the cascade that labels them, and one channel per lead.

A touch is a message carrying a payload. The payload is first stripped to the top-level
keys profiling kept (injected `x_meta_*` noise goes), then the cascade tries its branches
in order and the first one whose value has content (present and not JSON null) names the
channel. A lead's channel is its first touch's, else the CRM source, else no attribution.
Touches are never used to count leads: that is the job of the one-row-per-lead mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.functions.jsonx import is_json_object, keep_members
from leadlens.functions.ranking import bucketed_row_number
from leadlens.functions.ratios import rate
from leadlens.functions.times import parse_instant


def touch_messages(messages: DataFrame) -> DataFrame:
    """Distinct message ids that carry a payload."""
    return (
        messages.select("id", "contact_id", "sent_at", "payload")
        .where(F.col("payload").isNotNull())
        .dropDuplicates(["id"])
    )


def json_key_whitelist(messages: DataFrame, kept_keys: list[str]) -> DataFrame:
    """Each payload reduced to the kept top-level members (null when nothing is left)."""
    return touch_messages(messages).select("id", keep_members(F.col("payload"), kept_keys).alias("payload_kept"))


def _branch_value(payload: Column, path: str) -> Column:
    return F.get_json_object(payload, path)


def cascade_columns(payload: Column, kept_keys: list[str], cfg: Settings = DEFAULT) -> tuple[Column, Column, Column]:
    """(channel, detail, ad id) of the first cascade branch with content.

    A branch whose top-level key was not kept by profiling never fires. Invalid or
    non-object payloads have no content.
    """
    valid = is_json_object(payload)
    branches = [b for b in cfg.cascade if b.top_key in kept_keys]
    channel: Column = F.lit(None).cast("string")
    detail: Column = F.lit(None).cast("string")
    for b in reversed(branches):
        v = _branch_value(payload, b.path)
        channel = F.when(v.isNotNull(), F.lit(b.channel)).otherwise(channel)
        detail = F.when(v.isNotNull(), v).otherwise(detail)
    ad_branch = [b for b in branches if b.channel == cfg.paid_channel]
    ad_id = _branch_value(payload, ad_branch[0].path) if ad_branch else F.lit(None).cast("string")
    return (
        F.when(valid, channel),
        F.when(valid, detail),
        F.when(valid, ad_id),
    )


def attribution_cascade(messages: DataFrame, kept_keys: list[str], cfg: Settings = DEFAULT) -> DataFrame:
    """One row per touch: id, contact_id, cascade channel (null without content), detail."""
    channel, detail, ad_id = cascade_columns(F.col("payload"), kept_keys, cfg)
    return touch_messages(messages).select(
        "id",
        "contact_id",
        channel.alias("channel"),
        detail.alias("detail"),
        ad_id.alias("ad_id"),
        parse_instant(F.col("sent_at")).alias("occurred_at"),
    )


def touchpoints(cascade: DataFrame, ads: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Numbered touches with first/last flags, channel (default outbound) and ad campaign."""
    order = [F.col("occurred_at").asc_nulls_last(), F.col("id").asc()]
    ranked = bucketed_row_number(cascade, "contact_id", "occurred_at", order, "touch_number", total="_n")
    numbered = ranked.select(
        "contact_id",
        "id",
        "occurred_at",
        "touch_number",
        "_n",
        F.coalesce(F.col("channel"), F.lit(cfg.fallback_channel)).alias("channel"),
        F.col("detail").alias("source_detail"),
        "ad_id",
    )
    ad_dim = ads.select("ad_id", F.col("campaign_name").alias("campaign"), "objective")
    return numbered.join(ad_dim, "ad_id", "left").select(
        "contact_id",
        "id",
        "occurred_at",
        F.col("touch_number").cast("int").alias("touch_number"),
        (F.col("touch_number") == 1).alias("is_first"),
        (F.col("touch_number") == F.col("_n")).alias("is_last"),
        "channel",
        "source_detail",
        "campaign",
        "objective",
    )


def crm_source(crm_sync: DataFrame) -> DataFrame:
    """Smallest non-null top-level `source` of a lead's CRM rows (invalid payloads hold none)."""
    src = F.when(is_json_object(F.col("payload")), F.get_json_object(F.col("payload"), "$.source"))
    return (
        crm_sync.select("contact_id", src.alias("crm_source"))
        .where(F.col("crm_source").isNotNull())
        .groupBy("contact_id")
        .agg(F.min("crm_source").alias("crm_source"))
    )


def lead_attribution(contacts: DataFrame, cascade: DataFrame, crm_sync: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Exactly one acquisition channel per lead: first touch, else CRM source, else none.

    The first touch is a min over (instant, id) per lead: an aggregate with map-side
    combining rather than a window, so a lead with very many touches never lands whole in
    one task. Leads are joined by sorting, never sent to every task.
    """
    first = cascade.groupBy("contact_id").agg(
        F.min(
            F.struct(
                F.col("occurred_at").isNull().alias("_late"),
                "occurred_at",
                "id",
                "channel",
                "detail",
                "ad_id",
            )
        ).alias("_f")
    )
    crm = crm_source(crm_sync)
    leads = contacts.select("contact_id").distinct()
    joined = leads.join(first.hint("merge"), "contact_id", "left").join(crm.hint("merge"), "contact_id", "left")
    raw = F.coalesce(
        F.col("_f.channel"),
        F.concat(F.lit(cfg.crm_prefix), F.col("crm_source")),
        F.lit(cfg.unattributed),
    )
    from_crm = raw.startswith(cfg.crm_prefix)
    return joined.select(
        "contact_id",
        raw.alias("raw_channel"),
        F.when(from_crm, F.lit(cfg.fallback_channel)).otherwise(raw).alias("channel"),
        from_crm.alias("channel_from_crm"),
        F.coalesce(F.col("_f.detail"), F.col("crm_source")).alias("source_detail"),
        F.col("_f.ad_id").alias("ad_id"),
        F.col("_f.occurred_at").alias("first_contact_at"),
    )


def last_touch(touches: DataFrame) -> DataFrame:
    """First against last touch channel per touched lead."""
    return touches.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("n_touches"),
        F.max(F.when(F.col("is_first"), F.col("channel"))).alias("first_channel"),
        F.max(F.when(F.col("is_last"), F.col("channel"))).alias("last_channel"),
    ).withColumn("differs", F.col("first_channel") != F.col("last_channel"))


def touch_conflicts(contacts: DataFrame, touches: DataFrame) -> DataFrame:
    """Leads with more than one touch, and those whose touches name different channels."""
    per_lead = touches.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("channel").alias("k")
    )
    stats = per_lead.agg(
        F.count(F.when(F.col("n") > 1, F.lit(1))).alias("multi_touch"),
        F.count(F.when((F.col("n") > 1) & (F.col("k") > 1), F.lit(1))).alias("conflicting"),
    )
    leads = contacts.agg(F.count_distinct("contact_id")).scalar()
    return stats.withColumn("leads", leads).select(
        F.col("leads").cast("long"),
        F.col("multi_touch").cast("long"),
        rate(F.col("multi_touch"), F.col("leads")).alias("multi_share"),
        F.col("conflicting").cast("long"),
        rate(F.col("conflicting"), F.col("multi_touch")).alias("conflict_share"),
    )

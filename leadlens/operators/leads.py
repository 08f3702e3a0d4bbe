"""Per-lead aggregates and the one-row-per-lead mart.

Every input is first reduced to one row per lead (counts, firsts, flags, pivots). Their union,
grouped by lead, puts these rows side by side, so a task holds one sort buffer rather than those
of a join per input. Joins by lead are done by sorting: Spark guesses sizes from compressed files and
would send all leads to every task. Missing counts become 0, missing flags false; durations and texts stay null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.functions.times import elapsed_hours, local_month, parse_instant

#: Parts that the seller messages of one lead are dealt out to.
SLICES = 16

LEAD_COLUMNS_HEAD = [
    "contact_id",
    "city",
    "seller_id",
    "created_at",
    "month",
    "funnel",
    "current_stage",
    "is_terminal",
    "is_won",
    "is_lost",
    "deepest_stage",
    "days_in_funnel",
    "days_to_won",
    "channel_from_crm",
    "channel",
    "source_detail",
    "campaign",
    "objective",
    "platform",
    "n_touches",
]
LEAD_COLUMNS_MESSAGES = [
    "n_messages",
    "n_msg_assistant",
    "n_msg_seller",
    "conversation_channel",
    "transferred",
    "answered_by_human",
    "hours_to_answer",
    "test_drive",
    "no_show",
    "campaign_received",
]


def lead_message_stats(clean_msgs: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Message counts by sender kind and the most frequent channel (ties: smallest)."""
    counts = clean_msgs.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("sender_kind") == cfg.assistant_kind, F.lit(1))).alias("n_msg_assistant"),
        F.count(F.when(F.col("sender_kind") == cfg.seller_kind, F.lit(1))).alias("n_msg_seller"),
    )
    per_channel = (
        clean_msgs.where(F.col("channel").isNotNull())
        .groupBy("contact_id", "channel")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    modal = per_channel.groupBy("contact_id").agg(
        F.min(F.struct((-F.col("k")).alias("nk"), F.col("channel"))).getField("channel").alias("conversation_channel")
    )
    return counts.join(modal.hint("merge"), "contact_id", "left").select(
        "contact_id",
        F.col("n_messages").cast("long"),
        F.col("n_msg_assistant").cast("long"),
        F.col("n_msg_seller").cast("long"),
        "conversation_channel",
    )


def handoff_response(calls: DataFrame, clean_msgs: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """First human answer strictly after the first hand-off, and the hours it took.

    A lead's seller messages are spread over slices, each of which meets a copy of the lead's
    hand-off and keeps its first answer, so a lead with very many messages is worked on in
    parallel.
    """
    escalated = (
        calls.where(F.col("tool") == F.lit(cfg.handoff_tool))
        .groupBy("contact_id")
        .agg(F.min("executed_at").alias("escalated_at"))
    )
    human = clean_msgs.where(F.col("sender_kind") == F.lit(cfg.seller_kind)).select(
        "contact_id", F.col("sent_at").alias("_ts"), F.pmod(F.xxhash64("id"), F.lit(SLICES)).cast("int").alias("_slice")
    )
    copies = escalated.select(
        "contact_id", F.col("escalated_at").alias("_esc"), F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("_slice")
    )
    first = (
        human.join(copies.hint("merge"), ["contact_id", "_slice"])
        .where(F.col("_ts") > F.col("_esc"))
        .groupBy("contact_id", "_slice")
        .agg(F.min("_ts").alias("_first"))
    )
    answers = first.groupBy("contact_id").agg(F.min("_first").alias("answered_at"))
    return escalated.join(answers.hint("merge"), "contact_id", "left").select(
        "contact_id",
        "escalated_at",
        "answered_at",
        elapsed_hours(F.col("escalated_at"), F.col("answered_at")).alias("hours_to_answer"),
    )


def tool_names(calls: DataFrame) -> list[str]:
    return sorted(r.tool for r in calls.select("tool").distinct().collect() if r.tool is not None)


def lead_tool_usage(calls: DataFrame, tools: list[str]) -> DataFrame:
    """One boolean `uses_<tool>` column per tool found in the data."""
    if not tools:
        return calls.select("contact_id").distinct()
    pivoted = calls.groupBy("contact_id").pivot("tool", tools).agg(F.count(F.lit(1)))
    return pivoted.select(
        "contact_id", *[(F.coalesce(F.col(f"`{t}`"), F.lit(0)) > 0).alias(f"uses_{t}") for t in tools]
    )


def tool_call_maps(calls: DataFrame) -> DataFrame:
    """Per lead: tool → calls, tool → failed calls (every called tool listed)."""
    per_tool = calls.groupBy("contact_id", "tool").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("success"), F.lit(1))).alias("f")
    )
    return per_tool.groupBy("contact_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tool", F.col("n").cast("long")))).alias("calls"),
        F.map_from_entries(F.collect_list(F.struct("tool", F.col("f").cast("long")))).alias("fails"),
    )


def side_by_side(parts: dict[str, DataFrame]) -> DataFrame:
    """One row per lead with a struct of each part's columns, null where the part lacks the lead.

    Each part has at most one row per `contact_id`.
    """
    rows = [
        part.select("contact_id", F.struct(*[F.col(f"`{c}`") for c in part.columns if c != "contact_id"]).alias(name))
        for name, part in parts.items()
    ]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return union.groupBy("contact_id").agg(*[F.max(name).alias(name) for name in parts])


def fct_leads(
    contacts: DataFrame,
    stages: DataFrame,
    attribution: DataFrame,
    ads: DataFrame,
    touches: DataFrame,
    attributes: DataFrame,
    attribute_cols: list[str],
    deepest: DataFrame,
    span: DataFrame,
    won: DataFrame,
    msg_stats: DataFrame,
    handoff: DataFrame,
    usage: DataFrame,
    tools: list[str],
    appointments: DataFrame,
    campaign_contacts: DataFrame,
    cfg: Settings = DEFAULT,
) -> DataFrame:
    """The wide mart: one row per contact whose current stage is a known stage."""
    current = stages.select(
            F.col("stage_id").alias("current_stage_id"),
            F.col("funnel"),
            F.col("name").alias("current_stage"),
            F.col("is_terminal"),
        )
    base = contacts.join(F.broadcast(current), "current_stage_id").select(
        "contact_id",
        "city",
        "seller_id",
        parse_instant(F.col("created_at")).alias("created_at"),
        "funnel",
        "current_stage",
        "is_terminal",
    )
    ad_dim = ads.select("ad_id", F.col("campaign_name").alias("campaign"), "objective", "platform")
    n_touches = touches.groupBy("contact_id").agg(F.count(F.lit(1)).alias("n_touches"))
    appts = appointments.groupBy("contact_id").agg(
        F.max(F.col("kind") == F.lit(cfg.test_drive_kind)).alias("test_drive"),
        F.max(F.col("status") == F.lit(cfg.no_show_status)).alias("no_show"),
    )
    received = campaign_contacts.select("contact_id").distinct().withColumn("campaign_received", F.lit(True))

    parts = {
        "_attribution": attribution.select("contact_id", "channel_from_crm", "channel", "source_detail", "ad_id"),
        "_touches": n_touches,
        "_attributes": attributes,
        "_deepest": deepest.select("contact_id", "deepest_stage"),
        "_span": span.select("contact_id", "days_in_funnel"),
        "_won": won.select("contact_id", "days_to_won"),
        "_messages": msg_stats,
        "_handoff": handoff.select("contact_id", "escalated_at", "answered_at", "hours_to_answer"),
        "_usage": usage,
        "_appointments": appts,
        "_received": received,
    }
    parts = {name: part for name, part in parts.items() if len(part.columns) > 1}
    found = side_by_side(parts)
    columns = [F.col(f"{name}.`{c}`").alias(c) for name, part in parts.items() for c in part.columns if c != "contact_id"]
    wide = base.join(found.hint("merge"), "contact_id", "left").select(*base.columns, *columns).join(ad_dim, "ad_id", "left")
    is_won = F.col("current_stage") == F.lit(cfg.won_stage)
    cols = [
        "contact_id",
        "city",
        "seller_id",
        "created_at",
        local_month(F.col("created_at"), cfg.zone).alias("month"),
        "funnel",
        "current_stage",
        "is_terminal",
        is_won.alias("is_won"),
        (F.col("is_terminal") & ~is_won).alias("is_lost"),
        "deepest_stage",
        "days_in_funnel",
        "days_to_won",
        F.coalesce("channel_from_crm", F.lit(False)).alias("channel_from_crm"),
        "channel",
        "source_detail",
        "campaign",
        "objective",
        "platform",
        F.coalesce("n_touches", F.lit(0)).cast("long").alias("n_touches"),
        *[F.col(f"`{k}`") for k in attribute_cols],
        F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        F.coalesce("n_msg_assistant", F.lit(0)).cast("long").alias("n_msg_assistant"),
        F.coalesce("n_msg_seller", F.lit(0)).cast("long").alias("n_msg_seller"),
        "conversation_channel",
        F.col("escalated_at").isNotNull().alias("transferred"),
        F.col("answered_at").isNotNull().alias("answered_by_human"),
        "hours_to_answer",
        F.coalesce("test_drive", F.lit(False)).alias("test_drive"),
        F.coalesce("no_show", F.lit(False)).alias("no_show"),
        F.coalesce("campaign_received", F.lit(False)).alias("campaign_received"),
        *[F.coalesce(F.col(f"uses_{t}"), F.lit(False)).alias(f"uses_{t}") for t in tools],
    ]
    return wide.select(*cols)

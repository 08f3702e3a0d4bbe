"""From the change log to ordered moves and stage stays.

A move is a change-log row whose new value is a stage id. Moves of a lead are numbered in
one total order (instant, then the from/to stage orders so that two moves at one instant
read forward, then author kind and the raw values). Every move opens a stay that the next
move closes; stay 0 is the stage the lead was created in. Open stays are measured up to the
data cut-off, the latest move of the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.functions.ranking import bucketed_row_number
from leadlens.functions.times import elapsed_days, parse_instant

TRANSITION_COLUMNS = [
    "contact_id",
    "from_stage",
    "to_stage",
    "from_order",
    "to_order",
    "reaches_terminal",
    "author_kind",
    "occurred_at",
    "move_number",
    "jump",
]

STAY_COLUMNS = [
    "contact_id",
    "stay_number",
    "funnel",
    "stage",
    "stage_order",
    "is_terminal",
    "entered_at",
    "left_at",
    "left_to",
    "is_current",
    "days",
]


def _move_order() -> list[Column]:
    return [
        F.col("occurred_at").asc_nulls_last(),
        F.col("from_order").asc_nulls_last(),
        F.col("to_order").asc_nulls_last(),
        F.col("author_kind").asc_nulls_last(),
        F.col("old_value").asc_nulls_last(),
        F.col("new_value").asc_nulls_last(),
    ]


def transitions(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Numbered moves from filler-free change-log rows (exact repeats once).

    `stages` is dim_stages (small, broadcast). Keeps `funnel_id`-free output plus the
    internal to/from stage ids for later joins.
    """
    to_st = stages.select(
            F.col("stage_id").alias("to_id"),
            F.col("name").alias("to_stage"),
            F.col("stage_order").alias("to_order"),
            F.col("is_terminal").alias("reaches_terminal"),
        )
    from_st = stages.select(
            F.col("stage_id").alias("from_id"),
            F.col("name").alias("from_stage"),
            F.col("stage_order").alias("from_order"),
        )
    moves = (
        changes.distinct()
        .select(
            F.col("entity_id").alias("contact_id"),
            "old_value",
            "new_value",
            "author_kind",
            parse_instant(F.col("created_at")).alias("occurred_at"),
            F.expr("try_cast(trim(new_value) AS BIGINT)").alias("to_id"),
            F.expr("try_cast(trim(old_value) AS BIGINT)").alias("from_id"),
        )
        .join(to_st, "to_id")
        .join(from_st, "from_id", "left")
    )
    numbered = bucketed_row_number(moves, "contact_id", "occurred_at", _move_order(), "move_number")
    return numbered.select(
        "contact_id",
        "from_stage",
        "to_stage",
        "from_order",
        "to_order",
        "reaches_terminal",
        "author_kind",
        "occurred_at",
        "move_number",
        (F.col("to_order") - F.col("from_order")).alias("jump"),
        "to_id",
    )


def stays(contacts: DataFrame, stages: DataFrame, funnels: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per occupation of a stage, stay 0 being the stage at creation.

    `moves` is the output of `transitions`. Stage order and terminal flag come from the
    lead's funnel stage of that name; duplicated (funnel, name) pairs resolve to the
    smallest order so a lead never fans out.

    Spark guesses sizes from compressed files and would send all leads and moves to every task;
    they are joined by sorting, and only the few stages and funnels are sent.
    """
    funnel_names = funnels.select("funnel_id", F.col("name").alias("funnel"))
    stage_names = stages.select(F.col("stage_id").alias("current_stage_id"), F.col("name").alias("current_stage"))
    leads = contacts.join(F.broadcast(funnel_names), "funnel_id").join(F.broadcast(stage_names), "current_stage_id").select(
        "contact_id",
        "funnel_id",
        "funnel",
        "current_stage",
        parse_instant(F.col("created_at")).alias("created_at"),
    )
    by_name = stages.groupBy("funnel_id", "name").agg(
        F.min(F.struct("stage_order", "is_terminal")).alias("_s")
    ).select("funnel_id", F.col("name").alias("stage"), F.col("_s.stage_order").alias("stage_order"), F.col("_s.is_terminal").alias("is_terminal"))

    lead_moves = moves.join(leads.select("contact_id").hint("merge"), "contact_id", "left_semi")
    # the next move closes a stay: an equi-join on (lead, number + 1) spreads even a lead
    # with very many moves over all tasks, where a window would keep it in one
    following = lead_moves.select(
        "contact_id",
        (F.col("move_number") - 1).alias("stay_number"),
        F.col("occurred_at").alias("left_at"),
        F.col("to_stage").alias("left_to"),
    )
    later = lead_moves.select(
        "contact_id",
        F.col("move_number").alias("stay_number"),
        F.col("to_stage").alias("stage"),
        F.col("occurred_at").alias("entered_at"),
    ).join(following.hint("merge"), ["contact_id", "stay_number"], "left")
    first_move = lead_moves.where(F.col("move_number") == 1).select(
        "contact_id",
        F.col("from_stage").alias("_first_from"),
        F.col("occurred_at").alias("left_at"),
        F.col("to_stage").alias("left_to"),
    )
    initial = leads.join(first_move.hint("merge"), "contact_id", "left").select(
        "contact_id",
        F.lit(0).alias("stay_number"),
        F.coalesce(F.col("_first_from"), F.col("current_stage")).alias("stage"),
        F.col("created_at").alias("entered_at"),
        "left_at",
        "left_to",
    )
    cutoff = moves.agg(F.max("occurred_at").alias("cutoff"))
    lead_funnels = leads.select("contact_id", "funnel_id", "funnel")
    all_stays = initial.unionByName(later).join(lead_funnels.hint("merge"), "contact_id")
    # scalar subquery: the dataset cut-off; with no moves it is null and there are no stays
    cut = cutoff.scalar()
    return (
        all_stays.join(F.broadcast(by_name), ["funnel_id", "stage"], "left")
        .where(cut.isNotNull())
        .select(
            "contact_id",
            F.col("stay_number").cast("int").alias("stay_number"),
            "funnel",
            "stage",
            "stage_order",
            "is_terminal",
            "entered_at",
            "left_at",
            "left_to",
            F.col("left_at").isNull().alias("is_current"),
            elapsed_days(F.col("entered_at"), F.coalesce(F.col("left_at"), cut)).alias("days"),
            "funnel_id",
        )
    )


def event_span(moves: DataFrame) -> DataFrame:
    """Days between each lead's first and last move."""
    return moves.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.min("occurred_at").alias("first_move_at"),
        F.max("occurred_at").alias("last_move_at"),
    ).withColumn("days_in_funnel", elapsed_days(F.col("first_move_at"), F.col("last_move_at")))


def days_to_won(stays_df: DataFrame, contacts: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Real days from creation to the first entry into the won stage (later exits kept)."""
    won = stays_df.where(F.col("stage") == F.lit(cfg.won_stage)).groupBy("contact_id").agg(
        F.min("entered_at").alias("won_at")
    )
    created = contacts.select("contact_id", parse_instant(F.col("created_at")).alias("created_at"))
    return won.join(created.hint("merge"), "contact_id").select(
        "contact_id", "won_at", elapsed_days(F.col("created_at"), F.col("won_at")).alias("days_to_won")
    )


def deepest_stage(stays_df: DataFrame, stages: DataFrame) -> DataFrame:
    """Deepest non-terminal stage order a lead reached, named within its funnel."""
    deepest = (
        stays_df.where(F.col("is_terminal") == F.lit(False))
        .groupBy("contact_id", "funnel_id")
        .agg(F.max("stage_order").alias("max_order"))
    )
    names = stages.groupBy("funnel_id", F.col("stage_order").alias("max_order")).agg(F.min("name").alias("deepest_stage"))
    return deepest.join(names, ["funnel_id", "max_order"], "left").select(
        "contact_id", "max_order", "deepest_stage"
    )


def stage_days_map(stays_df: DataFrame) -> DataFrame:
    """Per lead: stage order → days summed over revisits, and the open stay's days."""
    per_order = (
        stays_df.where(F.col("stage_order").isNotNull())
        .groupBy("contact_id", "stage_order")
        .agg(F.round(F.sum("days"), 2).alias("d"))
    )
    maps = per_order.groupBy("contact_id").agg(
        F.map_from_entries(F.collect_list(F.struct("stage_order", "d"))).alias("stage_days")
    )
    current = stays_df.where("is_current").groupBy("contact_id").agg(F.max("days").alias("current_stay_days"))
    return maps.join(current.hint("merge"), "contact_id", "left")

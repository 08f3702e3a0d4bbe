"""What happens to leads over time: the joint timeline of all logs, sales by lead age, the load of
each stage by day, waits for an answer, and what each message text or channel contributes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.functions.ranking import with_previous
from leadlens.functions.ratios import count_if, rate
from leadlens.functions.stats import exact_percentiles, round_half_away
from leadlens.functions.times import elapsed_days, elapsed_hours, local_date, local_wall_clock, parse_instant


def lead_timeline(
    contacts: DataFrame,
    campaigns: DataFrame,
    messages: DataFrame,
    calls: DataFrame,
    appointments: DataFrame,
    moves: DataFrame,
) -> DataFrame:
    """All that was recorded about each lead, from six logs, numbered in one order.

    Events sort by time (unknown times last), then by kind in the order of the list below, then
    by id and detail. Logs of contacts that aren't in `contacts` are left out.
    """
    none = F.lit(None).cast("long")
    logs = [
        ("created", contacts, parse_instant(F.col("created_at")), none, F.lit(None)),
        ("campaign", campaigns, F.col("sent_at"), none, F.col("campaign_code")),
        ("message", messages, F.col("sent_at"), F.col("id"), F.col("sender_kind")),
        ("tool_call", calls, F.col("executed_at"), F.col("call_id"), F.col("tool")),
        ("appointment", appointments, F.col("created_at"), F.col("appointment_id"), F.col("kind")),
        ("stage_move", moves, F.col("occurred_at"), F.col("move_number").cast("long"), F.col("to_stage")),
    ]
    events = []
    for rank, (kind, log, at, event_id, detail) in enumerate(logs):
        event = log.select(
            "contact_id",
            at.alias("occurred_at"),
            F.lit(kind).alias("kind"),
            event_id.alias("event_id"),
            detail.cast("string").alias("detail"),
            F.lit(rank).alias("_rank"),
        )
        # the other logs have one row per event already
        events.append(event.distinct() if kind in ("created", "campaign") else event)
    known = reduce(DataFrame.unionByName, events).join(contacts.select("contact_id").distinct(), "contact_id", "left_semi")
    order = [F.col("occurred_at").asc_nulls_last(), F.col("_rank"), F.col("event_id").asc_nulls_last(), F.col("detail").asc_nulls_last()]
    found = with_previous(known, "contact_id", "occurred_at", order, ["occurred_at"], "event_number")
    return found.select(
        "contact_id",
        F.col("event_number").cast("long").alias("event_number"),
        "occurred_at",
        "kind",
        "event_id",
        "detail",
        elapsed_hours(F.col("previous.occurred_at"), F.col("occurred_at")).alias("hours_since_previous"),
    )


def conversion_by_lead_age(leads: DataFrame, cut: Column, step_days: int = 30) -> DataFrame:
    """Share of each channel's leads sold by each age, with young leads counted while they were watched.

    A product-limit estimate: at each age of a sale, only leads watched at least that long take
    part. `cut` is the end of the observation. Leads are counted by their time first, so what
    is ordered per channel is distinct times.
    """
    timed = leads.where("created_at is not null").select(
        "channel",
        F.coalesce("days_to_won", elapsed_days(F.col("created_at"), cut)).alias("time"),
        F.col("days_to_won").isNotNull().cast("long").alias("sale"),
    )
    times = timed.where("time is not null").groupBy("channel", "time").agg(F.count(F.lit(1)).alias("n"), F.sum("sale").alias("sales"))
    watched = F.sum("n").over(Window.partitionBy("channel").orderBy(F.desc("time")))
    times = times.withColumn("left", 1 - F.col("sales") / watched)
    # the first age by which a sale at that time counts, and the first that the lead wasn't watched at
    sold_at = F.greatest(F.lit(step_days), F.ceil(F.col("time") / step_days) * step_days)
    gone_at = F.greatest(F.lit(step_days), (F.floor(F.col("time") / step_days) + 1) * step_days)
    column = lambda name, used: F.col(name) if used else F.lit(None)
    parts = [
        times.select(
            "channel",
            age.cast("int").alias("age_days"),
            column("sales", sold).alias("sales"),
            column("left", sold).alias("left"),
            column("n", not sold).alias("gone"),
        )
        for age, sold in ((sold_at, True), (gone_at, False))
    ]
    last = times.groupBy("channel").agg(F.max("time").alias("last"), F.sum("n").alias("all")).where(F.col("last") >= step_days)
    ages = last.select("channel", "all", "last", F.explode(F.sequence(F.lit(step_days), F.col("last").cast("int"), F.lit(step_days))).alias("age_days"))
    changes = parts[0].unionByName(parts[1]).groupBy("channel", "age_days").agg(
        F.sum("sales").alias("sales"), F.product("left").alias("left"), F.sum("gone").alias("gone")
    )
    so_far = Window.partitionBy("channel").orderBy("age_days")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long")
    return ages.join(changes, ["channel", "age_days"], "left").select(
        "channel",
        "age_days",
        (F.col("all") - total("gone")).cast("long").alias("watched"),
        total("sales").alias("sold"),
        (1 - F.coalesce(F.product("left").over(so_far), F.lit(1.0))).alias("sold_share"),
    )


def stage_load_by_day(stays: DataFrame, last_move: Column, cfg: Settings = DEFAULT) -> DataFrame:
    """Leads in each stage at the end of every local day, with those that came, went and stalled.

    Each stay adds one on the day it begins and takes one away on the day it ends; running sums over
    days then give the load. `last_move` ends the calendar.
    """
    known = stays.where("entered_at is not null and (left_at is null or left_at >= entered_at)").select(
        "funnel", "stage", local_date(F.col("entered_at"), cfg.zone).alias("begun"), local_date(F.col("left_at"), cfg.zone).alias("ended")
    )
    stalls = F.date_add("begun", cfg.stale_days + 1)
    stalled = F.col("ended").isNull() | (F.col("ended") > stalls)
    none, one = F.lit(0), F.lit(1)
    change = lambda day, entered, exited, stalled: F.struct(
        day.alias("day"), entered.alias("entered"), exited.alias("exited"), stalled.alias("stalled")
    )
    steps = F.array(
        change(F.col("begun"), one, none, none),
        change(F.col("ended"), none, one, F.when(stalled, -1).otherwise(0)),
        change(F.when(stalled, stalls), none, none, one),
    )
    changes = known.select("funnel", "stage", F.explode(steps).alias("c")).select("funnel", "stage", "c.*").where("day is not null")
    changes = changes.groupBy("funnel", "stage", "day").agg(*(F.sum(x).alias(x) for x in ("entered", "exited", "stalled")))
    end = local_date(last_move, cfg.zone)
    first = known.agg(F.min("begun")).scalar()
    calendar = known.select("funnel", "stage").distinct().where(first <= end)
    calendar = calendar.select("funnel", "stage", F.explode(F.sequence(first, end)).alias("day"), *(none.alias(x) for x in ("entered", "exited", "stalled")))
    days = changes.unionByName(calendar).groupBy("funnel", "stage", "day").agg(*(F.sum(x).alias(x) for x in ("entered", "exited", "stalled")))
    so_far = Window.partitionBy("funnel", "stage").orderBy("day")
    counted = days.select(
        "day",
        "funnel",
        "stage",
        F.sum(F.col("entered") - F.col("exited")).over(so_far).alias("leads"),
        "entered",
        "exited",
        F.sum("stalled").over(so_far).alias("stalled"),
    )
    return counted.where((F.col("day") <= end) & ((F.col("leads") != 0) | (F.col("entered") != 0) | (F.col("exited") != 0)))


def reply_times(messages: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Waits for an answer by local weekday and hour of the question.

    A question opens a run of the client's messages; the first message of anyone else closes it. So
    only messages whose side differs from the one before matter, and questions and answers alternate:
    an answer's question is the turn before it.
    """
    known = messages.where("sent_at is not null and contact_id is not null").select(
        "contact_id", "sent_at", "id", "sender_kind", F.coalesce(F.col("sender_kind") == cfg.client_kind, F.lit(False)).alias("client")
    )
    order = [F.col("sent_at").asc_nulls_last(), F.col("id").asc_nulls_last()]
    seen = with_previous(known, "contact_id", "sent_at", order, ["client"])
    turns = seen.where(F.col("client") != F.coalesce("previous.client", F.lit(False))).drop("number", "previous")
    turns = with_previous(turns, "contact_id", "sent_at", order, ["sent_at"], "turn")
    asked_at = F.when(F.col("client"), F.col("sent_at")).otherwise(F.col("previous.sent_at"))
    asked = local_wall_clock(asked_at, cfg.zone)
    one_if = lambda condition: F.when(condition, 1).otherwise(0)
    turns = turns.select(
        (F.weekday(asked) + 1).alias("weekday"),
        F.hour(asked).alias("hour"),
        one_if(F.col("client")).alias("questions"),
        one_if(~F.col("client")).alias("answered"),
        one_if(F.col("sender_kind") == cfg.seller_kind).alias("by_seller"),
        F.when(~F.col("client"), F.unix_micros("sent_at") - F.unix_micros(asked_at)).alias("wait"),
    )
    counted = ["questions", "answered", "by_seller"]
    found = exact_percentiles(turns, ["weekday", "hour"], "wait", {"median_wait": 0.5, "p90_wait": 0.9}, counted)
    minutes = lambda name: (F.col(name).cast("double") / 60_000_000).alias(name)
    return found.select("weekday", "hour", *counted, minutes("median_wait"), minutes("p90_wait"))


def phrase_conversion(messages: DataFrame, leads: DataFrame) -> DataFrame:
    """How the leads behind each message text convert.

    Texts are grouped by their SHA-256, first per lead and then over leads, so a greeting in a third
    of all messages is counted in parts. The texts themselves join at the end, one for each digest.
    """
    written = messages.where("content is not null").select("id", "contact_id", F.unhex(F.sha2("content", 256)).alias("text"), "content")
    per_lead = written.drop("content").dropDuplicates(["id"]).groupBy("text", "contact_id").agg(F.count(F.lit(1)).alias("messages"))
    counts = (
        per_lead.join(leads.select("contact_id", "is_won", "n_messages"), "contact_id")
        .groupBy("text")
        .agg(
            F.sum("messages").alias("messages"),
            F.count(F.lit(1)).alias("leads"),
            count_if(F.col("is_won")).alias("won"),
            F.avg(F.col("n_messages").cast("decimal(20,0)")).alias("mean"),
        )
    )
    texts = written.groupBy("text").agg(F.first("content").alias("content"))
    return counts.join(texts, "text").select(
        "content",
        "messages",
        "leads",
        "won",
        rate(F.col("won"), F.col("leads")).alias("conversion_rate"),
        round_half_away(F.col("mean"), 1).alias("mean_messages"),
    )


def channel_credit(leads: DataFrame, touches: DataFrame) -> DataFrame:
    """Share every sale among the channels its lead touched, by what each adds (Shapley values).

    Leads are counted by their set of channels first. What follows works on the sets alone: each
    channel of a set is credited with the change in conversion that it brings to each smaller set.
    """
    touched = touches.where("channel is not null").groupBy("contact_id").agg(F.sort_array(F.collect_set("channel")).alias("touched"))
    known = leads.select("contact_id", "channel", "is_won").join(touched, "contact_id", "left")
    won = count_if(F.col("is_won")).alias("won")
    known = known.withColumn("channels", F.coalesce("touched", F.array("channel")))
    sets = known.groupBy("channels").agg(F.count(F.lit(1)).alias("leads"), won)
    rates = sets.select(F.col("channels").alias("of"), (F.col("won") / F.col("leads")).alias("rate"))
    # every subset as the bits of a number; its channels keep their order
    size = F.size("channels")
    subsets = sets.withColumn("bits", F.explode(F.sequence(F.lit(0), F.pow(F.lit(2), size).cast("int") - 1)))
    subsets = subsets.withColumn("of", F.expr("filter(channels, (c, k) -> getbit(bits, k) = 1)"))
    subsets = subsets.join(rates, "of", "left").withColumn("rate", F.coalesce("rate", F.lit(0.0)))
    # a set of k channels comes up as c and those before it with weight (k-1)!(n-k)!/n!, and without c with k!(n-k-1)!/n!
    n, k = size, F.size("of")
    orders = F.factorial(n).cast("double")
    weight = F.when(
        F.array_contains("of", F.col("channel")), F.factorial(k - 1) * F.factorial(n - k) / orders
    ).otherwise(-F.factorial(k) * F.factorial(n - k - 1) / orders)
    each = subsets.withColumn("channel", F.explode("channels"))
    credit = each.groupBy("channel").agg(F.sum(F.col("leads") * weight * F.col("rate")).alias("credit"))
    held = sets.withColumn("channel", F.explode("channels")).groupBy("channel").agg(F.sum("leads").alias("leads"), F.sum("won").alias("won"))
    first = leads.where("is_won").groupBy("channel").agg(F.count(F.lit(1)).alias("first_touch_won"))
    return held.join(credit, "channel").join(first, "channel", "left").select(
        "channel", "leads", "won", F.coalesce("first_touch_won", F.lit(0)).cast("long").alias("first_touch_won"), "credit"
    )

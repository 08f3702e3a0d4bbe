"""Derived readings computed from KPI sections.

Each reading takes small aggregated frames (stages, channels, months, sellers), so the
global windows used here run over a handful of rows. Readings that can be segmented take
`by` columns: the funnel path per seller is computed for every seller in one job.
`pct_of` is the unrounded share, 0 on an empty base; ties always go to the first row in
the listed order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.functions.ratios import pct_of, rate, safe_ratio


def funnel_path(funnel: DataFrame, won: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Reached stages in order, then the sale; share of the first step and drop per step.

    `funnel` holds by + (stage, stage_order, reached); `won` holds by + won.
    """
    keys = list(by or [])
    steps = funnel.where(F.col("reached") > 0).select(
        *keys,
        F.lit(0).alias("_grp"),
        F.col("stage_order").alias("_o"),
        F.col("stage").alias("label"),
        F.col("reached").cast("long").alias("value"),
        F.lit(False).alias("is_sale"),
    )
    has_steps = steps.select(*keys).distinct() if keys else None
    sale = won.select(
        *keys,
        F.lit(1).alias("_grp"),
        F.lit(None).cast("long").alias("_o"),
        F.lit("Venta").alias("label"),
        F.col("won").cast("long").alias("value"),
        F.lit(True).alias("is_sale"),
    )
    if keys:
        sale = sale.join(has_steps, keys, "left_semi")
    rows = steps.unionByName(sale)
    order = Window.partitionBy(*keys).orderBy("_grp", F.col("_o").asc_nulls_last(), "label")
    numbered = rows.select(*keys, "label", "value", "is_sale", F.row_number().over(order).alias("step"))
    w = Window.partitionBy(*keys).orderBy("step")
    prev = F.lag("value").over(w)
    base = F.first("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = numbered.select(
        *keys,
        F.col("step").cast("int"),
        "label",
        "value",
        "is_sale",
        pct_of(F.col("value"), base).alias("share"),
        F.when(prev.isNotNull(), pct_of(prev - F.col("value"), prev)).alias("drop_pct"),
        (prev - F.col("value")).alias("lost"),
        F.when(prev.isNotNull(), pct_of(prev, base)).otherwise(pct_of(F.col("value"), base)).alias("prev_share"),
    )
    if not keys:
        # no stage reached: no path at all, not even the sale step
        any_step = steps.agg(F.count(F.lit(1))).scalar()
        out = out.where(any_step > 0)
    return out


def worst_step(path: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = list(by or [])
    w = Window.partitionBy(*keys).orderBy("step")
    pairs = path.select(*keys, "step", F.lag("label").over(w).alias("from_label"), F.col("label").alias("to_label"), "drop_pct", "lost")
    best = pairs.where(F.col("step") >= 2).groupBy(*keys).agg(
        F.min(F.struct((-F.col("drop_pct")).alias("k"), "step", "from_label", "to_label", "drop_pct", "lost")).alias("_w")
    )
    return best.where("_w IS NOT NULL").select(*keys, "_w.from_label", "_w.to_label", "_w.drop_pct", "_w.lost")


def slowest_stage(funnel: DataFrame) -> DataFrame:
    ranked = funnel.where(F.col("median_days").isNotNull()).agg(
        F.min(
            F.struct(
                (-F.col("median_days")).alias("k"),
                F.coalesce(F.col("stage_order"), F.lit(2**62)).alias("o"),
                "stage",
                "median_days",
            )
        ).alias("_s")
    )
    return ranked.where(F.col("_s").isNotNull()).select("_s.stage", "_s.median_days")


def _last_two(df: DataFrame, value: str) -> DataFrame:
    w = Window.orderBy(F.col("month").desc())
    top = df.select("month", F.col(value).cast("double").alias("v"), F.row_number().over(w).alias("r")).where(F.col("r") <= 2)
    return top.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("r") == 2, F.col("month"))).alias("month_from"),
        F.max(F.when(F.col("r") == 1, F.col("month"))).alias("month_to"),
        F.max(F.when(F.col("r") == 2, F.col("v"))).alias("value_from"),
        F.max(F.when(F.col("r") == 1, F.col("v"))).alias("value_to"),
    ).where(F.col("n") == 2)


def period_over_period(cohorts: DataFrame, sales: DataFrame, cutoff_month: Column) -> DataFrame:
    conv = _last_two(cohorts.where(F.col("measurable") & F.col("window_rate").isNotNull()), "window_rate").withColumn(
        "measure", F.lit("conversion")
    )
    complete = cohorts.where(F.col("month") != cutoff_month)
    leads = _last_two(complete, "leads").withColumn("measure", F.lit("leads"))
    with_sales = complete.select("month").join(sales, "month", "left").select(
        "month", F.coalesce(F.col("sales"), F.lit(0)).alias("sales")
    )
    sales_pp = _last_two(with_sales, "sales").withColumn("measure", F.lit("sales"))
    allm = conv.unionByName(leads).unionByName(sales_pp)
    delta = F.col("value_to") - F.col("value_from")
    return allm.select(
        "measure",
        "month_from",
        "month_to",
        "value_from",
        "value_to",
        delta.alias("delta"),
        F.when(F.col("value_from") != 0, F.lit(100.0) * delta / F.col("value_from")).alias("relative"),
    )


def weighted_window_conversion(cohorts: DataFrame) -> DataFrame:
    m = cohorts.where(F.col("measurable") & F.col("window_rate").isNotNull())
    agg = m.agg(
        F.count(F.lit(1)).cast("long").alias("months"),
        F.sum("leads").cast("long").alias("leads"),
        F.sum("won_in_window").cast("long").alias("won_in_window"),
    )
    return agg.select(
        "months",
        "leads",
        "won_in_window",
        F.when(F.col("months") > 0, pct_of(F.col("won_in_window"), F.col("leads"))).alias("rate"),
    )


def _listed(channels: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("leads").desc(), F.col("channel").asc_nulls_last())
    return channels.withColumn("_pos", F.row_number().over(w))


def channel_mix(channels: DataFrame, summary: DataFrame) -> DataFrame:
    listed = _listed(channels.where(F.col("leads") > 0))
    total_leads = summary.select("leads").scalar()
    total_won = summary.select("won").scalar()
    engine = listed.agg(F.min(F.struct((-F.col("won")).alias("k"), "_pos")).getField("_pos")).scalar()
    return listed.select(
        "channel",
        pct_of(F.col("leads"), total_leads).alias("lead_share"),
        pct_of(F.col("won"), total_won).alias("sales_share"),
        (pct_of(F.col("won"), total_won) - pct_of(F.col("leads"), total_leads)).alias("imbalance"),
        (F.col("_pos") == 1).alias("is_leader"),
        (F.col("_pos") == engine).alias("is_engine"),
    )


def channel_gap(channels: DataFrame) -> DataFrame:
    listed = _listed(channels.where((F.col("leads") > 0) & F.col("conversion_rate").isNotNull()))
    agg = listed.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("_pos", "channel", "conversion_rate")).alias("_leader"),
        F.min(F.struct((-F.col("conversion_rate")).alias("k"), "_pos", "channel", "conversion_rate")).alias("_best"),
    )
    return agg.where((F.col("n") >= 2) & (F.col("_leader.conversion_rate") != 0)).select(
        F.col("_best.channel").alias("best_channel"),
        F.col("_best.conversion_rate").alias("best_rate"),
        F.col("_leader.channel").alias("leader_channel"),
        F.col("_leader.conversion_rate").alias("leader_rate"),
        (F.col("_best.conversion_rate") / F.col("_leader.conversion_rate")).alias("times"),
    )


def seller_gap(sellers: DataFrame) -> DataFrame:
    comparable = (F.col("paid_rate").isNotNull()) & (F.col("paid_leads") > 0)
    agg = sellers.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(comparable, F.lit(1))).alias("nc"),
        F.min(F.when(comparable, F.struct((-F.col("paid_rate")).alias("k"), "rank", "seller_id", "paid_rate"))).alias("_b"),
        F.min(F.when(comparable, F.struct(F.col("paid_rate").alias("k"), "rank", "seller_id", "paid_rate"))).alias("_w"),
        F.count(F.when(F.col("raw_rate") > 0, F.lit(1))).alias("nr"),
        F.max(F.when(F.col("raw_rate") > 0, F.col("raw_rate"))).alias("_rmax"),
        F.min(F.when(F.col("raw_rate") > 0, F.col("raw_rate"))).alias("_rmin"),
        F.sum(F.when(F.col("escalated") > 0, F.col("unanswered"))).alias("_u"),
        F.sum(F.when(F.col("escalated") > 0, F.col("escalated"))).alias("_e"),
    )
    two = F.col("nc") >= 2
    return agg.where(F.col("n") > 0).select(
        F.when(two, F.col("_b.seller_id")).alias("best_seller_id"),
        F.when(two, F.col("_w.seller_id")).alias("worst_seller_id"),
        F.when(two, F.col("_b.paid_rate")).alias("best_paid_rate"),
        F.when(two, F.col("_w.paid_rate")).alias("worst_paid_rate"),
        F.when(two & (F.col("_w.paid_rate") > 0), F.col("_b.paid_rate") / F.col("_w.paid_rate")).alias("gap"),
        F.when(F.col("nr") >= 2, F.col("_rmax") / F.col("_rmin")).alias("raw_gap"),
        F.when(F.col("_e") > 0, F.lit(100.0) * F.col("_u") / F.col("_e")).alias("team_unanswered_rate"),
    )


def live_portfolio(summary: DataFrame, stalled: DataFrame) -> DataFrame:
    stale = F.coalesce(stalled.agg(F.sum("d90_plus")).scalar(), F.lit(0)).cast("long")
    return summary.select(
        F.col("open").cast("long").alias("open"),
        stale.alias("stalled_90"),
        (F.col("open") - stale).cast("long").alias("live"),
        pct_of(stale, F.col("open")).alias("stalled_share"),
    )


def risk_rules(summary: DataFrame, stalled: DataFrame) -> DataFrame:
    stale = F.coalesce(stalled.agg(F.sum("d90_plus")).scalar(), F.lit(0)).cast("double")
    s = summary.select(
        F.col("unanswered_handoffs").cast("double").alias("u"),
        F.col("open").alias("open"),
        F.col("no_show_rate").alias("ns"),
        stale.alias("st"),
    )
    rows = s.select(
        F.explode(
            F.array(
                F.struct(F.lit("handoff").alias("risk"), F.lit("malo").alias("level"), F.col("u").alias("value"),
                         F.lit(None).cast("double").alias("share"), (F.col("u") > 0).alias("on")),
                F.struct(F.lit("stale").alias("risk"), F.lit("alerta").alias("level"), F.col("st").alias("value"),
                         pct_of(F.col("st"), F.col("open")).alias("share"), (F.col("st") > 0).alias("on")),
                F.struct(F.lit("no_show").alias("risk"), F.lit("alerta").alias("level"), F.col("ns").alias("value"),
                         F.lit(None).cast("double").alias("share"), F.coalesce(F.col("ns") > 0, F.lit(False)).alias("on")),
            )
        ).alias("_r")
    )
    return rows.where("_r.on").select("_r.risk", "_r.level", "_r.value", "_r.share")


def finding_rules(channels: DataFrame, summary: DataFrame, handoff: DataFrame, stalled: DataFrame, min_leads: int = 200) -> DataFrame:
    def metric(finding: str, name: str, num: Column | None = None, txt: Column | None = None) -> Column:
        return F.struct(
            F.lit(finding).alias("finding"),
            F.lit(name).alias("metric"),
            (num if num is not None else F.lit(None)).cast("double").alias("num"),
            (txt if txt is not None else F.lit(None)).cast("string").alias("txt"),
        )

    big = _listed(channels.where((F.col("leads") >= min_leads) & F.col("conversion_rate").isNotNull()))
    acq = big.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("conversion_rate", "_pos", "channel", "leads", "won")).alias("_w"),
        F.min(F.struct((-F.col("conversion_rate")).alias("k"), "_pos", "channel", "conversion_rate")).alias("_b"),
    )
    total = summary.select("leads").scalar()
    acquisition = acq.where(F.col("n") >= 2).select(
        F.explode(
            F.array(
                metric("acquisition", "worst_channel", txt=F.col("_w.channel")),
                metric("acquisition", "best_channel", txt=F.col("_b.channel")),
                metric("acquisition", "worst_rate", F.col("_w.conversion_rate")),
                metric("acquisition", "best_rate", F.col("_b.conversion_rate")),
                metric("acquisition", "worst_leads", F.col("_w.leads")),
                metric("acquisition", "worst_won", F.col("_w.won")),
                metric("acquisition", "worst_lead_share", safe_ratio(F.lit(100.0) * F.col("_w.leads"), total)),
                metric("acquisition", "times", safe_ratio(F.col("_b.conversion_rate"), F.col("_w.conversion_rate"))),
            )
        ).alias("_m")
    )
    answered = handoff.where(F.col("bucket_order").between(1, 4))
    ho = handoff.agg(
        F.sum(F.when(F.col("bucket") == "sin respuesta", F.col("leads"))).alias("ul"),
        F.max(F.when(F.col("bucket") == "sin respuesta", F.col("conversion_rate"))).alias("ur"),
    ).select(
        "ul",
        "ur",
        answered.agg(F.when(F.sum("leads") > 0, F.lit(100.0) * F.sum("won") / F.sum("leads"))).scalar().alias("ar"),
    )
    hand = ho.where(F.col("ul") > 0).select(
        F.explode(
            F.array(
                metric("handoff", "unanswered_leads", F.col("ul")),
                metric("handoff", "unanswered_rate", F.col("ur")),
                metric("handoff", "answered_rate", F.col("ar")),
            )
        ).alias("_m")
    )
    worst_stage = stalled.agg(
        F.min(F.struct((-F.col("d90_plus")).alias("k"), F.coalesce("stage_order", F.lit(2**62)).alias("o"), "stage", "d90_plus", "max_days")).alias("_s"),
        F.sum("d90_plus").alias("stale"),
    )
    port = worst_stage.select(
        "stale", "_s", summary.select("open").scalar().alias("open")
    ).where((F.col("stale") > 0) & (F.col("open") > 0)).select(
        F.explode(
            F.array(
                metric("portfolio", "stale", F.col("stale")),
                metric("portfolio", "stale_share", F.lit(100.0) * F.col("stale") / F.col("open")),
                metric("portfolio", "worst_stage", txt=F.col("_s.stage")),
                metric("portfolio", "worst_stage_stale", F.col("_s.d90_plus")),
                metric("portfolio", "worst_stage_max_days", F.col("_s.max_days")),
            )
        ).alias("_m")
    )
    return reduce(lambda a, b: a.unionByName(b), [acquisition, hand, port]).select("_m.*")


def channel_month_matrix(channel_month: DataFrame) -> DataFrame:
    """Dense month × channel grid from a pivot (channels are few), rebuilt in long form."""
    channels = [r.channel for r in channel_month.select("channel").distinct().collect()]
    totals = channel_month.groupBy("channel").agg(F.sum("leads").alias("_t"))
    pos = totals.select("channel", F.row_number().over(Window.orderBy(F.col("_t").desc(), F.col("channel").asc_nulls_last())).alias("channel_position"))
    if not channels:
        return channel_month.sparkSession.createDataFrame(
            [], "month string, channel string, leads bigint, window_rate double, month_leads bigint, channel_position int"
        )
    wide = channel_month.groupBy("month").pivot("channel", channels).agg(
        F.first("leads").alias("leads"), F.first("window_rate").alias("window_rate")
    )
    long = wide.select(
        "month",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("channel"),
                        F.col(f"`{c}_leads`").alias("leads"),
                        F.col(f"`{c}_window_rate`").alias("window_rate"),
                    )
                    for c in channels
                ]
            )
        ).alias("_c"),
    ).select("month", "_c.channel", F.coalesce("_c.leads", F.lit(0)).cast("long").alias("leads"), "_c.window_rate")
    month_total = Window.partitionBy("month")
    return long.join(F.broadcast(pos), "channel").select(
        "month",
        "channel",
        "leads",
        "window_rate",
        F.sum("leads").over(month_total).cast("long").alias("month_leads"),
        F.col("channel_position").cast("int"),
    )


def sellers_with_total(rows: DataFrame) -> DataFrame:
    """Seller rows plus a footer whose rates are recomputed from the summed counts."""
    counts = ["leads", "won", "paid_leads", "paid_won", "escalated", "unanswered", "open", "stalled"]
    sellers = rows.select("seller_id", "name", *counts)
    total = rows.agg(*[F.sum(c).alias(c) for c in counts]).select(
        F.lit(None).cast("long").alias("seller_id"), F.lit("Total").alias("name"), *counts
    )
    both = sellers.unionByName(total)
    return both.select(
        "seller_id",
        "name",
        F.col("leads").cast("long"),
        F.col("won").cast("long"),
        rate(F.col("won"), F.col("leads")).alias("raw_rate"),
        F.col("paid_leads").cast("long"),
        F.col("paid_won").cast("long"),
        rate(F.col("paid_won"), F.col("paid_leads")).alias("paid_rate"),
        F.col("escalated").cast("long"),
        F.col("unanswered").cast("long"),
        rate(F.col("unanswered"), F.col("escalated")).alias("unanswered_rate"),
        F.col("open").cast("long"),
        F.col("stalled").cast("long"),
    )


def rank_channels(channels: DataFrame) -> DataFrame:
    by_sales = Window.orderBy(F.col("won").desc(), F.col("channel").asc_nulls_last())
    by_rate = Window.orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("channel").asc_nulls_last())
    everyone = Window.partitionBy()
    max_won = F.max("won").over(everyone)
    max_rate = F.max("conversion_rate").over(everyone)
    return channels.select(
        "channel",
        F.row_number().over(by_sales).cast("int").alias("sales_rank"),
        F.row_number().over(by_rate).cast("int").alias("rate_rank"),
        F.when(max_won != 0, F.col("won") / max_won).alias("won_bar"),
        F.when(max_rate != 0, F.col("conversion_rate") / max_rate).alias("rate_bar"),
    )


def monthly_evolution(sales: DataFrame, cohorts: DataFrame, cutoff_month: Column) -> DataFrame:
    months = sales.select("month").unionByName(cohorts.select("month")).distinct()
    return (
        months.join(sales, "month", "left")
        .join(cohorts.select("month", "leads", "window_rate", "measurable"), "month", "left")
        .select(
            "month",
            F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales"),
            F.coalesce(F.col("leads"), F.lit(0)).cast("long").alias("leads"),
            F.when(F.col("measurable"), F.col("window_rate")).alias("window_rate"),
            (F.col("month") == cutoff_month).alias("partial"),
        )
    )


def stage_transition_matrix(stays: DataFrame) -> DataFrame:
    """Moves between every pair of stages of a funnel, and their share of all moves out of the first."""
    moves = stays.where(F.col("left_to").isNotNull()).groupBy("funnel", F.col("stage").alias("from_stage"), F.col("left_to").alias("to_stage"))
    out = Window.partitionBy("funnel", "from_stage")
    counted = moves.agg(F.count(F.lit(1)).alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(out))


def sales_forecast(stays: DataFrame, win_probability: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Expected sales by stage: open leads that aren't stalled times the stage's chance of winning."""
    open_ = stays.where(F.col("is_current") & ~F.col("is_terminal"))
    stalled = F.coalesce(F.col("days") > cfg.stale_days, F.lit(False))
    counts = open_.groupBy("funnel", "stage").agg(
        F.count(F.when(~stalled, F.lit(1))).alias("live_leads"), F.count(F.when(stalled, F.lit(1))).alias("stalled_leads")
    )
    known = win_probability.select("funnel", "stage", "p_win")
    return counts.join(known, ["funnel", "stage"], "left").withColumn("expected_sales", F.col("live_leads") * F.col("p_win"))

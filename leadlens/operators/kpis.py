"""Dashboard KPIs over the one-row-per-lead mart, all under one shared filter.

Leads are only ever counted from the mart (one row per lead); finer facts (stays, tool
calls, appointments) are restricted to the filtered population with a left-semi join.
Joins by lead are done by sorting: Spark guesses sizes from compressed files and would send
the whole population to every task.
Rates are `rate(a, b)` = round(100·a/b, 2) half away from zero, null on an empty base.
Medians and percentiles are exact and interpolated, computed from value histograms.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.config import DEFAULT, Settings
from leadlens.functions.ratios import count_if, rate
from leadlens.functions.stats import exact_percentile, round_half_away
from leadlens.functions.times import elapsed_seconds, local_date, local_month


@dataclass(frozen=True)
class Filters:
    """One shared lead filter. Empty lists do not restrict; values compare exactly."""

    channel: tuple[str, ...] = ()
    funnel: tuple[str, ...] = ()
    city: tuple[str, ...] = ()
    tipo_vehiculo: tuple[str, ...] = ()
    seller_id: tuple[int, ...] = ()
    month_from: str | None = None
    month_to: str | None = None
    label: str = field(default="", compare=False)

    def predicate(self) -> Column:
        """A filter condition true exactly for passing leads.

        Used in a WHERE, a null comparison drops the row, so a null value never passes a list;
        plain IN and range comparisons reach the Parquet scan as pushed filters.
        """
        conds: list[Column] = [F.lit(True)]
        for name in ("channel", "funnel", "city", "tipo_vehiculo", "seller_id"):
            values = list(getattr(self, name))
            if values:
                conds.append(F.col(name).isin(values))
        if self.month_from is not None:
            conds.append(F.col("month") >= F.lit(self.month_from))
        if self.month_to is not None:
            conds.append(F.col("month") <= F.lit(self.month_to))
        return reduce(lambda a, b: a & b, conds)


NO_FILTER = Filters()


def filter_population(leads: DataFrame, filters: Filters = NO_FILTER) -> DataFrame:
    return leads.where(filters.predicate())


def _semi(df: DataFrame, population: DataFrame) -> DataFrame:
    return df.join(population.select("contact_id").hint("merge"), "contact_id", "left_semi")


def filter_options(leads: DataFrame, team: DataFrame) -> DataFrame:
    """Values each filter can take, numbered in binary text order (sellers by name, id)."""
    dims = ["channel", "funnel", "city", "tipo_vehiculo", "month"]
    long = leads.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])).alias("_d")
    ).select("_d.*").where(F.col("value").isNotNull()).distinct()
    pos = Window.partitionBy("dimension").orderBy("value")
    values = long.select(
        "dimension", "value", F.lit(None).cast("string").alias("label"), F.row_number().over(pos).alias("position")
    )
    seller_pos = Window.orderBy(F.col("name").asc_nulls_last(), "member_id")
    sellers = team.select(
        F.lit("seller").alias("dimension"),
        F.col("member_id").cast("string").alias("value"),
        F.col("name").alias("label"),
        F.row_number().over(seller_pos).alias("position"),
    )
    return values.unionByName(sellers).withColumn("position", F.col("position").cast("int"))


def _median(df: DataFrame, groups: list[str], col: str, fraction: float, out: str, digits: int) -> DataFrame:
    pct = exact_percentile(df, groups, col, fraction, "_p")
    return pct.select(*groups, round_half_away(F.col("_p"), digits).alias(out))


def kpi_summary(pop: DataFrame) -> DataFrame:
    """One-row headline of the filtered population."""
    unanswered = F.col("transferred") & ~F.col("answered_by_human")
    base = pop.agg(
        F.count(F.lit(1)).alias("leads"),
        count_if(F.col("is_won")).alias("won"),
        count_if(F.col("is_terminal")).alias("closed"),
        count_if(~F.col("is_terminal")).alias("open"),
        count_if(F.col("test_drive")).alias("_td"),
        count_if(F.col("transferred")).alias("_tr"),
        count_if(unanswered).alias("unanswered_handoffs"),
        count_if(F.col("no_show")).alias("_ns"),
    )
    med = exact_percentile(pop, [], "days_in_funnel", 0.5, "_m").select(round_half_away(F.col("_m"), 1).alias("m"))
    won_med = exact_percentile(pop.where("is_won"), [], "days_in_funnel", 0.5, "_m").select(
        round_half_away(F.col("_m"), 1).alias("m")
    )
    leads = F.col("leads")
    return base.select(
        F.col("leads").cast("long"),
        F.col("won").cast("long"),
        F.col("closed").cast("long"),
        F.col("open").cast("long"),
        rate(F.col("won"), leads).alias("conversion_rate"),
        rate(F.col("_td"), leads).alias("test_drive_rate"),
        rate(F.col("_tr"), leads).alias("transfer_rate"),
        F.col("unanswered_handoffs").cast("long"),
        rate(F.col("unanswered_handoffs"), leads).alias("unanswered_handoff_rate"),
        med.scalar().alias("median_days"),
        won_med.scalar().alias("days_to_sale"),
        rate(F.col("_ns"), leads).alias("no_show_rate"),
    )


def kpi_sales_by_month(pop: DataFrame, stays: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Sales by the local month of first entry into the lead's current (won) stage."""
    won = pop.where("is_won").select("contact_id", "current_stage")
    sold = (
        _semi(stays, won)
        .join(won.hint("merge"), "contact_id")
        .where(F.col("stage") == F.col("current_stage"))
        .groupBy("contact_id")
        .agg(F.min("entered_at").alias("sold_at"))
    )
    return (
        sold.where(F.col("sold_at").isNotNull())
        .groupBy(local_month(F.col("sold_at"), cfg.zone).alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("sales"))
    )


def _lead_rates(extra: list[Column] | None = None) -> list[Column]:
    return [
        F.count(F.lit(1)).cast("long").alias("leads"),
        count_if(F.col("is_won")).alias("won"),
        count_if(F.col("test_drive")).alias("_td"),
        *(extra or []),
    ]


def kpi_channels(pop: DataFrame) -> DataFrame:
    g = pop.groupBy("channel").agg(
        *_lead_rates([F.avg(F.col("days_in_funnel").cast("decimal(18,2)")).alias("_d"), F.avg("n_messages").alias("_m")])
    )
    return g.select(
        "channel",
        "leads",
        "won",
        rate(F.col("won"), F.col("leads")).alias("conversion_rate"),
        rate(F.col("_td"), F.col("leads")).alias("test_drive_rate"),
        round_half_away(F.col("_d"), 1).alias("avg_days"),
        round_half_away(F.col("_m"), 1).alias("avg_messages"),
    )


def kpi_campaigns(pop: DataFrame) -> DataFrame:
    g = pop.where(F.col("campaign").isNotNull()).groupBy("platform", "campaign", "objective").agg(*_lead_rates())
    return g.select(
        "platform",
        "campaign",
        "objective",
        "leads",
        "won",
        rate(F.col("won"), F.col("leads")).alias("conversion_rate"),
        rate(F.col("_td"), F.col("leads")).alias("test_drive_rate"),
    )


def in_window(cfg: Settings = DEFAULT) -> Column:
    """Won within the observation window, on the rounded days to won; false when unknown."""
    return F.coalesce(F.col("is_won") & (F.col("days_to_won") <= F.lit(cfg.window_days)), F.lit(False))


def kpi_channel_month(pop: DataFrame, cut: Column, cfg: Settings = DEFAULT) -> DataFrame:
    """Month × channel volume and conversions; measurability decided per month."""
    per = pop.groupBy("month", "channel").agg(
        *_lead_rates([count_if(in_window(cfg)).alias("won_in_window"), F.max("created_at").alias("_last")])
    )
    month_last = Window.partitionBy("month")
    measurable = elapsed_seconds(F.max("_last").over(month_last), cut) / 86400.0 >= F.lit(cfg.window_days)
    return per.select(
        "month",
        "channel",
        "leads",
        "won",
        rate(F.col("won"), F.col("leads")).alias("conversion_rate"),
        F.col("won_in_window").cast("long"),
        rate(F.col("won_in_window"), F.col("leads")).alias("window_rate"),
        F.coalesce(measurable, F.lit(False)).alias("measurable"),
    )


def kpi_sources(pop: DataFrame) -> DataFrame:
    g = (
        pop.where(F.col("source_detail").isNotNull())
        .groupBy(
            "channel",
            F.col("source_detail").alias("source"),
            F.coalesce(F.col("campaign"), F.col("source_detail")).alias("label"),
        )
        .agg(*_lead_rates([F.avg(F.col("days_in_funnel").cast("decimal(18,2)")).alias("_d"), F.avg("n_messages").alias("_m")]))
    )
    return g.select(
        "channel",
        "source",
        "label",
        "leads",
        "won",
        rate(F.col("won"), F.col("leads")).alias("conversion_rate"),
        rate(F.col("_td"), F.col("leads")).alias("test_drive_rate"),
        round_half_away(F.col("_d"), 1).alias("avg_days"),
        round_half_away(F.col("_m"), 1).alias("avg_messages"),
    )


def kpi_cohorts(pop: DataFrame, cut: Column, cfg: Settings = DEFAULT) -> DataFrame:
    g = pop.groupBy("month").agg(
        *_lead_rates(
            [
                count_if(in_window(cfg)).alias("won_in_window"),
                count_if(~F.col("is_terminal")).alias("open"),
                F.max("created_at").alias("_last"),
            ]
        )
    )
    measurable = elapsed_seconds(F.col("_last"), cut) / 86400.0 >= F.lit(cfg.window_days)
    return g.select(
        "month",
        "leads",
        "won",
        rate(F.col("won"), F.col("leads")).alias("conversion_rate"),
        F.col("won_in_window").cast("long"),
        rate(F.col("won_in_window"), F.col("leads")).alias("window_rate"),
        F.col("open").cast("long"),
        F.coalesce(measurable, F.lit(False)).alias("measurable"),
    )


def kpi_funnel_by(pop: DataFrame, stays: DataFrame, by: list[str]) -> DataFrame:
    """Funnel by stage reached, per segment `by` (columns of the population)."""
    seg = pop.select("contact_id", *by)
    per_lead = (
        stays.where(F.col("is_terminal") == F.lit(False))
        .join(seg.hint("merge"), "contact_id")
        .groupBy(*by, "contact_id", "stage")
        .agg(
            F.sum("days").alias("days"),
            F.max(F.col("is_current")).alias("current"),
            F.min("stage_order").alias("stage_order"),
        )
    )
    g = per_lead.groupBy(*by, "stage").agg(
        F.min("stage_order").alias("stage_order"),
        F.count(F.lit(1)).cast("long").alias("reached"),
        count_if(F.col("current")).alias("stalled_here"),
    )
    med = _median(per_lead, [*by, "stage"], "days", 0.5, "median_days", 1)
    return g.join(med, [*by, "stage"], "left").select(*by, "stage", "stage_order", "reached", "stalled_here", "median_days")


def kpi_funnel(pop: DataFrame, stays: DataFrame) -> DataFrame:
    """Per stage name: leads that ever reached it, leads sitting there, median summed days."""
    return kpi_funnel_by(pop, stays, [])


def won_by(pop: DataFrame, by: list[str]) -> DataFrame:
    return pop.groupBy(*by).agg(count_if(F.col("is_won")).alias("won"))


def kpi_stalled(pop: DataFrame, stays: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Open stays by stage and age bucket (on rounded stay days)."""
    d = F.col("days")
    g = (
        _semi(stays, pop)
        .where(F.col("is_current") & (F.col("is_terminal") == F.lit(False)))
        .groupBy("stage")
        .agg(
            F.min("stage_order").alias("stage_order"),
            F.count(F.lit(1)).cast("long").alias("open"),
            count_if(d <= 7).alias("d0_7"),
            count_if((d > 7) & (d <= 30)).alias("d8_30"),
            count_if((d > 30) & (d <= 90)).alias("d31_90"),
            count_if(d > cfg.stale_days).alias("d90_plus"),
            F.max("days").alias("_max"),
        )
    )
    return g.select(
        "stage",
        "stage_order",
        "open",
        "d0_7",
        "d8_30",
        "d31_90",
        "d90_plus",
        round_half_away(F.col("_max"), 0).alias("max_days"),
        (F.col("d90_plus") > F.col("open") / 2).alias("mostly_stale"),
    )


def seller_rows(pop: DataFrame, stays: DataFrame, team: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Per-seller counts that both the seller table and its total row are built from."""
    stale = (
        _semi(stays, pop)
        .where(F.col("is_current") & (F.col("is_terminal") == F.lit(False)) & F.col("stage_order").isNotNull())
        .groupBy("contact_id")
        .agg(F.max("days").alias("stale_days"))
    )
    paid = F.col("channel") == F.lit(cfg.paid_channel)
    unanswered = F.col("transferred") & ~F.col("answered_by_human")
    team_dim = team.select(F.col("member_id").alias("seller_id"), "name", "role")
    return (
        pop.join(team_dim, "seller_id")
        .join(stale.hint("merge"), "contact_id", "left")
        .groupBy("seller_id", "name", "role")
        .agg(
            F.count(F.lit(1)).cast("long").alias("leads"),
            count_if(F.col("is_won")).alias("won"),
            count_if(paid).alias("paid_leads"),
            count_if(paid & F.col("is_won")).alias("paid_won"),
            count_if(F.col("channel") == F.lit(cfg.organic_channel)).alias("_organic"),
            count_if(F.col("no_show")).alias("_ns"),
            count_if(F.col("transferred")).alias("escalated"),
            count_if(unanswered).alias("unanswered"),
            count_if(~F.col("is_terminal")).alias("open"),
            count_if(~F.col("is_terminal") & (F.col("stale_days") > cfg.stale_days)).alias("stalled"),
        )
    )


def kpi_sellers(pop: DataFrame, stays: DataFrame, team: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Seller table; sellers are a small fixed dimension, so the ranking window is global."""
    s = seller_rows(pop, stays, team, cfg)
    everyone = Window.partitionBy()
    team_rate = rate(F.sum("unanswered").over(everyone), F.sum("escalated").over(everyone))
    out = s.select(
        "seller_id",
        "name",
        "role",
        "leads",
        "won",
        rate(F.col("won"), F.col("leads")).alias("raw_rate"),
        "paid_leads",
        rate(F.col("paid_won"), F.col("paid_leads")).alias("paid_rate"),
        rate(F.col("_organic"), F.col("leads")).alias("organic_share"),
        rate(F.col("_ns"), F.col("leads")).alias("no_show_rate"),
        "escalated",
        "unanswered",
        rate(F.col("unanswered"), F.col("escalated")).alias("unanswered_rate"),
        "open",
        "stalled",
        team_rate.alias("_team"),
    )
    ranking = Window.orderBy(F.col("paid_rate").desc_nulls_last(), F.col("name").asc_nulls_last(), "seller_id")
    return out.select(
        *[c for c in out.columns if c != "_team"],
        (F.col("unanswered_rate") > F.col("_team")).alias("above_team"),
        F.row_number().over(ranking).cast("int").alias("rank"),
    )


def kpi_context(leads: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Cut-off and start dates, p75 of days to sale, declared window (no filter)."""
    p75 = exact_percentile(leads, [], "days_to_won", 0.75, "_p").select(round_half_away(F.col("_p"), 0).alias("p"))
    return leads.agg(F.max("created_at").alias("_mx"), F.min("created_at").alias("_mn")).select(
        local_date(F.col("_mx"), cfg.zone).alias("cutoff"),
        local_date(F.col("_mn"), cfg.zone).alias("start"),
        p75.scalar().alias("p75_days_to_sale"),
        F.lit(cfg.window_days).cast("int").alias("window_days"),
    )


def sla_bucket() -> tuple[Column, Column]:
    """(bucket label, bucket order) by hand-off outcome; tests apply in this order."""
    h = F.col("hours_to_answer")
    label = (
        F.when(~F.col("transferred"), F.lit("no transferido"))
        .when(~F.col("answered_by_human"), F.lit("sin respuesta"))
        .when(h < 1, F.lit("< 1h"))
        .when(h < 4, F.lit("1-4h"))
        .when(h < 24, F.lit("4-24h"))
        .otherwise(F.lit("> 24h"))
    )
    order = (
        F.when(~F.col("transferred"), F.lit(5))
        .when(~F.col("answered_by_human"), F.lit(0))
        .when(h < 1, F.lit(1))
        .when(h < 4, F.lit(2))
        .when(h < 24, F.lit(3))
        .otherwise(F.lit(4))
    )
    return label, order


def kpi_handoff(pop: DataFrame) -> DataFrame:
    label, order = sla_bucket()
    g = pop.groupBy(label.alias("bucket"), order.cast("int").alias("bucket_order")).agg(
        F.count(F.lit(1)).cast("long").alias("leads"), count_if(F.col("is_won")).alias("won")
    )
    return g.select("bucket", "bucket_order", "leads", "won", rate(F.col("won"), F.col("leads")).alias("conversion_rate"))


def kpi_tools(pop: DataFrame, calls: DataFrame) -> DataFrame:
    """Per tool: call-weighted and lead-weighted conversion of the leads it touched."""
    c = calls.join(pop.select("contact_id", "is_won").hint("merge"), "contact_id")
    g = c.groupBy("tool").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_distinct("contact_id").cast("long").alias("leads_touched"),
        count_if(~F.col("success")).alias("_fails"),
        count_if(F.col("is_won")).alias("_won_calls"),
        F.count_distinct(F.when(F.col("is_won"), F.col("contact_id"))).alias("_won_leads"),
    )
    return g.select(
        "tool",
        "calls",
        "leads_touched",
        rate(F.col("_fails"), F.col("calls")).alias("fail_rate"),
        rate(F.col("_won_calls"), F.col("calls")).alias("conversion_by_calls"),
        rate(F.col("_won_leads"), F.col("leads_touched")).alias("conversion_by_leads"),
    )


def kpi_demand(pop: DataFrame) -> DataFrame:
    g = (
        pop.where(F.col("modelo_interes").isNotNull())
        .groupBy("tipo_vehiculo", "modelo_interes", "forma_pago")
        .agg(F.count(F.lit(1)).cast("long").alias("leads"), count_if(F.col("is_won")).alias("won"))
    )
    return g.select(
        "tipo_vehiculo", "modelo_interes", "forma_pago", "leads", rate(F.col("won"), F.col("leads")).alias("conversion_rate")
    )


def kpi_no_show(pop: DataFrame, appointments: DataFrame) -> DataFrame:
    g = _semi(appointments, pop).groupBy("branch", "kind").agg(
        F.count(F.lit(1)).cast("long").alias("appointments"), count_if(F.col("is_no_show")).alias("_ns")
    )
    return g.select("branch", "kind", "appointments", rate(F.col("_ns"), F.col("appointments")).alias("no_show_rate"))


# Key columns of each section, in the order they are joined into a row key.
SECTION_KEYS: dict[str, list[str]] = {
    "kpi_summary": [],
    "kpi_sales_by_month": ["month"],
    "kpi_channels": ["channel"],
    "kpi_campaigns": ["platform", "campaign", "objective"],
    "kpi_channel_month": ["month", "channel"],
    "kpi_sources": ["channel", "source", "label"],
    "kpi_funnel": ["stage"],
    "kpi_stalled": ["stage"],
    "kpi_cohorts": ["month"],
    "kpi_handoff": ["bucket"],
    "kpi_tools": ["tool"],
    "kpi_sellers": ["seller_id"],
    "kpi_context": [],
}


def to_long(section: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """(section, row_key, metric, value) rows: numbers and booleans, text outside keys dropped."""
    numeric = [
        f.name
        for f in df.schema.fields
        if f.name not in keys and isinstance(f.dataType, (T.NumericType, T.BooleanType))
    ]
    row_key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    if not numeric:
        return df.sparkSession.createDataFrame([], "section string, row_key string, metric string, value double")
    return df.select(
        F.lit(section).alias("section"),
        row_key.alias("row_key"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric])
        ).alias("_m"),
    ).select("section", "row_key", "_m.metric", "_m.value")


def panel_sections(
    leads: DataFrame,
    stays: DataFrame,
    calls: DataFrame,
    team: DataFrame,
    filters: Filters = NO_FILTER,
    cfg: Settings = DEFAULT,
) -> dict[str, DataFrame]:
    """Every section for one filter, sharing the filtered population."""
    pop = filter_population(leads, filters)
    cut = leads.agg(F.max("created_at")).scalar()
    return {
        "kpi_summary": kpi_summary(pop),
        "kpi_sales_by_month": kpi_sales_by_month(pop, stays, cfg),
        "kpi_channels": kpi_channels(pop),
        "kpi_campaigns": kpi_campaigns(pop),
        "kpi_channel_month": kpi_channel_month(pop, cut, cfg),
        "kpi_sources": kpi_sources(pop),
        "kpi_funnel": kpi_funnel(pop, stays),
        "kpi_stalled": kpi_stalled(pop, stays, cfg),
        "kpi_cohorts": kpi_cohorts(pop, cut, cfg),
        "kpi_handoff": kpi_handoff(pop),
        "kpi_tools": kpi_tools(pop, calls),
        "kpi_sellers": kpi_sellers(pop, stays, team, cfg),
        "kpi_context": kpi_context(leads, cfg),
    }


def kpi_panel(sections: dict[str, DataFrame]) -> DataFrame:
    parts = [to_long(name, df, SECTION_KEYS[name]) for name, df in sections.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)

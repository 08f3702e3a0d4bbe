"""What campaigns bring in: sales beside those of like leads that got none, and cost by advert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.functions.ratios import count_if, safe_ratio

DAY = 86_400_000_000  # microseconds


def campaign_lift(leads: DataFrame, stays: DataFrame, campaigns: DataFrame, cut: Column, cfg: Settings = DEFAULT) -> DataFrame:
    """Sales among each campaign's recipients, and those expected from like leads that got none.

    A lead counts for the first campaign it was sent, if it was open then and has been watched for
    the observation window since; `cut` is the end of the observation. It is compared with the
    leads of its funnel and channel that, at the same age, were open, had been sent nothing and
    were watched for as long. A sale is one within the window after that age.

    No lead is paired with another: each enters and leaves the comparison at known ages, so running
    sums over ages give the comparison group of every recipient. They are taken per day of age and
    then over days, so that one large channel is spread over many tasks.
    """
    window = cfg.window_days * DAY
    entered = stays.groupBy("contact_id").agg(
        F.min(F.when(F.col("is_terminal"), F.col("entered_at"))).alias("closed_at"),
        F.min(F.when(F.col("stage") == F.lit(cfg.won_stage), F.col("entered_at"))).alias("won_at"),
    )
    first_sent = campaigns.where("sent_at is not null").groupBy("contact_id").agg(F.min(F.struct("sent_at", "campaign_code")).alias("first"))

    def age(at: Column) -> Column:
        return F.unix_micros(at) - F.unix_micros("created_at")

    aged = leads.where("created_at is not null").join(entered, "contact_id", "left").join(first_sent, "contact_id", "left")
    aged = aged.select(
        F.struct("funnel", "channel").alias("kind"),
        "first.campaign_code",
        age(F.col("first.sent_at")).alias("sent"),
        age(F.col("closed_at")).alias("closed"),
        age(F.col("won_at")).alias("won"),
        age(cut).alias("seen"),
    ).withColumn("last", F.least(F.col("sent") - 1, F.col("closed") - 1, F.col("seen") - window))
    sent, won, last = F.col("sent"), F.col("won"), F.col("last")
    sells_from, sells_to = F.greatest(F.lit(0), won - window), F.least(last, won - 1)
    sells = won.isNotNull() & (sells_from <= sells_to)
    received = (sent >= 0) & F.coalesce(F.col("closed") > sent, F.lit(True)) & (F.col("seen") >= sent + window)

    def step(when: Column, at: Column, open_: int = 0, selling: int = 0, recipient: bool = False) -> Column:
        sale = F.coalesce((won > sent) & (won <= sent + window), F.lit(False)).cast("long") if recipient else F.lit(0)
        fields = {
            "age": at.cast("long"),
            "open": F.lit(open_),
            "selling": F.lit(selling),
            "recipients": F.lit(int(recipient)),
            "sales": sale.cast("long"),
            "campaign_code": F.col("campaign_code") if recipient else F.lit(None).cast("string"),
        }
        return F.when(when, F.struct(*(value.alias(name) for name, value in fields.items())))

    steps = F.array(
        step(last >= 0, F.lit(0), open_=1),
        step(last >= 0, last + 1, open_=-1),
        step(sells, sells_from, selling=1),
        step(sells, sells_to + 1, selling=-1),
        step(received, sent, recipient=True),
    )
    found = aged.select("kind", F.explode(F.array_compact(steps)).alias("step")).select("kind", "step.*")
    found = found.withColumn("day", F.floor(F.col("age") / DAY)).groupBy("kind", "day", "age", "campaign_code")
    found = found.agg(*(F.sum(name).alias(name) for name in ("open", "selling", "recipients", "sales")))
    days = found.groupBy("kind", "day").agg(F.sum("open").alias("open"), F.sum("selling").alias("selling"))
    earlier = Window.partitionBy("kind").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("kind", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("open", "selling")))
    so_far = Window.partitionBy("kind", "day").orderBy("age")  # steps of one age count together
    running = found.select(
        "kind", "day", "campaign_code", "recipients", "sales", *(F.sum(c).over(so_far).alias(c) for c in ("open", "selling"))
    )
    matched = running.where("recipients > 0").join(days, ["kind", "day"]).select(
        "campaign_code",
        "recipients",
        "sales",
        (F.col("open") + F.col("open_before")).alias("alike"),
        (F.col("selling") + F.col("selling_before")).alias("alike_sales"),
    )
    compared = F.col("alike") > 0
    total = lambda value: F.coalesce(F.sum(F.when(compared, value)), F.lit(0))
    return matched.groupBy("campaign_code").agg(
        F.sum("recipients").alias("recipients"),
        total(F.col("recipients")).alias("compared"),
        total(F.col("sales")).alias("sales"),
        total(F.col("recipients") * F.col("alike_sales") / F.col("alike")).cast("double").alias("expected_sales"),
    )


def cost_per_sale(spend: DataFrame, leads: DataFrame, ads: DataFrame, cohorts: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Advertising spend per lead and per sale, for each month and campaign.

    `spend` has `day`, `ad_id` and `amount`. Adverts that the catalog doesn't know, and spend without
    an advert, come under a null platform and campaign, so the amounts add up to what was spent;
    an advert listed twice counts under its first platform and campaign. Leads are those of the paid
    channel, by the month they came in. `cohorts` tells which months are old enough to be judged.
    """
    keys = ["month", "platform", "campaign"]
    known = ads.where("ad_id is not null").groupBy("ad_id").agg(F.min(F.struct("platform", F.col("campaign_name").alias("campaign"))).alias("ad"))
    # summed by advert and month first, so that the largest advert isn't one task's work
    paid = spend.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "ad_id").agg(F.sum("amount").alias("spend"))
    none = F.lit(0).cast("long")
    costs = paid.join(known, "ad_id", "left").select("month", "ad.platform", "ad.campaign", F.col("spend").cast("double"), none.alias("leads"), none.alias("won"))
    gained = leads.where(F.col("channel") == F.lit(cfg.paid_channel)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("leads"), count_if(F.col("is_won")).alias("won")
    )
    both = costs.unionByName(gained.withColumn("spend", F.lit(0.0))).groupBy(*keys).agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"), F.sum("leads").alias("leads"), F.sum("won").alias("won")
    )
    return both.join(cohorts.select("month", "measurable"), "month", "left").select(
        *keys,
        "spend",
        "leads",
        "won",
        F.round(safe_ratio(F.col("spend"), F.col("leads")), 2).alias("cost_per_lead"),
        F.round(safe_ratio(F.col("spend"), F.col("won")), 2).alias("cost_per_sale"),
        "measurable",
    )

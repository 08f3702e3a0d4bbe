"""Row-level exports and versioned merges of the lead mart.

The snapshot decides every row-level reading once (window flag, hand-off bucket, month of
the sale, day offset, per-stage days, tool maps) so another implementation can aggregate
it without re-deriving business rules. Text columns can be dictionary-encoded in
first-seen order. The merge keeps a stored mart current with a newer extract without ever
deleting a lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.config import DEFAULT, Settings
from leadlens.operators.kpis import in_window, sla_bucket
from leadlens.functions.ranking import ranged_row_number
from leadlens.functions.times import local_date, local_month
from leadlens.sources.storage import folders, path_exists

# Text columns of the lead export that are dictionary-encoded.
ENCODED_COLUMNS = (
    "channel",
    "funnel",
    "city",
    "tipo_vehiculo",
    "current_stage",
    "seller_id",
    "campaign",
    "platform",
    "objective",
    "modelo_interes",
    "forma_pago",
    "source_detail",
)


def lead_snapshot(
    leads: DataFrame,
    stays: DataFrame,
    contacts: DataFrame,
    stages: DataFrame,
    stage_days: DataFrame,
    tool_maps: DataFrame,
    cfg: Settings = DEFAULT,
) -> DataFrame:
    won_leads = leads.where("is_won").select("contact_id", "current_stage")
    sold = (
        stays.join(won_leads, "contact_id")
        .where(F.col("stage") == F.col("current_stage"))
        .groupBy("contact_id")
        .agg(F.min("entered_at").alias("_sold"))
    )
    first_day = leads.agg(F.min(local_date(F.col("created_at"), cfg.zone))).scalar()
    order = contacts.select("contact_id", "current_stage_id").join(
        stages.select(F.col("stage_id").alias("current_stage_id"), F.col("stage_order").alias("current_stage_order")),
        "current_stage_id",
    ).select("contact_id", "current_stage_order")
    bucket, _ = sla_bucket()
    empty_calls = F.create_map().cast("map<string,bigint>")
    # the open stay is read from all stays, also when its stage has no known order
    open_stay = stays.where("is_current").groupBy("contact_id").agg(F.max("days").alias("current_stay_days"))
    out = (
        leads.join(sold, "contact_id", "left")
        .join(order, "contact_id", "left")
        .join(stage_days.drop("current_stay_days"), "contact_id", "left")
        .join(open_stay, "contact_id", "left")
        .join(tool_maps, "contact_id", "left")
    )
    return out.select(
        "contact_id",
        in_window(cfg).alias("won_in_window"),
        bucket.alias("sla_bucket"),
        F.when(F.col("is_won"), local_month(F.col("_sold"), cfg.zone)).alias("won_month"),
        F.datediff(local_date(F.col("created_at"), cfg.zone), first_day).cast("int").alias("day_offset"),
        "current_stage_order",
        "current_stay_days",
        F.coalesce(F.col("stage_days"), F.create_map().cast("map<bigint,double>")).alias("stage_days"),
        F.coalesce(F.col("calls"), empty_calls).alias("tool_calls"),
        F.coalesce(F.col("fails"), empty_calls).alias("tool_fails"),
        *[F.col(f"`{c}`") for c in leads.columns if c != "contact_id"],
    )


def dictionary_encode(leads: DataFrame, columns=ENCODED_COLUMNS, id_range: int = 100_000) -> DataFrame:
    """Codes 0, 1, 2, … per column in order of the smallest contact_id holding each value."""
    long = leads.select(
        "contact_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_e"),
    ).select("contact_id", "_e.column_name", "_e.value").where(F.col("value").isNotNull())
    first_seen = long.groupBy("column_name", "value").agg(F.min("contact_id").alias("_first"))
    # codes are a running number per column; ranges of first-seen ids split a column with
    # very many values over many tasks
    ranked = ranged_row_number(
        first_seen, "column_name", F.floor(F.col("_first") / F.lit(id_range)), [F.col("_first"), F.col("value")], "_n"
    )
    return ranked.select("column_name", "value", (F.col("_n") - 1).cast("int").alias("code"))


def encode_columns(leads: DataFrame, dictionary: DataFrame, columns=ENCODED_COLUMNS) -> DataFrame:
    """The export with each encoded column replaced by its code (null → −1)."""
    out = leads
    for c in columns:
        d = dictionary.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(d, out[c].cast("string") == F.col(f"_v_{c}"), "left").withColumn(
            c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1))
        ).drop(f"_v_{c}", f"_c_{c}")
    return out


def _same(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"n.`{c}`").eqNullSafe(F.col(f"s.`{c}`"))
    return cond


def merge_leads(stored: DataFrame, fresh: DataFrame, load_id: str) -> DataFrame:
    """Upsert a newer mart into a stored one by contact_id; nothing is ever deleted.

    `stored` carries `last_changed`; rows of `fresh` that differ in any column (null-safe)
    or are new get `load_id`, unchanged rows keep their stored stamp, and stored rows whose
    contact is absent from `fresh` stay as they are. Running it twice gives the same table.
    """
    cols = [c for c in fresh.columns]
    joined = fresh.alias("n").join(stored.alias("s"), F.col("n.contact_id") == F.col("s.contact_id"), "full")
    in_fresh = F.col("n.contact_id").isNotNull()
    in_stored = F.col("s.contact_id").isNotNull()
    stamp = (
        F.when(~in_fresh, F.col("s.last_changed"))
        .when(in_stored & _same(cols), F.col("s.last_changed"))
        .otherwise(F.lit(load_id))
    )
    picked = [F.when(in_fresh, F.col(f"n.`{c}`")).otherwise(F.col(f"s.`{c}`")).alias(c) for c in cols]
    return joined.select(*picked, stamp.alias("last_changed"))


def latest_campaign_per_lead(campaign_contacts: DataFrame) -> DataFrame:
    """Newest campaign per lead (ties on the instant: smallest code) and distinct sends."""
    pairs = campaign_contacts.select("contact_id", "campaign_code", "sent_at").distinct()
    return pairs.groupBy("contact_id").agg(
        F.min(F.struct((-F.unix_micros("sent_at")).alias("k"), "campaign_code", "sent_at")).alias("_l"),
        F.count(F.lit(1)).cast("long").alias("n_campaigns"),
    ).select("contact_id", "_l.campaign_code", "_l.sent_at", "n_campaigns")


def upsert_stored_leads(spark: SparkSession, path: str, fresh: DataFrame, load_id: str) -> DataFrame:
    """Merge `fresh` into the mart stored at `path` (created on first use) and store the result.

    Each load writes a new version beside the earlier ones, and readers take the last that is
    complete. A stop during the write leaves the stored leads as they were.
    """
    versions = [name for name in folders(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]
    if versions:
        stored = spark.read.parquet(f"{path}/{versions[-1]}")
    else:
        schema = T.StructType([*fresh.schema.fields, T.StructField("last_changed", T.StringType(), True)])
        stored = spark.createDataFrame([], schema)
    number = int(versions[-1].removeprefix("version-")) + 1 if versions else 1
    version = f"{path}/version-{number:08}"
    merge_leads(stored, fresh, load_id).write.mode("overwrite").parquet(version)
    return spark.read.parquet(version)

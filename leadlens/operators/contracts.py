"""Data contracts: checks of the assumptions the model relies on.

A contract returns the rows that break it; an empty result means it holds. Checks run on
raw rows (repeats included) unless they say otherwise, and each is a plain aggregation or
anti-join, so they scale with the tables they read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.functions.jsonx import is_json_object
from leadlens.functions.stats import eta_squared
from leadlens.functions.times import is_instant_text, parse_instant

# One-to-one assumptions of the model: (table, key columns).
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("appointments", ("contact_id",)),
    ("campaign_contacts", ("contact_id",)),
    ("tool_calls", ("contact_id", "tool_name")),
    ("funnel_stages", ("funnel_id", "stage_order")),
    ("funnel_stages", ("funnel_id", "name")),
)


def contract_unique(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    parts = []
    for table, cols in keys:
        g = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        parts.append(
            g.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("key_value"),
                F.col("rows").cast("long"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def contract_exact_count(contact_attributes: DataFrame, expected: int = 6) -> DataFrame:
    return (
        contact_attributes.groupBy("contact_id")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .where(F.col("rows") != expected)
    )


def contract_constant(crm_sync: DataFrame) -> DataFrame:
    src = F.when(is_json_object(F.col("payload")), F.get_json_object(F.col("payload"), "$.source"))
    per = crm_sync.select("contact_id", src.alias("s")).where(F.col("s").isNotNull()).distinct()
    return (
        per.groupBy("contact_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_sources"), F.sort_array(F.collect_list("s")).alias("sources"))
        .where(F.col("n_sources") > 1)
    )


def contract_coverage(leads: DataFrame, column: str = "channel", minimum: float = 0.95) -> DataFrame:
    agg = leads.agg(F.count(F.col(column)).alias("filled"), F.count(F.lit(1)).alias("leads"))
    coverage = F.when(F.col("leads") > 0, F.col("filled") / F.col("leads"))
    return agg.select(
        F.lit(column).alias("column_name"),
        F.col("filled").cast("long"),
        F.col("leads").cast("long"),
        coverage.alias("coverage"),
        F.lit(minimum).alias("minimum"),
        F.coalesce(coverage >= F.lit(minimum), F.lit(False)).alias("passes"),
    )


_NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def coherence_audit(tool_calls: DataFrame, crm_sync: DataFrame, leads: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Eta² of fields that should relate: score vs qualified flag, CRM fields vs winning."""
    v = F.try_parse_json(F.col("result"))
    score = F.try_variant_get(v, "$.score", "double")
    score_type = F.schema_of_variant(F.variant_get(v, "$.score", "variant"))
    flag_type = F.schema_of_variant(F.variant_get(v, "$.calificado", "variant"))
    calls = tool_calls.dropDuplicates(["call_id"]).where(F.col("tool_name") == "calificar_lead")
    score_obs = calls.where(score_type.rlike(_NUMERIC_VARIANT) & (flag_type == "BOOLEAN")).select(
        F.lit("score_vs_qualified").alias("audit"),
        F.try_variant_get(v, "$.calificado", "boolean").cast("string").alias("g"),
        score.alias("x"),
    )
    payload_ok = is_json_object(F.col("payload"))
    stage = F.when(payload_ok, F.get_json_object(F.col("payload"), "$.lifecyclestage"))
    pairs = crm_sync.select("contact_id", stage.alias("lifecycle"), "sync_state").where(F.col("lifecycle").isNotNull()).join(
        leads.select("contact_id", F.col("is_won").cast("double").alias("x")), "contact_id"
    )
    life = pairs.select(F.lit("lifecycle_vs_won").alias("audit"), F.col("lifecycle").alias("g"), "x")
    sync = pairs.select(F.lit("syncstate_vs_won").alias("audit"), F.col("sync_state").alias("g"), "x")
    obs = score_obs.unionByName(life).unionByName(sync)
    eta = eta_squared(obs, ["audit"], "g", "x")
    audits = obs.sparkSession.createDataFrame(
        [("score_vs_qualified",), ("lifecycle_vs_won",), ("syncstate_vs_won",)], "audit string"
    )
    return audits.join(eta, "audit", "left").select(
        "audit",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "eta2",
        F.coalesce(F.col("eta2") >= F.lit(cfg.eta2_low), F.lit(False)).alias("related"),
    )


# Relations between raw tables: (child table, child column, parent table, parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("stage_changes", "entity_id", "contacts", "contact_id"),
    ("messages", "contact_id", "contacts", "contact_id"),
    ("tool_calls", "contact_id", "contacts", "contact_id"),
    ("appointments", "contact_id", "contacts", "contact_id"),
    ("contact_attributes", "contact_id", "contacts", "contact_id"),
    ("crm_sync", "contact_id", "contacts", "contact_id"),
    ("campaign_contacts", "contact_id", "contacts", "contact_id"),
    ("contacts", "funnel_id", "funnels", "funnel_id"),
    ("contacts", "current_stage_id", "funnel_stages", "stage_id"),
    ("contacts", "seller_id", "team_members", "member_id"),
    ("messages", "sender_id", "team_members", "member_id"),
    ("appointments", "seller_id", "team_members", "member_id"),
    ("tool_calls", "assistant_id", "team_members", "member_id"),
    ("lead_attribution", "ad_id", "ad_catalog", "ad_id"),
)


def anti_orphans(tables: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Per relation: distinct child values missing from the parent, and rows holding them."""
    parts = []
    for ct, cc, pt, pc in relations:
        child = tables[ct].select(F.col(cc).alias("v")).where(F.col("v").isNotNull())
        parent = tables[pt].select(F.col(pc).alias("v")).where(F.col("v").isNotNull()).distinct()
        per_value = child.groupBy("v").agg(F.count(F.lit(1)).alias("n")).join(parent, "v", "left_anti")
        parts.append(
            per_value.agg(
                F.count(F.lit(1)).cast("long").alias("orphan_values"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
            ).select(F.lit(f"{ct}.{cc}").alias("child"), F.lit(f"{pt}.{pc}").alias("parent"), "orphan_values", "orphan_rows")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


# Timestamp text columns and JSON text columns checked on read.
TIMESTAMP_COLUMNS = {
    "contacts": ("created_at",),
    "stage_changes": ("created_at",),
    "messages": ("sent_at",),
    "tool_calls": ("executed_at",),
    "appointments": ("scheduled_for", "created_at"),
}
JSON_COLUMNS = {"messages": ("payload",), "tool_calls": ("arguments", "result"), "crm_sync": ("payload",)}
# Column(s) that identify a raw row in the quarantine output, per table.
ROW_REF_COLUMNS = {
    "contacts": ("contact_id",),
    "stage_changes": ("entity_id", "created_at"),
    "messages": ("id",),
    "tool_calls": ("call_id",),
    "appointments": ("appointment_id",),
    "crm_sync": ("contact_id",),
}


def _row_ref(table: str):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in ROW_REF_COLUMNS[table]])


def _brief(table: DataFrame, *columns: str) -> DataFrame:
    """The named columns of every row and, as `_a` and `_b`, a 128-bit digest that stands for the whole row.

    Texts may be long; digests tell rows apart just as well when they are joined and compared.
    """
    row = [x for c in table.columns for x in (F.col(c), F.col(c).isNull())]
    return table.select(*dict.fromkeys(columns), F.xxhash64(F.lit(0), *row).alias("_a"), F.xxhash64(F.lit(1), *row).alias("_b"))


def quarantine_bad_rows(tables: dict[str, DataFrame], filler_fields: list[str], cfg: Settings = DEFAULT) -> DataFrame:
    """Rows the model cannot use, one per (table, distinct raw row, failed rule).

    Only the few rows that fail a rule are compared to leave out repeats.
    """
    parts = []

    def emit(table: str, df: DataFrame, rule: str, bad, value) -> None:
        parts.append(
            df.where(bad).distinct().select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), _row_ref(table).alias("row_ref"), value.cast("string").alias("value")
            )
        )

    for t, cols in TIMESTAMP_COLUMNS.items():
        for c in cols:
            emit(t, tables[t], "bad_timestamp", F.col(c).isNotNull() & ~is_instant_text(F.col(c)), F.col(c))
    for t, cols in JSON_COLUMNS.items():
        for c in cols:
            emit(t, tables[t], "bad_json", F.col(c).isNotNull() & ~is_json_object(F.col(c)), F.col(c))
    changes = tables["stage_changes"]
    field = F.col(cfg.change_field_column)
    real = field.isNotNull() & (~field.isin(list(filler_fields)) if filler_fields else F.lit(True))
    stage_ids = tables["funnel_stages"].select(F.col("stage_id").alias("_sid")).distinct()
    moves = changes.where(real).withColumn("_sid", F.expr("try_cast(trim(new_value) AS BIGINT)"))
    parts.append(
        moves.join(stage_ids, "_sid", "left_anti").distinct().select(
            F.lit("stage_changes").alias("table_name"),
            F.lit("unknown_stage").alias("rule"),
            _row_ref("stage_changes").alias("row_ref"),
            F.col("new_value").cast("string").alias("value"),
        )
    )
    contacts = tables["contacts"].select(
        F.col("contact_id").alias("_cid"), parse_instant(F.col("created_at")).alias("_created")
    )
    for t, col in (("stage_changes", "entity_id"), ("messages", "contact_id"), ("tool_calls", "contact_id"),
                   ("appointments", "contact_id"), ("crm_sync", "contact_id")):
        df = _brief(tables[t], col, *ROW_REF_COLUMNS[t])
        orphan = df.join(contacts.select("_cid").distinct(), df[col] == F.col("_cid"), "left_anti").distinct()
        parts.append(
            orphan.select(
                F.lit(t).alias("table_name"), F.lit("orphan_contact").alias("rule"), _row_ref(t).alias("row_ref"),
                F.col(col).cast("string").alias("value"),
            )
        )
    dated = [
        ("stage_changes", moves.join(stage_ids, "_sid", "left_semi"), "entity_id", "created_at"),
        ("messages", _brief(tables["messages"], "id", "contact_id", "sent_at"), "contact_id", "sent_at"),
    ]
    for t, df, col, ts in dated:
        early = df.join(contacts, df[col] == F.col("_cid")).where(parse_instant(F.col(ts)) < F.col("_created")).distinct()
        parts.append(
            early.select(
                F.lit(t).alias("table_name"), F.lit("before_creation").alias("rule"), _row_ref(t).alias("row_ref"),
                F.col(ts).cast("string").alias("value"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("long").alias("rows"))

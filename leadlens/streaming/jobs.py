"""Streaming versions of the touch table, the current stage and daily message counts.

All three read a raw table folder as a file stream with the declared schema and process
each micro-batch with `foreachBatch`. Progress is checkpointed, and every batch writes
through idempotent upserts, so stopping and restarting at any point converges to the
same stored rows as a batch run over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.operators import attribution as attr
from leadlens.operators import leads, staging, timeline
from leadlens.sources.raw import RAW_SCHEMAS, table_path
from leadlens.sources.storage import is_folder, materialize
from leadlens.functions.times import elapsed_hours, local_date, parse_instant
from leadlens.streaming.buckets import (
    BUCKET,
    append_new,
    path_exists,
    read_or_empty,
    rebuild_buckets,
    touched_buckets,
    with_bucket,
)


def table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A raw table read as a file stream.

    The table is a folder `<table>.parquet` of part files, or files named `<table>*.parquet`.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, table_path(folder, table)):
        return reader.parquet(table_path(folder, table))
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- touches ------------------------------------------------------------------------------


def stream_touchpoints(
    spark: SparkSession,
    source_folder: str,
    store: str,
    kept_keys: list[str],
    ads: DataFrame,
    cfg: Settings = DEFAULT,
    buckets: int = 64,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Keep the touch table current from the message stream; returns the streaming query."""
    log_path, result_path = f"{store}/touch_log", f"{store}/touchpoints"
    ads = materialize(ads)

    def derive(log: DataFrame) -> DataFrame:
        touches = attr.touchpoints(attr.attribution_cascade(log.drop(BUCKET), kept_keys, cfg), ads, cfg)
        return with_bucket(touches, "contact_id", buckets)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        touches = with_bucket(batch.where(F.col("payload").isNotNull()), "contact_id", buckets)
        append_new(touches, log_path, ["id"])
        rebuild_buckets(spark, touched_buckets(touches), log_path, touches.schema, result_path, derive)

    return _run(table_stream(spark, source_folder, "messages", max_files), handle, f"{store}/_checkpoint_touchpoints", available_now)


def stored_touchpoints(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/touchpoints").drop(BUCKET)


# ---- current stage ------------------------------------------------------------------------


def _row_identity(df: DataFrame) -> DataFrame:
    """Null-safe identity of a whole row, so exact repeats collapse across batches."""
    return df.withColumn("_rid", F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256))


def stream_current_stage(
    spark: SparkSession,
    source_folder: str,
    store: str,
    filler_fields: list[str],
    stages: DataFrame,
    cfg: Settings = DEFAULT,
    buckets: int = 64,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Keep each lead's current stage from the change-log stream (late rows never win)."""
    log_path, result_path = f"{store}/move_log", f"{store}/current_stage"
    stages = materialize(stages)

    def derive(log: DataFrame) -> DataFrame:
        moves = timeline.transitions(log.drop(BUCKET, "_rid"), stages)
        last = moves.groupBy("contact_id").agg(
            F.max(F.struct("move_number", F.col("to_id").alias("stage_id"), F.col("to_stage").alias("stage"), "occurred_at")).alias("_l"),
            F.count(F.lit(1)).cast("long").alias("n_moves"),
        )
        out = last.select("contact_id", "_l.stage_id", "_l.stage", F.col("_l.occurred_at").alias("moved_at"), "n_moves")
        return with_bucket(out, "contact_id", buckets)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = staging.drop_filler(batch, filler_fields, cfg)
        rows = with_bucket(_row_identity(rows), "entity_id", buckets)
        append_new(rows, log_path, ["_rid"])
        rebuild_buckets(spark, touched_buckets(rows), log_path, rows.schema, result_path, derive)

    return _run(table_stream(spark, source_folder, "stage_changes", max_files), handle, f"{store}/_checkpoint_stage", available_now)


def stored_current_stage(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/current_stage").drop(BUCKET)


# ---- daily messages -----------------------------------------------------------------------

#: Rows of a file that one window orders.
RANGE_ROWS = 100_000
_STATE_SCHEMA = "max_sent_at timestamp, epoch long"


def stream_daily_messages(
    spark: SparkSession,
    source_folder: str,
    store: str,
    cfg: Settings = DEFAULT,
    late_days: int = 7,
    buckets: int = 64,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Messages per local day and sender kind, accepting rows up to `late_days` late.

    A row is late when its instant is more than `late_days` before the greatest instant of
    the rows before it in file order. The running maximum is a scan: files are cut into ranges
    of rows, the ranges' maxima are prefixed (one row for each range), then extended inside
    each range, and the last maximum is kept as state between batches.
    """
    accepted_path, dropped_path = f"{store}/accepted_log", f"{store}/dropped_log"
    state_path, final_path = f"{store}/watermark_state", f"{store}/final_days"
    ids_schema = "id bigint, day date, sender_kind string, _bucket int"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        state = read_or_empty(spark, state_path, _STATE_SCHEMA).where(F.col("epoch") < epoch_id)
        prior = state.agg(F.max("max_sent_at")).scalar()
        rows = batch.select(
            "id",
            "sender_kind",
            parse_instant(F.col("sent_at")).alias("ts"),
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
            F.floor(F.col("_metadata.row_index") / RANGE_ROWS).alias("_range"),
        )
        rows = materialize(rows)
        before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ranges = rows.groupBy("_file", "_range").agg(F.max("ts").alias("_top"))
        prefix = ranges.select("_file", "_range", F.max("_top").over(before("_file", "_range")).alias("_before_range"))
        inside = Window.partitionBy("_file", "_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        scanned = rows.join(prefix, ["_file", "_range"]).withColumn(
            "_earlier", F.greatest(F.max("ts").over(inside), F.col("_before_range"), prior)
        )
        late = F.coalesce(F.col("ts") < F.col("_earlier") - F.expr(f"INTERVAL {late_days} DAYS"), F.lit(False))
        tagged = scanned.select(
            "id", local_date(F.col("ts"), cfg.zone).alias("day"), "sender_kind", late.alias("_late")
        )
        tagged = with_bucket(tagged, "id", buckets)
        append_new(tagged.where(~F.col("_late")).drop("_late"), accepted_path, ["id"])
        append_new(tagged.where(F.col("_late")).drop("_late"), dropped_path, ["id"])
        new_max = rows.agg(F.max("ts")).scalar()
        spark.range(1).select(F.greatest(new_max, prior).alias("max_sent_at"), F.lit(epoch_id).alias("epoch")).write.mode(
            "append"
        ).parquet(state_path)
        # days that no accepted row can reach any more are final; append them once
        horizon = F.greatest(new_max, prior) - F.expr(f"INTERVAL {late_days} DAYS")
        counts = daily_counts(spark, accepted_path, dropped_path, ids_schema)
        done = counts.where(F.col("day") < local_date(horizon, cfg.zone))
        if path_exists(spark, final_path):
            done = done.join(spark.read.parquet(final_path).select("day", "sender_kind"), ["day", "sender_kind"], "left_anti")
        done.write.mode("append").parquet(final_path)

    stream = table_stream(spark, source_folder, "messages", max_files).select("*", "_metadata")
    return _run(stream, handle, f"{store}/_checkpoint_daily", available_now)


def daily_counts(spark: SparkSession, accepted_path: str, dropped_path: str, ids_schema: str) -> DataFrame:
    accepted = read_or_empty(spark, accepted_path, ids_schema)
    dropped = read_or_empty(spark, dropped_path, ids_schema)
    acc = accepted.groupBy("day", "sender_kind").agg(F.count_distinct("id").alias("messages"))
    drp = dropped.groupBy("day", "sender_kind").agg(F.count_distinct("id").alias("dropped_late"))
    return acc.join(drp, ["day", "sender_kind"], "left").select(
        "day",
        "sender_kind",
        F.col("messages").cast("long"),
        F.coalesce(F.col("dropped_late"), F.lit(0)).cast("long").alias("dropped_late"),
    )


def stored_daily_messages(spark: SparkSession, store: str) -> DataFrame:
    return daily_counts(spark, f"{store}/accepted_log", f"{store}/dropped_log", "id bigint, day date, sender_kind string, _bucket int")


# ---- hand-offs that nobody answers ----------------------------------------------------------


def stream_unanswered_handoffs(
    spark: SparkSession,
    source_folder: str,
    store: str,
    cfg: Settings = DEFAULT,
    buckets: int = 64,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Follow both logs for leads handed to a human, each with its deadline and first answer.

    A batch appends what it tells about hand-offs and answers, then writes the state of the leads it
    touches anew; a lead's newest state counts. Facts are only ever added and taken as sets, so
    redeliveries, late rows and a replayed batch (which overwrites its own files) change nothing.
    `unanswered_handoffs` reads the alerts.
    """
    calls = table_stream(spark, source_folder, "tool_calls", max_files).where(F.col("tool_name") == cfg.handoff_tool)
    messages = table_stream(spark, source_folder, "messages", max_files)
    answer = F.when(F.col("sender_kind") == cfg.seller_kind, "answer").otherwise("other")
    events = calls.select("contact_id", F.lit("handoff").alias("kind"), parse_instant(F.col("executed_at")).alias("at")).union(
        messages.select("contact_id", answer.alias("kind"), parse_instant(F.col("sent_at")).alias("at"))
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = materialize(batch.where("at is not null"))
        part = lambda name: f"{store}/{name}/epoch={epoch_id}"
        rows.where("kind != 'handoff'").agg(F.max("at").alias("latest")).write.mode("overwrite").parquet(part("clock"))
        facts = with_bucket(rows.where("kind != 'other' and contact_id is not null").distinct(), "contact_id", buckets)
        facts.write.mode("overwrite").partitionBy(BUCKET).parquet(part("facts"))
        touched = facts.select("contact_id").distinct()
        known = read_or_empty(spark, f"{store}/facts", f"contact_id long, kind string, at timestamp, epoch int, {BUCKET} int")
        known = known.where(F.col(BUCKET).isin(touched_buckets(facts))).where(F.col("epoch") <= epoch_id)
        known = known.join(touched, "contact_id", "left_semi").select("contact_id", "kind", "at").distinct()
        state = leads.handoff_response(
            known.where("kind = 'handoff'").select("contact_id", F.lit(cfg.handoff_tool).alias("tool"), F.col("at").alias("executed_at")),
            known.where("kind = 'answer'").select(
                "contact_id", F.lit(cfg.seller_kind).alias("sender_kind"), F.col("at").alias("sent_at"), F.unix_micros("at").alias("id")
            ),
            cfg,
        )
        state.select("contact_id", "escalated_at", "answered_at").write.mode("overwrite").parquet(part("handoffs"))

    return _run(events, handle, f"{store}/_checkpoint_handoffs", available_now)


def unanswered_handoffs(spark: SparkSession, store: str, limit_hours: int = 24) -> DataFrame:
    """Leads whose hand-off wasn't answered within the limit, as far as the deadline has passed."""
    states = spark.read.parquet(f"{store}/handoffs")
    newest = states.groupBy("contact_id").agg(F.max_by(F.struct("escalated_at", "answered_at"), "epoch").alias("s")).select("contact_id", "s.*")
    latest = spark.read.parquet(f"{store}/clock").agg(F.max("latest")).scalar()
    due = F.col("escalated_at") + F.make_dt_interval(hours=F.lit(limit_hours))
    late = F.col("answered_at").isNull() | (elapsed_hours(F.col("escalated_at"), F.col("answered_at")) >= limit_hours)
    return newest.withColumn("due_at", due).where(late & (F.col("due_at") <= latest)).select(
        "contact_id", "escalated_at", "due_at", "answered_at"
    )

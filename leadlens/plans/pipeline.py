"""The batch pipeline of one dataset: ingest → profile → model, with stored outputs.

Every phase reads what the previous phase stored and writes its own outputs to folders of the
dataset, so a rerun of any phase on the same inputs yields the same stored rows and leaves other
datasets untouched. Outputs live under a store folder passed in by the caller; by default
a folder inside `spark.checkpoint.dir`.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.operators import kpis, profiling
from leadlens.operators.kpis import Filters
from leadlens.plans.model import FunnelModel
from leadlens.sources import catalog
from leadlens.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables, read_table, table_path
from leadlens.sources.storage import durable_dir, folders, path_exists

PHASES = ("ingest", "profile", "model")
MODEL_OUTPUTS = (
    "dim_stages",
    "dim_team",
    "dim_ads",
    "fct_transitions",
    "fct_stays",
    "fct_touchpoints",
    "fct_appointments",
    "fct_tool_calls",
    "fct_leads",
)


class PipelineError(RuntimeError):
    pass


def default_store(spark: SparkSession) -> str:
    return durable_dir(spark).rstrip("/") + "/leadlens_store"


class DatasetStore:
    """Folder layout of stored raw tables, profile findings and model outputs.

    Each table is a Spark table partitioned by `dataset_id`, whose partitions are written one by
    one. Ids compare as text, so `1` and `01` stay apart, and an empty table is stored as one.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_store(spark)).rstrip("/")

    def path(self, kind: str, name: str = "", dataset_id: str | None = None) -> str:
        parts = [self.root, kind, *([name] if name else [])]
        return "/".join([*parts, *([f"dataset_id={quote(dataset_id, safe='')}"] if dataset_id is not None else [])])

    def has_dataset(self, kind: str, name: str, dataset_id: str) -> bool:
        return path_exists(self.spark, self.path(kind, name, dataset_id) + "/_SUCCESS")

    def names(self, kind: str, dataset_id: str) -> list[str]:
        """Tables of a kind that are stored for a dataset."""
        return [name for name in folders(self.spark, self.path(kind)) if self.has_dataset(kind, name, dataset_id)]

    def read(self, kind: str, name: str, dataset_id: str) -> DataFrame:
        return self.spark.read.parquet(self.path(kind, name, dataset_id))

    def read_all(self, kind: str, name: str) -> DataFrame:
        """The rows of all datasets, each with its `dataset_id`."""
        path = self.path(kind, name)
        columns = self.spark.read.parquet(path).drop("dataset_id").schema
        return self.spark.read.schema(columns.add("dataset_id", "string")).parquet(path)

    def write(self, df: DataFrame, kind: str, name: str, dataset_id: str) -> None:
        df.write.mode("overwrite").parquet(self.path(kind, name, dataset_id))

    def stored_columns(self, kind: str, name: str) -> list[str] | None:
        """Columns of a table in the datasets stored so far."""
        for found in folders(self.spark, self.path(kind, name)):
            if path_exists(self.spark, f"{self.path(kind, name)}/{found}/_SUCCESS"):
                return self.spark.read.parquet(f"{self.path(kind, name)}/{found}").columns
        return None

    def log(self, dataset_id: str, phase: str, status: str, detail: str = "") -> None:
        row = [(dataset_id, phase, status, detail, datetime.now(timezone.utc).isoformat())]
        self.spark.createDataFrame(row, "dataset_id string, phase string, status string, detail string, at string").write.mode(
            "append"
        ).parquet(f"{self.root}/load_log")


# ---- ingest -------------------------------------------------------------------------------


def fidelity_check(spark: SparkSession, folder: str, store: DatasetStore, dataset_id: str, names=RAW_TABLES) -> DataFrame:
    """Source vs stored row counts per table; stored as rows, then raises on any mismatch.

    A table that only one side has is listed with a null count on the other.
    """
    source = [(n, read_table(spark, folder, n).count()) for n in names if path_exists(spark, table_path(folder, n))]
    loaded = [(n, store.read("raw", n, dataset_id).count()) for n in store.names("raw", dataset_id)]
    src = spark.createDataFrame(source, "table_name string, n_source bigint")
    dst = spark.createDataFrame(loaded, "table_name string, n_loaded bigint")
    result = src.join(dst, "table_name", "full").select(
        "table_name",
        "n_source",
        "n_loaded",
        F.coalesce(F.col("n_source") == F.col("n_loaded"), F.lit(False)).alias("matches"),
    ).orderBy("table_name")
    rows = result.collect()
    frame = spark.createDataFrame(rows, result.schema)
    store.write(frame, "checks", "fidelity", dataset_id)
    bad = [r.table_name for r in rows if not r.matches]
    if bad:
        raise PipelineError(f"row counts differ for {bad}")
    return frame


def load_dataset(spark: SparkSession, folder: str, dataset_id: str, store: DatasetStore, names=RAW_TABLES) -> DataFrame:
    """Store every raw table unchanged under `dataset_id`, then verify counts and log it."""
    store.log(dataset_id, "ingest", "started")
    counts = []
    refused = []
    for n in names:
        actual = read_table(spark, folder, n, declared=False).columns
        expected = store.stored_columns("raw", n)
        if expected is not None and expected != actual:
            refused.append(n)
            continue
        if n in RAW_SCHEMAS and actual != RAW_SCHEMAS[n].fieldNames():
            refused.append(n)
            continue
        df = read_table(spark, folder, n)
        store.write(df, "raw", n, dataset_id)
        counts.append((n, store.read("raw", n, dataset_id).count()))
    if refused:
        store.log(dataset_id, "ingest", "failed", f"column list changed: {refused}")
        raise PipelineError(f"column list differs from earlier datasets for {refused}")
    fidelity_check(spark, folder, store, dataset_id, names)
    store.log(dataset_id, "ingest", "ready")
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def ingest_any_source(spark: SparkSession, folder: str, dataset_id: str, store: DatasetStore, cfg: Settings = DEFAULT) -> DataFrame:
    """Store, count and profile every table of a folder that nobody has described.

    Returns one row per column with its kind, as profiled from the stored rows. Fails when a table's
    stored rows differ in number from its source. The catalogue of the load is stored too.
    """
    store.log(dataset_id, "ingest", "started")
    source = catalog.find_tables(spark, folder)
    for name, table in source.items():
        store.write(table, "raw", name, dataset_id)
    stored = {name: store.read("raw", name, dataset_id) for name in source}
    store.write(catalog.profile_columns(stored, cfg), "profile", "columns", dataset_id)
    found = store.read("profile", "columns", dataset_id)
    counts = [table.select(F.lit(name).alias("table_name")).groupBy("table_name").count() for name, table in source.items()]
    expected = {r.table_name: r["count"] for r in reduce(DataFrame.union, counts).collect()}
    loaded = {r.table_name: r.rows for r in found.select("table_name", "rows").distinct().collect()}
    bad = sorted(name for name, rows in loaded.items() if rows != expected.get(name, 0))
    if bad:
        store.log(dataset_id, "ingest", "failed", f"row counts differ: {bad}")
        raise PipelineError(f"row counts differ for {bad}")
    store.log(dataset_id, "ingest", "ready")
    return found


def stored_raw(store: DatasetStore, dataset_id: str) -> RawTables:
    tables = {}
    for n in RAW_TABLES:
        if not store.has_dataset("raw", n, dataset_id):
            raise PipelineError(f"raw table {n} of dataset {dataset_id} is not stored")
        df = store.read("raw", n, dataset_id)
        tables[n] = df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[n].fields])
    return RawTables(tables)


def ready_datasets(store: DatasetStore) -> DataFrame:
    """Datasets whose phases all finished after their last load `began`."""
    log = store.spark.read.parquet(f"{store.root}/load_log")
    began = log.where("phase = 'ingest' and status = 'started'").groupBy("dataset_id").agg(F.max("at").alias("began"))
    done = log.where("status = 'ready'").join(began, "dataset_id").where("at >= began")
    phases = done.groupBy("dataset_id", "began").agg(F.count_distinct("phase").alias("phases"))
    return phases.where(F.col("phases") == len(PHASES)).select("dataset_id", "began")


def newest_ready(store: DatasetStore) -> str:
    """The ready dataset whose load began last."""
    if not path_exists(store.spark, f"{store.root}/load_log"):
        raise PipelineError("no dataset is stored")
    found = ready_datasets(store).orderBy(F.desc("began"), "dataset_id").first()
    if found is None:
        raise PipelineError("no dataset is ready")
    return found.dataset_id


def stored_sections(store: DatasetStore, dataset_id: str, filters: Filters, cfg: Settings = DEFAULT) -> dict[str, DataFrame]:
    """Every section of the dashboard and every single KPI by name, from a dataset's stored facts alone."""
    names = ("fct_leads", "fct_stays", "fct_tool_calls", "dim_team", "fct_appointments")
    missing = [name for name in names if not store.has_dataset("model", name, dataset_id)]
    if missing:
        raise PipelineError(f"dataset {dataset_id} has no stored {', '.join(missing)}")
    leads, stays, calls, team, appointments = (store.read("model", name, dataset_id) for name in names)
    sections = kpis.panel_sections(leads, stays, calls, team, filters, cfg)
    population = kpis.filter_population(leads, filters)
    return sections | {
        "kpi_demand": kpis.kpi_demand(population),
        "kpi_no_show": kpis.kpi_no_show(population, appointments),
        "filter_options": kpis.filter_options(leads, team),
    }


# ---- profile ------------------------------------------------------------------------------


def profile_dataset(store: DatasetStore, dataset_id: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Run every rule over the stored raw tables; store findings, summary and JSON keys."""
    raw = stored_raw(store, dataset_id)
    json_columns = profiling.json_columns(raw.tables, cfg)
    store.write(profiling.rule_c_json_keys(raw.tables, cfg, json_columns), "profile", "json_keys", dataset_id)
    keys = store.read("profile", "json_keys", dataset_id)
    store.write(profiling.profile_report(raw.tables, cfg, json_columns, keys), "profile", "findings", dataset_id)
    stored = store.read("profile", "findings", dataset_id)
    store.write(profiling.report_summary(stored), "profile", "summary", dataset_id)
    store.log(dataset_id, "profile", "ready")
    return stored.orderBy("rule", "target", F.coalesce(F.col("partition"), F.lit("")))


def stored_lookup(store: DatasetStore, dataset_id: str, cfg: Settings = DEFAULT) -> tuple[list[str], list[str]]:
    """Kept payload keys and filler fields from the stored profile of the dataset."""
    if not (store.has_dataset("profile", "findings", dataset_id) and store.has_dataset("profile", "json_keys", dataset_id)):
        raise PipelineError(f"no stored profile for dataset {dataset_id}")
    keys = store.read("profile", "json_keys", dataset_id)
    kept = sorted(r.json_key for r in keys.where((F.col("target") == cfg.payload_target) & F.col("kept")).collect())
    prefix = cfg.change_field_column + "="
    findings = store.read("profile", "findings", dataset_id)
    filler_rows = findings.where(
        (F.col("verdict") == "relleno")
        & (F.col("target") == f"stage_changes.{cfg.change_value_column}")
        & F.col("partition").startswith(prefix)
    ).collect()
    filler = sorted({r.partition[len(prefix):] for r in filler_rows})
    return kept, filler


# ---- model --------------------------------------------------------------------------------


def model_outputs(model: FunnelModel) -> dict[str, DataFrame]:
    return {
        "dim_stages": model.dim_stages.drop("funnel_id"),
        "dim_team": model.dim_team,
        "dim_ads": model.dim_ads,
        "fct_transitions": model.fct_transitions,
        "fct_stays": model.fct_stays,
        "fct_touchpoints": model.fct_touchpoints,
        "fct_appointments": model.fct_appointments,
        "fct_tool_calls": model.fct_tool_calls,
        "fct_leads": model.fct_leads,
    }


def model_dataset(store: DatasetStore, dataset_id: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Write every dimension and fact of the dataset; fail if a contact repeats in the mart."""
    raw = stored_raw(store, dataset_id)
    kept, filler = stored_lookup(store, dataset_id, cfg)
    model = FunnelModel(raw, cfg, kept_keys=kept, filler_fields=filler)
    counts = []
    for name, df in model_outputs(model).items():
        store.write(df, "model", name, dataset_id)
        stored = store.read("model", name, dataset_id)
        if name == "fct_leads":
            dup = stored.groupBy("contact_id").count().where(F.col("count") > 1).limit(1).count()
            if dup:
                store.log(dataset_id, "model", "failed", "contact repeated in fct_leads")
                raise PipelineError("a contact appears twice in fct_leads")
        counts.append((name, stored.count()))
    store.log(dataset_id, "model", "ready")
    return store.spark.createDataFrame(counts, "output string, rows bigint")


def rerun_from_phase(
    spark: SparkSession, folder: str, phase: str, dataset_id: str, store: DatasetStore, cfg: Settings = DEFAULT
) -> DataFrame:
    """Run the named phase and the later ones, reusing stored outputs of earlier phases."""
    if phase not in PHASES:
        raise ValueError(f"phase must be one of {PHASES}")
    start = PHASES.index(phase)
    if start >= 1:
        stored_raw(store, dataset_id)
    if start >= 2:
        stored_lookup(store, dataset_id, cfg)
    rows: list[tuple[str, int]] = []
    if start <= 0:
        rows += [(r.table_name, r.rows) for r in load_dataset(spark, folder, dataset_id, store).collect()]
    if start <= 1:
        findings = profile_dataset(store, dataset_id, cfg)
        rows.append(("findings", findings.count()))
    rows += [(r.output, r.rows) for r in model_dataset(store, dataset_id, cfg).collect()]
    return spark.createDataFrame(rows, "output string, rows bigint")
